"""Data-parallel training of recurrent forecasters.

Each epoch consists of several rounds. In each round, the model state is broadcast, every task runs
Adam (Kingma and Ba, 2015) on its own shard, and the resulting states are averaged by tree
aggregation (Stich, 2019). ``Schedule`` sets the number of rounds and tasks. Samples are shuffled
once, during sharding; after that only model states are transferred.

Sharding, batch order and dropout depend only on the data, the schedule and the epoch, so training
is deterministic across task retries, resumed runs and cluster sizes.
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanetrace.concurrency import side_by_side
from lanetrace.functions.numbers import fingerprint
from lanetrace.models import lstm
from lanetrace.models.batches import SampleBatch, block_columns
from lanetrace.models.shards import Layout, Schedule, Shards
from lanetrace.operators.samples import Samples
from lanetrace.session import checkpoint_with_metrics, ship_package
from lanetrace.sources.files import VersionLog

# Adam's decay rates and the epsilon that prevents division by zero.
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8

# Maximum number of states averaged by a single task or the driver.
_FAN_IN = 16

_RESULTS_SCHEMA = "lane bigint, tallies array<double>, state binary"


@dataclass(frozen=True)
class RecurrentSettings:
    """Hyperparameters for two LSTM layers, each followed by dropout, and a head on the last step.

    Training stops early after an epoch whose last batch has a loss below ``cutoff_loss``.
    """

    units: int = 128
    epochs: int = 10
    batch_size: int = 640
    learning_rate: float = 0.001
    dropout: float = 0.2
    cutoff_loss: float | None = None

    def __post_init__(self):
        if (
            min(self.units, self.epochs, self.batch_size) < 1
            or not 0 <= self.dropout < 1
        ):
            raise ValueError(f"cannot train with {self}")

    @property
    def name(self) -> str:
        """The model's name in a grid search over learning rate, batch size and dropout."""
        rate = np.format_float_positional(self.learning_rate, trim="-")
        return f"lstm_lr_{rate}_bs_{self.batch_size}_dr_{self.dropout}"


@dataclass(frozen=True, eq=False)
class RecurrentModel:
    """LSTM ``layers`` and a ``head`` whose last column is the bias. Inference uses their dtype."""

    history: int
    horizon: int
    features: tuple[str, ...]
    layers: tuple[np.ndarray, ...]
    head: np.ndarray

    def predict(self, histories: np.ndarray) -> np.ndarray:
        """Predict labels for histories of shape (samples, steps, features)."""
        return lstm.predict(self.layers, self.head, histories)


class EpochLoss(NamedTuple):
    """The mean training loss of an epoch and the loss of its last batch."""

    epoch: int
    n_samples: int
    loss: float
    last_batch_loss: float


@dataclass(frozen=True)
class _TrainingProblem:
    """The forecasting task, the training data fingerprint and the training schedule.

    Values are standardised, as Adam would otherwise spend its first few hundred steps learning
    their offset and scale. ``scales`` maps each feature and label to its (mean, std).
    """

    history: int
    horizon: int
    features: tuple[str, ...]
    labels: tuple[str, ...]
    fingerprint: str
    schedule: Schedule
    scales: dict[str, tuple[float, float]]

    @property
    def input_scales(self) -> np.ndarray:
        return np.float32([self.scales[name] for name in self.features]).T

    @property
    def label_scales(self) -> tuple[np.ndarray, np.float32]:
        """Label means and one shared std, which keeps the loss proportional to the labels' MSE."""
        means, stds = np.float32([self.scales[name] for name in self.labels]).T
        return means, stds.mean()

    def shapes(self, units: int) -> list[tuple[int, int]]:
        layers = [
            (4 * units, input_size + units + 1)
            for input_size in (len(self.features), units)
        ]
        return [*layers, (len(self.labels), units + 1)]

    def matrices(self, weights: np.ndarray, units: int) -> list[np.ndarray]:
        """Return the layer and head matrices as views of the flat weight vector."""
        shapes = self.shapes(units)
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]


class _TrainingResult(NamedTuple):
    """An updated state, with the sample count and summed loss for all batches and the last one."""

    tallies: np.ndarray
    state: np.ndarray

    @classmethod
    def averaged(cls, results: pa.Table) -> _TrainingResult:
        """Average the states weighted by sample count, summing in lane order for determinism."""
        results = results.sort_by("lane")
        loss_stats = np.array(results["tallies"].to_pylist())
        fractions = loss_stats[:, 0] / loss_stats[:, 0].sum()
        states = (
            np.frombuffer(state.as_buffer(), np.float32) for state in results["state"]
        )
        mean = sum(fraction * state for fraction, state in zip(fractions, states))
        return cls(loss_stats.sum(axis=0), mean.astype(np.float32).reshape(3, -1))

    def to_arrow(self, lane: int) -> pa.Table:
        row = {"lane": lane, "tallies": self.tallies, "state": self.state.tobytes()}
        return pa.Table.from_pylist([row])


@dataclass
class TrainingState:
    """Model and optimiser state. The rows of ``state`` are the weights and Adam's two moments.

    ``move`` is the weight update from the last round.
    """

    problem: _TrainingProblem
    settings: RecurrentSettings
    state: np.ndarray
    steps: int = 0
    losses: list[EpochLoss] = field(default_factory=list)
    move: np.ndarray | float = 0.0

    @classmethod
    def start(
        cls,
        problem: _TrainingProblem,
        settings: RecurrentSettings,
        checkpoint: bytes | None,
    ) -> TrainingState:
        """Initialise random weights, or resume from a checkpoint of the same problem."""
        state = np.zeros(
            (3, sum(map(math.prod, problem.shapes(settings.units)))), np.float32
        )
        init_bound = settings.units**-0.5
        rng = np.random.default_rng(problem.schedule.seed)
        state[0] = rng.uniform(-init_bound, init_bound, state.shape[1])
        initial = cls(problem, settings, state)
        if checkpoint is None:
            return initial
        archive = np.load(io.BytesIO(checkpoint))
        if archive["identity"] != initial._identity():
            raise ValueError(
                f"the saved state of {settings.name} has other samples or settings"
            )
        losses = [EpochLoss(*loss) for loss in json.loads(archive["losses"].item())]
        progress = archive["state"], int(archive["steps"]), losses, archive["move"]
        return cls(problem, settings, *progress)

    @property
    def model(self) -> RecurrentModel:
        """The current model, with standardisation folded into its first layer and head."""
        *layers, head = self.problem.matrices(self.state[0].copy(), self.settings.units)
        means, input_stds = self.problem.input_scales
        layers[0][:, : len(means)] /= input_stds
        layers[0][:, -1] -= layers[0][:, : len(means)] @ means
        means, label_std = self.problem.label_scales
        head *= label_std
        head[:, -1] += means
        model_spec = self.problem.history, self.problem.horizon, self.problem.features
        return RecurrentModel(*model_spec, tuple(layers), head)

    @property
    def finished(self) -> bool:
        """Whether all epochs are complete or the early stopping threshold has been reached."""
        cutoff = self.settings.cutoff_loss
        below_cutoff = cutoff is not None and any(
            e.last_batch_loss < cutoff for e in self.losses
        )
        return below_cutoff or len(self.losses) >= self.settings.epochs

    def ahead(self, momentum: float) -> TrainingState:
        """Return a copy with the weights extrapolated by ``momentum`` times the last update."""
        state = self.state.copy()
        state[0] += momentum * self.move
        return replace(self, state=state, move=0.0)

    def descend(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], rng: np.random.Generator
    ) -> _TrainingResult:
        """Run one Adam step per (histories, labels) batch on a copy of this state."""
        weights, first_moment, second_moment = state = self.state.copy()
        matrices = self.problem.matrices(weights, self.settings.units)
        backpropagate = lstm.Backpropagation(matrices, self.settings.dropout)
        input_means, input_stds = self.problem.input_scales
        label_means, label_std = self.problem.label_scales
        loss_stats = np.zeros((2, 2))
        for step, (histories, labels) in enumerate(batches, self.steps + 1):
            inputs = (histories - input_means) / input_stds
            loss, gradients = backpropagate(
                inputs, (labels - label_means) / label_std, rng
            )
            flat_gradient = np.concatenate(gradients, axis=None)
            first_moment += (1 - _BETA_1) * (flat_gradient - first_moment)
            second_moment += (1 - _BETA_2) * (flat_gradient**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - _BETA_2**step)) + _EPSILON
            weights -= (
                self.settings.learning_rate / (1 - _BETA_1**step) * first_moment / denom
            )
            loss_stats[1] = len(labels), len(labels) * loss * float(label_std) ** 2
            loss_stats[0] += loss_stats[1]
        return _TrainingResult(loss_stats.ravel(), state)

    def advance(self, result: _TrainingResult, epoch: int, steps: int) -> None:
        """Apply the result of ``steps`` optimiser steps and update the epoch's running loss."""
        if not all(np.isfinite(part).all() for part in result):
            raise ValueError(
                f"{self.settings.name} diverged, or the samples have missing values"
            )
        n_samples, loss, n_last, last_loss = result.tallies.tolist()
        self.move = result.state[0] - self.state[0]
        self.state, self.steps = result.state, self.steps + steps
        if len(self.losses) == epoch:
            prev = self.losses.pop()
            n_samples = n_samples + prev.n_samples
            loss = loss + prev.loss * prev.n_samples
        self.losses.append(
            EpochLoss(epoch, int(n_samples), loss / n_samples, last_loss / n_last)
        )

    def to_bytes(self) -> bytes:
        """Serialise the state and losses as a checkpoint that ``start`` can resume from."""
        buffer = io.BytesIO()
        progress = {
            "state": self.state,
            "steps": self.steps,
            "losses": json.dumps(self.losses),
        }
        np.savez(buffer, identity=self._identity(), move=self.move, **progress)
        return buffer.getvalue()

    def _identity(self) -> str:
        """Return the configuration a resumed run must match, excluding the stopping criteria."""
        settings = replace(self.settings, epochs=1, cutoff_loss=None)
        return json.dumps([asdict(self.problem), asdict(settings)])


def _run_round(
    shards_df: DataFrame,
    training: TrainingState,
    layout: Layout,
    round_key: tuple[int, int],
) -> pa.Table:
    """Train on each partition of ``shards_df`` and tree-aggregate to at most ``_FAN_IN`` rows."""
    problem = training.problem
    broadcast = shards_df.sparkSession.sparkContext.broadcast(
        training.ahead(layout.momentum)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches).sort_by("_number")
        lane = table["_lane"][0].as_py()
        shard = SampleBatch(table, problem.features)
        rng = np.random.default_rng([problem.schedule.seed, *round_key, lane])
        batch_indices = np.array_split(
            rng.permutation(len(shard)), min(layout.steps, len(shard))
        )
        histories = (shard.histories(idx, problem.history) for idx in batch_indices)
        labels = (
            shard.labels(idx, problem.horizon, problem.labels) for idx in batch_indices
        )
        yield from broadcast.value.descend(zip(histories, labels), rng).to_arrow(
            lane
        ).to_batches()

    def average_group(group_key: tuple[pa.Scalar, ...], results: pa.Table) -> pa.Table:
        return _TrainingResult.averaged(results).to_arrow(group_key[0].as_py())

    results_df = shards_df.mapInArrow(train_partition, _RESULTS_SCHEMA)
    n_results = layout.lanes
    while n_results > _FAN_IN:
        n_results = math.ceil(n_results / _FAN_IN)
        branches = results_df.withColumn("branch", expr(f"int(lane div {_FAN_IN})"))
        branches = branches.repartitionById(n_results, "branch").groupBy("branch")
        results_df = branches.applyInArrow(average_group, _RESULTS_SCHEMA)
    try:
        return results_df.toArrow()
    finally:
        broadcast.destroy()


def _run_epoch(shards: Shards, training: TrainingState, layout: Layout) -> None:
    epoch = len(training.losses) + 1
    seed = training.problem.schedule.seed
    for round_idx in (
        np.random.default_rng([seed, epoch]).permutation(layout.rounds).tolist()
    ):
        if results := _run_round(
            shards.of(layout)[round_idx], training, layout, (epoch, round_idx)
        ):
            training.advance(_TrainingResult.averaged(results), epoch, layout.steps)


def _power_sum(column: str, power: int) -> str:
    """Build a SQL expression that sums a block column's values raised to ``power``."""
    per_block = (
        f"aggregate({column}, 0D, (total, v) -> total + coalesce(pow(v, {power}), 0))"
    )
    return f"coalesce(sum({per_block}), 0)"


def _mean_and_std(
    count: float, total: float, sum_squares: float
) -> tuple[float, float]:
    """Return the mean and standard deviation, rounded to be independent of summation order."""
    mean = total / max(count, 1)
    std = math.sqrt(max(sum_squares / max(count, 1) - mean**2, 0))
    is_constant = std <= 1e-5 * abs(mean)
    return float(f"{mean:.6g}"), 1.0 if is_constant else float(f"{std:.2g}")


class RecurrentTrainer:
    """Computes sample statistics and shards once, for reuse across models and threads."""

    def __init__(
        self, samples: Samples, checkpoint_dir: str, schedule: Schedule = Schedule()
    ):
        self._spark = samples.blocks.sparkSession
        self._folder = checkpoint_dir
        ship_package(self._spark)
        columns = [samples.key, "own_from", *block_columns(samples)]
        value_cols = list(dict.fromkeys([*samples.features, *samples.labels]))
        blocks_df, metrics = checkpoint_with_metrics(
            samples.blocks.select(*columns).where("size(anchors) > 0"),
            n_blocks="count(*)",
            n_samples="coalesce(sum(size(anchors)), 0)",
            content=fingerprint(*columns),
            **{
                f"{name}_{n}": _power_sum(name, n)
                for name in value_cols
                for n in range(3)
            },
        )
        self._n_samples = metrics["n_samples"]
        checkpointed = replace(samples, blocks=blocks_df)
        self._shards = Shards(
            checkpointed, metrics["n_blocks"], self._n_samples, schedule
        )
        self._problem = _TrainingProblem(
            history=samples.history,
            horizon=samples.horizon,
            features=samples.features,
            labels=samples.labels,
            fingerprint=metrics["content"],
            schedule=schedule,
            scales={
                name: _mean_and_std(*(metrics[f"{name}_{n}"] for n in range(3)))
                for name in value_cols
            },
        )

    def train(
        self, name: str, settings: RecurrentSettings, pause_after: int | None = None
    ) -> TrainingState | None:
        """Train one model on all samples. Return None if there are no samples.

        The state and losses are checkpointed after every epoch, and a later call resumes from the
        latest checkpoint. If ``pause_after`` is set, this call returns after that epoch.
        """
        if not self._n_samples:
            return None
        version_log = VersionLog(self._spark, f"{self._folder}/{name}", "npz")
        training = TrainingState.start(self._problem, settings, version_log.newest()[1])
        layout = self._problem.schedule.layout(self._n_samples, settings.batch_size)
        last_epoch = settings.epochs if pause_after is None else pause_after
        while not training.finished and len(training.losses) < last_epoch:
            _run_epoch(self._shards, training, layout)
            version_log.add(len(training.losses), training.to_bytes())
        return training


def train_recurrent(
    samples: Samples,
    models: Mapping[str, RecurrentSettings],
    checkpoint_dir: str,
    schedule: Schedule = Schedule(),
    pause_after: int | None = None,
) -> dict[str, TrainingState]:
    """Train the named models concurrently. Return an empty dict if there are no samples."""
    trainer = RecurrentTrainer(samples, checkpoint_dir, schedule)
    jobs = {
        name: partial(trainer.train, name, settings, pause_after)
        for name, settings in models.items()
    }
    return {
        name: state
        for name, state in side_by_side(samples.blocks.sparkSession, jobs).items()
        if state
    }


class SmallNetwork:
    """A recurrent plug-in estimator for fitting a separate network to each batch of tracks."""

    def __init__(
        self, settings: RecurrentSettings = RecurrentSettings(), seed: int = 42
    ):
        self.settings, self.seed = settings, seed

    def fit(self, histories: np.ndarray, labels: np.ndarray) -> None:
        """Train on histories of shape (samples, steps, features) and record the ``losses``."""
        inputs = {f"input_{i}": values for i, values in enumerate(histories.T)}
        outputs = {f"label_{i}": values for i, values in enumerate(labels.T)}
        scales = {
            name: _mean_and_std(*(np.sum(values.astype(float) ** n) for n in range(3)))
            for name, values in (inputs | outputs).items()
        }
        problem_spec = histories.shape[1], 1, tuple(inputs), tuple(outputs)
        problem = _TrainingProblem(*problem_spec, "", Schedule(self.seed), scales)
        training = TrainingState.start(problem, self.settings, None)
        rng = np.random.default_rng(self.seed)
        steps = math.ceil(len(labels) / self.settings.batch_size)
        while not training.finished:
            batch_indices = np.array_split(rng.permutation(len(labels)), steps)
            result = training.descend(
                ((histories[idx], labels[idx]) for idx in batch_indices), rng
            )
            training.advance(result, len(training.losses) + 1, steps)
        self.model, self.losses = training.model, training.losses

    def predict(self, histories: np.ndarray) -> np.ndarray:
        """Predict labels for the given histories, with dropout disabled."""
        return self.model.predict(histories)
