"""Supervised samples: ``h`` rows of history that end at an anchor, and a label ``t`` rows later.

Consecutive samples overlap in all but one row, so they are stored as track blocks with an array
of anchors. Models read the blocks directly; ``Samples.rows`` explodes them to one row per sample.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetrace.functions.literals import double
from lanetrace.functions.numbers import deterministic_uniform, scaled
from lanetrace.functions.zones import UNIT_X, UNIT_Z
from lanetrace.operators.keys import build_split_expr
from lanetrace.operators.tracks import Tracks
from lanetrace.schema import HP_SCALE
from lanetrace.session import checkpoint, get_num_partitions

POSITION_FEATURES = {"x": UNIT_X, "z": UNIT_Z}
POSITION_AND_HEALTH = {**POSITION_FEATURES, "health": scaled("hp", HP_SCALE)}

HISTORY = 80
HORIZON = 20
VALIDATION_FRACTION = 0.2

_BLOCK_COLUMNS = (
    "n_rows",
    "first_idx",
    "own_from",
    "own_to",
    "h",
    "t",
    "anchors",
    "steps",
    "split",
)


def value_at_anchor(column: str, offset: str | int = 0) -> str:
    """Return SQL for a block column's value ``offset`` rows after the sample's anchor."""
    return f"{column}[int(anchor - first_idx) + {offset}]"


def slice_history(column: str, width: int = 1) -> str:
    """Return SQL for the sample's history in a block column with ``width`` elements per row."""
    return (
        f"slice({column}, int(anchor - first_idx - h + 1) * {width} + 1, h * {width})"
    )


@dataclass(frozen=True)
class Samples:
    """Samples stored as the output of ``Tracks.blocks`` plus ``h``, ``t`` and ``anchors``.

    ``history`` and ``horizon`` are the maximum ``h`` and ``t`` that the blocks support.
    ``is_even`` marks the partitions as already balanced, so ``evenly`` can skip the shuffle.
    """

    blocks: DataFrame
    key: str
    history: int
    horizon: int
    features: tuple[str, ...]
    labels: tuple[str, ...]
    is_even: bool = False

    def with_column(self, name: str, expr: str) -> Samples:
        """Add or replace a block column."""
        return replace(self, blocks=self.blocks.withColumn(name, F.expr(expr)))

    def with_split(self, tracks: Tracks, amount: float | None = None) -> Samples:
        """Add the block column ``split`` with each track's train/test assignment."""
        return self.with_column("split", build_split_expr(tracks, amount))

    def saved(self) -> Samples:
        """Checkpoint the samples for reuse across multiple passes."""
        return replace(self, blocks=checkpoint(self.blocks))

    def evenly(self) -> Samples:
        """Rebalance the partitions, for workloads where compute cost far outweighs the shuffle."""
        if self.is_even:
            return self
        return replace(
            self,
            blocks=self.blocks.repartition(
                get_num_partitions(self.blocks.sparkSession)
            ),
        )

    def saved_evenly(self) -> Samples:
        """Rebalance and checkpoint the samples for repeated, expensive passes."""
        return replace(self.evenly().saved(), is_even=True)

    def where(self, condition: str) -> Samples:
        """Filter the blocks by a condition on their columns."""
        return replace(self, blocks=self.blocks.where(condition), is_even=False)

    def where_anchor(self, condition: str) -> Samples:
        """Filter the samples by a condition on ``anchor`` and the block columns."""
        return self.with_column("anchors", f"filter(anchors, anchor -> {condition})")

    def complete(self, horizons: Sequence[int]) -> Samples:
        """Keep the samples with finite features at every step and finite labels at all horizons."""

        def all_finite(exprs) -> str:
            return " AND ".join(
                f"(abs({expr}) < float('inf')) IS TRUE" for expr in exprs
            )

        has_finite_labels = all_finite(
            value_at_anchor(name, t) for name in self.labels for t in horizons
        )
        return self._unbroken(
            all_finite(f"{name}[at]" for name in self.features), has_finite_labels
        )

    def without_nulls(self) -> Samples:
        """Drop the samples with a null feature anywhere in their history."""
        return self._unbroken(
            " AND ".join(f"{name}[at] IS NOT NULL" for name in self.features)
        )

    def _unbroken(self, row_predicate: str, condition: str = "true") -> Samples:
        """Filter by ``condition``, requiring ``row_predicate`` for every history index ``at``."""
        invalid_indexes = f"filter(sequence(0, size({self.features[0]}) - 1), at -> NOT ({row_predicate}))"
        has_valid_history = (
            "NOT exists(_gaps, at -> anchor - first_idx - at BETWEEN 0 AND h - 1)"
        )
        # Use a generator so Spark finds the invalid indexes once per block, not once per anchor.
        with_gaps = self.with_column("_gaps", f"explode(array({invalid_indexes}))")
        valid_samples = with_gaps.where_anchor(f"{condition} AND {has_valid_history}")
        return replace(self, blocks=valid_samples.blocks.drop("_gaps"))

    def require(self, history: int, horizon: int, features: Sequence[str] = ()) -> None:
        """Raise ``ValueError`` unless the samples support this history, horizon and feature set."""
        if not (1 <= history <= self.history and 1 <= horizon <= self.horizon):
            raise ValueError(
                f"the samples lack a history of {history} with a horizon of {horizon}"
            )
        if missing := [name for name in features if name not in self.features]:
            raise ValueError(
                f"the samples lack the features {missing}; they have {self.features}"
            )

    def with_features(self, names: Sequence[str]) -> Samples:
        """Select and order the model's input features, leaving the labels unchanged."""
        self.require(self.history, self.horizon, names)
        return replace(self, features=tuple(names))

    def shortened(self, history: int, horizon: int) -> Samples:
        """Return samples at the same anchors with a shorter history or horizon."""
        samples = self.for_settings([{"h": history, "t": horizon}])
        return replace(samples, history=history, horizon=horizon)

    def for_settings(self, settings: Sequence[Mapping[str, int]]) -> Samples:
        """Replicate the samples for each setting of ``h``, ``t`` and any other integer columns."""
        for setting in settings:
            self.require(setting["h"], setting["t"])
        setting_structs = ", ".join(
            "struct({})".format(
                ", ".join(f"{int(v)} AS {name}" for name, v in setting.items())
            )
            for setting in settings
        )
        replicated_df = self.blocks.drop("h", "t").selectExpr(
            "*", f"inline(array({setting_structs}))"
        )
        return replace(self, blocks=replicated_df)

    def at_every_anchor(self, last: int | None = None) -> Samples:
        """Select every anchor, up to index ``last``, that is in bounds for the block's h and t."""
        min_anchor = "greatest(own_from, h - 1)"
        max_anchor = (
            f"least(own_to, n_rows - 1 - t, {'NULL' if last is None else last})"
        )
        eligible_samples = self.where(f"{min_anchor} <= {max_anchor}")
        return eligible_samples.with_column(
            "anchors", f"sequence({min_anchor}, {max_anchor})"
        )

    def is_validation(
        self, seed: int, fraction: float = VALIDATION_FRACTION, by: str = "sample"
    ) -> str:
        """Return a SQL predicate that selects the validation samples.

        Samples within a track overlap, so ``by="track"`` avoids leakage into the validation set.
        """
        sampling_keys = {"sample": (self.key, "anchor"), "track": (self.key,)}[by]
        return f"{deterministic_uniform(seed, *sampling_keys)} < {double(fraction)}"

    def count(self) -> int:
        """Return the number of samples."""
        return self.blocks.selectExpr("coalesce(sum(size(anchors)), 0)").first()[0]

    def each(self, *columns: str) -> DataFrame:
        """Return one row per sample with its key, its anchor and the given SQL columns."""
        exploded_df = self.blocks.selectExpr("*", "explode(anchors) AS anchor")
        return exploded_df.selectExpr(self.key, "anchor", *columns)

    def with_steps(self, required: bool = False) -> Samples:
        """Add the block column ``steps``, with one feature array per track row. See ``rows``."""
        zipped = f"arrays_zip({', '.join(dict.fromkeys(self.features))})"
        # The zero is unreachable, but it makes Spark infer a non-nullable type.
        template = (
            "coalesce(step.{0}, raise_error('{0} is null'), 0F)"
            if required
            else "step.{0}"
        )
        feature_exprs = ", ".join(map(template.format, self.features))
        return self.with_column(
            "steps", f"transform({zipped}, step -> array({feature_exprs}))"
        )

    def rows(self, *columns: str, required: bool = False) -> DataFrame:
        """Return one row per sample with ``history`` (a feature array per step) and ``label``.

        With ``required``, a null feature raises an error and the values in ``history`` are
        non-nullable, which speeds up writes.
        """
        label_exprs = ", ".join(value_at_anchor(name, "t") for name in self.labels)
        return self.with_steps(required).each(
            f"{slice_history('steps')} AS history",
            f"array({label_exprs}) AS label",
            *columns,
        )

    def flat_rows(self, *columns: str) -> DataFrame:
        """Return one row per sample with flat ``inputs``, oldest step first, and ``label_*``."""
        flattened = self.with_steps().with_column("steps", "flatten(steps)")
        return flattened.each(
            f"{slice_history('steps', len(self.features))} AS inputs",
            *(f"{value_at_anchor(name, 't')} AS label_{name}" for name in self.labels),
            *columns,
        )


def build_sample_blocks(
    tracks: Tracks,
    history: int = HISTORY,
    horizon: int = HORIZON,
    features: Mapping[str, str] = POSITION_FEATURES,
    labels: Mapping[str, str] = POSITION_FEATURES,
    context: Sequence[str] = (),
) -> Samples:
    """Build blocks for samples up to the given history and horizon, without selecting anchors."""
    if history < 1 or horizon < 1:
        raise ValueError("history and horizon must be at least one row")
    if any(features.get(name, expr) != expr for name, expr in labels.items()):
        raise ValueError(
            "a feature and a label with one name must have the same expression"
        )
    value_exprs = {
        name: f"float({expr})" for name, expr in {**features, **labels}.items()
    }
    name_counts = Counter([*value_exprs, *context, *_BLOCK_COLUMNS])
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"the names {duplicates} are already in use; give the features other ones"
        )
    value_exprs.update({column: column for column in context})
    blocks = tracks.blocks(value_exprs, before=history - 1, after=horizon)
    blocks = blocks.selectExpr("*", f"{history} AS h", f"{horizon} AS t")
    return Samples(blocks, tracks.key, history, horizon, tuple(features), tuple(labels))


def cut_samples(
    tracks: Tracks,
    history: int = HISTORY,
    horizon: int = HORIZON,
    features: Mapping[str, str] = POSITION_FEATURES,
    labels: Mapping[str, str] = POSITION_FEATURES,
    context: Sequence[str] = (),
) -> Samples:
    """Build all sliding-window samples per track. History and horizon are in rows, not seconds.

    ``features`` and ``labels`` map names to SQL expressions, which are cast to 32-bit floats.
    ``context`` columns pass through unchanged and can be read with ``value_at_anchor``.
    """
    return build_sample_blocks(
        tracks, history, horizon, features, labels, context
    ).at_every_anchor()


def build_aligned_samples(
    tracks: Tracks,
    histories: Sequence[int] = (HISTORY,),
    horizons: Sequence[int] = (HORIZON,),
    min_length: int = 0,
    features: Mapping[str, str] = POSITION_FEATURES,
    labels: Mapping[str, str] = POSITION_FEATURES,
) -> Samples:
    """Build samples at the same anchors for every track, history and horizon.

    Tracks are truncated to the length of the shortest, excluding its last row. A single short
    track could make the result empty, so tracks under ``min_length`` rows are dropped first.
    """
    length_filter = f"n_rows >= {int(min_length)}"
    shortest_length = (
        tracks.sizes.where(length_filter)
        .selectExpr("coalesce(min(n_rows), 0)")
        .first()[0]
    )
    blocks = build_sample_blocks(
        tracks, max(histories), max(horizons), features, labels
    )
    samples = blocks.where(length_filter).at_every_anchor(
        last=shortest_length - max(horizons) - 2
    )
    return samples.for_settings(
        [{"h": h, "t": t} for h, t in product(histories, horizons)]
    )
