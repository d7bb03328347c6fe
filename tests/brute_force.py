"""Brute-force reference implementations of the library's logic on plain Python values."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cache

import numpy as np

from tests.support import read_records


def without_nan(row):
    return {column: None if value != value else value for column, value in row.items()}


def clean(rows):
    valid_rows = []
    for row in map(without_nan, rows):
        in_bounds = all(0 < (row[axis] or 0) < 15000 for axis in ("pos_x", "pos_z"))
        if row["name"] != "" and (row["time"] or 0) > 5 and in_bounds:
            key_parts = [row["game_id"], row["team"], row["name"]]
            valid_rows.append(
                {
                    **row,
                    "compound_key": (
                        None if None in key_parts else "_".join(map(str, key_parts))
                    ),
                }
            )
    return valid_rows


def tracks(rows):
    """Group cleaned rows into time-ordered tracks, sorted by key."""
    rows_by_key = defaultdict(list)
    for row in sorted(clean(rows), key=lambda row: (row["time"], row["row_id"])):
        if row["compound_key"]:
            rows_by_key[row["compound_key"]].append(row)
    return dict(sorted(rows_by_key.items()))


@dataclass
class Sample:
    key: str
    key_rank: int
    split: str
    anchor: int
    rows: list
    history: np.ndarray
    label: np.ndarray


def samples(rows_by_key, history=80, horizon=20):
    n_train = 4 * len(rows_by_key) // 5
    n_test = len(rows_by_key) // 5
    results = []
    for rank, (key, rows) in enumerate(rows_by_key.items()):
        split = (
            "train"
            if rank < n_train
            else "test" if rank < n_train + n_test else "unused"
        )
        positions = np.float32(
            [[row["pos_x"] / 15000, row["pos_z"] / 15000] for row in rows]
        ).astype(float)
        for anchor in range(history - 1, len(rows) - horizon):
            window = slice(anchor - history + 1, anchor + 1)
            results.append(
                Sample(
                    key,
                    rank,
                    split,
                    anchor,
                    rows[window],
                    positions[window],
                    positions[anchor + horizon],
                )
            )
    return results


@cache
def stored_tracks(data_dir):
    return tracks(read_records(data_dir, "champs"))


def load_samples(data_dir, split=None, history=80, horizon=20):
    return [
        s
        for s in samples(stored_tracks(data_dir), history, horizon)
        if split in (None, s.split)
    ]


def samples_to_arrays(selected_samples):
    return np.array([s.history for s in selected_samples]), np.array(
        [s.label for s in selected_samples]
    )


def fit_least_squares(inputs, labels):
    """Fit a minimum-norm least-squares model and return its prediction function."""
    features = inputs.reshape(len(inputs), -1)
    weights = np.linalg.lstsq(
        features - features.mean(axis=0), labels - labels.mean(axis=0)
    )[0]
    return lambda new_inputs: (
        new_inputs.reshape(len(new_inputs), -1) - features.mean(axis=0)
    ) @ weights + labels.mean(axis=0)


def mse(predictions, labels):
    return float(np.mean((predictions - labels) ** 2))


def predict_with_saved_model(weights, histories):
    """Compute predictions using the weights in a row of the saved models table."""

    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    steps = list(histories.swapaxes(0, 1))
    for layer in weights["layers"]:
        w_input, w_hidden, bias = (
            np.array(layer[name]) for name in ("w_input", "w_hidden", "bias")
        )
        hidden = cell = np.zeros((len(histories), len(bias) // 4))
        for t, step in enumerate(steps):
            i, f, g, o = np.split(
                step @ w_input.T + hidden @ w_hidden.T + bias, 4, axis=1
            )
            cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
            steps[t] = hidden = sigmoid(o) * np.tanh(cell)
    head_input = steps[-1] if weights["layers"] else np.hstack(steps)
    return head_input @ np.array(weights["head_weights"]).T + weights["head_bias"]
