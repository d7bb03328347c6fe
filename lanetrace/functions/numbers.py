"""SQL expressions for scaling, binning, distances and deterministic random numbers."""

from collections.abc import Iterable

GAME_MINUTE = "floor(time / 60)"


def scaled(value: str, scale: float) -> str:
    """Divide ``value`` by a fixed scale, without clipping."""
    return f"({value} / {scale}D)"


def min_max_scaled(value: str, low: str, high: str) -> str:
    """Scale ``value`` so that ``low`` maps to 0 and ``high`` to 1; null if the bounds are equal."""
    return f"try_divide({value} - {low}, {high} - {low})"


def equal_width_bin(value: str, low: str, high: str, n_bins: int) -> str:
    """Return the zero-based bin index. The last bin is closed; a zero-width range has one bin."""
    normalised = min_max_scaled(value, low, high)
    return f"int(least(coalesce(floor({normalised} * {n_bins}), 0), {n_bins - 1}))"


def two_decimals(value: str) -> str:
    """Format a number to two decimal places, and null as 'nan'.

    ``printf`` is slow, so it is only a fallback for values that do not fit the decimal type.
    """
    decimal_string = f"string(try_cast({value} AS DECIMAL(18, 2)))"
    return f"IF({value} IS NULL, 'nan', coalesce({decimal_string}, printf('%.2f', double({value}))))"


def forecast_distance(labels: Iterable[str], actual_prefix: str = "true") -> str:
    """Return the Euclidean distance between the labels' ``pred_*`` and ground-truth columns."""
    errors = (f"(pred_{name} - {actual_prefix}_{name})" for name in labels)
    sum_of_squares = " + ".join(f"{error} * {error}" for error in errors)
    return f"sqrt({sum_of_squares})"


def deterministic_uniform(seed: int, *columns: str) -> str:
    """Return a uniform value in [0, 1) that depends only on the seed and the column values.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    hash_expr = f"xxhash64({int(seed)}L, {', '.join(columns)})"
    return f"(shiftrightunsigned({hash_expr}, 11) / {2**53}D)"


def fingerprint(*columns: str) -> str:
    """Aggregate a set of distinct rows into an order-independent fingerprint."""
    return f"concat_ws('-', count(*), hex(bit_xor(xxhash64({', '.join(columns)}))))"
