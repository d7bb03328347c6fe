"""Array helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanetrace.llm.documents import temp_column_name
from lanetrace.session import ship_package

MAX_SLICE_BYTES = 4 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``MAX_SLICE_BYTES`` of ``text``, plus one document."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for start, end in pairwise(
            run_bounds((np.cumsum(sizes) - sizes) // MAX_SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, so release unused Arrow memory for later stages.
    pa.default_memory_pool().release_unused()


def with_computed_columns(
    docs: DataFrame, compute: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` to ``docs`` by calling ``compute`` on each batch slice."""
    ship_package(docs.sparkSession)
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    docs = docs.drop(*added_schema.names)
    # PySpark cannot pass a column to Python if its name contains a dot or a backtick.
    renamed_df = docs.toDF(
        *(name if name.isidentifier() else temp_column_name() for name in docs.columns)
    )

    def append_columns(batches):
        for batch in slice_batches(batches):
            for field, values in zip(arrow_schema, compute(batch), strict=True):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch

    result_df = renamed_df.mapInArrow(
        append_columns, StructType([*renamed_df.schema, *added_schema])
    )
    return result_df.toDF(*docs.columns, *added_schema.names)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into a binary value, so Spark transfers it as one row."""
    values = np.ascontiguousarray(values)
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(packed: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Unpack rows produced by ``pack`` into one flat array."""
    return flatten_bytes(packed)[0].view(dtype)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, in hash order, and the inverse indices.

    Sorting values is many times faster than an argsort, so the indices are packed into the low
    bits. The few hashes that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    order = (sort_keys & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order[is_first], inverse


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return splitmix64(first * _HASH_MULTIPLIER + second)


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Distribute hashes uniformly across buckets, preserving sort order."""
    return ((hashes >> 33) * np.uint64(n_buckets) >> 31).view(np.int64)


def bucket_sql(column: str, n_buckets: int) -> str:
    """Return the SQL equivalent of ``assign_buckets`` for hashes stored as signed longs."""
    return f"shiftright(shiftrightunsigned({column}, 33) * {n_buckets}, 31)"


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    ``starts`` and ``ends`` are byte offsets into ``data``; ``offsets`` delimit each text's words.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False
    ) -> TokenizedTexts:
        """Split texts into words, optionally lowercasing ASCII letters first."""
        data, text_offsets = flatten_bytes(texts)
        if fold_case:
            data = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        word_offsets = np.append(self.starts, len(self.data))
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(self.data)]
        padded = pa.Array.from_buffers(pa.large_string(), len(self.starts), buffers)
        return pc.ascii_rtrim_whitespace(padded)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Short words use a vectorised path over 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        first_chunk = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = chain(sizes.view(np.uint64), first_chunk)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = chain(hashes[pending], chunk)
            pending = pending[remaining > 8]
        for word in pending:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-gram starting at each word, and whether it is complete.

        An n-gram that runs past the end of its text is hashed from the remaining words only.
        """
        text_ids = segment_ids(self.offsets)
        padded_indices = np.arange(len(text_ids)) + text_ids * (width - 1)
        n_padded = len(text_ids) + len(self.counts) * (width - 1)
        padded = np.zeros(n_padded + width, np.uint64)
        padded[padded_indices] = self.hashes()
        hashes = padded[:n_padded]
        for step in range(1, width):
            hashes = chain(hashes, padded[step : step + n_padded])
        return (
            hashes[padded_indices],
            np.arange(len(text_ids)) + width <= self.offsets[1:][text_ids],
        )
