"""Read a SQLite recording, or one split of it, inside a Spark task."""

from __future__ import annotations

import logging
import sqlite3
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import datasource

from lanetrace.sources import ranged_files, stores

log = logging.getLogger(__name__)

USABLE = "usable"
FILE_COLUMNS = ("path", "state", "reason", "file_row")

_MAX_IN_LIST_VALUES = 500
_BATCH_ROWS = 20_000
_HEADER_BYTES = 100

# Maps each Spark type to its accepted SQLite storage classes and its Arrow type.
_TYPE_MAPPINGS = {
    "bigint": ("'integer'", pa.int64()),
    "double": ("'integer', 'real'", pa.float64()),
    "string": ("'text'", pa.string()),
}

_COMPARISON_OPERATORS = {
    datasource.EqualTo: "=",
    datasource.EqualNullSafe: "IS",
    datasource.GreaterThan: ">",
    datasource.GreaterThanOrEqual: ">=",
    datasource.LessThan: "<",
    datasource.LessThanOrEqual: "<=",
    datasource.In: "IN",
    datasource.IsNull: "IS NULL",
    datasource.IsNotNull: "IS NOT NULL",
}


@dataclass
class ReadResult:
    """A file's status, declared schema and rows. Rows are only returned after a validation scan."""

    state: str
    reason: str | None = None
    declared: list[dict[str, str]] = field(default_factory=list)
    batches: Iterable[list[pa.Array]] = ()

    @property
    def n_rows(self) -> int:
        """The number of rows that were read."""
        return sum(len(arrays[0]) for arrays in self.batches)


@dataclass(frozen=True)
class TableReader:
    """Reads the rowid and ``columns`` (names mapped to Spark types) of ``table``.

    Missing columns and values of the wrong type become null. A missing ``required`` column makes
    the file invalid. ``conditions`` are pushed down to SQLite, so filtered-out rows are never
    decoded. Each split is validated before reading, or the whole table if ``verifies_file`` is set.
    """

    table: str
    columns: Mapping[str, str]
    required: Sequence[str] = ()
    conditions: Sequence[tuple[str, Sequence]] = ()
    verifies_file: bool = False

    @property
    def arrow_types(self) -> list[pa.DataType]:
        """The Arrow types of a batch's arrays: the rowid, then the columns."""
        return [
            pa.int64(),
            *(_TYPE_MAPPINGS[dtype][1] for dtype in self.columns.values()),
        ]

    def filtered(self, predicate: datasource.Filter) -> tuple[TableReader, bool]:
        """Return a reader with ``predicate`` pushed down if supported, and whether it is exact.

        Strings support only equality, IN and IS NOT NULL, and Spark must re-evaluate those: sort
        order depends on the file's encoding, and invalid UTF-8 only becomes null when decoded.
        """
        inner = predicate.child if isinstance(predicate, datasource.Not) else predicate
        if type(inner) not in _COMPARISON_OPERATORS:
            return self, False
        name, values = inner.attribute[0], getattr(inner, "value", ())
        values = values if isinstance(values, list | tuple) else [values]
        dtype = "bigint" if name == "file_row" else self.columns.get(name)
        is_equality = isinstance(
            predicate, datasource.EqualTo | datasource.In | datasource.IsNotNull
        )
        is_bindable = all(
            isinstance(v, int | float | str | None) and v == v for v in values
        )
        if not (dtype and is_bindable and len(values) <= _MAX_IN_LIST_VALUES):
            return self, False
        if dtype == "string" and not is_equality:
            return self, False
        placeholders = (
            f"({', '.join('?' * len(values))})" if hasattr(inner, "value") else ""
        )
        condition = f"{_quote_identifier(name)} COLLATE BINARY {_COMPARISON_OPERATORS[type(inner)]} {placeholders}"
        condition = condition if predicate is inner else f"NOT ({condition})"
        return (
            replace(self, conditions=[*self.conditions, (condition, values)]),
            dtype != "string",
        )

    def read(self, file: Mapping) -> ReadResult:
        """Read a file's in-memory ``content``, or split ``piece`` of ``pieces`` at ``location``."""
        with self._opened(file) as result:
            return replace(result, batches=list(result.batches))

    def rows(self, file: Mapping) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``FILE_COLUMNS`` and data, or one error row if the file is invalid."""
        with self._opened(file) as result:
            if result.reason:
                log.warning("%s is skipped: %s", file["path"], result.reason)
            metadata = pa.array(
                [file["path"], result.state, result.reason], pa.string()
            )
            null_batches = [[pa.nulls(1, dtype) for dtype in self.arrow_types]]
            for arrays in result.batches if result.state == USABLE else null_batches:
                metadata_cols = [pa.repeat(value, len(arrays[0])) for value in metadata]
                yield pa.record_batch(
                    metadata_cols + arrays, names=[*FILE_COLUMNS, *self.columns]
                )

    @contextmanager
    def _opened(self, file: Mapping) -> Iterator[ReadResult]:
        with ExitStack() as stack:
            try:
                conn = _connect(file, stack)
                result = self._read(conn, file.get("piece", 0), file.get("pieces", 1))
                if "content" in file:
                    result.batches = list(result.batches)
            except (sqlite3.Error, UnicodeDecodeError) as error:
                stack.close()
                result = ReadResult("unreadable", str(error))
            except EOFError:
                result = ReadResult("no_table", "the file is empty")
            yield result

    def _read(self, conn: sqlite3.Connection, split: int, n_splits: int) -> ReadResult:
        table_info = conn.execute(
            "SELECT c.name, c.type FROM sqlite_master t, pragma_table_xinfo(t.name) c "
            "WHERE t.type = 'table' AND t.name = ? COLLATE NOCASE ORDER BY c.cid",
            [self.table],
        ).fetchall()
        if not table_info:
            return ReadResult("no_table", f"there is no table {self.table}")
        from_clause = _build_rowid_range_clause(
            conn, _quote_identifier(self.table), split, n_splits
        )
        scan_exprs = ", ".join(
            f"max({_quote_identifier(name)}) IS NULL" for name, _ in table_info
        )
        scan_source = (
            f"{_quote_identifier(self.table)} NOT INDEXED"
            if self.verifies_file
            else from_clause
        )
        conn.execute(f"SELECT {scan_exprs} FROM {scan_source}").fetchall()

        schema = [
            {"column_name": name, "declared_type": dtype} for name, dtype in table_info
        ]
        table_columns = {name.lower() for name, _ in table_info}
        missing = [name for name in self.required if name.lower() not in table_columns]
        if missing:
            return ReadResult(
                "missing_columns", f"the table lacks {', '.join(missing)}", schema
            )
        return ReadResult(
            USABLE, None, schema, self._batches(conn, from_clause, table_columns)
        )

    def _batches(
        self, conn: sqlite3.Connection, from_clause: str, table_columns: set[str]
    ) -> Iterator[list[pa.Array]]:
        projections = ["_rowid_ AS file_row"]
        for name, dtype in self.columns.items():
            column = (
                _quote_identifier(name) if name.lower() in table_columns else "NULL"
            )
            value = f"CAST({column} AS REAL)" if dtype == "double" else column
            expr = f"CASE WHEN typeof({column}) IN ({_TYPE_MAPPINGS[dtype][0]}) THEN {value} END"
            projections.append(f"{expr} AS {_quote_identifier(name)}")
        conn.text_factory = bytes
        predicate = " AND ".join(
            ["1", *(condition for condition, _ in self.conditions)]
        )
        cursor = conn.execute(
            f"SELECT * FROM (SELECT {', '.join(projections)} FROM {from_clause}) WHERE {predicate}",
            [value for _, params in self.conditions for value in params],
        )
        while rows := cursor.fetchmany(_BATCH_ROWS):
            yield [
                _to_arrow(column, dtype)
                for column, dtype in zip(zip(*rows), self.arrow_types)
            ]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _to_arrow(values: Sequence, dtype: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, dtype)
    except pa.ArrowInvalid:
        is_utf8 = (
            v is not None and v.decode(errors="ignore").encode() == v for v in values
        )
        return pa.array(
            [v if is_valid else None for v, is_valid in zip(values, is_utf8)], dtype
        )


def _build_rowid_range_clause(
    conn: sqlite3.Connection, table: str, split: int, n_splits: int
) -> str:
    """Build the FROM clause that selects one of ``n_splits`` equal rowid ranges."""
    bounds_query = (
        f"SELECT (SELECT min(_rowid_) FROM {table}), (SELECT max(_rowid_) FROM {table})"
    )
    low, high = (bound or 0 for bound in conn.execute(bounds_query).fetchone())
    start, stop = (low + (high - low + 1) * i // n_splits for i in (split, split + 1))
    return f"{table} NOT INDEXED WHERE _rowid_ BETWEEN {start} AND {stop - 1}"


def _connect(file: Mapping, stack: ExitStack) -> sqlite3.Connection:
    content = file.get("content")
    if content is None:
        input_file = stack.enter_context(stores.open_file(file["location"]))
        if input_file.size() > ranged_files.BLOCK_BYTES or file.get("pieces", 1) > 1:
            _validate_file_size(input_file.read_at(_HEADER_BYTES, 0), input_file.size())
            return stack.enter_context(ranged_files.connect(input_file))
        content = input_file.read()
    _validate_file_size(content[:_HEADER_BYTES], len(content))
    if content[18:20] == b"\x02\x02":
        # These header bytes enable write-ahead logging, which in-memory databases do not support.
        content = content[:18] + b"\x01\x01" + content[20:]
    conn = stack.enter_context(closing(sqlite3.connect(":memory:")))
    conn.deserialize(content)
    return conn


def _validate_file_size(header: bytes, size: int) -> None:
    """Reject a file truncated mid-page, which SQLite would silently pad with zeros."""
    if not size:
        raise EOFError
    if not header.startswith(b"SQLite format 3\x00"):
        raise sqlite3.DatabaseError("file is not a database")
    page_size = int.from_bytes(header[16:18], "big")
    if page_size == 0 or size % (65536 if page_size == 1 else page_size):
        raise sqlite3.DatabaseError("the file is cut short")
