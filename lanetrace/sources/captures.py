"""Read telemetry from a folder of SQLite recordings.

The input is either a directory or a packed Parquet table of ``path``, ``modified_at``,
``size_bytes`` and ``content``, which scales better to millions of small files. Files are read on
executors, and corrupt files are reported instead of failing the job.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from lanetrace.functions.literals import quote
from lanetrace.functions.numbers import fingerprint
from lanetrace.operators.joins import join_lookup
from lanetrace.schema import ALL_ROWS_FILTER, MERGE_COLUMNS, TELEMETRY_TYPES
from lanetrace.session import (
    checkpoint,
    ship_package,
    repartition_for_parallelism,
    get_num_partitions,
)
from lanetrace.sources import files, recordings, stores
from lanetrace.sources.recordings import (
    LEGACY_MERGED_FILE,
    SPLIT_SIZE_BYTES,
    TELEMETRY_TABLE,
    is_packed,
)
from lanetrace.sources.sqlite import USABLE, TableReader
from lanetrace.workspace import Workspace

log = logging.getLogger(__name__)

IS_DATABASE = "NOT contains(path, '/') AND endswith(path, '.db')"
IS_SOURCE = f"{IS_DATABASE} AND path <> '{LEGACY_MERGED_FILE}'"
IS_USABLE = f"state = '{USABLE}'"

PACKED_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content binary"
_PROBLEMS_SCHEMA = "path string, state string, reason string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DECLARED_COLUMNS_TYPE = pa.list_(
    pa.struct([("column_name", pa.string()), ("declared_type", pa.string())])
)
_INSPECTION_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("path", "state", "reason")]
    + [("n_rows", pa.int64()), ("declared", _DECLARED_COLUMNS_TYPE)]
)


def create_telemetry_reader(
    columns: Iterable[str] | Mapping[str, str] = MERGE_COLUMNS,
    required: Sequence[str] = MERGE_COLUMNS,
    table: str = TELEMETRY_TABLE,
) -> TableReader:
    """Create a reader from telemetry column names or a mapping of arbitrary columns to types."""
    if not isinstance(columns, Mapping):
        columns = {column: TELEMETRY_TYPES[column] for column in columns}
    return TableReader(table, dict(columns), tuple(required))


def _resolve_location(spark: SparkSession, folder: str) -> str | None:
    """Return the folder's qualified URI, or None if only Spark's built-in readers can access it."""
    if not folder:
        raise ValueError("the folder of recordings is not set")
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    location = files.qualify_path(spark, folder).rstrip("/")
    return location if stores.is_reachable(location) else None


def _read_with_spark(spark: SparkSession, folder: str, reader) -> DataFrame:
    """Read file metadata and ``content`` using Spark's built-in data sources."""
    if is_packed(folder):
        return reader.schema(PACKED_SCHEMA).parquet(folder)
    log.warning(
        "only Spark can read %s, which skips empty files and names with _ or .", folder
    )
    files_df = reader.schema(_BINARY_FILE_SCHEMA).load(
        folder, "binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        f"substring(path, {len(files.qualify_path(spark, folder).rstrip('/')) + 2}) AS path",
        "modificationTime AS modified_at",
        "length AS size_bytes",
        "content",
    )


def _build_schema(reader: TableReader, metadata_ddl: str = _PROBLEMS_SCHEMA) -> str:
    columns_ddl = "".join(
        f", {quote(name)} {dtype}" for name, dtype in reader.columns.items()
    )
    return f"{metadata_ddl}, file_row bigint{columns_ddl}"


def read_recording_stream(spark: SparkSession, folder: str, job_path: str) -> DataFrame:
    """Stream recordings in the ``decode_files`` format, tracking progress under ``job_path``."""
    location = _resolve_location(spark, folder)
    reader = create_telemetry_reader()
    if is_packed(folder) or not location:
        return decode_sources(_read_with_spark(spark, folder, spark.readStream))
    recordings.register(spark)
    return spark.readStream.schema(_build_schema(reader)).load(
        location,
        recordings.FORMAT,
        required=",".join(reader.required),
        minPartitions=spark.sparkContext.defaultParallelism,
        progressPath=files.qualify_path(spark, f"{job_path}/listings"),
    )


def decode_sources(files_df: DataFrame) -> DataFrame:
    """Filter to source files and decode ``MERGE_COLUMNS`` from their ``content``."""
    return decode_files(
        files_df.where(IS_SOURCE).select("path", "content"), create_telemetry_reader()
    )


def decode_files(sources_df: DataFrame, reader: TableReader) -> DataFrame:
    """Decode usable files into rows. Emit one row with ``state`` and ``reason`` per unusable file."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from reader.rows(file)

    ship_package(sources_df.sparkSession)
    return sources_df.mapInArrow(decode_batches, _build_schema(reader))


def get_usable_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the telemetry rows from the output of ``decode_files``."""
    return decoded_df.where(IS_USABLE).drop("state", "reason")


def get_unusable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the unusable files and their failure reasons from the output of ``decode_files``."""
    return decoded_df.where("reason IS NOT NULL").select("path", "state", "reason")


def _inspect_files(sources_df: DataFrame, reader: TableReader) -> DataFrame:
    def inspect_file(file: dict) -> dict:
        result = reader.read(file)
        values = (
            file["path"],
            result.state,
            result.reason,
            result.n_rows,
            result.declared,
        )
        return dict(zip(_INSPECTION_SCHEMA.names, values))

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(inspect_file, batch.to_pylist())), _INSPECTION_SCHEMA
            )

    ship_package(sources_df.sparkSession)
    return sources_df.mapInArrow(inspect_batches, from_arrow_schema(_INSPECTION_SCHEMA))


@dataclass(frozen=True)
class CaptureFolder:
    """A folder of recordings. Sources are top-level ``.db`` files, except the legacy merged file.

    ``fingerprint`` changes when a source is added, removed or rewritten. Directories are listed
    and read on executors. Sources larger than ``piece_bytes`` are split across tasks (indicated by
    ``in_pieces``), each fetching the pages for one rowid range. Packed files are never split.
    """

    listing: DataFrame
    fingerprint: str
    location: str | None
    in_pieces: bool
    piece_bytes: int

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, piece_bytes: int = SPLIT_SIZE_BYTES
    ) -> CaptureFolder:
        """List a folder without reading its files. Raise if it is unset or has no ``.db`` file."""
        location = _resolve_location(spark, folder)
        if is_direct_read := bool(location) and not is_packed(folder):
            files_df = stores.list_files_recursively(spark, location)
            files_df = files_df.withColumn(
                "location", concat(lit(f"{location}/"), "path")
            )
        else:
            files_df = _read_with_spark(spark, folder, spark.read)
        digest = fingerprint("path", "size_bytes", "modified_at")
        digest, max_file_bytes = (
            files_df.where(IS_SOURCE).selectExpr(digest, "max(size_bytes)").first()
        )
        if max_file_bytes is None and files_df.where(IS_DATABASE).isEmpty():
            raise FileNotFoundError(f"no .db files in {folder}")
        needs_splitting = is_direct_read and (max_file_bytes or 0) > piece_bytes
        return cls(files_df, digest, location, needs_splitting, piece_bytes)

    def inspect(self, reader: TableReader) -> DataFrame:
        """Return each source's ``state``, ``reason``, ``n_rows`` and ``declared`` columns."""
        unsplit_df = _inspect_files(self._whole_sources(), reader)
        return (
            unsplit_df.unionByName(self._inspect_large(reader))
            if self.in_pieces
            else unsplit_df
        )

    def decode(self, reader: TableReader) -> DataFrame:
        """Decode all source files with ``decode_files``."""
        decoded_df = decode_files(self._whole_sources(), reader)
        if not self.in_pieces:
            return decoded_df
        inspection_df = checkpoint(self._inspect_large(reader))
        usable_df = self._large_sources().join(
            inspection_df.where(IS_USABLE), "path", "left_semi"
        )
        return decoded_df.unionByName(
            decode_files(self._pieces(usable_df), reader)
        ).unionByName(get_unusable_files(inspection_df), allowMissingColumns=True)

    def inventory(self) -> DataFrame:
        """Return every file's merge ``state`` and ``reason``, plus ``n_rows`` for usable files."""
        inspection_df = self.inspect(create_telemetry_reader(columns=())).selectExpr(
            "path", "state", f"IF({IS_USABLE}, n_rows, NULL) AS n_rows", "reason"
        )
        skipped_df = self.listing.where(f"NOT ({IS_SOURCE})").selectExpr(
            "path", f"IF({IS_DATABASE}, 'earlier_merge', 'ignored') AS state"
        )
        return inspection_df.unionByName(skipped_df, allowMissingColumns=True)

    def schemas(self, table: str = TELEMETRY_TABLE) -> DataFrame:
        """List each readable source's declared columns, flagging telemetry columns as ``known``."""
        readable_df = self.inspect(create_telemetry_reader((), (), table)).where(
            IS_USABLE
        )
        return readable_df.selectExpr(
            "path", "posexplode(declared) AS (column_no, c)"
        ).selectExpr(
            "path",
            "column_no",
            "c.*",
            f"c.column_name IN {tuple(TELEMETRY_TYPES)} AS known",
        )

    def scan(
        self,
        table: str = TELEMETRY_TABLE,
        columns: Iterable[str] | Mapping[str, str] = TELEMETRY_TYPES,
        row_filter: str = ALL_ROWS_FILTER,
    ) -> DataFrame:
        """Query the source files in place, allowing missing columns.

        Comparisons in ``row_filter`` are pushed down to SQLite before any row is decoded.
        """
        df = self._scan(create_telemetry_reader(columns, (), table), row_filter)
        if self.in_pieces:
            unusable_df = get_unusable_files(
                self._inspect_large(create_telemetry_reader((), (), table))
            )
            df = join_lookup(df, unusable_df.select("path"), "path", "left_anti")
        # observe() blocks further filter pushdown, which would leak into other queries on this source.
        return df.observe(f"recordings-{uuid.uuid4().hex}", expr("count(*) AS n_rows"))

    def scan_once(
        self,
        table: str = TELEMETRY_TABLE,
        columns: Iterable[str] | Mapping[str, str] = TELEMETRY_TYPES,
        row_filter: str = ALL_ROWS_FILTER,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``scan`` and ``unreadable`` results, checkpointed in one pass over the files."""
        if not self.location:
            return self.scan(table, columns, row_filter), self.unreadable(table)
        spark = self.listing.sparkSession
        reader = create_telemetry_reader(columns, (), table)
        with Workspace(spark) as workspace:
            problems_path = files.qualify_path(spark, workspace.new_path())
            df = checkpoint(self._scan(reader, row_filter, problemsPath=problems_path))
            paths = (
                [files.escape_glob(problems_path)]
                if files.exists(spark, problems_path)
                else []
            )
            problem_agg = expr("max(struct(state, reason)) AS problem")
            problems_df = (
                spark.read.schema(_PROBLEMS_SCHEMA)
                .json(paths)
                .groupBy("path")
                .agg(problem_agg)
            )
            problems_df = checkpoint(problems_df.select("path", "problem.*"))
        if self.in_pieces:
            df = join_lookup(df, problems_df.select("path"), "path", "left_anti")
        return df, problems_df

    def unreadable(self, table: str = TELEMETRY_TABLE) -> DataFrame:
        """Return the source files that ``scan`` cannot read, with their failure reasons."""
        return get_unusable_files(self.inspect(create_telemetry_reader((), (), table)))

    def _scan(self, reader: TableReader, row_filter: str, **options: str) -> DataFrame:
        if not self.location:
            return get_usable_rows(self.decode(reader)).where(row_filter)
        spark = self.listing.sparkSession
        recordings.register(spark)
        spark_reader = spark.read.schema(_build_schema(reader, "path string")).options(
            table=reader.table,
            verify="piece",
            pieceBytes=self.piece_bytes,
            minPartitions=spark.sparkContext.defaultParallelism,
        )
        return spark_reader.load(self.location, recordings.FORMAT, **options).where(
            row_filter
        )

    def _whole_sources(self) -> DataFrame:
        size_filter = f"size_bytes <= {self.piece_bytes}" if self.in_pieces else "true"
        return repartition_for_parallelism(
            self.listing.where(f"{IS_SOURCE} AND {size_filter}").drop("modified_at")
        )

    def _large_sources(self) -> DataFrame:
        large_files_df = self.listing.where(
            f"{IS_SOURCE} AND size_bytes > {self.piece_bytes}"
        )
        return large_files_df.select("path", "location", "size_bytes")

    def _pieces(self, sources_df: DataFrame) -> DataFrame:
        return (
            sources_df.selectExpr(
                "*", f"ceil(size_bytes / {self.piece_bytes}) AS pieces"
            )
            .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
            .repartition(get_num_partitions(sources_df.sparkSession))
        )

    def _inspect_large(self, reader: TableReader) -> DataFrame:
        splits_df = _inspect_files(self._pieces(self._large_sources()), reader)
        return splits_df.groupBy("path").agg(
            expr("max_by(state, state = 'unreadable') AS state"),
            expr("max_by(reason, state = 'unreadable') AS reason"),
            expr("sum(n_rows) AS n_rows"),
            expr("max(declared) AS declared"),
        )
