"""The ``recordings`` batch and streaming source: reads a directory of SQLite files as one table.

    register(spark)
    spark.read.format("recordings").load("s3a://bucket/recordings").where("time > 5")

The schema starts with ``path`` and ``file_row``, followed by the columns to read. If it also
includes ``state`` and ``reason``, each invalid file produces one error row. Options:

- ``table`` and ``required``: the table to read and its required columns, comma-separated.
- ``pieceBytes``: maximum bytes per task. Larger files are split by rowid, smaller ones grouped.
- ``minPartitions``: reduces the partition size to produce roughly this many partitions.
- ``verify``: with ``file``, each split first validates the whole table, and splits per file are
  capped. With ``piece``, each split validates only itself, and the caller drops failed files.
- ``problemsPath``: a new directory where a batch read reports invalid files as JSON.
- ``progressPath``: the directory where a stream logs the files added at each offset.

Spark retains the filters last pushed down into a ``load``. Call ``load`` again for each query, or
use ``CaptureFolder.scan``, whose result is safe to filter and reuse.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
)
from pyspark.sql.types import StructType

from lanetrace.schema import telemetry_ddl
from lanetrace.session import FILTER_PUSHDOWN_CONF, set_default_conf, ship_package
from lanetrace.sources import stores
from lanetrace.sources.sqlite import FILE_COLUMNS, USABLE, TableReader

FORMAT = "recordings"
TELEMETRY_TABLE = "champs"
LEGACY_MERGED_FILE = "combined2.db"
SPLIT_SIZE_BYTES = 128 << 20

_OPEN_COST_BYTES = 64 << 10
_MAX_VALIDATION_SPLITS = 8


def is_packed(directory: str) -> bool:
    """Return whether the path is a Parquet table of packed files rather than a plain directory."""
    return directory.rstrip("/").endswith(".parquet")


def is_source_file(path: str) -> bool:
    """Return whether a relative path is a top-level ``.db`` file, except the legacy merged one."""
    return "/" not in path and path.endswith(".db") and path != LEGACY_MERGED_FILE


def register(spark: SparkSession) -> None:
    """Register the data source with a Spark session."""
    ship_package(spark)
    set_default_conf(spark, FILTER_PUSHDOWN_CONF)
    spark.dataSource.register(RecordingsDataSource)


class RecordingsDataSource(DataSource):
    """Reads recordings from a directory or packed Parquet table. Streaming requires a directory."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return f"path string, file_row bigint, {telemetry_ddl()}"

    def reader(self, schema: StructType) -> RecordingBatchReader:
        return RecordingBatchReader(schema, self.options)

    def streamReader(self, schema: StructType) -> RecordingStreamReader:
        return RecordingStreamReader(schema, self.options)


@dataclass
class RecordingPartition(InputPartition):
    """File splits for one task, each with a ``path``, index (``piece``) and count (``pieces``)."""

    number: int
    files: list[dict]


class _BaseRecordingReader:
    """Partition planning and read logic shared by the batch and streaming readers."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._options, self._names = options, schema.names
        self._folder = options["path"].rstrip("/")
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        self._table = TableReader(
            options.get("table", TELEMETRY_TABLE),
            {
                name: dtype
                for name, dtype in column_types.items()
                if name not in FILE_COLUMNS
            },
            tuple(filter(None, options.get("required", "").split(","))),
            verifies_file=options.get("verify", "file") == "file",
        )
        self._path_filters: list[Filter] = []

    def read(self, partition: RecordingPartition | None) -> Iterator[pa.RecordBatch]:
        errors = []
        for file in self._files_of(partition) if partition else ():
            for batch in self._table.rows(file):
                is_usable = batch["state"][0].as_py() == USABLE
                if not is_usable:
                    errors += batch.select(["path", "state", "reason"]).to_pylist()
                if is_usable or "state" in self._names:
                    yield batch.select(self._names)
        if errors and (errors_dir := self._options.get("problemsPath")):
            lines = "\n".join(map(json.dumps, errors))
            stores.write_file_atomically(
                errors_dir, f"{partition.number}.json", lines.encode()
            )

    def _is_wanted(self, path: str) -> bool:
        return is_source_file(path) and all(
            (
                path.startswith(predicate.value)
                if isinstance(predicate, StringStartsWith)
                else path
                in (predicate.value if isinstance(predicate, In) else [predicate.value])
            )
            for predicate in self._path_filters
        )

    def _portions(self, file_sizes: Mapping[str, int]) -> list[RecordingPartition]:
        split_bytes = int(self._options.get("pieceBytes", SPLIT_SIZE_BYTES))
        total_bytes = sum(file_sizes.values()) + len(file_sizes) * _OPEN_COST_BYTES
        max_bytes = min(
            split_bytes, total_bytes / int(self._options.get("minPartitions", 1))
        )
        partitions, current_bytes = [], math.inf
        for path, size in file_sizes.items():
            n_splits = math.ceil(size / split_bytes) or 1
            if is_packed(self._folder):
                n_splits = math.ceil(size / max(max_bytes, _OPEN_COST_BYTES))
            elif self._table.verifies_file:
                n_splits = min(n_splits, _MAX_VALIDATION_SPLITS)
            for split in range(n_splits):
                if (
                    current_bytes := current_bytes
                    + (cost := size / n_splits + _OPEN_COST_BYTES)
                ) > max_bytes:
                    partitions.append(RecordingPartition(len(partitions), []))
                    current_bytes = cost
                partitions[-1].files.append(
                    {"path": path, "piece": split, "pieces": n_splits}
                )
        return partitions

    def _files_of(self, partition: RecordingPartition) -> Iterator[dict]:
        for file in partition.files:
            location = f"{self._folder}/{file['path']}".rstrip("/")
            if is_packed(self._folder):
                unpacked = _read_packed_files(location, file["piece"], file["pieces"])
                yield from (
                    entry for entry in unpacked if self._is_wanted(entry["path"])
                )
            else:
                yield {**file, "location": location}


class RecordingBatchReader(_BaseRecordingReader, DataSourceReader):
    """Batch reader that prunes files by ``path`` and pushes column filters down to SQLite."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for predicate in filters:
            if isinstance(
                predicate, EqualTo | In | StringStartsWith
            ) and predicate.attribute == ("path",):
                self._path_filters.append(predicate)
            self._table, is_exact = self._table.filtered(predicate)
            if not is_exact or "state" in self._names:
                yield predicate

    def partitions(self) -> Sequence[RecordingPartition]:
        filesystem, path = stores.resolve_location(self._folder)
        if (root_info := filesystem.get_file_info(path)).is_file:
            return self._portions({"": root_info.size})
        should_read = _is_data_file if is_packed(self._folder) else self._is_wanted
        files = (entry for entry in stores.entries(self._folder) if entry.is_file)
        return self._portions(
            {f.base_name: f.size for f in files if should_read(f.base_name)}
        )


class RecordingStreamReader(_BaseRecordingReader, DataSourceStreamReader):
    """Streaming reader whose offset counts the directory listings that found new files.

    New files are logged before they are read, so a micro-batch replays the same files after a
    restart, and late arrivals are picked up regardless of name or timestamp. Files must be written
    atomically; a file is only reprocessed if it was empty and now has content.
    """

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        super().__init__(schema, options)
        if "progressPath" not in options or is_packed(self._folder):
            raise ValueError(
                "a stream of recordings needs a real folder and a progressPath"
            )
        self._progress = options["progressPath"]
        self._seen: dict[str, int] | None = None
        self._n_listings = 0

    def initialOffset(self) -> dict:
        return {"listings": 0}

    def latestOffset(self) -> dict:
        if self._seen is None:
            log_files = stores.entries(self._progress, missing_ok=True)
            self._n_listings = sum(
                log_file.extension == "json" for log_file in log_files
            )
            self._seen = self._noted(0, self._n_listings)
        file_sizes = {
            f.base_name: f.size for f in stores.entries(self._folder) if f.is_file
        }
        new_files = {
            path: size
            for path, size in file_sizes.items()
            if is_source_file(path)
            and (path not in self._seen or size and not self._seen[path])
        }
        if new_files:
            stores.write_file_atomically(
                self._progress,
                f"{self._n_listings}.json",
                json.dumps(new_files).encode(),
            )
            self._seen |= new_files
            self._n_listings += 1
        return {"listings": self._n_listings}

    def partitions(self, start: dict, end: dict) -> Sequence[RecordingPartition]:
        return self._portions(self._noted(start["listings"], end["listings"])) or [
            RecordingPartition(0, [])
        ]

    def _noted(self, start: int, end: int) -> dict[str, int]:
        file_sizes = {}
        for offset in range(start, end):
            with stores.open_file(f"{self._progress}/{offset}.json") as log_file:
                file_sizes |= json.loads(log_file.read())
        return file_sizes

    def _portions(self, file_sizes: Mapping[str, int]) -> list[RecordingPartition]:
        partitions = super()._portions(file_sizes)
        for file in (
            f for part in partitions for f in part.files if not file_sizes[f["path"]]
        ):
            # The file was empty when listed. Any content written since belongs to a later batch.
            file["content"] = b""
        return partitions


def _is_data_file(name: str) -> bool:
    return not name.startswith(("_", "."))


def _read_packed_files(location: str, split: int, n_splits: int) -> Iterator[dict]:
    """Yield one even split of the files packed in a Parquet file, skipping other row groups."""
    with stores.open_file(location) as input_file:
        parquet, group_end = pq.ParquetFile(input_file), 0
        start, stop = (
            parquet.metadata.num_rows * i // n_splits for i in (split, split + 1)
        )
        for group in range(parquet.num_row_groups):
            offset, group_end = (
                group_end,
                group_end + parquet.metadata.row_group(group).num_rows,
            )
            if offset < stop and group_end > start:
                for batch in parquet.iter_batches(
                    16, [group], ["path", "content"], use_threads=False
                ):
                    yield from batch[
                        max(start - offset, 0) : max(stop - offset, 0)
                    ].to_pylist()
                    offset += len(batch)
