"""Input table readers and manifest-based tables with atomic commits."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanetrace.sources.files import VersionLog, escape_glob

MAX_PARTS = 16

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a ``Table``, falling back to plain Parquet."""
    table = Table(spark, path)
    return table.read() if table.labels else spark.read.parquet(path)


def batch_label(batch_id: int) -> str:
    """Return a micro-batch's label. Batches are ordered, so the latest implies all earlier ones."""
    return f"stream-batch-{batch_id}"


def batch_number(label: str) -> int | None:
    match = re.fullmatch("stream-batch-([0-9]+)", label)
    return int(match[1]) if match else None


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


@dataclass
class _Manifest:
    version: int = 0
    schema: dict | None = None
    parts: dict[str, str | None] = field(default_factory=dict)
    spans: dict[str, int] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return [folder for folder in self.parts.values() if folder]


class Table:
    """A single-writer table made of labelled parts tracked in a manifest.

    Each part is written to a new directory and then committed through a small manifest, so an
    interrupted write leaves the table unchanged and concurrent readers keep their files. Labels
    identify each part's source, letting a restarted job skip completed work. Files are never
    deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        if not path:
            raise ValueError("the table's location is not set")
        self.spark = spark
        self.path = str(path)
        self._format = file_format
        self._options = {**_FORMAT_OPTIONS[file_format], **(options or {})}
        self._journal = VersionLog(spark, f"{path}/_manifests", "json")

    @property
    def labels(self) -> list[str]:
        """The part labels in the current manifest, oldest first."""
        return list(self._manifest().parts)

    @property
    def folders(self) -> list[str]:
        """The active data directories. All others can be expired once their readers finish."""
        return [f"{self.path}/{folder}" for folder in self._manifest().folders]

    def has(self, label: str) -> bool:
        """Return whether a part with this label was committed, even if since compacted."""
        labels = self.labels
        batch_id = batch_number(label)
        if batch_id is None:
            return label in labels
        return any(
            committed is not None and committed >= batch_id
            for committed in map(batch_number, labels)
        )

    def read(self, *labels: str) -> DataFrame:
        """Read the parts with the given labels, or all parts by default."""
        manifest = self._manifest()
        folders = [manifest.parts[label] for label in labels] or manifest.folders
        if not folders:
            raise FileNotFoundError(f"no finished table at {self.path}")
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        return self._load(paths, StructType.fromJson(manifest.schema))

    def replace(self, rows: DataFrame, label: str = "all") -> None:
        """Overwrite the table with ``rows`` as its only part."""
        self._publish(rows, label, _Manifest(self._manifest().version))

    def put(self, rows: DataFrame, label: str) -> None:
        """Add ``rows`` as a part, replacing any existing part with the same label."""
        self._publish(rows, label, self._manifest())

    def clear(self) -> None:
        """Remove all parts from the manifest."""
        manifest = self._manifest()
        if manifest.parts:
            self._journal.add(manifest.version + 1, b"{}")

    def compact(self) -> None:
        """Compact an append-only table to limit the number of data directories.

        ``MAX_PARTS`` directories that each cover the same number of parts are merged under the
        latest label, so each row is rewritten a logarithmic number of times. Superseded
        micro-batch labels are dropped from the manifest; other labels are retained.
        """
        manifest = self._manifest()
        labels_to_merge = [label for label, folder in manifest.parts.items() if folder][
            -MAX_PARTS:
        ]
        spans = [manifest.spans.pop(label, 1) for label in labels_to_merge]
        if len(spans) == MAX_PARTS and len(set(spans)) == 1:
            merged_df = self._merged(*labels_to_merge)
            manifest.spans[labels_to_merge[-1]] = sum(spans)
            manifest.parts = {
                label: None if label in labels_to_merge else folder
                for label, folder in manifest.parts.items()
                if label not in labels_to_merge or batch_number(label) is None
            }
            self._publish(merged_df, labels_to_merge[-1], manifest)
            self.compact()

    def _merged(self, *labels: str) -> DataFrame:
        return self.read(*labels)

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).load(paths, self._format, **self._options)

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.options(**self._options).save(path, self._format)

    def _manifest(self) -> _Manifest:
        version, content = self._journal.newest()
        return _Manifest(version, **json.loads(content or "{}"))

    def _publish(self, rows: DataFrame, label: str, kept: _Manifest) -> None:
        folder = f"data-{kept.version + 1}-{uuid.uuid4().hex}"
        self._save(rows, f"{self.path}/{folder}")
        parts = {**kept.parts, label: folder}
        manifest = {
            "schema": rows.schema.jsonValue(),
            "parts": parts,
            "spans": kept.spans,
        }
        self._journal.add(kept.version + 1, json.dumps(manifest).encode())


class PartitionedTable(Table):
    """A table partitioned by ``partition_cols`` and sorted by ``order`` within partitions.

    Filters on the partition columns benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_cols: Sequence[str],
        order: Sequence[str],
    ):
        super().__init__(spark, path)
        self._partitions = partition_cols
        self._order = order

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        part_dfs = (
            self.spark.read.schema(schema).parquet(path).select(schema.names)
            for path in paths
        )
        return reduce(DataFrame.union, part_dfs)

    def _save(self, rows: DataFrame, path: str) -> None:
        rebalanced_df = rows.hint("rebalance", *self._partitions)
        sorted_df = rebalanced_df.sortWithinPartitions(*self._partitions, *self._order)
        sorted_df.write.partitionBy(*self._partitions).parquet(path)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts write only the changed rows."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self._key = ", ".join(key)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Insert ``rows``, replacing existing rows with the same key. Idempotent per label."""
        manifest = self._manifest()
        if self.has(label):
            # A replayed batch of a streaming aggregation must be evaluated to commit its state.
            rows.write.format("noop").mode("append").save()
        else:
            self.put(rows.selectExpr("*", f"{manifest.version}L AS _version"), label)
            self.compact()

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged().drop("_version")

    def _merged(self, *labels: str) -> DataFrame:
        if len(self.folders) == 1:
            return self.read()
        rank_expr = f"row_number() OVER (PARTITION BY {self._key} ORDER BY _version DESC) AS _age"
        return (
            self.read(*labels).selectExpr("*", rank_expr).where("_age = 1").drop("_age")
        )
