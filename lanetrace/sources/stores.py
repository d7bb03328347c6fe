"""File access through Arrow filesystems, since Python tasks cannot use the JVM."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from lanetrace.session import checkpoint_with_metrics, ship_package, get_num_partitions
from lanetrace.sources.tables import create_small_dataframe

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


@lru_cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/")


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location, which is not URL-encoded, to a filesystem and path."""
    scheme, _, rest = location.partition(":/")
    authority, _, path = (
        rest[1:].partition("/") if rest.startswith("/") else ("", "", rest)
    )
    if not rest:
        return fs.LocalFileSystem(), location
    filesystem, root = _get_filesystem(scheme, authority)
    return filesystem, f"{root}/{path}"


def is_reachable(location: str) -> bool:
    """Return whether a Hadoop location exists and is accessible through Arrow."""
    try:
        filesystem, path = resolve_location(location)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def entries(directory: str, missing_ok: bool = False) -> list[fs.FileInfo]:
    """List a directory's direct children in one call, sorted by name and including hidden ones."""
    filesystem, path = resolve_location(directory)
    file_infos = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=missing_ok)
    )
    return sorted(file_infos, key=lambda entry: entry.base_name)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_location(location)
    return filesystem.open_input_file(path)


def write_file_atomically(directory: str, name: str, content: bytes) -> None:
    """Write a small file atomically by renaming a temporary file."""
    filesystem, path = resolve_location(directory)
    filesystem.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, f"{path}/{name}")


def list_files_recursively(spark: SparkSession, root: str) -> DataFrame:
    """List the relative ``path``, ``modified_at`` and ``size_bytes`` of every file under ``root``.

    Executors list directories breadth-first. The driver only receives the count still to be listed.
    """

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prefix in (
            path for batch in batches for path in batch["prefix"].to_pylist()
        ):
            rows = (
                (
                    prefix + info.base_name,
                    info.mtime,
                    info.size,
                    info.type == fs.FileType.Directory,
                )
                for info in entries(f"{root}/{prefix}")
            )
            table = pa.Table.from_pylist(
                [dict(zip(_LISTING_SCHEMA.names, row)) for row in rows], _LISTING_SCHEMA
            )
            yield from table.to_batches(10_000)

    ship_package(spark)
    dirs_df = create_small_dataframe(spark, [("",)], "prefix string")
    n_dirs = 1
    file_dfs = []
    while n_dirs:
        dirs_df = dirs_df.repartition(min(n_dirs, get_num_partitions(spark)))
        listing_df, metrics = checkpoint_with_metrics(
            dirs_df.mapInArrow(list_directories, from_arrow_schema(_LISTING_SCHEMA)),
            n_folders="count_if(is_folder)",
        )
        file_dfs.append(listing_df.where("NOT is_folder").drop("is_folder"))
        dirs_df = listing_df.where("is_folder").selectExpr(
            "concat(path, '/') AS prefix"
        )
        n_dirs = metrics["n_folders"]
    return reduce(DataFrame.union, file_dfs)
