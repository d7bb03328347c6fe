"""Populate the icon folder from previously fetched images."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from lanetrace.operators.champions import parse_champion_records
from lanetrace.operators.icons import (
    ICON_FOLDER_URL,
    resolve_icon_outcomes,
    get_required_icons,
)
from lanetrace.session import checkpoint, ship_package
from lanetrace.sources import files
from lanetrace.sources.tables import Table

# File names come from fetched data, so escape them to prevent path traversal.
_ESCAPES = str.maketrans({"/": "%2F", "\\": "%5C", "\0": "%00"})


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else uri)


def save_icons(icons: DataFrame, folder: str) -> DataFrame:
    """Write each ``content`` to its ``file_name`` on the executors and add a ``written`` flag.

    Writes are atomic and existing files are skipped, so retries are safe.
    """
    uri = files.qualify_path(icons.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        filesystem.create_dir(root)

        def write_icon(file_name: str, content: bytes | None) -> bool:
            target_path = f"{root}/{file_name.translate(_ESCAPES)}"
            if (
                content is None
                or filesystem.get_file_info(target_path).type != fs.FileType.NotFound
            ):
                return False
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(content)
            filesystem.move(temp_path, target_path)
            return True

        for batch in batches:
            names = batch["file_name"].to_pylist()
            contents = batch["content"].to_pylist()
            written = pa.array(map(write_icon, names, contents), pa.bool_())
            yield batch.drop_columns(["content"]).append_column("written", written)

    ship_package(icons.sparkSession)
    return icons.mapInArrow(
        write_partition, icons.drop("content").selectExpr("*", "true AS written").schema
    )


def sync_icons(
    champion_responses: DataFrame,
    listings: DataFrame,
    asset_responses: DataFrame,
    existing_icons: DataFrame,
    icon_folder: str,
    log_folder: str,
    source_folder: str = ICON_FOLDER_URL,
) -> DataFrame:
    """Save missing champion icons, and log the source URLs and any failures."""
    spark = existing_icons.sparkSession
    required_icons = checkpoint(
        get_required_icons(parse_champion_records(champion_responses))
    )
    outcomes = checkpoint(
        resolve_icon_outcomes(
            required_icons, existing_icons, listings, asset_responses, source_folder
        )
    )
    fetched_df = outcomes.where("outcome = 'fetched'").select(
        "alias", "file_name", "url", "content"
    )
    Table(spark, f"{log_folder}/fetched", "json").replace(
        save_icons(fetched_df, icon_folder)
    )
    failed_df = outcomes.where("outcome = 'failed'").select("alias")
    Table(spark, f"{log_folder}/failed", "json").replace(failed_df)
    return outcomes.drop("content")
