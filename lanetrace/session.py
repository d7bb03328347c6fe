"""Spark session configuration and shared storage for intermediate data."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from lanetrace.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_GROUP_ROWS_CONF = "spark.lanetrace.maxGroupRows"
MAX_BROADCAST_BYTES_CONF = "spark.lanetrace.maxBroadcastBytes"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
FILTER_PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    SHUFFLE_CLEANUP_CONF: "true",
    ARROW_BATCH_BYTES_CONF: "16m",
    FILTER_PUSHDOWN_CONF: "true",
}

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Other sessions are also supported."""
    builder = SparkSession.builder.appName("lanetrace")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def set_default_conf(spark: SparkSession, key: str) -> None:
    """Set ``key`` from ``SESSION_DEFAULTS`` for the rest of the session, unless already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, SESSION_DEFAULTS[key])


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task processes. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, "10000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a lookup table's measured size, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(32 << 20)))


def get_num_partitions(spark: SparkSession) -> int:
    """Return the partition count to use for an explicit repartition."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="lanetrace-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared folder."""
    return f"{get_shared_folder(spark)}/lanetrace/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the named SQL aggregates in the same pass."""
    observation = Observation()
    aggregates = [expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()]
    return checkpoint(rows.observe(observation, *aggregates)), observation.get


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few splits so that expensive per-row work uses every core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_work_folder(spark, 'package')}.zip"
        files.create_file_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)
