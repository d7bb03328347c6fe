"""Tests for the recordings data source: filter pushdown, file splits and byte-range reads."""

import io

import pyarrow as pa
import pytest
from pyspark.sql.datasource import GreaterThan, StringStartsWith
from pyspark.sql.types import StructType

from lanetrace.sources import ranged_files, recordings, stores
from lanetrace.sources.captures import (
    CaptureFolder,
    create_telemetry_reader,
    get_usable_rows,
)
from lanetrace.sources.recordings import RecordingBatchReader
from tests.support import (
    MERGE_DDL,
    assert_rows_equal,
    make_recording,
    collect_sorted_tuples,
)

LARGE_RECORDING = make_recording(
    [("a", 1.0, 2.0, float(tick), 5.0, 100, 7) for tick in range(40_000)]
)

# Synthetic recording with type mismatches and a name that is not valid UTF-8.
MIXED_TYPE_RECORDING = make_recording(
    [
        (name, 1.0, 2.0, time, 5.0, team, 7)
        for name in ("a", "A", "zzzz", None, b"blob")
        for time, team in (
            (4, 100),
            (6.5, 200),
            ("late", 1.5),
            (None, None),
            (float("inf"), 300),
        )
    ],
    MERGE_DDL.replace("TEXT", "TEXT COLLATE NOCASE"),
).replace(b"zzzz", b"\xff\xfe\xfd\xfc")


class FakeRemoteFile(io.BytesIO):
    """Fake object store file that counts fetched bytes and raises once they exceed a limit."""

    fetched, limit = 0, float("inf")

    def read(self, size=-1):
        FakeRemoteFile.fetched += size
        if FakeRemoteFile.fetched > FakeRemoteFile.limit:
            raise ConnectionError("the store is down")
        return super().read(size)


@pytest.fixture
def remote(monkeypatch):
    monkeypatch.setattr(ranged_files, "BLOCK_BYTES", 8192)
    monkeypatch.setattr(
        stores,
        "open_file",
        lambda _: pa.PythonFile(FakeRemoteFile(LARGE_RECORDING), "r"),
    )
    monkeypatch.setattr(FakeRemoteFile, "fetched", 0)
    return {"path": "long.db", "location": "s3a://made-up/long.db", "pieces": 10}


def test_filter_pushdown_prunes_rows_and_files(spark, tmp_path):
    for name in "long.db", "other.db":
        (tmp_path / name).write_bytes(LARGE_RECORDING)
    schema = StructType.fromDDL("path string, file_row bigint, time double")

    def scan_with_filters(*filters):
        reader = RecordingBatchReader(
            schema, {"path": str(tmp_path), "pieceBytes": len(LARGE_RECORDING) // 4}
        )
        residual_filters = list(reader.pushFilters(filters))
        return residual_filters, [
            sum(map(len, reader.read(partition))) for partition in reader.partitions()
        ]

    time_filter = GreaterThan(("time",), 39_899.0)
    path_filter = StringStartsWith(("path",), "long")
    assert scan_with_filters() == ([], [10_000] * 8)
    assert scan_with_filters(time_filter, path_filter) == (
        [path_filter],
        [0, 0, 0, 100],
    )


def test_pushed_filters_match_spark_semantics(spark, tmp_path):
    (tmp_path / "mixed.db").write_bytes(MIXED_TYPE_RECORDING)
    (tmp_path / "narrow.db").write_bytes(make_recording([("a",)], "name TEXT"))
    folder = CaptureFolder.open(spark, str(tmp_path))
    unfiltered_df = get_usable_rows(
        folder.decode(create_telemetry_reader(required=()))
    ).checkpoint()
    for condition in (
        "time > 5 AND file_row <= 20",
        "time IS NULL AND name IS NULL",
        "NOT team <=> 100 AND name = 'a'",
        "team NOT IN (100, 300) AND name IN ('A', 'b') AND path = 'mixed.db'",
        "time < double('nan') AND name IS NOT NULL AND (name != 'a' OR time > 5)",
    ):
        scanned_df = folder.scan(
            columns=unfiltered_df.columns[2:], row_filter=condition
        )
        assert_rows_equal(scanned_df, unfiltered_df.where(condition))


def test_scan_fully_pushes_down_comparison_and_is_reusable(spark, tmp_path, capsys):
    (tmp_path / "mixed.db").write_bytes(MIXED_TYPE_RECORDING)
    df = CaptureFolder.open(spark, str(tmp_path)).scan(row_filter="time > 1")
    df.explain()
    plan = capsys.readouterr().out
    assert "BatchScan recordings" in plan and "Filter " not in plan
    assert (
        df.where("team = 100").union(df.where("team > 100")).count() == df.count() == 15
    )


def test_data_source_skips_all_splits_of_partially_corrupt_file(spark, tmp_path):
    (tmp_path / "long.db").write_bytes(LARGE_RECORDING)
    (tmp_path / "holed.db").write_bytes(
        LARGE_RECORDING[:40960] + bytes(4096) + LARGE_RECORDING[45056:]
    )
    recordings.register(spark)
    df = (
        spark.read.format("recordings")
        .option("pieceBytes", 300_000)
        .load(str(tmp_path))
    )
    assert collect_sorted_tuples(df.groupBy("path").count()) == [("long.db", 40_000)]


def test_scan_falls_back_to_spark_when_store_is_not_directly_reachable(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "mixed.db").write_bytes(MIXED_TYPE_RECORDING)
    assert not stores.is_reachable("unknown://store/recordings")
    monkeypatch.setattr(stores, "is_reachable", lambda _: False)
    df, errors_df = CaptureFolder.open(spark, str(tmp_path)).scan_once(
        row_filter="time > 1"
    )
    assert (df.count(), errors_df.count()) == (15, 0)


def test_remote_file_splits_have_low_read_amplification(remote):
    splits = [
        create_telemetry_reader().rows({**remote, "piece": split_index})
        for split_index in range(10)
    ]
    table = pa.Table.from_batches(batch for split in splits for batch in split)
    assert table["time"].to_pylist() == list(range(40_000))
    assert len(LARGE_RECORDING) <= FakeRemoteFile.fetched < 1.5 * len(LARGE_RECORDING)


def test_store_failure_is_not_treated_as_file_corruption(remote, monkeypatch):
    monkeypatch.setattr(FakeRemoteFile, "limit", 50_000)
    with pytest.raises(OSError, match="the store is down"):
        create_telemetry_reader().read({**remote, "piece": 3})
