"""Tests for table storage and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lanetrace.session import SHUFFLE_CLEANUP_CONF, new_work_folder, get_shared_folder
from lanetrace.sources import files, tables
from lanetrace.sources.tables import KeyedTable, Table
from lanetrace.workspace import Workspace
from tests.support import configured, make_dataframe, collect_sorted_tuples


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table [2]"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    snapshot_df = table.read()
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.replace(
            spark.range(8).selectExpr("IF(id = 7, raise_error('stopped'), id) AS id")
        )
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert (table.read().count(), snapshot_df.count()) == (5, 3)


def test_put_overwrites_only_part_with_matching_label(spark, tmp_path):
    table = Table(spark, str(tmp_path), "json")
    for label, df in (
        ("a", spark.range(2)),
        ("b", spark.range(5, 6)),
        ("a", spark.range(0)),
    ):
        table.put(df, label)
    assert table.labels == ["a", "b"]
    assert collect_sorted_tuples(table.read()) == [(5,)]
    assert collect_sorted_tuples(table.read("a")) == []


def test_upserts_are_idempotent_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = KeyedTable(spark, str(tmp_path), ["k"])
    changes = {
        "1": [("a", 1), ("b", 1)],
        "2": [("a", 2)],
        "3": [("c", 3)],
        "4": [("c", 4)],
    }
    folder_counts = []
    for label in "123141":
        table.upsert(make_dataframe(spark, changes[label], "k string, v int"), label)
        folder_counts.append(len(table.folders))
    assert collect_sorted_tuples(table.current()) == [("a", 2), ("b", 1), ("c", 4)]
    assert (table.labels, folder_counts) == (list("1234"), [1, 1, 2, 2, 1, 1])


def test_manifest_size_stays_bounded_across_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = KeyedTable(spark, str(tmp_path), ["k"])
    for batch_id in [*range(8), 3]:
        table.upsert(
            make_dataframe(spark, [("a", batch_id)], "k string, v int"),
            tables.batch_label(batch_id),
        )
    assert table.labels == [tables.batch_label(7)] and not table.has(
        tables.batch_label(8)
    )
    assert collect_sorted_tuples(table.current()) == [("a", 7)]


def test_latest_version_lookup_needs_few_existence_checks(spark, tmp_path, monkeypatch):
    version_log = files.VersionLog(spark, str(tmp_path), "json")
    exists_calls = []
    original_exists = files.exists
    for version in range(1, 1001):
        (tmp_path / f"{version:010d}.json").write_text(str(version))
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert version_log.newest() == (1000, b"1000") and len(exists_calls) < 40
    exists_calls.clear()
    assert version_log.count() == 1000 and len(exists_calls) == 1


def test_workspace_cleans_up_only_its_own_folder(spark):
    external_table = Table(spark, new_work_folder(spark, "neighbour"))
    with pytest.raises(ZeroDivisionError), Workspace(spark) as workspace:
        stored_df = workspace.store(spark.range(5))
        external_table.replace(stored_df)
        raise ZeroDivisionError
    assert not any(files.exists(spark, path) for path in stored_df.inputFiles())
    assert external_table.read().count() == 5


def test_workspace_preserves_caller_shuffle_cleanup_config(spark):
    with configured(spark, {SHUFFLE_CLEANUP_CONF: "false"}), Workspace(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
    with Workspace(spark):
        pass
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"


def test_version_log_rejects_duplicate_version(spark, tmp_path):
    version_log = files.VersionLog(spark, str(tmp_path / "odd [name] {1}"), "json")
    version_log.add(1, b"first")
    with pytest.raises(FileExistsError):
        version_log.add(1, b"second")
    assert version_log.newest() == (1, b"first")


def _make_fake_session(master, checkpoint_dir):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session, recorded_dirs = _make_fake_session("yarn", "hdfs:///shared")
    assert [get_shared_folder(session)] == recorded_dirs == ["hdfs:///shared"]
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(_make_fake_session("yarn", None)[0])
    session, recorded_dirs = _make_fake_session("local[2]", None)
    assert [get_shared_folder(session)] == recorded_dirs
