"""Tests for reading, merging and preparing capture folders."""

import json
import sqlite3
from contextlib import closing

import pytest

from lanetrace.operators.champions import champion_ids
from lanetrace.plans import preparation
from lanetrace.plans.preparation import combine_captures, prepare_captures
from lanetrace.queries import captures, streams
from lanetrace.queries.inputs import read_champions
from lanetrace.schema import MERGE_COLUMNS, TELEMETRY_TYPES
from lanetrace.sources.captures import (
    PACKED_SCHEMA,
    CaptureFolder,
    create_telemetry_reader,
)
from lanetrace.sources.tables import Table
from tests import brute_force
from tests.support import (
    MERGE_DDL,
    assert_rows_equal,
    make_dataframe,
    make_recording,
    read_records,
    collect_sorted_tuples,
)

ROW = ("a", 100.0, 200.0, 10.0, 50.0, 100, 7)
VALID_RECORDING = make_recording([ROW, ("b", "text", 3, None, b"blob", 1.5, 7)])
SHUFFLED_DDL = ", ".join(["extra TEXT", *reversed(MERGE_DDL.split(", "))])

# Synthetic files, some intentionally corrupt: path -> (content, expected state, row count).
FILE_CASES = {
    "good.db": (VALID_RECORDING, "usable", 2),
    "copy (é) 100%.db": (VALID_RECORDING, "usable", 2),
    "shuffled.db": (make_recording([("x", *reversed(ROW))], SHUFFLED_DDL), "usable", 1),
    "no rows.db": (make_recording([]), "usable", 0),
    "narrow.db": (
        make_recording([("a", 10.0)], "name TEXT, time REAL"),
        "missing_columns",
        None,
    ),
    "other.db": (make_recording([ROW], table="other"), "no_table", None),
    "cut.db": (make_recording([ROW] * 500)[:-100], "unreadable", None),
    "foreign.db": (b"not a database" * 50, "unreadable", None),
    "combined2.db": (VALID_RECORDING, "earlier_merge", None),
    "_b.db": (VALID_RECORDING, "usable", 2),
    ".c.db": (VALID_RECORDING, "usable", 2),
    "empty.db": (b"", "no_table", None),
    "_sub/hidden.db": (VALID_RECORDING, "ignored", None),
    "upper.DB": (VALID_RECORDING, "ignored", None),
    "sub/deep.db": (VALID_RECORDING, "ignored", None),
}


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "my recordings"
    for path, (content, _, _) in FILE_CASES.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return root


def test_inventory_reports_state_of_each_file(spark, folder):
    inventory_df = CaptureFolder.open(spark, str(folder)).inventory()
    expected = sorted(
        (path, state, n_rows) for path, (_, state, n_rows) in FILE_CASES.items()
    )
    assert collect_sorted_tuples(inventory_df, "path", "state", "n_rows") == expected


def test_directory_and_packed_parquet_read_identically(spark, folder, tmp_path):
    rows = [
        (path, None, len(content), content)
        for path, (content, _, _) in FILE_CASES.items()
    ]
    packed_path = f"{tmp_path}/twin.parquet"
    make_dataframe(spark, rows, PACKED_SCHEMA).write.parquet(packed_path)
    unpacked = CaptureFolder.open(spark, str(folder))
    packed = CaptureFolder.open(spark, packed_path)
    assert_rows_equal(unpacked.inventory(), packed.inventory())
    assert_rows_equal(unpacked.scan(), packed.scan())


def test_scan_returns_null_for_missing_columns_and_type_mismatches(spark, folder):
    capture_folder = CaptureFolder.open(spark, str(folder))
    scanned_df = capture_folder.scan(
        columns=["name", "pos_x", "pos_z", "hp", "team"], row_filter="path > 'd'"
    )
    assert collect_sorted_tuples(scanned_df) == [
        ("good.db", 1, "a", 100.0, 200.0, 50.0, 100),
        ("good.db", 2, "b", None, 3.0, None, None),
        ("narrow.db", 1, "a", None, None, None, None),
        ("shuffled.db", 1, "a", 100.0, 200.0, 50.0, 100),
    ]
    unreadable_paths = [
        path for (path,) in collect_sorted_tuples(capture_folder.unreadable(), "path")
    ]
    assert unreadable_paths == ["cut.db", "empty.db", "foreign.db", "other.db"]


def test_chunked_reads_of_large_files_are_all_or_nothing(spark, folder):
    large_recording = make_recording(
        [(*ROW[:3], float(tick), *ROW[4:]) for tick in range(3000)]
    )
    (folder / "large.db").write_bytes(large_recording)
    (folder / "holed.db").write_bytes(
        large_recording[:40960] + bytes(4096) + large_recording[45056:]
    )
    unchunked, chunked = (
        CaptureFolder.open(spark, str(folder), size) for size in (1 << 20, 20_000)
    )
    assert chunked.in_pieces and not unchunked.in_pieces
    assert_rows_equal(
        chunked.decode(create_telemetry_reader()),
        unchunked.decode(create_telemetry_reader()),
    )
    actual = collect_sorted_tuples(
        chunked.inventory().where("path IN ('large.db', 'holed.db')"), "state", "n_rows"
    )
    assert actual == [("unreadable", None), ("usable", 3000)]
    scanned_df, unreadable_df = chunked.scan_once(row_filter="time > 5")
    assert_rows_equal(scanned_df, unchunked.scan(row_filter="time > 5"))
    assert_rows_equal(scanned_df, chunked.scan(row_filter="time > 5"))
    assert_rows_equal(unreadable_df, unchunked.unreadable())


def test_reader_handles_wal_mode_empty_files_and_invalid_utf8():
    reader = create_telemetry_reader(["name"], required=())
    wal_recording = VALID_RECORDING[:18] + b"\x02\x02" + VALID_RECORDING[20:]
    assert reader.read({"content": wal_recording}).n_rows == 2
    assert reader.read({"content": b""}).state == "no_table"
    invalid_utf8 = make_recording([("good",), ("zzzz",)], "name TEXT").replace(
        b"zzzz", b"\xff\xfe\xfd\xfc"
    )
    assert reader.read({"content": invalid_utf8}).batches[0][1].to_pylist() == [
        "good",
        None,
    ]


def test_open_raises_if_path_is_unset_or_has_no_databases(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("nothing recorded")
    with pytest.raises(ValueError, match="not set"):
        CaptureFolder.open(spark, "")
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            CaptureFolder.open(spark, str(path))


def test_merge_output_is_reused_until_sources_change(spark, folder, tmp_path):
    output_path = str(tmp_path / "combined")
    combined = combine_captures(spark, str(folder), output_path)
    assert (combined.rows.count(), combined.unusable.count()) == (9, 5)
    assert Table(spark, output_path).read().columns == [
        "path",
        "file_row",
        *MERGE_COLUMNS,
    ]
    assert_rows_equal(Table(spark, output_path).read(), combined.rows)
    initial_folders = Table(spark, output_path).folders
    combine_captures(spark, str(folder), output_path)
    assert Table(spark, output_path).folders == initial_folders
    (folder / "new.db").write_bytes(VALID_RECORDING)
    assert combine_captures(spark, str(folder), output_path).rows.count() == 11


def test_preparation_resumes_from_first_incomplete_stage(
    spark, folder, tmp_path, monkeypatch
):
    output_path = str(tmp_path / "prepared")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(preparation, "clean_by_rules", lambda *_: 1 / 0)
        prepare_captures(spark, str(folder), output_path)
    monkeypatch.setattr(preparation, "fit_rules", None)
    monkeypatch.setattr(CaptureFolder, "decode", None)
    cleaned_df, _ = prepare_captures(spark, str(folder), output_path)
    assert (
        collect_sorted_tuples(
            cleaned_df, "compound_key", "normalized_name", "normalized_hp"
        )
        == [("7_100_a", 1, 1.0)] * 5
    )


@pytest.fixture(scope="module")
def stored_files(data_dir):
    """Return the declared schema and rows of each readable source file in the packed folder."""
    python_types = {"bigint": int, "double": (int, float), "string": str}
    readable_files = {}
    for file in sorted(
        read_records(data_dir, "capture_files"), key=lambda file: file["path"]
    ):
        path = file["path"]
        if (
            "/" in path
            or not path.endswith(".db")
            or path == "combined2.db"
            or not file["content"]
        ):
            continue
        with closing(sqlite3.connect(":memory:")) as conn:
            conn.deserialize(file["content"])
            conn.row_factory = sqlite3.Row
            try:
                raw_rows = list(
                    map(dict, conn.execute("SELECT rowid AS file_row, * FROM champs"))
                )
            except sqlite3.Error:
                continue
            schema = {
                c["name"]: c["type"] for c in conn.execute("PRAGMA table_info(champs)")
            }
        rows = [
            {"path": path, "file_row": row["file_row"]}
            | {
                c: row[c] if isinstance(row.get(c), python_types[dtype]) else None
                for c, dtype in TELEMETRY_TYPES.items()
            }
            for row in raw_rows
        ]
        readable_files[path] = schema, rows
    return readable_files


@pytest.fixture(scope="module")
def merged_rows(stored_files):
    return [
        row
        for schema, rows in stored_files.values()
        if schema.keys() >= set(MERGE_COLUMNS)
        for row in rows
    ]


@pytest.mark.parametrize(
    "query", [captures.combine_capture_files, streams.stream_capture_ingest]
)
def test_packed_folder_merge_returns_all_usable_rows(
    spark, data_dir, merged_rows, query
):
    expected = [
        tuple(row[c] for c in ("path", "file_row", *MERGE_COLUMNS))
        for row in merged_rows
    ]
    assert_rows_equal(query(spark, data_dir), expected, tolerance=0)


def test_packed_folder_inventory_schemas_and_scan_match_reference(
    spark, data_dir, stored_files, merged_rows
):
    inventory_df = captures.capture_file_inventory(spark, data_dir)
    assert collect_sorted_tuples(inventory_df, "count(*)", "sum(n_rows)") == [
        (len(read_records(data_dir, "capture_files")), len(merged_rows))
    ]
    expected_schemas = [
        (path, position, name, dtype, name in TELEMETRY_TYPES)
        for path, (schema, _) in stored_files.items()
        for position, (name, dtype) in enumerate(schema.items())
    ]
    assert_rows_equal(captures.capture_file_schemas(spark, data_dir), expected_schemas)
    expected_rows = [
        tuple(row.values())
        for _, rows in stored_files.values()
        for row in rows
        if (row["time"] or 0) > 5
    ]
    assert_rows_equal(
        captures.capture_file_scan(spark, data_dir), expected_rows, tolerance=0
    )


def test_packed_folder_is_normalized_by_column_maxima(spark, data_dir, merged_rows):
    filtered_rows = [row for row in merged_rows if (row["time"] or 0) > 5]
    names = dict.fromkeys(
        row["name"] for row in filtered_rows if row["name"] is not None
    )
    name_codes = {name: code for code, name in enumerate(names, 1)}
    maxima = {
        c: max(row[c] for row in filtered_rows if row[c] is not None)
        for c in MERGE_COLUMNS[1:]
    }
    expected = [
        (row["path"], row["file_row"], row["compound_key"], name_codes.get(row["name"]))
        + tuple(
            None if row[c] is None else row[c] / max_value
            for c, max_value in maxima.items()
        )
        for row in brute_force.clean(merged_rows)
    ]
    assert_rows_equal(
        captures.capture_files_to_cleaned(spark, data_dir), expected, tolerance=0
    )


def test_scan_reports_unreadable_files(spark, data_dir, stored_files, work_folder):
    captures.capture_file_scan(spark, data_dir)
    unreadable = collect_sorted_tuples(
        Table(spark, work_folder("unreadable_captures")).read(), "path", "reason"
    )
    paths = (file["path"] for file in read_records(data_dir, "capture_files"))
    source_paths = {path for path in paths if "/" not in path and path.endswith(".db")}
    assert dict(unreadable).keys() == source_paths - {"combined2.db", *stored_files}
    assert unreadable and all(reason for _, reason in unreadable)


def test_merge_then_clean_applies_both_normalization_profiles(
    spark, data_dir, merged_rows, work_folder
):
    scales = {"pos_x": 15000, "pos_z": 15000, "time": 1800, "hp": 5000}
    rules = {
        rule["column_enum"]: rule
        for rule in read_records(data_dir, "normalization_rules")
    }

    def apply_rule(column, value):
        template, params_json = (
            rules[column][field] for field in ("normalization_expression", "parameters")
        )
        return eval(template.format(column_name=value, **json.loads(params_json)))

    ids_by_alias = dict(
        collect_sorted_tuples(
            champion_ids(read_champions(spark, data_dir)), "alias", "champion_id"
        )
    )
    profiles = {
        "rules": (json.loads(rules["name"]["cases"]), apply_rule),
        "fixed": (ids_by_alias, lambda column, value: value / scales[column]),
    }
    valid_rows = brute_force.clean(merged_rows)
    expected = [
        (
            profile,
            row["path"],
            row["file_row"],
            row["compound_key"],
            name_codes.get(row["name"]),
        )
        + tuple(
            None if row[column] is None else normalize(column, row[column])
            for column in scales
        )
        for profile, (name_codes, normalize) in profiles.items()
        for row in valid_rows
    ]
    assert_rows_equal(captures.merge_then_clean(spark, data_dir), expected)
    output_path = work_folder("merged")
    assert Table(spark, f"{output_path}/quarantine").read().count() == len(
        merged_rows
    ) - len(valid_rows)
    rule_problems = dict(
        collect_sorted_tuples(
            Table(spark, f"{output_path}/by_rules/rule_problems").read()
        )
    )
    assert rule_problems.keys() == rules.keys() - set(MERGE_COLUMNS)
