"""End-to-end tests for the command-line interface."""

from lanetrace.cli import main
from lanetrace.sources.tables import Table
from tests import brute_force
from tests.support import make_full_game, make_recording, collect_sorted_tuples


def test_jobs_read_output_of_upstream_jobs(spark, tmp_path, capsys):
    rows = [
        (row["name"], row["pos_x"], row["pos_z"], 9.0, 5.0, row["team"], 7)
        for row in make_full_game(7)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "game.db").write_bytes(
        make_recording([*rows, ("", *rows[0][1:])])
    )
    combined_path, rules_path, ingested_path = (
        f"{tmp_path}/{name}" for name in ("combined", "rules", "ingested")
    )

    main(["combine", f"{tmp_path}/in", combined_path])
    main(["validate", combined_path, f"{tmp_path}/quarantine"])
    main(["fit-rules", combined_path, rules_path])
    main(["clean", combined_path, rules_path, f"{tmp_path}/cleaned"])
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/quarantine").read(), "verdict"
    ) == [("empty_name",)]
    name_codes = collect_sorted_tuples(
        Table(spark, f"{tmp_path}/cleaned").read(), "file_row", "normalized_name"
    )
    assert name_codes == [(i + 1, i % 5 + 1) for i in range(10)]

    main(["ingest", f"{tmp_path}/in", ingested_path])
    main(["validate", f"{ingested_path}/rows", f"{tmp_path}/quarantine"])
    main(
        [
            "follow",
            ingested_path,
            f"{tmp_path}/roles",
            "--ingested",
            "--summary",
            "roles",
        ]
    )
    assert capsys.readouterr().out.count("Jungle") == 2


def test_report_runs_by_name_and_writes_all_rows(spark, small_data_dir, tmp_path):
    main(["report", "track_holdout", small_data_dir, "--output", f"{tmp_path}/holdout"])
    written_keys = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/holdout"), "compound_key"
    )
    assert written_keys == [(key,) for key in brute_force.stored_tracks(small_data_dir)]
