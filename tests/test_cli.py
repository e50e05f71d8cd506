"""The commands, end to end. The log lines are made up for the tests."""

import pytest

from storepulse.cli import STREAMS, TABLES, main, discover_queries
from storepulse.storage.tables import TableStore
from tests.support import collect_sorted_rows


@pytest.fixture
def text_log(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "first.csv").write_text("1,10,7,pv,5\n2,10,7,pv,65\nbroken\n")
    return ["--text", "--input", f"{tmp_path}/logs", "--output", f"{tmp_path}/out"]


def test_list_prints_all_queries_streams_and_tables(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(discover_queries()) + len(STREAMS) + len(TABLES)


def test_query_prints_and_writes_result(spark, small_dir, tmp_path, capsys):
    main(["query", "page_views", "--data", small_dir, "--output", f"{tmp_path}/out"])
    assert "|views" in capsys.readouterr().out
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_stream_reads_text_files_with_parameter_overrides(
    spark, text_log, tmp_path, capsys
):
    main(
        [
            "stream",
            "page_views",
            *text_log,
            "--set",
            "size=1 minute",
            "--until",
            "finished",
        ]
    )
    results_df = spark.read.parquet(f"{tmp_path}/out/results").drop("batch")
    assert collect_sorted_rows(results_df) == [(0, 60, 1), (60, 120, 1)]
    assert capsys.readouterr().out.count("results> ") == 2
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/behavior_log")
    path = f"file://{tmp_path}/logs/first.csv"
    assert collect_sorted_rows(quarantine_df, "file_name", "raw_line") == [
        (path, "broken")
    ]


def test_unused_lists_unreferenced_paths_without_deleting_them(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("storepulse.storage.tables.COMMITS_KEPT", 1)
    for _ in range(2):
        previous_paths = sorted(tmp_path.glob("*/[!.]*"))
        store = TableStore(spark, str(tmp_path))
        with store.step():
            store.replace("numbers", spark.range(1))
    main(["unused", f"{tmp_path}/"])
    assert capsys.readouterr().out.splitlines() == [
        str(path) for path in previous_paths
    ]
    assert [path.exists() for path in previous_paths] == [True, True]


def test_stream_accepts_ingested_log_and_rejects_schema_mismatch(
    spark, tmp_path, capsys
):
    (tmp_path / "log.csv").write_text("1,create,,5\n1,pay,x,9\n2,create,,90000\n")
    main(
        [
            "ingest",
            "order_log",
            "--text",
            f"--input={tmp_path}/log.csv",
            f"--output={tmp_path}",
        ]
    )
    stream_args = [
        f"--input={tmp_path}/order_log",
        f"--output={tmp_path}/out",
        "--until=finished",
    ]
    main(["stream", "order_timeouts", *stream_args])
    statuses_df = spark.read.parquet(f"{tmp_path}/out/results")
    assert collect_sorted_rows(statuses_df, "order_id", "status") == [
        (1, "success"),
        (2, "timeout"),
    ]

    main(
        [
            "repair",
            stream_args[0],
            f"--verdicts={tmp_path}/out/results",
            f"--output={tmp_path}/final",
        ]
    )
    assert TableStore(spark, f"{tmp_path}/final").read("verdicts").count() == 2
    for job in ("login_bursts", "page_views"):
        with pytest.raises(SystemExit, match="2"):
            main(["stream", job, *stream_args])
        assert "but is missing" in capsys.readouterr().err


def test_leaderboards_are_written_as_text_to_output_path(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "hot_items_report",
            "--data",
            small_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    output_text = "".join(path.read_text() for path in tmp_path.glob("out/*.txt"))
    reports = collect_sorted_rows(
        discover_queries()["hot_items_report"](spark, small_dir), "report"
    )
    assert all(report in output_text for (report,) in reports)
    assert len(output_text) == sum(len(report) for (report,) in reports) > 0


def test_reconciled_events_are_partitioned_by_status(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "reconcile_interval",
            "--data",
            small_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    partition_dirs = {path.parent.name for path in tmp_path.glob("out/*/*.parquet")}
    assert partition_dirs == {
        "status=matched",
        "status=no_payment",
        "status=no_receipt",
    }


def test_ingest_can_fail_fast_on_malformed_line(text_log, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["ingest", "behavior_log", *text_log, "--on-malformed", "stop"])
    assert "too_few_fields: 'broken'" in capsys.readouterr().err


def test_update_merges_input_batch(spark, text_log, tmp_path):
    main(["update", "hourly_traffic", *text_log])
    assert collect_sorted_rows(
        TableStore(spark, f"{tmp_path}/out").read("traffic")
    ) == [(0, 7, 2, 2)]


def test_backfill_accepts_names_and_parameter_overrides(spark, small_dir, tmp_path):
    path_args = ["--data", small_dir, "--output", str(tmp_path)]
    main(["backfill", "bitmap_visitors", *path_args, "--set", "bitmap_visitors.bits=1"])
    stored_df = TableStore(spark, str(tmp_path)).read("bitmap_visitors")
    assert {*collect_sorted_rows(stored_df, "visitors")} == {(1,)}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["page_views", "--set", "slide=1 hour"], "unknown parameters"),
        (["match_payments"], "one --input path for each"),
        (["order_timeouts"], "reads typed events"),
    ],
)
def test_stream_reports_invalid_arguments(text_log, capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(["stream", *arguments, *text_log])
    assert complaint in capsys.readouterr().err
