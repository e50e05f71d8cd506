"""Tests for streaming output timing, state retention, late data handling and crash recovery."""

from collections import Counter
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from storepulse.analyses.traffic import page_views
from storepulse.cli import STREAMS
from storepulse.queries import payments as payment_queries
from storepulse.queries import traffic as traffic_queries
from storepulse.sources.feeds import BEHAVIOR
from storepulse.sources.logs import Log
from storepulse.storage import scratch
from storepulse.storage.tables import TableStore
from storepulse.streaming.replay import replay
from storepulse.streaming.shopping import user_sessions_job
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    session_settings,
    write_table,
)

HOUR = 3_600


class StreamJobHarness:
    """Feed rows to a streaming job, rebuilding it each time to simulate a restart."""

    def __init__(self, spark, folder, name, **parameters):
        self.spark, self.folder = spark, folder
        self.output = folder / "output"
        self.build, self.sources = STREAMS[name]
        self.parameters = {"lateness": "0 seconds", **parameters}
        self.numbers = count(1)

    def job(self):
        for source in self.sources:
            (self.folder / source.table).mkdir(exist_ok=True)
        streams = [
            s.stream(self.spark, str(self.folder / s.table)) for s in self.sources
        ]
        return self.build(*streams, str(self.output), **self.parameters)

    def land(self, *source_batches):
        for source, rows in zip(self.sources, source_batches):
            rows = [
                ("log.csv", row) if isinstance(source, Log) else row for row in rows
            ]
            rows_with_seq = [(next(self.numbers), *row) for row in rows]
            path = self.folder / source.table / f"{next(self.numbers)}.parquet"
            write_table(path, source.table, rows_with_seq)

    def deliver(self, *source_batches):
        self.land(*source_batches)
        job = self.job()
        job.catch_up()
        return job.results()

    def finish(self):
        job = self.job()
        job.finish()
        return job.results()

    def table(self, name):
        return self.job().tables.read(name)

    def new_rows_of(self, name, *source_batches):
        """Return the rows the batches append to a table, asserting that existing files remain."""
        files_before = {*self.table(name).inputFiles()}
        self.deliver(*source_batches)
        files_after = {*self.table(name).inputFiles()}
        assert files_before and files_before < files_after
        return self.spark.read.parquet(*files_after - files_before)


@pytest.fixture
def feeder(spark, tmp_path):
    return lambda name, **parameters: StreamJobHarness(
        spark, tmp_path, name, **parameters
    )


def view(second, user=1, item=10):
    return (user, item, 100, "pv", second)


def view_line(*arguments, **named):
    return ",".join(map(str, view(*arguments, **named)))


def test_hourly_window_is_emitted_once_when_any_event_closes_it(feeder):
    harness = feeder("page_views")
    assert (
        collect_sorted_rows(harness.deliver([view_line(HOUR), view_line(HOUR + 5)]))
        == []
    )
    first_window = (HOUR, 2 * HOUR, 2)
    assert collect_sorted_rows(harness.deliver([f"1,10,100,buy,{2 * HOUR + 1}"])) == [
        first_window
    ]
    assert collect_sorted_rows(
        harness.deliver([view_line(HOUR + 9), view_line(2 * HOUR + 2)])
    ) == [first_window]
    assert collect_sorted_rows(harness.finish()) == [
        first_window,
        (2 * HOUR, 3 * HOUR, 1),
    ]
    assert collect_sorted_rows(harness.finish()) == [
        first_window,
        (2 * HOUR, 3 * HOUR, 1),
    ]


def test_hot_items_emits_ranking_and_text_report_per_slide(feeder):
    harness = feeder("hot_items", size="15 seconds", n=1)
    ranking_df = harness.deliver([view_line(101, item=42), view_line(106, item=7)])
    assert collect_sorted_rows(ranking_df, "window_end", "item_id") == [(105, 42)]
    assert [path.read_text() for path in harness.output.glob("reports/*/*.txt")] == [
        "=" * 28
        + "\n时间1970-01-01 00:01:45.0\nNO: 1:item：42view: 1\n"
        + "=" * 43
        + "\n"
    ]
    top_items = collect_sorted_rows(harness.finish(), "window_end", "item_id")
    assert top_items == [(105, 42), (110, 7), (115, 7), (120, 7)]


def test_any_event_closes_all_earlier_sliding_windows(feeder):
    harness = feeder("hot_items")
    assert harness.deliver([view_line(101), view_line(5_000)]).count() == 720
    assert harness.deliver(["1,10,100,buy,6000"]).count() == 720 + 200
    assert harness.deliver(["1,10,100,buy,20000"]).count() == 2 * 720
    assert harness.table("panes").isEmpty()


def test_batch_does_not_rewrite_existing_panes(feeder):
    harness = feeder("hot_items")
    harness.deliver([view_line(second, item=second) for second in range(300)])
    assert harness.new_rows_of("panes", [view_line(310)]).count() == 1


@pytest.mark.parametrize(("size", "slide"), [(25, 10), (3, 10)])
def test_late_view_is_counted_only_in_open_windows(feeder, size, slide):
    harness = feeder("hot_items", size=f"{size} seconds", slide=f"{slide} seconds")
    expected, watermark = Counter(), -1
    for event_times in ([8, 19, 31], [18, 2, 38], [41, 29], [58, 39]):
        harness.deliver(list(map(view_line, event_times)))
        window_ends = range(0, 100, slide)
        expected.update(
            end
            for end in window_ends
            for t in event_times
            if max(t, watermark) < end <= t + size
        )
        watermark = max(watermark, *event_times)
    assert collect_sorted_rows(harness.finish(), "window_end", "views") == sorted(
        expected.items()
    )


def test_timeout_is_emitted_without_further_events_for_the_order(feeder):
    harness = feeder("order_timeouts")
    first_batch = [(1, "create", "", 100), (2, "create", "", 119), (2, "pay", "x", 121)]
    assert collect_sorted_rows(harness.deliver(first_batch), "order_id", "status") == [
        (1, "timeout")
    ]
    outcomes_df = harness.deliver([(3, "create", "", 1_000)])
    assert collect_sorted_rows(outcomes_df, "order_id", "status") == [
        (1, "timeout"),
        (2, "success"),
    ]
    partitions = sorted(path.name for path in (harness.output / "results").iterdir())
    assert partitions == ["status=success", "status=timeout"]


@pytest.mark.parametrize(
    ("name", "pattern"),
    [("login_bursts", "burst"), ("consecutive_failures", "consecutive")],
)
def test_expired_user_state_is_evicted(feeder, name, pattern):
    harness = feeder(name)
    alerts_df = harness.deliver(
        [(1, "a", "fail", 100), (1, "a", "fail", 101), (2, "b", "fail", 1_000)]
    )
    assert collect_sorted_rows(alerts_df, "user_id") == [(1,)]
    assert collect_sorted_rows(harness.table(f"{pattern}_events"), "user_id") == [(2,)]
    harness.deliver([(3, "c", "fail", 2_000)])
    assert collect_sorted_rows(harness.table(f"{pattern}_events"), "user_id") == [(3,)]


def test_each_alert_is_printed_and_stored_when_its_own_timeout_expires(feeder, capsys):
    harness = feeder("live_alerts")

    def run_and_capture_labels(*source_batches):
        harness.land(*source_batches)
        harness.job().printing().catch_up()
        return [line.partition(">")[0] for line in capsys.readouterr().out.splitlines()]

    login_events = [
        (1, "a", "fail", 100),
        (1, "a", "fail", 101),
        (2, "b", "success", 102),
    ]
    order_events = [(1, "create", "", 100), (2, "pay", "x", 100)]
    assert run_and_capture_labels(login_events, order_events, [("y", "card", 100)]) == [
        "consecutive"
    ]
    assert run_and_capture_labels(
        [(2, "b", "success", 103)], [(3, "modify", "", 116)]
    ) == ["burst", "timeout"]
    assert run_and_capture_labels([], [], [("z", "card", 106)]) == [
        "no_payment",
        "no_receipt",
    ]
    assert len([*harness.output.glob("results/label=*")]) == 5
    no_receipt_df = harness.job().results().filter("label = 'no_receipt'")
    assert collect_sorted_rows(no_receipt_df, "order_id", "tx_id", "ts") == [
        (2, "x", 100)
    ]


def test_dropped_late_events_are_counted_and_stored(feeder, spark):
    harness = feeder("order_timeouts", lateness="10 seconds")
    harness.deliver([(1, "create", "", 100)])
    harness.land(
        [(2, "create", "", 90), (3, "create", "", 89), (4, "create", "", None)]
    )
    assert collect_sorted_rows(harness.finish(), "order_id") == [(1,), (2,)]
    ledger_rows = collect_sorted_rows(
        harness.job().ledger(), "batch", "rows", "late", "clock"
    )
    assert ledger_rows == [(0, 1, 0, 100), (1, 3, 1, 100), (2, 0, 0, 100)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{harness.output}/late/order_events"), "order_id"
    ) == [(3,)]


def test_rows_dropped_by_spark_watermark_are_counted_as_late(feeder):
    harness = feeder("traffic_board")
    harness.deliver([view(5), view(HOUR + 9)])
    harness.land([view(6), view(7), view(HOUR + 1)])
    assert collect_sorted_rows(harness.finish(), "window_start", "views") == [
        (0, 1),
        (HOUR, 2),
    ]
    assert collect_sorted_rows(harness.job().ledger().groupBy().sum("late")) == [(2,)]


def test_deduplication_counts_all_rows_but_materializes_only_results_and_late_events(
    feeder, monkeypatch
):
    materialized_counts = []
    original_materialize = scratch.materialize

    def materialize_and_count(*arguments):
        df = original_materialize(*arguments)
        materialized_counts.append(df.count())
        return df

    monkeypatch.setattr(scratch, "materialize", materialize_and_count)
    harness = feeder("deduplicate")
    null_event = (None, None, None, None, 50)
    harness.deliver([view(10), view(10), null_event, null_event, view(None), view(100)])
    harness.land([view(10), view(100), view(200)])
    results = collect_sorted_rows(harness.finish(), "user_id", "ts", "seq")
    assert results == [(None, 50, 3), (1, 10, 1), (1, 100, 6), (1, 200, 10)]
    assert collect_sorted_rows(
        harness.spark.read.parquet(f"{harness.output}/late/behavior_events"), "seq"
    ) == [(8,)]
    assert collect_sorted_rows(
        harness.job().ledger().groupBy().sum("rows", "late")
    ) == [(9, 1)]
    assert sum(materialized_counts) == len(results) + 1


def test_immediate_join_quarantines_malformed_lines(feeder, spark):
    harness = feeder("match_payments", immediate=True)
    # The malformed line is synthetic test data.
    assert collect_sorted_rows(
        harness.deliver(["1,pay,a,100", "broken"], ["a,card,101"]), "tx_id"
    ) == [("a",)]
    quarantine_df = spark.read.parquet(f"{harness.output}/quarantine/order_log")
    assert collect_sorted_rows(quarantine_df, "raw_line") == [("broken",)]


@pytest.mark.parametrize("immediate", [False, True])
def test_join_matches_lagging_receipts_and_evicts_expired_state(feeder, immediate):
    harness = feeder("match_payments", immediate=immediate)
    assert (
        collect_sorted_rows(
            harness.deliver(["1,pay,a,100", "2,pay,b,5000"], ["z,card,10"])
        )
        == []
    )
    # After a restart, Spark advances the watermark only once both inputs have received new data.
    matches_df = harness.deliver(["2,pay,b,5001"], ["a,card,105", "c,card,5000"])
    assert collect_sorted_rows(matches_df, "tx_id") == [("a",)]
    harness.deliver(["3,pay,d,6000"], ["e,card,6000"])
    if immediate:
        state_df = harness.spark.read.load(
            f"{harness.output}/checkpoints", "statestore", joinSide="left"
        )
        buffered_payments_df = state_df.select("value.*")
    else:
        buffered_payments_df = harness.table("matching_events").filter(
            "side = 'payment'"
        )
    assert set(collect_sorted_rows(buffered_payments_df, "tx_id")) == {("d",)}


def test_repeated_tx_id_is_matched_one_to_one_across_batches(feeder):
    harness = feeder("reconcile_payments")
    first_result_df = harness.deliver(
        ["1,pay,a,59", "1,pay,a,62", "9,pay,z,66"], ["a,card,61", "y,card,66"]
    )
    assert collect_sorted_rows(first_result_df, "pay_ts", "receipt_ts") == [(59, 61)]
    harness.land([], ["a,card,66"])
    matches_df = harness.finish().filter("tx_id = 'a'")
    assert collect_sorted_rows(matches_df, "pay_ts", "receipt_ts") == [
        (59, 61),
        (62, 66),
    ]


def test_receipt_long_after_payment_stays_matched_across_batches(feeder):
    harness = feeder("reconcile_payments", payment_wait="5 minutes")
    harness.deliver(["1,pay,a,7510", "2,pay,b,7880"], ["a,card,7750", "c,card,7880"])
    harness.deliver(["3,pay,d,7955"], ["e,card,7955"])
    assert collect_sorted_rows(harness.finish().filter("tx_id = 'a'"), "status") == [
        ("matched",)
    ]


def test_new_order_outcome_does_not_rewrite_existing_results(feeder):
    harness = feeder("order_outcomes")
    harness.deliver(
        [(order_id, "create", "", 5) for order_id in range(300)]
        + [(1, "modify", "", 50)]
    )
    assert (
        harness.new_rows_of(
            "results", [(7, "pay", "x", 60), (1, "modify", "", 99)]
        ).count()
        == 1
    )


def test_late_payment_corrects_published_timeout(feeder):
    harness = feeder("order_outcomes")
    first_batch = [
        (1, "create", "", 100),
        (2, "create", "", 125),
        (3, "modify", "", 136),
    ]
    assert collect_sorted_rows(harness.deliver(first_batch), "order_id", "status") == [
        (1, "timeout")
    ]
    harness.land([(1, "pay", "x", 300), (2, "pay", "y", 139), (4, "pay", "z", 301)])
    outcomes = collect_sorted_rows(harness.finish(), "order_id", "status")
    assert outcomes == [(1, "paid_late"), (2, "paid"), (4, "pay_without_create")]


def test_late_event_merges_two_sessions(feeder):
    harness = feeder("user_sessions", lateness="2 hours")
    assert (
        collect_sorted_rows(harness.deliver([view(0), view(3_600), view(5_401)])) == []
    )
    harness.land([view(1_800)])
    assert collect_sorted_rows(harness.finish(), "session_start", "session_end") == [
        (0, 3_600),
        (5_401, 5_401),
    ]


def test_sessionization_splits_large_batch_into_small_tasks(spark, tmp_path):
    row_count = 1_000_000
    partition_bytes_key = "spark.sql.files.maxPartitionBytes"
    columns = (
        "id",
        F.xxhash64("id"),
        F.xxhash64(-F.col("id")),
        F.lit(1),
        F.lit("pv"),
        F.col("id") % 60,
    )
    input_df = (
        spark.range(row_count, numPartitions=1).select(*columns).toDF(*BEHAVIOR.columns)
    )
    input_df.write.parquet(f"{tmp_path}/{BEHAVIOR.table}.parquet")

    def build_session_per_task_job(events_df, output_dir):
        return user_sessions_job(
            events_df.withColumn("user_id", F.spark_partition_id()), output_dir
        )

    with session_settings(
        spark, {partition_bytes_key: "128m", "spark.sql.files.minPartitionNum": "1"}
    ):
        sessions_df = replay(
            spark, str(tmp_path), build_session_per_task_job, BEHAVIOR, deliveries=1
        )
        assert spark.conf.get(partition_bytes_key) == "128m"
    events_per_task = [
        event_count for (event_count,) in collect_sorted_rows(sessions_df, "events")
    ]
    assert sum(events_per_task) == row_count and max(events_per_task) < row_count / 3


@pytest.mark.parametrize(
    ("name", "row"), [("live_visitors", view), ("bitmap_visitors", view_line)]
)
def test_visitor_counts_update_while_window_is_open(feeder, name, row):
    harness = feeder(name)
    assert collect_sorted_rows(
        harness.deliver([row(10, user=1), row(11, user=1)]), "visitors"
    ) == [(1,)]
    assert collect_sorted_rows(
        harness.deliver([row(12, user=1), row(13, user=2)]), "visitors"
    ) == [(2,)]


def test_bitmap_state_is_bounded_by_bitmap_size(feeder):
    harness = feeder("bitmap_visitors", bits=128)
    counts_df = harness.deliver(
        [view_line(10, user=user_id) for user_id in range(5_000)]
    )
    assert collect_sorted_rows(counts_df, "visitors") == [(128,)]
    assert harness.table("bitmaps").count() == 2


def test_bitmap_state_appends_only_new_bits_and_evicts_closed_windows(feeder):
    harness = feeder("bitmap_visitors")
    harness.deliver([view_line(10, user=user_id) for user_id in range(50)])
    assert (
        harness.new_rows_of(
            "bitmaps", [view_line(11, user=7), view_line(11, user=99)]
        ).count()
        == 1
    )
    assert collect_sorted_rows(harness.deliver([view_line(HOUR)])) == [
        (0, HOUR, 51),
        (HOUR, 2 * HOUR, 1),
    ]
    assert collect_sorted_rows(harness.table("bitmaps"), "window_start") == [(HOUR,)]


@pytest.mark.parametrize(
    ("name", "parameters"),
    [
        ("bitmap_visitors", {"bits": 1_000}),
        ("hot_items", {"n": 0}),
        ("hot_items", {"slide": "0 seconds"}),
        ("order_timeouts", {"within": "soon"}),
        ("takeover_alerts", {"failures": 0}),
        ("page_views", {"lateness": "-1 second"}),
        ("match_payments", {"lower": "6 seconds"}),
    ],
)
def test_rejects_invalid_parameters_before_job_starts(feeder, name, parameters):
    with pytest.raises(ValueError):
        feeder(name, **parameters).job()


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_empty_before_first_run(feeder, name):
    assert feeder(name).job().results().isEmpty()


def test_views_for_closed_window_go_to_side_output(feeder, spark):
    harness = feeder("late_views", lateness="60 seconds")
    assert collect_sorted_rows(harness.deliver([view(HOUR), view(2 * HOUR + 59)])) == []
    closed_windows_df = harness.deliver(
        [view(HOUR + 1), (1, 10, 100, "buy", 2 * HOUR + 60)]
    )
    assert collect_sorted_rows(closed_windows_df) == [(HOUR, 2 * HOUR, 2, 2, 0)]
    harness.land([view(HOUR + 2), view(5), view(2 * HOUR)])
    assert collect_sorted_rows(harness.finish()) == [
        (0, HOUR, 1, 0, 1),
        (HOUR, 2 * HOUR, 3, 2, 1),
        (2 * HOUR, 3 * HOUR, 2, 2, 0),
    ]
    side_output_df = spark.read.parquet(f"{harness.output}/late/behavior_events")
    assert collect_sorted_rows(side_output_df, "ts") == [(5,), (HOUR + 2,)]


def test_replay_preserves_view_totals_and_does_not_overcount_late_views(spark, odd_dir):
    result_df = traffic_queries.late_views_stream(spark, odd_dir)
    totals_df = result_df.selectExpr(
        "window_start", "window_end", "counted_views + late_views AS views"
    )
    assert_matches_sql(totals_df, traffic_queries.PAGE_VIEWS_SQL, odd_dir)
    max_late_counts_sql = f"""
        SELECT epoch(window_end), count(*) FILTER (seq > (
            SELECT min(seq) FROM behavior_events WHERE epoch_s >= epoch(window_end) + 60))
        FROM ({traffic_queries.VIEWS_SQL}) GROUP BY 1
    """
    max_late_counts = dict(connect_duckdb(odd_dir).sql(max_late_counts_sql).fetchall())
    late_counts = collect_sorted_rows(result_df, "window_end", "late_views")
    assert all(
        views <= max_late_counts[window_end] for window_end, views in late_counts
    )
    assert any(views for _, views in late_counts)


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    ("name", "rows", "column", "expected"),
    [
        ("live_visitors", [view(10, user=1), view(11, user=2)], "visitors", [(2,)]),
        (
            "order_timeouts",
            [(1, "create", "", 5), (2, "create", "", 99)],
            "order_id",
            [(1,), (2,)],
        ),
    ],
)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    feeder, monkeypatch, name, rows, column, expected, committed
):
    original_commit = TableStore._commit

    def crash_on_commit(store, pending_commit):
        if committed:
            original_commit(store, pending_commit)
        raise OSError("made-up crash")

    harness = feeder(name)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(TableStore, "_commit", crash_on_commit)
        harness.deliver(rows)
    assert collect_sorted_rows(harness.finish(), column) == expected


def test_rejects_checkpoints_older_than_results(feeder):
    harness = feeder("live_visitors")
    with harness.job().tables.step(batch=5):
        pass
    with pytest.raises(StreamingQueryException, match="older than its results"):
        harness.deliver([view(10)])


def test_micro_batches_clean_up_scratch_directories(feeder, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: f"{tmp_path}/shared")
    feeder("live_visitors").deliver([view(10)])
    assert [*(tmp_path / "shared").iterdir()] == []


def test_immediate_join_finds_all_matches_in_multi_batch_replay(spark, odd_dir):
    build_job, sources = STREAMS["match_payments"]
    result_df = replay(
        spark, odd_dir, partial(build_job, immediate=True), *sources, deliveries=3
    )
    assert_matches_sql(result_df, payment_queries.MATCH_PAYMENTS_IN_LOGS_SQL, odd_dir)


def test_tumbling_window_analyses_run_on_any_watermarked_stream(spark, tmp_path):
    write_table(
        tmp_path / "in" / "0.parquet",
        BEHAVIOR.table,
        [(1, *view(5)), (2, *view(9_000))],
    )
    events_df = BEHAVIOR.stream(spark, str(tmp_path / "in"))
    counts_df = page_views(events_df.withWatermark("ts", "1 second"))
    writer = counts_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (0, HOUR, 1)
    ]
