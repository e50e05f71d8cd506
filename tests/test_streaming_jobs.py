"""Verify exact streaming results despite out-of-order events, batch boundaries and restarts."""

from collections import defaultdict
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from storepulse.analyses import journeys as journey_analyses
from storepulse.analyses import logins as login_analyses
from storepulse.analyses import orders as order_analyses
from storepulse.analyses import payments as payment_analyses
from storepulse.cli import STREAMS
from storepulse.queries import (
    items,
    journeys,
    loads,
    logins,
    marketing,
    models,
    monitoring,
    orders,
    payments,
    traffic,
)
from storepulse.sources.logs import ACCESS_LOG, Log
from storepulse.streaming.replay import replay
from tests.odd_tables import MIDNIGHT, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    run_cases_concurrently,
    write_table,
    write_tables,
)

LATENESS_S = 6
# Each input batch ends during a burst of events, just after the watermark passes a minute boundary.
DELIVERY_ENDS = [MIDNIGHT + LATENESS_S + 7, MIDNIGHT + 3_600 + LATENESS_S + 7]

EXPECTED_SQL = {
    "hot_items": items.HOT_ITEMS_IN_LOG_SQL,
    "hot_pages": items.HOT_PAGES_SQL,
    "page_views": traffic.PAGE_VIEWS_IN_LOG_SQL,
    "unique_visitors": traffic.UNIQUE_VISITORS_IN_LOG_SQL,
    "bitmap_visitors": traffic.BITMAP_VISITORS_IN_LOG_SQL,
    "live_visitors": traffic.VISITORS_AND_LAST_VIEW_SQL,
    "approx_visitors": f"""
        SELECT window_start, window_end, count(*) AS views, count(DISTINCT user_id) AS visitors
        FROM ({traffic.USER_VIEWS_SQL}) GROUP BY ALL
    """,
    "traffic_board": traffic.TRAFFIC_BOARD_SQL,
    "deduplicate": monitoring.DISTINCT_BEHAVIOR_SQL,
    "user_sessions": journeys.USER_SESSIONS_SQL,
    "abandoned_carts": journeys.CART_OUTCOMES_SQL,
    "channel_counts": marketing.CHANNEL_COUNTS_SQL,
    "login_bursts": logins.LOGIN_FAILURE_BURSTS_SQL,
    "consecutive_failures": logins.CONSECUTIVE_LOGIN_FAILURES_SQL,
    "takeover_alerts": logins.TAKEOVER_ALERTS_SQL,
    "login_anomalies": models.LOGIN_ANOMALY_SCORES_SQL,
    "order_timeouts": orders.ORDER_TIMEOUTS_SQL,
    "order_outcomes": orders.ORDER_OUTCOMES_SQL,
    "match_payments": payments.MATCH_PAYMENTS_IN_LOGS_SQL,
    "reconcile_payments": payments.RECONCILE_PAYMENTS_IN_LOGS_SQL,
    "reconcile_interval": payments.RECONCILE_INTERVAL_SQL,
}


def build_deliveries(source, odd_dir):
    """Group source rows into input batches, delaying each row by up to the allowed lateness."""
    rows = generate_edge_case_tables()[source.table]
    if isinstance(source, Log):
        event_time_sql = f"SELECT seq, epoch(ts) FROM ({loads.REQUESTS_SQL})"
        if source is not ACCESS_LOG:
            event_time_sql = loads.with_log_sources(
                f"SELECT seq, epoch_s FROM {source.feed.table}", source
            )
        event_time_by_seq = dict(connect_duckdb(odd_dir).sql(event_time_sql).fetchall())
        event_times = [event_time_by_seq.get(row[0], 0) for row in rows]
    else:
        units_per_second = 1_000 if source.epoch_column == "epoch_ms" else 1
        event_times = [(row[-1] or 0) / units_per_second for row in rows]
    rng, batches = Random(1), defaultdict(list)
    for row, event_time in zip(rows, event_times):
        arrival_time = event_time + rng.randint(0, LATENESS_S)
        batches[sum(cutoff < arrival_time for cutoff in DELIVERY_ENDS)].append(row)
    return batches


def run_with_restarts(spark, odd_dir, job_dir, name):
    build_job, sources = STREAMS[name]
    batches_by_source = {
        source: build_deliveries(source, odd_dir) for source in sources
    }
    for batch_index in range(len(DELIVERY_ENDS) + 1):
        for source in sources:
            path = job_dir / source.table / f"{batch_index}.parquet"
            write_table(path, source.table, batches_by_source[source][batch_index])
        streams = [
            source.stream(spark, str(job_dir / source.table)) for source in sources
        ]
        job = build_job(
            *streams, str(job_dir / "output"), lateness=f"{LATENESS_S} seconds"
        )
        if batch_index == len(DELIVERY_ENDS):
            job.end_input()
        job.catch_up()
    return job


@pytest.fixture(scope="module")
def finished_jobs(request, spark, odd_dir, tmp_path_factory):
    jobs_dir = tmp_path_factory.mktemp("jobs")
    return run_cases_concurrently(
        request,
        "name",
        lambda name: run_with_restarts(spark, odd_dir, jobs_dir / name, name),
    )


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_restarted_job_matches_reference_sql(spark, odd_dir, finished_jobs, name):
    _, sources = STREAMS[name]
    job = finished_jobs[name].result()
    assert assert_matches_sql(job.results(), EXPECTED_SQL[name], odd_dir) > 0
    input_counts_df = job.ledger().groupBy("input").agg(F.sum("rows"), F.sum("late"))
    assert collect_sorted_rows(input_counts_df) == [
        (s.table, len(generate_edge_case_tables()[s.table]), 0) for s in sources
    ]
    if "status" in job.results().columns and name != "order_outcomes":
        partitions = {path.name for path in Path(job.output, "results").iterdir()}
        assert partitions == {
            f"status={status}"
            for (status,) in collect_sorted_rows(job.results(), "status")
        }
        assert len(partitions) > 1
    for log in (source for source in sources if isinstance(source, Log)):
        quarantine_df = spark.read.parquet(f"{job.output}/quarantine/{log.table}").drop(
            "batch"
        )
        if log is ACCESS_LOG:
            rejected_sql = (
                f"FROM access_log ANTI JOIN ({loads.REQUESTS_SQL}) USING (seq)"
            )
            assert (
                assert_matches_sql(quarantine_df.drop("reason"), rejected_sql, odd_dir)
                > 0
            )
            continue
        rejected_sql = f"{loads.REJECTED_LINES_SQL} AND log_name = '{log.table}'"
        labeled_df = quarantine_df.select(F.lit(log.table).alias("log_name"), "*")
        assert assert_matches_sql(labeled_df, rejected_sql, odd_dir) > 0


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write synthetic events for always-active keys so that patterns span every batch boundary."""
    rng = Random(2)

    def generate_events(*event_types):
        key_times = (
            (key, rng.randrange(420)) for key in range(40) for _ in range(20 + 10 * key)
        )
        return [
            (seq, key, rng.choice(event_types), ts)
            for seq, (key, ts) in enumerate(key_times)
        ]

    order_events = generate_events("create", "pay", "modify")
    receipt_events = generate_events("card")
    login_events = generate_events("fail", "fail", "fail", "success")
    behavior_events = generate_events("cart", "cart", "cart", "pv", "buy")
    tables = {
        "behavior_events": [
            (seq, key, seq % 9, 1, kind, ts) for seq, key, kind, ts in behavior_events
        ],
        "login_events": [
            (seq, key, "ip", kind, ts) for seq, key, kind, ts in login_events
        ],
        "order_events": [
            (seq, key, kind, str(key), ts) for seq, key, kind, ts in order_events
        ],
        "receipt_events": [
            (seq, str(key), kind, ts) for seq, key, kind, ts in receipt_events
        ],
        "order_log": [
            (seq, "log", f"{key},{kind},{key},{ts}")
            for seq, key, kind, ts in order_events
        ],
        "receipt_log": [
            (seq, "log", f"{key},{kind},{ts}") for seq, key, kind, ts in receipt_events
        ],
    }
    return write_tables(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture(scope="module")
def replayed(request, spark, busy_dir):
    def replay_in_batches(name):
        build_job, sources = STREAMS[name]
        return replay(spark, busy_dir, build_job, *sources, deliveries=4)

    return run_cases_concurrently(request, "name", replay_in_batches)


@pytest.mark.parametrize(
    "name",
    [
        "login_bursts",
        "consecutive_failures",
        "takeover_alerts",
        "order_timeouts",
        "match_payments",
        "reconcile_payments",
        "reconcile_interval",
    ],
)
def test_detects_patterns_across_batch_boundaries(busy_dir, replayed, name):
    assert assert_matches_sql(replayed[name].result(), EXPECTED_SQL[name], busy_dir) > 0


LONG_WAITS = {
    "login_bursts": (login_analyses.login_failure_bursts, {"within": "2 minutes"}),
    "consecutive_failures": (
        login_analyses.consecutive_login_failures,
        {"within": "3 minutes"},
    ),
    "takeover_alerts": (login_analyses.takeover_alerts, {"within": "3 minutes"}),
    "order_timeouts": (order_analyses.order_timeouts, {"within": "100 seconds"}),
    "abandoned_carts": (journey_analyses.cart_outcomes, {"within": "100 seconds"}),
    "match_payments": (payment_analyses.match_payments, {"lower": "-100 seconds"}),
    "reconcile_interval": (
        payment_analyses.reconcile_interval,
        {"lower": "90 seconds", "upper": "2 minutes"},
    ),
    "reconcile_payments": (
        payment_analyses.reconcile_payments,
        {"payment_wait": "5 minutes", "receipt_wait": "3 minutes"},
    ),
}


@pytest.fixture(scope="module")
def with_long_waits(request, spark, busy_dir):
    def run_streaming_and_batch(name):
        (build_job, sources), (analysis, time_bounds) = STREAMS[name], LONG_WAITS[name]
        stream_options = (
            {"slice_length": "7 seconds"} if name == "abandoned_carts" else {}
        )
        replayed_df = replay(
            spark,
            busy_dir,
            partial(build_job, **time_bounds, **stream_options),
            *sources,
            deliveries=6,
        )
        tables = ((source, source.load(spark, busy_dir)) for source in sources)
        batch_df = analysis(
            *(s.events(df) if isinstance(s, Log) else df for s, df in tables),
            **time_bounds,
        )
        return collect_sorted_rows(replayed_df, *batch_df.columns), collect_sorted_rows(
            batch_df
        )

    return run_cases_concurrently(request, "name", run_streaming_and_batch)


@pytest.mark.parametrize("name", LONG_WAITS)
def test_streaming_matches_batch_when_time_bounds_span_micro_batches(
    with_long_waits, name
):
    streaming_rows, batch_rows = with_long_waits[name].result()
    assert streaming_rows == batch_rows != []
