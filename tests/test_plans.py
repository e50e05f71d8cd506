"""Test table-writing jobs with reruns, late data and interruptions. Bad lines are synthetic."""

from contextlib import contextmanager

import pytest

from storepulse.analyses.orders import order_timeouts
from storepulse.plans import ledger
from storepulse.plans.backfill import ANALYSES, backfill
from storepulse.plans.hourly_traffic import HourlyTraffic
from storepulse.plans.ingest import MalformedLineError, ingest_log, load_valid_files
from storepulse.plans.ledger import TransactionLedger
from storepulse.plans.new_visitors import NewVisitors
from storepulse.plans.order_state import OrderStates
from storepulse.plans.verdict_repair import AUDIT_TABLE, VERDICTS_TABLE, repair_verdicts
from storepulse.plans.visitor_sketches import VisitorSketches
from storepulse.sources.feeds import BEHAVIOR, ORDERS, RECEIPTS
from storepulse.sources.logs import BEHAVIOR_LOG, LOGS, ORDER_LOG, RECEIPT_LOG
from storepulse.sources.text_files import read_text_lines
from storepulse.storage.tables import TableStore
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_events_df,
    make_log_lines_df,
    collect_sorted_rows,
    session_settings,
    write_table,
)

DAY = 86_400
TRAFFIC_ANALYSES = [
    "page_views",
    "unique_visitors",
    "bitmap_visitors",
    "running_unique_visitors",
]


@contextmanager
def stopped_before_commit():
    def interrupt_commit(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "_commit", interrupt_commit)
        yield


def list_folders(path, pattern):
    return sorted(entry.name for entry in path.glob(pattern))


def test_reingesting_files_is_idempotent(spark, tmp_path):
    first_lines = ["a,card,5", "a,card,5", "broken"]
    ingest_log(RECEIPT_LOG, make_log_lines_df(spark, first=first_lines), str(tmp_path))
    all_lines_df = make_log_lines_df(spark, first=first_lines, second=[f"b,card,{DAY}"])
    ingested_df = ingest_log(RECEIPT_LOG, all_lines_df, str(tmp_path))
    assert collect_sorted_rows(ingested_df, "file_name", "seq") == [
        ("first", 1),
        ("first", 2),
        ("second", 1),
    ]
    assert list_folders(tmp_path, "receipt_log/*=*") == [
        f"event_date=1970-01-0{day}" for day in (1, 2)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (3, "first", "broken", "receipt_log", "too_few_fields")
    ]


@pytest.mark.parametrize("log", LOGS, ids=lambda log: log.table)
def test_text_files_load_once_regardless_of_name_or_split_size(spark, tmp_path, log):
    lines = [line for _, _, line in generate_edge_case_tables()[log.table]]

    def add_host_and_load(host):
        (tmp_path / "logs" / host).mkdir(parents=True)
        (tmp_path / "logs" / host / "same.log").write_text("\n".join(lines) + "\n")
        ingested_df = ingest_log(
            log, read_text_lines(spark, f"{tmp_path}/logs"), f"{tmp_path}/out"
        )
        return (
            ingested_df.count(),
            spark.read.parquet(f"{tmp_path}/out/quarantine").count(),
        )

    loaded_count, quarantined_count = add_host_and_load("a")
    assert loaded_count + quarantined_count == len(lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert add_host_and_load("b") == (2 * loaded_count, 2 * quarantined_count)


def test_hourly_traffic_distinguishes_files_with_same_name(spark, tmp_path):
    table = HourlyTraffic(spark, f"{tmp_path}/out")
    for user in (1, 2, 2):
        (folder := tmp_path / f"host{user}").mkdir(exist_ok=True)
        (folder / f"{BEHAVIOR_LOG.table}.csv").write_text(f"{user},10,7,pv,5")
        table.apply(read_text_lines(spark, str(folder)))
    assert collect_sorted_rows(table.read()) == [(0, 7, 2, 2)]


def test_strict_ingest_fails_before_writing(spark, tmp_path):
    lines_df = make_log_lines_df(spark, first=["a,card,5", "a,card,x", "broken"])
    with pytest.raises(MalformedLineError, match="first, seq 2: bad_number"):
        ingest_log(RECEIPT_LOG, lines_df, str(tmp_path), strict=True)
    assert list_folders(tmp_path, "*") == []


def test_rejected_file_loads_after_correction(spark, tmp_path):
    def load_files(**files):
        manifest_df = load_valid_files(
            {RECEIPT_LOG: make_log_lines_df(spark, **files)}, str(tmp_path)
        )
        return collect_sorted_rows(
            manifest_df, "file_name", "first_bad_seq", "status", "loaded_rows"
        )

    valid_entry = ("good", None, "loaded", 1)
    assert load_files(good=["a,card,5"], bad=["b,card,6", ""]) == [
        ("bad", 2, "refused", 0),
        valid_entry,
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/receipt_log"), "tx_id"
    ) == [("a",)]
    assert load_files(bad=["b,card,6", "c,card,7"]) == [
        ("bad", None, "loaded", 2),
        valid_entry,
    ]


def test_hourly_traffic_handles_late_data_replay_and_interruption(spark, tmp_path):
    first_lines = ["1,10,7,pv,5", "2,10,7,pv,3600"]
    second_batch_df = make_log_lines_df(
        spark, first=first_lines, late=["01,10,7,pv,6", "3,10,7,pv,7", "broken"]
    )
    HourlyTraffic(spark, str(tmp_path)).apply(
        make_log_lines_df(spark, first=first_lines)
    )
    second_hour_files = (
        TableStore(spark, str(tmp_path)).read("traffic", ["3600"]).inputFiles()
    )
    with stopped_before_commit():
        HourlyTraffic(spark, str(tmp_path)).apply(second_batch_df)

    table = HourlyTraffic(spark, str(tmp_path))
    assert collect_sorted_rows(table.read()) == [(0, 7, 1, 1), (3_600, 7, 1, 1)]
    table.apply(second_batch_df)
    assert collect_sorted_rows(table.read()) == [(0, 7, 3, 2), (3_600, 7, 1, 1)]
    assert second_hour_files and {*second_hour_files} < {*table.read().inputFiles()}
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "raw_line"
    ) == [("broken",)]


def test_order_states_ignore_replayed_batches_and_keep_latest_state(spark, tmp_path):
    rows = [
        (1, "pay", "b", 20),
        (1, "refund", "b", 30),
        (1, "create", "", 5),
        (1, "pay", "a", 10),
    ]
    events_df = make_events_df(spark, ORDERS, rows)
    early_df = events_df.filter("seq <= 2")
    late_df = events_df.filter("seq > 2")
    OrderStates(spark, str(tmp_path)).apply(early_df)
    with stopped_before_commit():
        OrderStates(spark, str(tmp_path)).apply(late_df)
    states = OrderStates(spark, str(tmp_path))
    for batch_df in (late_df, early_df):
        states.apply(batch_df)
    assert collect_sorted_rows(states.read()) == [(1, 5, 10, "a", "refund", 30, 4)]


def test_small_order_batch_does_not_rewrite_existing_files(spark, tmp_path):
    events_df = make_events_df(
        spark, ORDERS, [(order % 999, "create", "", 5) for order in range(1_000)]
    )
    states = OrderStates(spark, str(tmp_path))
    states.apply(events_df.filter("seq < 1000"))
    files_before = {*states.read().inputFiles()}
    states.apply(events_df)
    files_after = {*states.read().inputFiles()}
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )
    assert collect_sorted_rows(states.read().filter("events > 1"), "order_id") == [(0,)]


def test_order_states_apply_ingested_files_incrementally(spark, tmp_path):
    states = OrderStates(spark, f"{tmp_path}/states")
    for files in ({"b": ["1,create,,5", "1,pay,x,6"]}, {"a": ["2,create,,7"]}):
        ingest_log(ORDER_LOG, make_log_lines_df(spark, **files), str(tmp_path))
        states.apply(ORDERS.read(spark, f"{tmp_path}/order_log"))
    assert collect_sorted_rows(states.read(), "order_id", "last_ts", "events") == [
        (1, 6, 2),
        (2, 7, 1),
    ]


def test_verdict_repair_matches_batch_result_and_is_idempotent(spark, tmp_path):
    on_time_events = [(1, "create", "", 0), (2, "create", "", 0), (3, "create", "", 0)]
    late_events = [(1, "pay", "x", 5), (2, "modify", "", 5), (4, "create", "", 0)]
    history_df = make_events_df(spark, ORDERS, on_time_events + late_events)
    live_df = order_timeouts(history_df.filter("seq <= 3"))
    with stopped_before_commit():
        repair_verdicts(history_df, str(tmp_path), live=live_df)
    corrections = collect_sorted_rows(
        repair_verdicts(history_df, str(tmp_path), live=live_df), "order_id", "action"
    )
    assert corrections == [(1, "replace"), (2, "withdraw"), (4, "add")]
    for live_input in (None, live_df):
        assert repair_verdicts(history_df, str(tmp_path), live=live_input).isEmpty()
        store = TableStore(spark, str(tmp_path))
        assert collect_sorted_rows(store.read(VERDICTS_TABLE)) == collect_sorted_rows(
            order_timeouts(history_df)
        )
        assert (
            collect_sorted_rows(store.read(AUDIT_TABLE), "order_id", "action")
            == corrections
        )


def test_daily_close_joins_only_recurring_settled_ids(spark, tmp_path, monkeypatch):
    joined_ids, original_screen = [], ledger.screen

    def spy_screen(*args):
        split_dfs = original_screen(*args)
        joined_ids.extend(collect_sorted_rows(split_dfs[0]))
        return split_dfs

    monkeypatch.setattr(ledger, "screen", spy_screen)
    payments = [(1, "pay", str(tx), 0) for tx in range(500)] + [(1, "pay", "7", DAY)]
    receipts = [(str(tx), "card", 0) for tx in range(500)]
    tx_ledger = TransactionLedger(spark, str(tmp_path))
    tx_ledger.apply(
        make_events_df(spark, ORDERS, payments),
        make_events_df(spark, RECEIPTS, receipts),
    )
    assert joined_ids == [("7",)] and tx_ledger.read().isEmpty()


def test_daily_close_is_incremental_and_idempotent(spark, tmp_path):
    def close_day(day, paid, received):
        tx_ledger = TransactionLedger(spark, str(tmp_path))
        tx_ledger.apply(
            make_events_df(spark, ORDERS, [(1, "pay", tx, day * DAY) for tx in paid]),
            make_events_df(
                spark, RECEIPTS, [(tx, "card", day * DAY) for tx in received]
            ),
        )
        return collect_sorted_rows(
            tx_ledger.read().selectExpr(
                "day(close_date) - 1 AS day", "tx_id", "age_days"
            )
        )

    assert close_day(0, paid="abc", received="c") == [(0, "a", 0), (0, "b", 0)]
    expected = [(0, "a", 0), (0, "b", 0), (2, "b", 2), (2, "d", 0)]
    assert close_day(2, paid="c", received="ad") == expected
    assert close_day(2, paid="c", received="ad") == expected


def test_new_visitors_are_detected_with_filter_smaller_than_raw_ids(spark, tmp_path):
    def apply_visits(day, start_id, end_id):
        views_df = spark.range(start_id, end_id).selectExpr(
            "xxhash64(id) AS user_id",
            "'pv' AS behavior",
            f"timestamp_seconds({day * DAY}) AS ts",
        )
        new_visitors = NewVisitors(spark, str(tmp_path))
        new_visitors.apply(views_df)
        return collect_sorted_rows(new_visitors.read(), "visitors", "new_visitors")

    assert (
        apply_visits(0, 0, 100_000)
        == apply_visits(0, 0, 100_000)
        == [(100_000, 100_000)]
    )
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.glob("filter/**/*.parquet"))
        < 600_000
    )
    assert apply_visits(1, 95_000, 105_000)[0] == (10_000, pytest.approx(4_975, abs=25))


def test_visitor_sketches_deduplicate_users_across_batches(spark, tmp_path):
    sketches = VisitorSketches(spark, str(tmp_path))
    for users in ([1, 2], [2, 3]):
        sketches.apply(
            make_events_df(spark, BEHAVIOR, [(user, 1, 1, "pv", 0) for user in users])
        )
    assert collect_sorted_rows(sketches.read(), "visitors") == [(3,)] * 4


def test_backfill_overwrites_results_atomically(spark, small_dir, tmp_path):
    def run_backfill(size):
        names = ["page_views", "order_timeouts"]
        parameters = {"page_views": {"size": size}}
        return dict(
            collect_sorted_rows(
                backfill(spark, small_dir, str(tmp_path), names, parameters)
            )
        )

    hourly_counts = run_backfill("1 hour")
    assert list_folders(tmp_path, "order_timeouts/*/*=*") == [
        "status=success",
        "status=timeout",
    ]
    with stopped_before_commit():
        run_backfill("1 day")
    assert (
        TableStore(spark, str(tmp_path)).read("page_views").count()
        == hourly_counts["page_views"]
    )
    daily_counts = run_backfill("1 day")
    assert daily_counts["order_timeouts"] == hourly_counts["order_timeouts"]
    assert 0 < daily_counts["page_views"] < hourly_counts["page_views"]


EDGE_CASE_VIEWS = [
    (9, 1, 1, 1, "pv", 10),
    (2, 1, None, None, "pv", 10),
    (3, 2, 1, 1, "pv", 10),
    (1, 2, 1, 1, "pv", 2_000),
    (4, -3, 1, 1, "pv", -1),
    (5, None, 1, 1, "pv", 5),
    (6, None, 1, 1, "pv", DAY),
    (7, 4, 1, 1, "pv", None),
    (8, 5, 1, 1, None, 10),
    (10, 6, 1, 1, "PV", 10),
]


@pytest.mark.parametrize(
    ("rows", "parameters"),
    [
        (2 * EDGE_CASE_VIEWS, {}),
        (EDGE_CASE_VIEWS, {"unique_visitors": {"size": "10 minutes"}}),
        ([], {}),
    ],
    ids=["repeated", "another size", "empty"],
)
def test_backfill_shares_view_aggregation_across_analyses_with_same_windows(
    spark, tmp_path, tiny_chunks, monkeypatch, rows, parameters
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    write_table(f"{data_dir}/behavior_events.parquet", "behavior_events", rows)
    analyses_scanning_events = set()
    original_replace = TableStore.replace

    def spy_replace(store, name, result, split_by):
        if any("behavior_events" in path for path in result.inputFiles()):
            analyses_scanning_events.add(name)
        return original_replace(store, name, result, split_by)

    monkeypatch.setattr(TableStore, "replace", spy_replace)
    backfill(spark, data_dir, output_dir, TRAFFIC_ANALYSES, parameters)
    for name in TRAFFIC_ANALYSES:
        expected_df = ANALYSES[name].compute(
            BEHAVIOR.load(spark, data_dir), **parameters.get(name, {})
        )
        assert collect_sorted_rows(
            TableStore(spark, output_dir).read(name)
        ) == collect_sorted_rows(expected_df)
    assert analyses_scanning_events == {"running_unique_visitors", *parameters}


@pytest.mark.parametrize(
    ("names", "parameters", "complaint"),
    [
        (["page_views", "page_vews"], {}, "unknown analyses"),
        (
            ["page_views", "hot_items"],
            {"hot_items": {"slide": "soon"}},
            "not a duration",
        ),
        (["page_views"], {"page_views": {"size": "-1 hour"}}, "must be positive"),
        (["page_views"], {"page_views": {"slide": "1 hour"}}, "unknown parameters"),
        (["page_views"], {"page_views": {"firsts": None}}, "unknown parameters"),
        (["page_views"], {"hot_items": {"n": 5}}, "not run"),
    ],
)
def test_backfill_rejects_invalid_arguments_before_writing(
    spark, small_dir, tmp_path, names, parameters, complaint
):
    with pytest.raises(ValueError, match=complaint):
        backfill(spark, small_dir, str(tmp_path), names, parameters)
    assert list_folders(tmp_path, "*") == []


def test_backfill_rejects_schema_mismatch(spark, tmp_path):
    write_table(tmp_path / "data" / "behavior_events.parquet", "login_events", [])
    with pytest.raises(ValueError, match="item_id should be bigint but is missing"):
        backfill(spark, f"{tmp_path}/data", f"{tmp_path}/output", ["page_views"])
    assert list_folders(tmp_path, "*") == ["data"]
