"""Test the physical plan properties that the analyses need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from storepulse.operators import sequences
from storepulse.operators.lookup import lookup
from storepulse.operators.patterns import funnel
from storepulse.operators.sequences import Sequences, previous_row
from storepulse.queries import items, logins, marketing, orders, payments, traffic
from tests.support import collect_sorted_rows, session_settings


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        items.hot_items,
        traffic.bitmap_visitors,
        traffic.running_unique_visitors,
        traffic.sliding_unique_visitors,
        marketing.channel_counts,
        marketing.channel_audience_overlap,
        logins.login_failure_bursts,
        payments.match_payments,
        payments.reconcile_payments,
        payments.receipts_without_payment,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    plan_of, tiny_chunks, query
):
    assert not re.findall(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        traffic.page_views,
        logins.login_failure_bursts,
        logins.consecutive_login_failures,
        orders.order_timeouts,
        payments.reconcile_payments,
        payments.transaction_timeline,
    ],
)
def test_plan_has_one_shuffle(plan_of, query):
    assert count_shuffles(plan_of(query)) == 1


def test_burst_detection_uses_one_scan_and_one_sort(plan_of):
    nodes = re.findall(
        r"^\(\d+\) (\w+)", plan_of(logins.login_failure_bursts), re.MULTILINE
    )
    assert [nodes.count(node) for node in ("Scan", "Sort", "SortAggregate")] == [
        1,
        1,
        0,
    ]


@pytest.mark.parametrize(("limit", "broadcasts"), [(1 << 20, 2), (100, 0)])
def test_chunk_boundaries_and_carryover_rows_are_broadcast_only_if_small(
    spark, tiny_chunks, monkeypatch, capsys, limit, broadcasts
):
    monkeypatch.setattr(sequences, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(60).selectExpr("repeat(id % 2, 1000) AS key", "id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(limit)}):
        scanned_df = (
            Sequences.of(df, ["key"], ["id"]).scan(before=previous_row("id")).rows
        )
        scanned_df.explain()
        assert capsys.readouterr().out.count("BroadcastHashJoin") == broadcasts
        actual = collect_sorted_rows(
            scanned_df.where("id > 1").selectExpr("id", "before.id AS before")
        )
    assert set(actual) == {(row_id, row_id - 2) for row_id in range(2, 60)}


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(traffic.page_views)
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<behavior:string,epoch_s:bigint>" in plan


def test_ranking_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of(items.rising_items))


def test_skewed_lookup_uses_adaptive_skew_join(spark, capsys):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(100_000).selectExpr("if(id % 10 = 0, id, -1) AS key", "id")
    with session_settings(spark, skew_join_settings):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"]).agg(
            F.max("id"), F.max("count")
        )
        assert joined_df.collect() == [(99_999, 90_000)]
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_funnel_deduplicates_rows_but_sequences_keep_duplicates(
    spark, tiny_chunks, monkeypatch
):
    df = spark.range(300).selectExpr("0 AS key", "least(id, 9) AS at")
    assert Sequences.of(df, ["key"], ["at"]).rows.count() == 300

    captured_dfs, original_of = [], Sequences.of
    monkeypatch.setattr(
        Sequences,
        "of",
        lambda *args: captured_dfs.append(args[0]) or original_of(*args),
    )
    funnel(df, ["key"], {"seen": F.lit(True)}, time="at")
    assert captured_dfs[0].count() == 10


def test_long_window_ranges_are_spread_across_partitions(spark, small_dir):
    partition_counts_df = (
        marketing.channel_counts(spark, small_dir)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 4
