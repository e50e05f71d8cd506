"""Evaluate the models on held-out data and check for data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storepulse.models import anomalies, forecast, propensity, recommendations, takeover
from storepulse.models.training import with_epoch_day
from storepulse.queries import models
from storepulse.queries.traffic import USER_VIEWS_SQL, VIEWS_SQL
from storepulse.sources.feeds import BEHAVIOR, LOGINS, load_account_reviews
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_events_df,
    collect_sorted_rows,
)

DAY = 86_400


def area_under_curve(scores_and_labels):
    scores, labels = map(np.array, zip(*scores_and_labels))
    num_positives = labels.sum()
    ranks = pd.Series(scores).rank()
    u_statistic = ranks[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def perturb_last_day(events_df):
    dated_df, last_day = with_epoch_day(events_df)
    return dated_df.where((F.col("day") < last_day) | (F.col("user_id") % 2 == 0)).drop(
        "day"
    )


def test_propensity_meets_auc_threshold_without_leakage(spark, medium_dir):
    result_df = models.purchase_propensity(spark, medium_dir)
    assert area_under_curve(collect_sorted_rows(result_df, "score", "bought")) >= 0.75
    perturbed_result_df = propensity.purchase_propensity(
        perturb_last_day(BEHAVIOR.load(spark, medium_dir))
    )
    scores = dict(collect_sorted_rows(result_df, "user_id", "score"))
    assert dict(
        collect_sorted_rows(perturbed_result_df, "user_id", "score")
    ) == pytest.approx(scores)


def test_takeover_model_meets_auc_threshold_without_label_leakage(spark, medium_dir):
    result_df = models.account_takeover_model(spark, medium_dir)
    reviews_df = load_account_reviews(spark, medium_dir)
    holdout_df = result_df.where("judged").join(reviews_df, "user_id")
    assert (
        area_under_curve(collect_sorted_rows(holdout_df, "score", "taken_over")) >= 0.9
    )
    flipped_labels_df = reviews_df.withColumn(
        "taken_over", F.col("taken_over") != F.col("held_out")
    )
    perturbed_result_df = takeover.account_takeover_scores(
        LOGINS.load(spark, medium_dir), flipped_labels_df
    )
    scores = dict(collect_sorted_rows(result_df, "user_id", "score"))
    assert dict(
        collect_sorted_rows(perturbed_result_df, "user_id", "score")
    ) == pytest.approx(scores)


def test_forecast_beats_previous_day_baseline_without_leakage(spark, medium_dir):
    result_df = models.page_view_forecast(spark, medium_dir)
    predicted, actual, baseline = np.array(collect_sorted_rows(result_df))[:, 2:].T
    assert np.abs(predicted - actual).sum() <= 0.8 * np.abs(baseline - actual).sum()
    perturbed_result_df = forecast.page_view_forecast(
        perturb_last_day(BEHAVIOR.load(spark, medium_dir))
    )
    assert collect_sorted_rows(
        perturbed_result_df.drop("actual_views")
    ) == collect_sorted_rows(result_df.drop("actual_views"))


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, request, folder
):
    users = np.array(
        collect_sorted_rows(
            models.visitor_segments(spark, request.getfixturevalue(folder))
        )
    )
    features = np.log1p(users[:, 1:5])
    segments = users[:, 5]
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def split_views_at_last_day(data_dir):
    sql = f"""
        SELECT DISTINCT ts::DATE = max(ts::DATE) OVER (), user_id, item_id
        FROM ({USER_VIEWS_SQL}) WHERE item_id IS NOT NULL
    """
    splits = defaultdict(set), defaultdict(set)
    for is_last_day, user, item in connect_duckdb(data_dir).sql(sql).fetchall():
        splits[is_last_day][user].add(item)
    return splits


def get_validated_recommendations(spark, data_dir, history):
    catalog = set().union(*history.values())
    recs_by_user = defaultdict(list)
    for user, *rec in collect_sorted_rows(models.item_recommendations(spark, data_dir)):
        recs_by_user[user].append(rec)
    assert recs_by_user.keys() == {
        user for user, seen in history.items() if seen != catalog
    }
    for user, recs in recs_by_user.items():
        ranks, items, scores = zip(*recs)
        unseen = catalog - history[user]
        assert ranks == tuple(range(1, min(10, len(unseen)) + 1))
        assert len(unseen & {*items}) == len(items)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
    return {user: {item for _, item, _ in recs} for user, recs in recs_by_user.items()}


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    history, holdout = split_views_at_last_day(medium_dir)
    recs_by_user = get_validated_recommendations(spark, medium_dir, history)
    viewer_counts = Counter(item for seen in history.values() for item in seen)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    baseline_hits = sum(
        len(
            holdout[user].intersection(
                [item for item in popular_items if item not in seen][:10]
            )
        )
        for user, seen in history.items()
    )
    assert (
        sum(len(items & holdout[user]) for user, items in recs_by_user.items())
        > 2 * baseline_hits
    )


def test_top_n_recommendations_match_full_catalog_ranking(spark, small_dir):
    events_df = BEHAVIOR.load(spark, small_dir)
    full_ranking_df = recommendations.item_recommendations(events_df, n=1_000)
    top_n_df = recommendations.item_recommendations(events_df, n=3)
    assert collect_sorted_rows(top_n_df.drop("score")) == collect_sorted_rows(
        full_ranking_df.where("item_rank <= 3").drop("score")
    )


def test_new_ip_remains_anomalous_until_successful_login(spark):
    normal_logins = [(1, "home", "success", day * DAY) for day in range(7)]
    failed_logins = [
        (1, "elsewhere", "fail", 7.5 * DAY + second) for second in range(20)
    ]
    takeover_login = (1, "elsewhere", "success", 7.5 * DAY + 20)
    scores_df, _ = anomalies.score_logins(
        make_events_df(spark, LOGINS, [*normal_logins, *failed_logins, takeover_login])
    )
    score_rows = collect_sorted_rows(
        scores_df, "seq", "address_bits", "hour_bits", "pace_bits", "score"
    )
    assert score_rows[0][1:] == (0, 0, 0, 0)
    assert score_rows[6][4] < 0.5
    assert score_rows[-1][1:] == pytest.approx((3, 3, 3, 9))


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
class TestOnOddAndEmptyTables:
    """Check row completeness and exact non-prediction columns on edge-case and empty tables."""

    @pytest.fixture
    def data_dir(self, request, folder):
        return request.getfixturevalue(folder)

    def test_propensity(self, spark, data_dir):
        result_df = models.purchase_propensity(spark, data_dir)
        sql = """
            SELECT user_id, count(*) FILTER (behavior = 'buy' AND day = last) > 0 AS bought
            FROM (SELECT *, floor(epoch_s / 86400) AS day, max(day) OVER () AS last
                  FROM behavior_events WHERE user_id IS NOT NULL)
            GROUP BY user_id HAVING bool_or(day < last)
        """
        assert_matches_sql(
            result_df.where("score BETWEEN 0 AND 1").drop("score"), sql, data_dir
        )

    def test_takeover(self, spark, data_dir):
        result_df = models.account_takeover_model(spark, data_dir)
        sql = """
            SELECT DISTINCT user_id, coalesce(held_out AND taken_over IS NOT NULL, false) AS judged
            FROM login_events LEFT JOIN account_reviews USING (user_id) WHERE user_id IS NOT NULL
        """
        assert_matches_sql(
            result_df.where("score BETWEEN 0 AND 1").drop("score"), sql, data_dir
        )

    def test_segments(self, spark, data_dir):
        result_df = models.visitor_segments(spark, data_dir).where(
            "segment_id BETWEEN 0 AND 4"
        )
        sql = """
            SELECT user_id, count(*) FILTER (behavior = 'pv') AS views,
                   count(*) FILTER (behavior = 'cart') AS carts,
                   count(*) FILTER (behavior = 'fav') AS favs,
                   count(*) FILTER (behavior = 'buy') AS buys
            FROM behavior_events WHERE user_id IS NOT NULL GROUP BY user_id
        """
        assert_matches_sql(result_df.drop("segment_id"), sql, data_dir)

    def test_forecast(self, spark, data_dir):
        result_df = models.page_view_forecast(spark, data_dir)
        result_df = result_df.where("predicted_views BETWEEN 0 AND 1e9")
        sql = f"""
            WITH views AS (SELECT *, max(ts::DATE) OVER () AS last FROM ({VIEWS_SQL})
                           WHERE category_id IS NOT NULL)
            SELECT category_id, start AS window_start,
                   count(*) FILTER (views.window_start = start) AS actual_views,
                   count(*) FILTER (views.window_start = start - INTERVAL 1 DAY)
                       AS previous_day_views
            FROM (SELECT DISTINCT category_id, last + to_hours(hour) AS start
                  FROM views, range(24) AS hours(hour) WHERE ts < last)
            JOIN views USING (category_id) GROUP BY category_id, start
        """
        assert_matches_sql(result_df.drop("predicted_views"), sql, data_dir)

    def test_recommendations(self, spark, data_dir):
        get_validated_recommendations(
            spark, data_dir, split_views_at_last_day(data_dir)[0]
        )
