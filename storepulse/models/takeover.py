"""Account takeover risk scoring based on login history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.analyses.logins import is_failure, is_success
from storepulse.functions.conditions import all_present, is_non_empty
from storepulse.models.training import with_probability
from storepulse.operators.lookup import lookup
from storepulse.storage.scratch import materialize


def account_takeover_scores(logins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predict each account's takeover probability with a model trained on reviewed accounts.

    Held-out labels are excluded from training; ``judged`` flags the accounts that have one. The
    features ignore attempt rate, so they also catch brute-force attacks too slow to trigger alerts.
    """
    features = _feature_aggregates()
    accounts = materialize(
        _account_address_stats(logins)
        .groupBy("user_id")
        .agg(*(feature.alias(name) for name, feature in features.items()))
        .fillna(0)
        .join(reviews.filter(all_present("taken_over")), "user_id", "left")
        .withColumnRenamed("taken_over", "label"),
        "accounts",
    )
    scored = with_probability(
        accounts, accounts.filter(~F.col("held_out")), [*features]
    )
    return scored.select(
        "user_id", "score", F.coalesce("held_out", F.lit(False)).alias("judged")
    )


def _account_address_stats(logins: DataFrame) -> DataFrame:
    """Aggregate login statistics per account and IP, with the IP's totals across all accounts."""
    account_ip_stats = materialize(
        logins.filter(all_present("user_id"))
        .groupBy("user_id", "ip")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failure()).alias("failures"),
            F.count_if(is_success()).alias("successes"),
            F.min(F.when(is_failure(), F.col("ts"))).alias("first_failure"),
            F.min(F.when(is_success(), F.col("ts"))).alias("first_success"),
        ),
        "address-use",
    )
    ip_stats = (
        account_ip_stats.filter(is_non_empty("ip"))
        .groupBy("ip")
        .agg(
            F.sum("attempts").alias("all_attempts"),
            F.sum("failures").alias("all_failures"),
            F.count_if(F.col("failures") > 0).alias("failed_accounts"),
        )
    )
    return lookup(account_ip_stats, ip_stats, ["ip"])


def _feature_aggregates() -> dict[str, Column]:
    failures = F.col("failures")
    has_success = F.col("successes") > 0
    # Failure rate of other accounts from this IP, shrunk towards zero for small samples.
    ip_failure_rate = (F.col("all_failures") - failures) / (
        F.col("all_attempts") - F.col("attempts") + 2
    )
    return {
        "failure_count": F.log1p(F.sum(failures)),
        "failure_share": F.sum(failures) / F.sum("attempts"),
        "addresses": F.log1p(F.count("*")),
        "addresses_let_in": F.log1p(F.count_if(has_success)),
        "let_in_after_failing": F.log1p(
            F.count_if(F.expr("first_failure <= first_success"))
        ),
        "let_in_once_among_failures": F.log1p(
            F.count_if(F.expr("successes = 1 and failures > 0"))
        ),
        "failures_where_let_in": F.log1p(F.max(F.when(has_success, failures))),
        "targets_where_let_in": F.log1p(
            F.max(F.when(has_success, F.col("failed_accounts")))
        ),
        "hostility_where_let_in": F.max(F.when(has_success, ip_failure_rate)),
        "hostility_anywhere": F.max(ip_failure_rate),
    }
