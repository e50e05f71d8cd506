"""Anomaly scores for login attempts, relative to each account's history.

Each attempt has three features: IP address, time-of-day bucket, and pace (the order of magnitude
of the time since the account's previous attempt). If the account has ``n`` prior successful logins
and ``k`` of them had the same feature value, that feature contributes ``log2((n + 1) / (k + 1))``
bits of surprisal. The score is the sum over all three. Only successes count toward the baseline,
so an attacker cannot shift it through repeated failures. An account with no history scores 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.analyses.logins import is_success
from storepulse.functions.conditions import all_present
from storepulse.functions.durations import DAY
from storepulse.functions.times import period_index, seconds_between
from storepulse.operators.lookup import lookup
from storepulse.operators.sequences import Sequences, previous_row, running_sum
from storepulse.storage.scratch import materialize

PARTS_OF_DAY = 6
FEATURES = ("address", "hour", "pace")

_ATTEMPT_COLUMNS = ("seq", "user_id", "ip", "event_type", "ts")
_PROFILE_KEYS = ("user_id", "trait", "value")
_SORT_COLUMNS = ("ts", "seq")


def score_logins(
    logins: DataFrame, profiles: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Score each attempt against its account's history and return (scores, profile updates).

    ``profiles`` holds the updates from earlier batches, which :func:`add_up_habits` can compact.
    Scoring incrementally gives the same results as scoring in a single batch.
    """
    if profiles is not None:
        batch_profiles = profiles.join(
            logins.select("user_id").distinct(), "user_id", "left_semi"
        )
        profiles = materialize(add_up_habits(batch_profiles), "habits")
    attempts = materialize(_with_account_history(logins, profiles), "attempts")
    time_bucket = F.pmod(period_index("ts", DAY // PARTS_OF_DAY), F.lit(PARTS_OF_DAY))
    gap_magnitude = F.length(F.col("pause_s").cast("string"))
    values = (
        value.cast("string") for value in (F.col("ip"), time_bucket, gap_magnitude)
    )
    feature_map = F.map_from_arrays(F.lit(list(FEATURES)), F.array(*values))
    feature_rows = attempts.select("*", F.explode(feature_map).alias("trait", "value"))

    scanned = Sequences.of(feature_rows, _PROFILE_KEYS, _SORT_COLUMNS).scan(
        alike=running_sum(F.col("successes"))
    )
    prior_counts = scanned.rows.withColumn("alike", F.col("alike") - F.col("successes"))
    if profiles is not None:
        baseline = profiles.select(*_PROFILE_KEYS, F.col("successes").alias("known"))
        prior_counts = lookup(prior_counts, baseline, _PROFILE_KEYS).withColumn(
            "alike", F.expr("alike + nvl(known, 0)")
        )

    bits = F.log2((F.col("earlier_successes") + 1) / (F.col("alike") + 1))
    surprisals = {
        f"{name}_bits": F.max(F.when(F.col("trait") == name, bits)) for name in FEATURES
    }
    scores = prior_counts.groupBy(*_ATTEMPT_COLUMNS, "earlier_successes").agg(
        *(surprisal.alias(name) for name, surprisal in surprisals.items()),
        sum(surprisals.values()).alias("score"),
    )
    return scores, feature_rows.select(
        *_PROFILE_KEYS, "successes", F.col("ts").alias("last_ts")
    )


def add_up_habits(lessons: DataFrame) -> DataFrame:
    """Aggregate the success count and latest attempt time per account, feature and value."""
    return lessons.groupBy(*_PROFILE_KEYS).agg(
        F.sum("successes").alias("successes"), F.max("last_ts").alias("last_ts")
    )


def _with_account_history(logins: DataFrame, profiles: DataFrame | None) -> DataFrame:
    """Add the account's ``earlier_successes`` and seconds since its last attempt (``pause_s``)."""
    success_flag = F.when(is_success(), 1).otherwise(0)
    attempts = logins.filter(all_present("user_id", "ts")).select(*_ATTEMPT_COLUMNS)
    sequences = Sequences.of(attempts, ["user_id"], _SORT_COLUMNS)
    attempts = sequences.scan(
        last=previous_row("ts"), so_far=running_sum(success_flag)
    ).rows
    prior_successes = F.col("so_far") - success_flag
    last_ts = F.col("last.ts")
    if profiles is not None:
        # Every attempt has exactly one value per feature, so any single feature gives the totals.
        by_user = profiles.filter(F.col("trait") == "hour").groupBy("user_id")
        totals = by_user.agg(
            F.sum("successes").alias("known"), F.max("last_ts").alias("last_ts")
        )
        attempts = lookup(attempts, totals, ["user_id"])
        prior_successes = prior_successes + F.coalesce("known", F.lit(0))
        last_ts = F.coalesce(last_ts, "last_ts")
    return attempts.select(
        *_ATTEMPT_COLUMNS,
        success_flag.alias("successes"),
        prior_successes.alias("earlier_successes"),
        seconds_between(last_ts, "ts").alias("pause_s"),
    )
