"""Signs of password guessing and account takeover in the sign-in attempts."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.conditions import all_present, is_non_empty
from storepulse.functions.durations import Duration, positive_micros
from storepulse.functions.parameters import require_positive_int
from storepulse.functions.times import micros_between, add_micros
from storepulse.operators.graphs import components_by_group, nearest_sources
from storepulse.operators.lookup import lookup
from storepulse.operators.patterns import detect_bursts, match_sequence
from storepulse.operators.sequences import (
    Sequences,
    latest,
    previous_row,
    running_max,
    running_sum,
)
from storepulse.operators.tumbling import WINDOW_COLUMNS, with_window
from storepulse.storage.scratch import materialize


def is_failure() -> Column:
    return F.col("event_type") == "fail"


def is_success() -> Column:
    return F.col("event_type") == "success"


def login_failure_bursts(
    logins: DataFrame, within: Duration = "2 seconds", min_failures: int = 2
) -> DataFrame:
    """The first failure of each burst of at least ``min_failures``. Successes break nothing."""
    failures = logins.filter(is_failure()).select("seq", "user_id", "ip", "ts")
    found = detect_bursts(failures, ["user_id"], within).withColumnRenamed(
        "burst_size", "failures"
    )
    return found.filter(
        F.col("failures") >= require_positive_int(min_failures, "min_failures")
    )


def consecutive_login_failures(
    logins: DataFrame, within: Duration = "2 seconds"
) -> DataFrame:
    """Every failure that directly follows another of the same user in less than ``within``."""
    steps = {"first": is_failure(), "second": is_failure()}
    return match_sequence(logins, ["user_id"], steps, within).select(
        "second.seq",
        "user_id",
        "second.ip",
        "second.ts",
        F.col("first.seq").alias("previous_seq"),
    )


def takeover_alerts(
    logins: DataFrame, within: Duration = "60 seconds", failures: int = 3
) -> DataFrame:
    """Successes right after ``failures`` failures in a row: the password may have been guessed."""
    require_positive_int(failures, "failures")
    steps = {f"failure_{number}": is_failure() for number in range(failures)}
    matches = match_sequence(
        logins, ["user_id"], {**steps, "success": is_success()}, within
    )
    first_fail_ts = F.col("failure_0.ts").alias("first_fail_ts")
    return matches.select(
        "success.seq", "user_id", "success.ip", "success.ts", first_fail_ts
    )


def login_failure_streaks(
    logins: DataFrame, within: Duration = "2 seconds"
) -> DataFrame:
    """One incident per unbroken run of failures, each less than ``within`` after the last."""
    limit = positive_micros(within)
    attempts = logins.filter(all_present("user_id", "ts")).withColumn(
        "failed", is_failure()
    )
    continues = F.col("last.failed") & (micros_between("last.ts", "ts") < limit)
    labelled = (
        Sequences.of(attempts, ["user_id"], ["ts", "seq"])
        .scan(last=previous_row("ts", "failed"))
        .scan(first_seq=latest(F.when(continues, None).otherwise(F.col("seq"))))
    )
    return (
        labelled.rows.filter("failed")
        .groupBy("first_seq", "user_id")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("failures"),
            F.countDistinct(F.when(is_non_empty("ip"), F.col("ip"))).alias("addresses"),
        )
        .filter(F.col("failures") > 1)
    )


def password_spray_addresses(
    logins: DataFrame, size: Duration = "1 hour", min_users: int = 5
) -> DataFrame:
    """Addresses that fail against many accounts in a window, which alerts per user miss."""
    return (
        with_window(logins.filter(all_present("user_id") & is_non_empty("ip")), size)
        .groupBy("ip", *WINDOW_COLUMNS)
        .agg(
            F.countDistinct(F.when(is_failure(), F.col("user_id"))).alias(
                "failed_users"
            ),
            F.count_if(is_failure()).alias("failures"),
            F.count_if(is_success()).alias("successes"),
        )
        .filter(F.col("failed_users") >= min_users)
    )


def purchases_after_alert(
    alerts: DataFrame, behavior: DataFrame, within: Duration = "1 day"
) -> DataFrame:
    """Purchases made less than ``within`` after one or more ``alerts`` on the same account.

    A running sum over each account counts the alerts in force: one more when an alert is raised,
    one fewer when it lapses. Alerts and purchases are therefore never paired up.
    """
    lifetime = positive_micros(within)
    raised = alerts.groupBy("user_id", "ts").agg(F.count("*").alias("change"))
    raised = materialize(raised, "alerts")
    lapsed = raised.withColumns(
        {"ts": add_micros("ts", lifetime), "change": -F.col("change")}
    )
    buys = behavior.filter(
        (F.col("behavior") == "buy") & all_present("user_id", "ts")
    ).select("user_id", "ts", F.lit(0).alias("change"), "seq", "item_id")
    # Alerts have no ``seq`` here, which puts them before the purchases of the same instant.
    merged = raised.union(lapsed).unionByName(buys, allowMissingColumns=True)
    counted = Sequences.of(merged, ["user_id"], ["ts", "seq"]).scan(
        alerts=running_sum(F.col("change")),
        last_alert_ts=running_max(F.when(F.col("change") > 0, F.col("ts"))),
    )
    return (
        counted.rows.filter((F.col("change") == 0) & (F.col("alerts") > 0))
        .select("seq", "user_id", "item_id", "ts", "alerts", "last_alert_ts")
        .withColumnsRenamed({"seq": "buy_seq", "ts": "buy_ts"})
    )


def login_attack_rings(logins: DataFrame) -> DataFrame:
    """Group accounts that are linked, over any number of steps, by failures from shared addresses.

    A ring is named after its smallest user.
    """
    attempts = materialize(_failed_login_memberships(logins).distinct(), "failed-from")
    # Each address is counted once, with its smallest user.
    owners = attempts.groupBy("group").agg(F.min("node").alias("node"))
    owned = owners.groupBy("node").agg(F.count("*").alias("addresses"))
    members = materialize(
        components_by_group(attempts).join(owned, "node", "left"), "members"
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        F.count("*").alias("ring_users"),
        F.sum("addresses").alias("ring_addresses"),
    )
    return lookup(members, rings, ["component"]).select(
        F.col("node").alias("user_id"), "ring_id", "ring_users", "ring_addresses"
    )


def hops_to_takeover(logins: DataFrame, reviews: DataFrame) -> DataFrame:
    """How few shared failing addresses separate each account from a confirmed takeover."""
    sources = reviews.filter("taken_over").select(F.col("user_id").alias("node"))
    reached = nearest_sources(_failed_login_memberships(logins), sources)
    return reached.withColumnsRenamed(
        {"node": "user_id", "source": "nearest_source_id"}
    )


def alert_rule_scorecard(logins: DataFrame, reviews: DataFrame) -> DataFrame:
    """How much work each alert rule makes, and how well it agrees with the manual verdicts.

    ``precision`` is the share of its decided accounts that were taken over, and ``recall`` the
    share of all confirmed takeovers that it flagged.
    """
    verdicts = reviews.select("user_id", "taken_over")
    takeovers = verdicts.filter("taken_over").count()

    def card(rule: Callable[[DataFrame], DataFrame]) -> DataFrame:
        flagged = (
            rule(logins).groupBy("user_id").count().join(verdicts, "user_id", "left")
        )
        decided = F.count("taken_over")
        confirmed = F.count_if("taken_over")
        return flagged.agg(
            F.lit(rule.__name__).alias("rule"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("alerts"),
            F.count("*").alias("accounts"),
            decided.alias("decided_accounts"),
            confirmed.alias("confirmed_accounts"),
            F.try_divide(confirmed, decided).alias("precision"),
            F.try_divide(confirmed, F.lit(takeovers)).alias("recall"),
        )

    rules = login_failure_bursts, consecutive_login_failures, takeover_alerts
    return reduce(DataFrame.union, map(card, rules))


def _failed_login_memberships(logins: DataFrame) -> DataFrame:
    """Each failure's account as a ``node`` in the ``group`` of its address."""
    failures = logins.filter(is_failure() & all_present("user_id") & is_non_empty("ip"))
    return failures.select("user_id", "ip").toDF("node", "group")
