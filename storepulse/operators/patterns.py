"""Per-key event pattern matching: strict sequences, timeouts, bursts and funnels.

Events are ordered by time, then by the ``tiebreak`` columns. Events with a null key or timestamp
are dropped, and a condition that evaluates to null is treated as false.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.conditions import all_present
from storepulse.functions.durations import (
    Duration,
    non_negative_micros,
    positive_micros,
)
from storepulse.functions.times import micros_between, add_micros
from storepulse.operators.sequences import (
    Sequences,
    next_row,
    latest,
    previous_row,
    running_max,
    running_sum,
)

SUCCESS = "success"
TIMEOUT = "timeout"
INTERRUPTED = "interrupted"


def match_sequence(
    events: DataFrame,
    keys: Sequence[str],
    steps: Mapping[str, Column],
    within: Duration,
    time: str = "ts",
    tiebreak: Sequence[str] = ("seq",),
) -> DataFrame:
    """Find strictly consecutive events that satisfy the conditions in ``steps`` in order.

    The last event must occur less than ``within`` after the first. Matches may overlap. Returns
    one row per match, with the keys and a struct named after each step that holds the matching
    event's remaining columns.
    """
    within_us = positive_micros(within)
    if not steps:
        raise ValueError("a pattern needs at least one step")
    payload = F.struct(*(name for name in events.columns if name not in keys))
    first_step, *remaining_steps = steps
    sequences = Sequences.of(
        events.filter(all_present(*keys, time)), keys, [time, *tiebreak]
    )
    # ``_match`` holds the partial match ending at this row, if any.
    sequences = sequences.derive(
        _match=F.when(steps[first_step], F.struct(payload.alias(first_step)))
    )
    for step in remaining_steps:
        extended_match = F.col("_before._match").withField(step, payload)
        sequences = sequences.scan(_before=previous_row("_match"))
        sequences = sequences.derive(_match=F.when(steps[step], extended_match))
    is_within_limit = (
        micros_between(F.col("_match")[first_step][time], time) < within_us
    )
    return sequences.rows.filter(is_within_limit).select(*keys, "_match.*")


def match_or_timeout(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    then: Column,
    within: Duration,
    time: str = "ts",
    tiebreak: Sequence[str] = ("seq",),
) -> DataFrame:
    """Classify each event that satisfies ``first`` by the next event with the same key.

    ``status`` is ``timeout`` if no event follows in less than ``within``, ``success`` if the next
    event satisfies ``then``, and ``interrupted`` otherwise. ``gap_us`` is the time to the next
    event and is set only on success.
    """
    within_us = positive_micros(within)
    flagged = events.filter(all_present(*keys, time)).withColumns(
        {"_opens": first, "_closes": then}
    )
    sequences = Sequences.of(flagged, keys, [time, *tiebreak])
    start_events = sequences.scan(_next=next_row(time, "_closes")).rows.filter("_opens")
    gap = micros_between(time, F.col("_next")[time])
    status = (
        F.when(gap.isNull() | (gap >= within_us), TIMEOUT)
        .when(F.col("_next._closes"), SUCCESS)
        .otherwise(INTERRUPTED)
    )
    return start_events.select(
        *events.columns,
        status.alias("status"),
        F.when(status == SUCCESS, gap).alias("gap_us")
    )


def detect_bursts(
    events: DataFrame,
    keys: Sequence[str],
    within: Duration,
    time: str = "ts",
    tiebreak: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return the first event of each burst, with the burst's event count as ``burst_size``.

    Each event starts a timer of length ``within``, and whenever a timer fires, the buffered events
    form a burst. An event is thus grouped with the earliest event at most ``within`` before it:
    with two seconds, events at 0, 1, 3 and 4 form the bursts {0, 1}, {3} and {4}.

    Events and timer expirations are merged into one sequence, in which a burst is a consecutive
    run of events. This requires one shuffle and one sort.
    """
    within_us = non_negative_micros(within)
    is_expiry = F.col("_is_end")
    running_count = F.col("_events_so_far")
    timeline = (
        events.filter(all_present(*keys, time))
        .withColumn("_is_end", F.explode(F.lit([False, True])))
        .withColumn(
            "_at", F.when(is_expiry, add_micros(time, within_us)).otherwise(F.col(time))
        )
    )
    follows_event = F.col("_before._is_end").eqNullSafe(False)
    burst_start = F.when(
        ~is_expiry & ~follows_event, F.struct(*events.columns, running_count)
    )
    sequences = (
        Sequences.of(timeline, keys, ["_at", "_is_end", *tiebreak])
        .scan(
            _events_so_far=running_sum((~is_expiry).cast("int")),
            _before=previous_row("_is_end"),
        )
        .scan(_opener=latest(burst_start))
    )
    burst_size = running_count - F.col("_opener._events_so_far") + 1
    burst_ends = sequences.rows.filter(is_expiry & follows_event)
    return burst_ends.select("_opener.*", burst_size.alias("burst_size")).drop(
        "_events_so_far"
    )


def funnel(
    events: DataFrame,
    keys: Sequence[str],
    stages: Mapping[str, Column],
    time: str = "ts",
    details: Sequence[str] = (),
) -> DataFrame:
    """Compute each key's progress through funnel stages with mutually exclusive conditions.

    A stage is reached by its earliest event at or after the previous stage, ignoring intervening
    events. Returns one row per key that reaches the first stage. Each stage is a struct of that
    event's time and ``details``, which also break ties, or null if the stage is not reached.
    """
    index_exprs = [
        F.when(condition, index) for index, condition in enumerate(stages.values())
    ]
    stage_events = events.select(
        *keys, time, *details, F.coalesce(*index_exprs).alias("_stage")
    )
    stage_events = stage_events.filter(all_present(*keys, time, "_stage")).distinct()
    stage = F.col("_stage")
    is_eligible = F.col("_counts")
    sequences = Sequences.of(stage_events, keys, [time, "_stage", *details])
    sequences = sequences.derive(_counts=stage == 0)
    for index in range(1, len(stages)):
        sequences = sequences.scan(
            _ready=running_max(is_eligible & (stage == index - 1))
        )
        sequences = sequences.derive(
            _counts=is_eligible | ((stage == index) & F.col("_ready"))
        )
    earliest_per_stage = [
        F.min(F.when(stage == index, F.struct(time, *details))).alias(name)
        for index, name in enumerate(stages)
    ]
    return sequences.rows.filter(is_eligible).groupBy(*keys).agg(*earliest_per_stage)
