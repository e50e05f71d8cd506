"""How many pages are viewed, and by how many people.

To share one pass among analyses, store the :func:`first_views` of their events and window size,
and hand those to each as ``firsts``.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.conditions import all_present
from storepulse.functions.durations import DAY, HOUR, Duration
from storepulse.functions.hashing import bit_offset
from storepulse.functions.times import micros_between, period_start, utc_date
from storepulse.operators.bitmaps import with_bitmap_word
from storepulse.operators.lookup import lookup
from storepulse.operators.sequences import Sequences, running_sum
from storepulse.operators.sliding import SlidingWindows
from storepulse.operators.tumbling import WINDOW_COLUMNS, per_window, with_window

BITMAP_BITS = 2**29
HASH_MULTIPLIER = 61
# Sketches of 2^14 entries have a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14


def is_view() -> Column:
    return F.col("behavior") == "pv"


def views(events: DataFrame, *required: str) -> DataFrame:
    """The page views that have a time and a value in each ``required`` column."""
    return events.filter(is_view() & all_present("ts", *required))


def first_views(events: DataFrame, size: Duration = "1 hour") -> DataFrame:
    """Each user's first view in each window, by time, then ``seq``, with their number of ``views``.

    The views without a user have one row per window too.
    """
    # Time and ``seq`` as one number of fixed width, which a hash aggregate can keep.
    order = micros_between("window_end", "ts").cast("decimal(17)") * Decimal(
        2**64
    ) + F.col("seq")
    first = F.min("ts").alias("ts"), F.min_by("seq", order).alias("seq")
    return (
        with_window(views(events), size)
        .groupBy("window_end", "user_id")
        .agg(*first, F.count("*").alias("views"))
        .select("seq", "user_id", F.lit("pv").alias("behavior"), "ts", "views")
    )


def page_views(
    events: DataFrame, size: Duration = "1 hour", *, firsts: DataFrame | None = None
) -> DataFrame:
    """The number of page views in each window. Works on tables and on watermarked streams."""
    rows, total = (
        (views(events), F.count("*")) if firsts is None else (firsts, F.sum("views"))
    )
    counted = per_window(with_window(rows, size)).agg(total.alias("views"))
    return counted.select(*WINDOW_COLUMNS, "views")


def unique_visitors(
    events: DataFrame, size: Duration = "1 hour", *, firsts: DataFrame | None = None
) -> DataFrame:
    """The exact number of users with a view in each window. Works on tables and streams."""
    if firsts is None:
        visits = per_window(
            with_window(views(events, "user_id"), size), "user_id"
        ).count()
    else:
        visits = with_window(views(firsts, "user_id"), size)
    return (
        per_window(visits)
        .agg(F.count("*").alias("visitors"))
        .select(*WINDOW_COLUMNS, "visitors")
    )


def approx_unique_visitors(events: DataFrame, size: Duration = "1 hour") -> DataFrame:
    """Views and estimated visitors per window, from one bounded sketch each. Works on streams.

    A theta sketch keeps the smallest hashes, so its estimate does not depend on order or repeats.
    """
    sketch = F.theta_sketch_agg("user_id", SKETCH_SIZE_LOG2)
    counted = per_window(with_window(views(events, "user_id"), size)).agg(
        F.count("*").alias("views"), F.theta_sketch_estimate(sketch).alias("visitors")
    )
    return counted.select(*WINDOW_COLUMNS, "views", "visitors")


def traffic_board(events: DataFrame, size: Duration = "1 hour") -> DataFrame:
    """Views, exact visitors and the most viewed item of each window, in one pass.

    Each view is counted once under its user and once under its item, and all three figures follow
    from those counts. Works on tables and on watermarked streams.
    """
    facets = F.stack(F.lit(2), F.lit(True), "user_id", F.lit(False), "item_id")
    doubled = with_window(views(events), size).select(
        "*", facets.alias("is_user", "id")
    )
    counts = per_window(doubled, "is_user", "id").agg(F.count("*").alias("views"))
    is_user = F.col("is_user")
    is_named = F.col("id").isNotNull()
    standing = F.struct((-F.col("views")).alias("minus_views"), "id")
    return (
        per_window(counts)
        .agg(
            F.sum(F.when(is_user, F.col("views"))).alias("views"),
            F.count_if(is_user & is_named).alias("visitors"),
            F.min(F.when(~is_user & is_named, standing)).alias("top"),
        )
        .select(
            *WINDOW_COLUMNS,
            "views",
            "visitors",
            F.col("top.id").alias("top_item_id"),
            (-F.col("top.minus_views")).alias("top_item_views"),
        )
    )


def visitor_bitmaps(
    events: DataFrame,
    size: Duration = "1 hour",
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """The non-empty words of each window's bitmap, in which every visitor sets one hashed bit.

    A window never has more than ``bits / 64`` rows. Works on tables and on watermarked streams.
    """
    offset = bit_offset("user_id", bits, multiplier)
    marked = with_bitmap_word(with_window(views(events, "user_id"), size), offset)
    words = per_window(marked, "word").agg(F.bit_or("bits").alias("bits"))
    return words.select(*WINDOW_COLUMNS, "word", "bits")


def count_set_bits(bitmaps: DataFrame) -> DataFrame:
    """The ``visitors`` of each window of :func:`visitor_bitmaps`."""
    return bitmaps.groupBy(*WINDOW_COLUMNS).agg(
        F.sum(F.bit_count("bits")).alias("visitors")
    )


def bitmap_visitors(
    events: DataFrame,
    size: Duration = "1 hour",
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
    *,
    firsts: DataFrame | None = None,
) -> DataFrame:
    """Visitors per window as the set bits of a bitmap. Users who share a bit count once."""
    rows = events if firsts is None else firsts
    return count_set_bits(visitor_bitmaps(rows, size, bits, multiplier))


def bitmap_size_sweep(
    events: DataFrame,
    size: Duration = "1 hour",
    exponents: Sequence[int] = (8, 12, 16, 20, 24, 29),
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """How many of each window's visitors a bitmap of ``2 ** exponent`` bits loses to collisions."""
    sizes = [2**exponent for exponent in exponents]
    visitors = with_window(views(events, "user_id"), size).select(
        "window_start", "user_id"
    )
    tried = (
        visitors.distinct()
        .withColumn("offset", bit_offset("user_id", max(sizes), multiplier))
        .withColumn("bitmap_bits", F.explode(F.lit(sizes).cast("array<bigint>")))
    )
    return (
        with_bitmap_word(tried, F.col("offset") % F.col("bitmap_bits"))
        .groupBy("window_start", "bitmap_bits", "word")
        .agg(
            F.count("*").alias("visitors"),
            F.bit_count(F.bit_or("bits")).alias("set_bits"),
        )
        .groupBy("window_start", "bitmap_bits")
        .agg(F.sum("visitors").alias("visitors"), F.sum("set_bits").alias("set_bits"))
        .withColumn("lost_visitors", F.col("visitors") - F.col("set_bits"))
    )


def running_unique_visitors(
    events: DataFrame, size: Duration = "1 hour", *, firsts: DataFrame | None = None
) -> DataFrame:
    """Every view with the number of users seen so far in its window, by time, then ``seq``."""
    timed = with_window(views(events, "user_id"), size).select(
        "seq", "user_id", "ts", "window_end"
    )
    firsts = first_views(events, size) if firsts is None else firsts
    # One row without a user for each user's first view, which sorts just ahead of that view.
    arrivals = with_window(views(firsts, "user_id"), size).select(
        "window_end", "ts", "seq"
    )
    merged = timed.unionByName(arrivals, allowMissingColumns=True)
    in_order = Sequences.of(
        merged, ["window_end"], ["ts", "seq", "user_id"], sized_by=timed
    )
    is_arrival = F.col("user_id").isNull()
    counted = in_order.scan(visitors_so_far=running_sum(is_arrival.cast("int")))
    return counted.rows.filter(~is_arrival)


def sliding_unique_visitors(
    events: DataFrame, size: Duration = "1 hour", slide: Duration = "5 seconds"
) -> DataFrame:
    """The exact number of users with a view in each sliding window."""
    windows = SlidingWindows.of(size, slide)
    spans = windows.distinct_spans(views(events, "user_id"), [], "user_id")
    return windows.counts(spans, [], "visitors")


def traffic_rollup(events: DataFrame) -> DataFrame:
    """Views and exact visitors by hour, by day and overall, per category and for the site."""
    visits = (
        views(events)
        .groupBy(period_start("ts", HOUR).alias("hour"), "category_id", "user_id")
        .agg(F.count("*").alias("views"))
        .withColumn("day", period_start("hour", DAY))
    )
    periods = ["hour"], ["day"], []
    levels = [*periods, *([*period, "category_id"] for period in periods)]
    grain = F.when(F.grouping("hour") == 0, "hour").when(F.grouping("day") == 0, "day")
    totals = visits.groupingSets(levels, "hour", "day", "category_id").agg(
        grain.otherwise("all").alias("grain"),
        F.when(F.grouping("category_id") == 0, "category")
        .otherwise("site")
        .alias("scope"),
        F.sum("views").alias("views"),
        F.countDistinct("user_id").alias("visitors"),
    )
    start = F.coalesce("hour", "day").alias("period_start")
    return totals.select("grain", start, "scope", "category_id", "views", "visitors")


def daily_visitors(events: DataFrame) -> DataFrame:
    """One row per date and user with a view on it."""
    visits = views(events, "user_id").select(
        utc_date("ts").alias("event_date"), "user_id"
    )
    return visits.distinct()


def visitor_retention(events: DataFrame) -> DataFrame:
    """For the users first seen on each date, how many view a page so many days later."""
    cohort_date = F.min("event_date").over(Window.partitionBy("user_id"))
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_date"))
    return (
        daily_visitors(events)
        .withColumn("cohort_date", cohort_date)
        .groupBy(
            "cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("visitors"))
        .select(
            "cohort_date", "day_offset", cohort_size.alias("cohort_size"), "visitors"
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def crawler_accounts(events: DataFrame, min_hours: int = 20) -> DataFrame:
    """Accounts that view pages in at least ``min_hours`` clock hours of a day, as no person does.

    ``day_share`` is how much of that day's page views would go away without the account.
    """
    hourly = (
        views(events).groupBy(period_start("ts", HOUR).alias("hour"), "user_id").count()
    )
    daily = hourly.groupBy(utc_date("hour").alias("event_date"), "user_id").agg(
        F.count("*").alias("active_hours"), F.sum("count").alias("views")
    )
    sleepless = daily.filter(
        all_present("user_id") & (F.col("active_hours") >= min_hours)
    )
    totals = views(events).groupBy(utc_date("ts").alias("event_date")).count()
    share = (F.col("views") / F.col("count")).alias("day_share")
    return lookup(sleepless, totals, ["event_date"]).select(*daily.columns, share)
