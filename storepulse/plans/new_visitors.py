"""Daily first-time visitor counts, using a Bloom filter of all previously seen users.

The filter is a table of 64-bit words, so it is probed with a join and never has to fit on one
machine. Each user sets a few bits within one word. When a layer of the filter is full, a larger one
is added (Almeida et al., "Scalable Bloom Filters", 2007), so it need not be sized in advance.
"""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.analyses.traffic import daily_visitors
from storepulse.operators.bitmaps import WORD_BITS, single_bit
from storepulse.sources.deliveries import split_by_date
from storepulse.storage.scratch import materialize, scratch_scope
from storepulse.storage.tables import TableStore

# A full layer has a false positive rate of about 0.1%.
FILTER_BITS_PER_USER = 24
BITS_SET_PER_USER = 7
LAYER_GROWTH_FACTOR = 2
MIN_LAYER_CAPACITY = 1_024


class NewVisitors:
    """The Bloom filter and daily counts, stored under ``output``. User IDs are not stored."""

    def __init__(self, spark: SparkSession, output: str):
        self._store = TableStore(spark, output)

    def apply(self, events: DataFrame) -> None:
        """Process, in order, each date after the last processed date. Requires complete days."""
        for day, users in split_by_date(daily_visitors(events), "event_date"):
            if day.isoformat() > self._store.progress.get("date", ""):
                with scratch_scope(), self._store.step(date=day.isoformat()):
                    self._judge(day, users.select("user_id"))

    def read(self) -> DataFrame:
        """Return daily ``visitors`` (exact) and ``new_visitors`` (may slightly undercount)."""
        if (daily_counts := self._store.read("days")) is not None:
            return daily_counts
        schema = "event_date date, visitors bigint, new_visitors bigint"
        return self._store.spark.createDataFrame([], schema)

    def _judge(self, day: date, users: DataFrame) -> None:
        flagged_users = materialize(self._look_up(users), "visitors")
        counts = flagged_users.agg(
            F.lit(day).alias("event_date"),
            F.count("*").alias("visitors"),
            F.count_if(~F.col("known")).alias("new_visitors"),
        )
        counts = self._store.replace_partitions("days", counts, F.col("event_date"))
        self._remember(
            flagged_users.filter(~F.col("known")), counts.first().new_visitors
        )

    def _look_up(self, users: DataFrame) -> DataFrame:
        """Flag each user as ``known`` if any filter layer has all of their bits set."""
        capacities = self._store.progress.get("capacities")
        if not capacities:
            return users.withColumn("known", F.lit(False))
        masks = [
            _bloom_word_and_mask(layer, capacity)
            for layer, capacity in enumerate(capacities)
        ]
        probes = users.select(
            "user_id", F.inline(F.array(*masks)).alias("layer", "word", "mask")
        )
        all_bits_set = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
        joined = probes.join(self._store.read("filter"), ["layer", "word"], "left")
        return joined.groupBy("user_id").agg(F.bool_or(all_bits_set).alias("known"))

    def _remember(self, users: DataFrame, user_count: int) -> None:
        """Insert users into the latest layer, first adding a new layer if they do not fit."""
        store = self._store
        capacities, free_capacity = store.progress.get(
            "capacities", []
        ), store.progress.get("room", 0)
        if user_count > free_capacity:
            free_capacity = max(
                MIN_LAYER_CAPACITY,
                user_count,
                *(LAYER_GROWTH_FACTOR * size for size in capacities),
            )
            capacities = [*capacities, free_capacity]
        masks = users.select(
            _bloom_word_and_mask(len(capacities) - 1, capacities[-1]).alias("mark")
        )
        latest_layer = store.extended(
            "filter", masks.select("mark.*"), [str(len(capacities) - 1)]
        )
        words = latest_layer.groupBy("layer", "word").agg(
            F.bit_or("bits").alias("bits")
        )
        store.replace_partitions("filter", words, F.col("layer"))
        store.record(capacities=capacities, room=free_capacity - user_count)


def _bloom_word_and_mask(layer: int, capacity: int) -> Column:
    """Return a struct of the layer and the user's word index and bit mask within it."""
    num_words = ceil(capacity * FILTER_BITS_PER_USER / WORD_BITS)
    word_index = F.pmod(F.xxhash64("user_id", F.lit(layer)), F.lit(num_words))
    mask = F.lit(0)
    for hash_index in range(BITS_SET_PER_USER):
        mask = mask.bitwiseOR(
            single_bit(F.xxhash64("user_id", F.lit(layer), F.lit(hash_index)))
        )
    return F.struct(
        F.lit(layer).alias("layer"), word_index.alias("word"), mask.alias("bits")
    )
