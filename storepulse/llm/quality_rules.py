"""Quality rules with adaptive thresholds per language and source, using only DataFrame operations.

Distributions vary by group: German words are longer than English ones, and a site about shell
scripts is full of symbols. Each signal is therefore summarised in a quantile sketch per language
and source. A document fails a rule if it is outside its group's Tukey fences, which are based on
the interquartile range (IQR). Unlike a percentile cutoff, this drops nothing from a group without
outliers.

A sketch is a histogram with logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019). Sketches
can be merged across tasks, sources or daily loads, in any order, by summing their counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.text import WORD_PATTERN, evaluate_once, text_or_empty, words
from storepulse.operators.lookup import lookup
from storepulse.storage.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
# Quantiles are overestimated by less than this factor. Billions of values need about 2,000 buckets.
BUCKET_GROWTH = 1.02
GROUP_KEYS = ("lang", "source")


@dataclass(frozen=True)
class QualityRule:
    """Outlier rule for the ratio ``part / whole``, with ``least_spread`` as the minimum IQR."""

    name: str
    part: str
    whole: str
    least_spread: float
    limits_low_values: bool = False

    @property
    def signal(self) -> Column:
        return F.try_divide(self.part, self.whole)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.6, limits_low_values=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("capitals", "n_capitals", "word_chars", 0.1),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def apply_quality_rules(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, :func:`text_statistics` and rule results per row.

    ``base_failed`` flags texts that are too short (including null and empty ones) or too
    repetitive. ``failed_rules`` lists the rules whose signal is outside its :func:`fences`; the
    bounds are inclusive. ``kept`` is true if all checks pass. A source with fewer than
    ``min_group_size`` texts in a language falls back to the language-level fences. A null language
    or source forms its own group.
    """
    stats = documents.select(
        "doc_id", *GROUP_KEYS, F.inline(F.array(text_statistics("text")))
    )
    stats = materialize(stats, "statistics")
    sketches = materialize(signal_sketches(stats, rules), "sketches")
    language_fences = fences(
        merge_sketches(sketches, ["lang"]), ["lang"], iqr_multiplier, rules
    )
    language_fences = language_fences.select(
        "lang", F.col("fences").alias("language_fences")
    )
    group_fences = F.when(F.col("texts") >= min_group_size, F.col("fences"))
    thresholds = lookup(
        fences(sketches, GROUP_KEYS, iqr_multiplier, rules), language_fences, ["lang"]
    ).select(*GROUP_KEYS, F.coalesce(group_fences, "language_fences").alias("fences"))

    def name_if_failed(rule: QualityRule) -> Column:
        bounds = F.col("fences")[rule.name]
        return F.when(
            (rule.signal < bounds["low"]) | (rule.signal > bounds["high"]), rule.name
        )

    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    return (
        lookup(stats, materialize(thresholds, "fences"), GROUP_KEYS)
        .withColumn("base_failed", (n_words < min_words) | too_repetitive)
        .withColumn(
            "failed_rules", F.array_compact(F.array(*map(name_if_failed, rules)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("fences")
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts for the text, all zero if it is null or blank.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (those that duplicate an earlier
    line) and ``n_repeat_words`` (words covered by a trigram that occurs more than once).
    """
    text = text_or_empty(text)

    def build_stats(tokens: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(tokens),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in stats.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return evaluate_once(
        words(text),
        lambda tokens: evaluate_once(
            non_blank_lines, lambda lines: build_stats(tokens, lines)
        ),
    )


def _repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent, which avoids a shuffle or a quadratic search.
    """
    n_ngrams = F.size(tokens) - (WINDOW_WORDS - 1)
    field_names = [f"word_{offset}" for offset in range(WINDOW_WORDS)]
    ngrams = F.arrays_zip(
        *(
            F.slice(tokens, offset + 1, n_ngrams).alias(name)
            for offset, name in enumerate(field_names)
        ),
        F.sequence(F.lit(1), n_ngrams).alias("start"),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            return sorted_ngrams[i].dropFields("start") == sorted_ngrams[
                i - 1
            ].dropFields("start")

        def get_covered_positions(i: Column) -> Column:
            starts = sorted_ngrams[i]["start"], sorted_ngrams[i - 1]["start"]
            return F.array(
                *(start + offset for start in starts for offset in range(WINDOW_WORDS))
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), n_ngrams - 1), equals_previous
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_covered_positions))
            )
        )

    return F.when(
        n_ngrams > 1, evaluate_once(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)


def signal_sketches(
    stats: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count ``texts`` by language, source, ``rule`` and ``bucket`` (the signal rounded up).

    Texts without words have null signals and are excluded.
    """
    signals = (
        F.struct(F.lit(r.name).alias("rule"), r.signal.alias("value")) for r in rules
    )
    value = F.col("value")
    upper_bound = F.pow(BUCKET_GROWTH, F.ceil(F.log(value) / log(BUCKET_GROWTH)))
    return (
        stats.select(*GROUP_KEYS, F.inline(F.array(*signals)))
        .filter(value.isNotNull())
        .groupBy(
            *GROUP_KEYS,
            "rule",
            F.when(value > 0, upper_bound).otherwise(0.0).alias("bucket"),
        )
        .agg(F.count("*").alias("texts"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches into one per rule for each combination of ``keys``."""
    return sketches.groupBy(*keys, "rule", "bucket").agg(F.sum("texts").alias("texts"))


def fences(
    sketches: DataFrame,
    keys: Sequence[str],
    iqr_multiplier: float,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Group by ``keys`` and return the ``texts`` count and ``fences``, a struct of bounds per rule.

    ``low`` and ``high`` are ``iqr_multiplier`` times the IQR below Q1 and above Q3. ``low`` is zero
    for rules that do not limit low values.
    """
    sketch_window = Window.partitionBy(*keys, "rule")
    cumulative_counts = sketches.withColumns(
        {
            "so_far": F.sum("texts").over(sketch_window.orderBy("bucket")),
            "total": F.sum("texts").over(sketch_window),
        }
    )

    def estimate_quantile(rule: QualityRule, q: float) -> Column:
        reaches_rank = (F.col("rule") == rule.name) & (
            F.col("so_far") >= q * F.col("total")
        )
        return F.min(F.when(reaches_rank, F.col("bucket")))

    def compute_bounds(rule: QualityRule) -> Column:
        q1 = estimate_quantile(rule, 0.25)
        q3 = estimate_quantile(rule, 0.75)
        distance = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.least_spread))
        low = q1 - distance if rule.limits_low_values else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + distance).alias("high")).alias(
            rule.name
        )

    return cumulative_counts.groupBy(*keys).agg(
        F.max("total").alias("texts"),
        F.struct(*map(compute_bounds, rules)).alias("fences"),
    )
