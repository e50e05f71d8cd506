"""Test text statistics against a pure Python reference and verify per-group quality thresholds."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from storepulse.llm import queries
from storepulse.llm.quality_rules import (
    BUCKET_GROWTH,
    QualityRule,
    apply_quality_rules,
    fences,
    merge_sketches,
    signal_sketches,
    text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    to_shouting_text,
    stored,
)
from tests.support import frame, sort_rows, collect_sorted_rows


def by_hand(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        *(len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))),
        *(
            sum(map(str.isupper, text)),
            len(lines),
            len(lines) - len(set(lines)),
            len(repeated_positions),
        ),
    )


def test_text_statistics_match_reference(spark):
    rng = Random(4)
    texts = [
        "".join(rng.choices("aab #\n\t  ", k=rng.randrange(90))) for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, "again " * 40_000]
    stats_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", text_statistics("text")
    )
    assert [tuple(counts) for _, counts in sorted(stats_df.collect())] == list(
        map(by_hand, texts)
    )


def test_quality_rules_handle_edge_cases(odd_documents):
    results = collect_sorted_rows(
        apply_quality_rules(odd_documents), "doc_id", "base_failed", "kept"
    )
    counts = ((row[0], by_hand(row[1])) for row in EDGE_CASE_ROWS)
    expected = sort_rows(
        (doc_id, c[0] < 50 or 2 * c[-1] > c[0]) for doc_id, c in counts
    )
    assert [result[:2] for result in results] == expected
    assert all(
        kept is not None and not (failed and kept) for _, failed, kept in results
    )


def test_thresholds_adapt_to_language_and_source(spark):
    def generate_pipe_delimited_text(seed):
        return "| ".join(generate_text(seed).split())

    rows = [(n, generate_text(n), "aa", "news") for n in range(300)]
    rows += [(300 + n, generate_pipe_delimited_text(n), "aa", None) for n in range(60)]
    rows += [
        (-1, generate_pipe_delimited_text(1), "aa", "news"),
        (-2, generate_pipe_delimited_text(2), "aa", "tiny"),
    ]
    rows += [
        (-3, generate_pipe_delimited_text(3), "bb", "news"),
        (-4, to_shouting_text(generate_text(4)), "aa", "news"),
    ]
    rejected_df = apply_quality_rules(make_documents_df(spark, rows)).filter("NOT kept")
    reasons = {
        doc_id: set(rules)
        for doc_id, rules in collect_sorted_rows(rejected_df, "doc_id", "failed_rules")
    }
    assert reasons.keys() == {-1, -2, -4}
    assert "symbols" in reasons[-1] & reasons[-2] and "capitals" in reasons[-4]


def test_sketches_merge_exactly_and_approximate_quartiles(spark):
    values = np.random.default_rng(5).lognormal(0, 3, 2_000)
    rows = [("aa", f"site {n % 7}", value, 1) for n, value in enumerate(values)]
    metrics_df = frame(
        spark, "lang string, source string, part double, whole int", rows
    )
    rules = [QualityRule("ratio", "part", "whole", 0.0, limits_low_values=True)]
    merged_df = merge_sketches(signal_sketches(metrics_df, rules), ["lang"])
    expected_df = signal_sketches(
        metrics_df.withColumn("source", metrics_df.lang), rules
    ).drop("source")
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(expected_df)
    quartiles = fences(merged_df, ["lang"], 0.0, rules).first().fences.ratio
    exact_quartiles = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
    assert list(quartiles) == pytest.approx(exact_quartiles, rel=BUCKET_GROWTH - 1)


def test_filter_results_agree_with_quality_labels(spark, large_dir):
    labels = stored(large_dir, "labels", "quality")
    results = (
        queries.quality_verdicts(spark, large_dir).filter("NOT base_failed").collect()
    )
    low_quality_pass_rate, high_quality_pass_rate = (
        np.mean([r.kept for r in results if labels.get(r.doc_id) == q]) for q in (0, 1)
    )
    assert low_quality_pass_rate < 0.1 and high_quality_pass_rate > 0.98
