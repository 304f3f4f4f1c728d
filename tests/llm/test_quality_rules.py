"""Test quality metrics against a reference implementation, and per-group outlier thresholds."""

import random
from collections import Counter

import numpy as np
import pytest

from oddsledger.llm import quality_rules, queries
from oddsledger.llm.quality_rules import METRIC_COLUMNS
from oddsledger.session import create_metadata_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    random_text,
    collect_sorted_records,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_rows


def reference_quality_metrics(text: str | None) -> list[int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def make_bilingual_rows(rng: random.Random) -> list[tuple]:
    """Build clean rows with word length 4 in one language, 12 in the other and 8 for a null language."""
    groups = [("short", "web", 4), ("long", "web", 12), (None, None, 8)]
    return [
        (100 * group_idx + doc_idx, random_text(rng, 40, word_length), lang, source)
        for group_idx, (lang, source, word_length) in enumerate(groups)
        for doc_idx in range(60)
    ]


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=size)) for size in range(5, 120, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "w " * 8,
        "w " * 9,
        random_text(rng, 19),
        random_text(rng, 20),
    ]
    metrics_df = quality_rules.measure(
        with_conflicting_columns(
            make_documents_from_texts(spark, texts), "n_words", "base_failed"
        )
    )
    for row, text in zip(collect_sorted_records(metrics_df), texts, strict=True):
        expected = reference_quality_metrics(text)
        assert [row[name] for name in METRIC_COLUMNS] == expected
        assert row["base_failed"] == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )


def test_thresholds_are_per_group_and_small_groups_shrink_toward_parent(spark):
    rng = random.Random(2)
    clean_rows = make_bilingual_rows(rng)
    clean_rows += [
        (900, random_text(rng, 40, 12), "long", "tiny"),
        (901, random_text(rng, 40, 8), "rare", "tiny"),
    ]
    clean_rows += [clean_rows[0], (None, *clean_rows[1][1:])]
    outliers = [
        (1000, random_text(rng, 40, 12), "short", "web"),
        (1001, random_text(rng, 40, 4), "long", "web"),
        (1002, random_text(rng, 40, 4), "long", "tiny"),
        (1003, random_text(rng, 40, 2), None, None),
        (1004, random_text(rng, 40, 7).replace(" ", "# "), "rare", "tiny"),
        (1005, None, "short", "web"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean_rows + outliers), "kept", "n_words", "_fences"
    )
    filtered_df = quality_rules.filter_by_rules(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == sorted(
        [(*row, *["mine"] * 6) for row in clean_rows], key=repr
    )


def test_merged_batch_sketches_match_full_dataset_thresholds(spark):
    rng = random.Random(3)
    texts = [random_text(rng, 30, rng.randint(2, 14)) for _ in range(120)]
    metrics_df = quality_rules.measure(make_documents_from_texts(spark, texts))
    sketches = [
        quality_rules.sketch_signals(metrics_df.filter(f"doc_id % 2 = {n}"))
        for n in (0, 1)
    ]
    thresholds_df = quality_rules.thresholds(sketches[0].union(sketches[1]))
    assert collect_sorted_rows(thresholds_df) == collect_sorted_rows(
        quality_rules.fit_thresholds(metrics_df)
    )


def make_synthetic_metrics(spark, groups: dict[tuple, tuple]):
    """Generate metrics from a mapping of (lang, source) to (document count, typical word length)."""
    rng, rows = np.random.default_rng(4), []
    for group, (size, word_length) in groups.items():
        rows += [
            (*group, int(chars))
            for chars in rng.lognormal(np.log(1000 * word_length), 0.3, size)
        ]
    metrics_df = create_metadata_df(
        spark, rows, "lang string, source string, word_chars bigint"
    )
    zero_exprs = [f"0L AS {name}" for name in METRIC_COLUMNS[2:]]
    return rows, metrics_df.selectExpr(
        "*", "1000L AS n_words", "false AS base_failed", *zero_exprs
    )


def test_thresholds_and_rejections_match_exact_quartiles_regardless_of_partitioning(
    spark,
):
    groups = {("en", "huge"): (120_000, 5), ("en", "a"): (12, 4), ("en", "b"): (12, 9)}
    rows, metrics_df = make_synthetic_metrics(spark, groups | {(None, "a"): (30, 12)})
    thresholds_df = quality_rules.fit_thresholds(metrics_df)
    assert collect_sorted_rows(thresholds_df) == collect_sorted_rows(
        quality_rules.fit_thresholds(metrics_df.repartition(7))
    )

    upper_bounds = {}
    for lang, source, bounds in thresholds_df.collect():
        smoothed = None
        for group_key in ((), (lang,), (lang, source)):
            values = [
                row[2] / 1000 for row in rows if row[: len(group_key)] == group_key
            ]
            quartiles = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
            weight = len(values) ** 2 / (len(values) ** 2 + 20**2)
            smoothed = (
                quartiles
                if smoothed is None
                else weight * quartiles + (1 - weight) * smoothed
            )
        upper_bounds[lang, source] = bounds.word_length.high
        assert upper_bounds[lang, source] == pytest.approx(
            4 * smoothed[1] - 3 * smoothed[0], rel=0.01
        )
    assert (
        upper_bounds["en", "a"] < upper_bounds["en", "huge"] < upper_bounds["en", "b"]
    )
    rejected_df = quality_rules.apply_thresholds(metrics_df, thresholds_df).filter(
        "NOT kept"
    )
    expected = [row for row in rows if row[2] / 1000 > upper_bounds[row[:2]]]
    assert expected and collect_sorted_rows(
        rejected_df, *metrics_df.columns[:3]
    ) == sorted(expected, key=repr)


def test_thresholds_change_smoothly_with_source_size(spark):
    buckets = dict.fromkeys(range(1, 100), 500) | {1_000_000: 300}
    rows = [
        ("en", str(size), signal.name, bucket, size)
        for size, bucket in buckets.items()
        for signal in quality_rules.SIGNALS
    ]
    schema = "lang string, source string, signal string, bucket int, documents bigint"
    thresholds_df = quality_rules.thresholds(create_metadata_df(spark, rows, schema))
    upper_bounds = dict(
        collect_sorted_rows(
            thresholds_df.selectExpr("int(source)", "fences.word_length.high")
        )
    )
    deltas = np.diff([upper_bounds[size] for size in range(1, 100)])
    assert 0 < deltas.min() and deltas.max() < deltas.sum() / 25


def test_filter_returns_no_rows_without_valid_text(spark):
    for texts in ([], [None, ""]):
        assert quality_rules.filter_by_rules(
            make_documents_from_texts(spark, texts)
        ).isEmpty()


def test_query_agrees_with_labels_and_metrics_use_no_python_udfs(spark, typical_folder):
    result_df = queries.quality_verdicts(spark, typical_folder)
    labelled_df = result_df.join(
        spark.read.parquet(f"{typical_folder}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(labelled_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert (
        confusion_matrix[0, True] == 0
        and confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    )
    plan = (
        quality_rules.measure(make_documents_from_texts(spark, ["a"]))
        ._jdf.queryExecution()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan
