"""Test the ordinal model's numerical correctness and its accuracy on held-out documents."""

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from oddsledger.llm import arrays, ordinal, queries
from oddsledger.llm.frames import read_table
from oddsledger.session import create_metadata_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    random_text,
    collect_sorted_records,
    with_conflicting_columns,
)
from tests.support import data_folder, collect_sorted_rows

# Synthetic marker words, keyed by the grade of the texts that contain them.
GRADE_MARKERS = {1: "zzspam !!!", 2: "zzdull", 4: "", 5: "zzlucid"}


def make_ratings_df(spark, rows):
    return create_metadata_df(spark, rows, "doc_id bigint, grade int")


def test_loss_matches_negative_log_likelihood_and_numerical_gradients():
    rng = np.random.default_rng(1)
    ranks = rng.integers(0, 4, 12)
    point = np.array([*rng.normal(size=12), -1.0, 0.2, 1.5])

    def reference_loss(params: np.ndarray) -> float:
        tail_probs = 1 / (
            1 + np.exp([-np.inf, *params[12:], np.inf] - params[:12, None])
        )
        return -np.log(-np.diff(tail_probs)[np.arange(12), ranks]).sum()

    loss, *gradients = ordinal.cumulative_link_loss(point[:12], point[12:], ranks)
    numerical = [
        (reference_loss(point + s) - reference_loss(point - s)) / 2e-6
        for s in 1e-6 * np.eye(15)
    ]
    assert loss == pytest.approx(reference_loss(point))
    assert np.concatenate(gradients) == pytest.approx(numerical, abs=1e-6)


def reference_features(text: str | None) -> list[int]:
    def hash_token(token: bytes) -> int:
        spans = np.frombuffer(token, np.uint8), np.array([0]), np.array([len(token)])
        return int(arrays.hash_spans(*spans)[0]) >> 44

    punctuation = re.escape(string.punctuation)
    tokens = re.findall(
        rf"[{punctuation}]+|[^{punctuation}\s]+".encode(), (text or "").encode().lower()
    )
    prefixes = [
        token[:size] for token in tokens for size in (4, 6, 8) if len(token) > size
    ]
    counts = Counter(map(hash_token, tokens + prefixes))
    n_distinct = len(set(map(hash_token, tokens)))
    frequency_features = [
        feature ^ level
        for level, min_count, inverse_frequency in ((1, 2, 200), (2, 4, 50))
        for feature, count in counts.items()
        if count >= max(min_count, len(tokens) / inverse_frequency)
    ]
    indicators = [len(tokens) < 2**power for power in range(1, 13)]
    indicators += [
        n_distinct < len(tokens) * ratio for ratio in (0.05, 0.1, 0.2, 0.3, 0.4, 0.5)
    ]
    return [*counts, *frequency_features, *(2**20 + np.flatnonzero(indicators))]


def test_grades_match_reference_implementation(spark):
    weights = np.random.default_rng(3).normal(0, 0.2, 2**20 + 18)
    model = ordinal.OrdinalModel(
        np.array([1.0, 2.0, 5.0]), np.array([-0.5, 0.7]), weights
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "Well-known, WELL known?!",
        random_text(random.Random(3), 300, 9),
    ]
    for row, text in zip(
        collect_sorted_records(
            ordinal.grade_documents(make_documents_from_texts(spark, texts), model, 5)
        ),
        texts,
    ):
        tail_probs = 1 / (
            1 + np.exp(model.thresholds - weights[reference_features(text)].sum())
        )
        assert row["tail_probability"] == pytest.approx(tail_probs[1])
        assert row["expected_grade"] == pytest.approx(
            -np.diff([1, *tail_probs, 0]) @ model.grades
        )


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(4)
    weights = [2.0, -1.5, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    features = rng.random((20_000, 3)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = ordinal.fit_features(pa.array(map(np.flatnonzero, features)), grades)
    assert [*model.weights[:3], *model.thresholds] == pytest.approx(
        weights + thresholds, abs=0.1
    )


def test_predicts_grades_of_held_out_texts(spark):
    rng = random.Random(2)
    grades = rng.choices(list(GRADE_MARKERS), k=400)
    docs = make_documents_from_texts(
        spark,
        [
            f"{random_text(rng, rng.randint(20, 200))} {GRADE_MARKERS[g]}"
            for g in grades
        ],
    )
    ratings = [
        *enumerate(grades[:300]),
        (0, grades[0]),
        (1, None),
        (None, 5),
        (9999, 3),
    ]
    model = ordinal.fit_classifier(
        docs.union(docs.limit(5)), make_ratings_df(spark, ratings), 250
    )
    assert (
        model.grades.tolist() == list(GRADE_MARKERS)
        and (np.diff(model.thresholds) > 0).all()
    )

    held_out_df = with_conflicting_columns(
        docs.filter("doc_id >= 300"), "expected_grade", "grade"
    )
    for row in collect_sorted_records(ordinal.grade_documents(held_out_df, model, 3)):
        assert abs(row["expected_grade"] - grades[row["doc_id"]]) < 0.5
        assert (row["tail_probability"] > 0.5) == (grades[row["doc_id"]] >= 3)
    filtered_df = ordinal.filter_by_grade(held_out_df, model, 5)
    expected = [(doc_id, "mine") for doc_id in range(300, 400) if grades[doc_id] == 5]
    assert collect_sorted_rows(filtered_df, "doc_id", "grade") == expected

    edge_case_df = make_documents_df(
        spark, [(None, text, None, None) for text in EDGE_CASE_TEXTS * 2]
    )
    graded_rows = collect_sorted_rows(
        ordinal.grade_documents(edge_case_df, model, 3), "text", "expected_grade"
    )
    assert set(Counter(graded_rows).values()) == {2} and all(
        1 <= grade <= 5 for _, grade in graded_rows
    )
    assert ordinal.filter_by_grade(
        make_documents_from_texts(spark, []), model, 3
    ).isEmpty()


@pytest.mark.parametrize(
    ("ratings", "expected", "kept"),
    [
        ([], (None, None), 2),
        ([(0, 1)], (1, 0), 0),
        ([(0, 1), (0, 3), (1, 3)], (7 / 3, 2 / 3), 2),
    ],
)
def test_uninformative_ratings_yield_empirical_grade_frequencies(
    spark, ratings, expected, kept
):
    docs = make_documents_from_texts(spark, ["a", None])
    model = ordinal.fit_classifier(docs, make_ratings_df(spark, ratings))
    graded_df = ordinal.grade_documents(docs, model, 2)
    for row in collect_sorted_rows(graded_df, "expected_grade", "tail_probability"):
        assert row == pytest.approx(expected, abs=0.01)
    assert ordinal.filter_by_grade(docs, model, 2).count() == kept


def test_accuracy_on_held_out_corpus_labels(spark):
    folder = data_folder("sf0.1")
    docs = read_table(spark, folder, "documents")
    ratings = queries.graded_ratings(spark, folder)
    model = ordinal.fit_classifier(docs, ratings.filter("doc_id % 4 > 0"))
    graded_df = ordinal.grade_documents(
        docs.join(ratings.filter("doc_id % 4 = 0"), "doc_id"), model, 2
    )
    pass_rates_df = graded_df.groupBy("grade").agg(
        avg((col("tail_probability") >= 0.5).cast("int"))
    )
    pass_rates = dict(collect_sorted_rows(pass_rates_df))
    assert (
        pass_rates[queries.CLEAN] > 0.97
        and pass_rates[queries.JUNK] < 0.03
        and pass_rates[queries.TOXIC] < 0.25
    )


def test_query_grades_every_document(spark, typical_folder):
    rows = collect_sorted_records(queries.quality_grades(spark, typical_folder))
    assert len(rows) == read_table(spark, typical_folder, "documents").count()
    assert all(row["kept"] == (row["tail_probability"] >= 0.5) for row in rows)
