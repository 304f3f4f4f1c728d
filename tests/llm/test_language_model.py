"""Test the GRU against numerical gradients and a reference implementation, and scoring on Spark."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from oddsledger.llm import arrays, gru, language_model, queries
from oddsledger.llm.class_trees import ClassTrees, add_to_distinct_rows, add_to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    random_text,
    collect_sorted_records,
    with_conflicting_columns,
    words_of,
)

SMALL_SHAPE = gru.NetworkShape(hidden=3, classes=2, class_size=4, depth=3, rows=6)
# Six word symbols plus two trees of eight leaves each give 22 codes.
LEAF_MASS = np.array([1, 3, 2, 2, 0, 0, 7, 1, 4, 0, 1, 3, 2, 2, 3, 1])
TREES = ClassTrees.grow(6, SMALL_SHAPE.depth, LEAF_MASS, SMALL_SHAPE.rows)
# Only the end-of-text token has a dedicated symbol, so every word is predicted through a tree.
TREE_ONLY_SHAPE = gru.NetworkShape(classes=1, class_size=257, rows=64)


def random_weights() -> np.ndarray:
    return np.random.default_rng(1).normal(size=len(SMALL_SHAPE.initial(np.ones(8), 0)))


def reference_symbol(code: int) -> int:
    return code if code < 6 else 6 + (code - 6) // 8


def reference_tree_adjustment(
    node_weights: np.ndarray, state: np.ndarray, leaf: int
) -> float:
    """Sum the log-probability adjustments to the prior at each split from the root to the leaf."""
    total = 0.0
    for level in (3, 2, 1):
        first_leaf = leaf >> level << level
        branch = leaf >> level - 1 & 1
        child_mass = LEAF_MASS[first_leaf : first_leaf + 2**level].reshape(2, -1).sum(1)
        if child_mass[branch]:
            odds = child_mass * [
                1,
                math.exp(node_weights[TREES.rows[16 + leaf >> level]] @ state),
            ]
            total += math.log(
                odds[branch] / odds.sum() / (child_mass[branch] / child_mass.sum())
            )
    return total


def reference_log_likelihood(flat_weights: np.ndarray, codes: np.ndarray) -> float:
    weights = SMALL_SHAPE.views(flat_weights)
    state = np.zeros(3)
    total = 0.0
    for prev_code, code in zip([gru.END_CODE, *codes], codes):
        embedded = weights.embedding[reference_symbol(prev_code)]
        if prev_code >= 6:
            embedded = embedded + weights.leaves[TREES.rows[16 + prev_code - 6]]
        input_proj = weights.inputs @ embedded + weights.gate_bias[:, 0]
        state_proj = weights.recurrent @ state
        reset, update = np.split(
            1 / (1 + np.exp(-2 * (input_proj + state_proj)[:6])), 2
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[6:] + reset * state_proj[6:]
        )
        class_id, member_id = divmod(reference_symbol(code), 4)
        for layer, target in (
            (weights.classes, class_id),
            (weights.members[class_id], member_id),
        ):
            odds = np.exp(layer @ [*state, 1])
            total += math.log(odds[target] / odds.sum())
        if code >= 6:
            total += reference_tree_adjustment(weights.forks, state, code - 6)
    return total


def assert_token_counts(
    rows: list[dict], texts: list[str | None], train_texts: list[str | None]
) -> None:
    counts = Counter(
        token for text in train_texts for token in [*words_of(text, lower=True), None]
    )
    total = counts.total() + len(counts) + 1
    for row, text in zip(rows, texts, strict=True):
        token_counts = [counts[token] for token in [*words_of(text, lower=True), None]]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 1) / total) for c in token_counts)
        )
        assert -math.inf < row["score"] < 0


@pytest.mark.parametrize("width", [3, 4])
@pytest.mark.parametrize(
    "add, rows",
    [
        (add, rows)
        for add in (add_to_rows, add_to_distinct_rows)
        for rows in ([], [4, 0, 2])
    ]
    + [(add_to_rows, [1, 4, 1, 1])],
)
def test_scatter_add_matches_python_loop(add, rows, width):
    rng = np.random.default_rng(0)
    table, values = (rng.random((count, width), np.float32) for count in (5, len(rows)))
    expected = table.copy()
    for row, value in zip(rows, values):
        expected[row] += value
    add(table, np.array(rows, np.intp), values)
    assert (table == expected).all()


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(2)
    flat_weights = random_weights()
    (inputs, targets), state = rng.integers(0, 22, (2, 12, 4)), rng.normal(size=(3, 4))
    gradient = np.zeros_like(flat_weights)
    gru.run_window(
        SMALL_SHAPE.views(flat_weights),
        TREES,
        inputs,
        targets,
        state,
        SMALL_SHAPE.views(gradient),
    )

    def loss(weights: np.ndarray) -> float:
        return -np.sum(
            gru.run_window(SMALL_SHAPE.views(weights), TREES, inputs, targets, state)[
                :2
            ]
        )

    numerical = [
        (loss(flat_weights + h) - loss(flat_weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(flat_weights))
    ]
    assert gradient == pytest.approx(numerical, abs=1e-5)


def test_hidden_state_carries_across_windows_and_resets_between_texts():
    rng = np.random.default_rng(3)
    flat_weights = random_weights()
    texts = [
        np.append(rng.integers(1, 22, n), gru.END_CODE)
        for n in (0, 5000, 3, 4200, 0, 900, 17)
    ]
    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    log_probs = gru.log_likelihoods(
        SMALL_SHAPE, TREES, flat_weights, np.concatenate(texts), offsets
    )
    actual = arrays.row_sums(log_probs.sum(0), offsets)
    assert actual == pytest.approx(
        [reference_log_likelihood(flat_weights, text) for text in texts], rel=1e-9
    )


def test_adjusted_leaf_probabilities_sum_to_one_per_tree():
    _, nodes = TREES.leaves(np.arange(22))
    states = np.tile([0.9, -0.4, 0.7], (16, 1))
    adjustments, _ = TREES.tilts(
        SMALL_SHAPE.views(random_weights()).forks, nodes, states, None
    )
    assert adjustments.any()
    assert (np.exp(adjustments) * LEAF_MASS / 16).reshape(2, 8).sum(1) == pytest.approx(
        [1, 1]
    )


def test_context_disambiguates_words_with_same_suffix(spark, monkeypatch):
    train_df = make_documents_from_texts(
        spark, ["baking cooking reading writing " * 25] * 40
    ).coalesce(1)
    contexts = ("baking", "baking cooking reading")
    words = ("cooking", "writing", "unseeing")
    test_df = make_documents_from_texts(
        spark, [f"{context} {word}" for context in contexts for word in words]
    )

    def fit_and_score() -> list[float]:
        model = language_model.fit_language_model(
            train_df, TREE_ONLY_SHAPE, averagings=1
        )
        return [row["score"] for row in collect_sorted_records(model.score(test_df))]

    broadcast_scores = fit_and_score()
    assert (
        broadcast_scores[0] > broadcast_scores[1] + 1
        and broadcast_scores[4] > broadcast_scores[3] + 1
    )
    monkeypatch.setattr(language_model, "_FREQUENT_SHARE", 1)
    assert fit_and_score() == pytest.approx(broadcast_scores, rel=1e-5)


def test_counts_are_exact_for_broadcast_and_joined_tokens(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_FREQUENT_SHARE", 1 / 1000)
    rng = random.Random(4)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[random_text(rng, 50, 2) for _ in range(40)],
    ]
    texts = [*train_texts, "ONE two unseen É"]
    model = language_model.fit_language_model(
        with_conflicting_columns(make_documents_from_texts(spark, train_texts), "token")
    )
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[-1], (None, "one", None, None)]), "score"
    )
    assert_token_counts(
        collect_sorted_records(model.score(docs)),
        [*texts, texts[-1], "one"],
        train_texts,
    )


def test_untrained_network_matches_add_one_smoothing_with_one_pseudocount_per_bucket(
    spark,
):
    docs = make_documents_from_texts(
        spark, [random_text(random.Random(n), 100, 3) for n in range(20)]
    )
    model = language_model.fit_language_model(docs.filter("doc_id > 0"), averagings=0)
    smoothed_total = model.train_tokens + model.distinct_tokens
    for row in collect_sorted_records(model.score(docs)):
        bucket_penalty = row["n_tokens"] * math.log10(
            (smoothed_total + 256) / (smoothed_total + 1)
        )
        assert row["score"] == pytest.approx(
            row["base_score"] - bucket_penalty, rel=1e-5
        )


def test_model_learns_word_order(spark):
    model = language_model.fit_language_model(
        make_documents_from_texts(spark, ["a b c d e " * 20] * 40)
    )
    ordered, backwards = collect_sorted_records(
        model.score(
            make_documents_from_texts(spark, ["a b c d e " * 4, "e d c b a " * 4])
        )
    )
    assert ordered["base_score"] == pytest.approx(backwards["base_score"])
    assert ordered["score"] > ordered["base_score"] / 2 > backwards["score"]


def test_held_out_texts_are_scored_but_excluded_from_training(spark):
    texts = [random_text(random.Random(seed), 60, 2) for seed in range(12)]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, "no id", None, None)]), "draw"
    ).coalesce(1)
    model = language_model.fit_language_model(
        docs, averagings=2, held_out=col("doc_id") < 4
    )
    train_df = docs.filter("doc_id >= 4 OR doc_id IS NULL")
    assert (
        model.weights
        == language_model.fit_language_model(train_df, averagings=2).weights
    ).all()
    scores = collect_sorted_records(model.score_corpus())
    assert_token_counts(scores, [*texts, "no id"], [*texts[4:], "no id"])
    assert scores == collect_sorted_records(model.score(docs))


def test_empty_tables(spark):
    model = language_model.fit_language_model(
        make_documents_from_texts(spark, []), averagings=1
    )
    assert (
        model.train_tokens == 0
        and model.score(make_documents_from_texts(spark, [])).isEmpty()
    )
    assert_token_counts(
        collect_sorted_records(
            model.score(make_documents_from_texts(spark, [None, "a b"]))
        ),
        [None, "a b"],
        [],
    )


def test_query_beats_unigram_baseline_on_held_out_documents(spark, typical_folder):
    docs = collect_sorted_records(pq.read_table(f"{typical_folder}/documents.parquet"))
    rows = collect_sorted_records(queries.language_model_scores(spark, typical_folder))
    held_out_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    texts = [doc["text"] for doc in docs]
    assert_token_counts(
        rows,
        texts,
        [text for text, is_held_out in zip(texts, held_out_mask) if not is_held_out],
    )
    assert [row["held_out"] for row in rows] == held_out_mask
    assert rows[0]["train_tokens"] == sum(
        row["n_tokens"] for row in rows if not row["held_out"]
    )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
