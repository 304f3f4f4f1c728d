"""A quality classifier: ordinal regression with a cumulative logit link on hashed text.

A single weight vector scores each text, and ordered thresholds divide the score range into grades:
P(grade >= k) = logistic(score - threshold k). This gives an expected grade for ranking and a tail
probability for filtering.

Features encode which words, word stems and punctuation runs a text contains, which of them are
frequent, and the text's length and lexical diversity. Features are binary, so a single slur is not
diluted in a long document.
"""

import string
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    xxhash64,
)

from oddsledger.llm import arrays
from oddsledger.llm.frames import or_empty
from oddsledger.session import materialize

_HASH_BITS = 20
_STEM_BYTES = (4, 6, 8)
# (min_count, period): a token is dense if it occurs at least min_count times and at least once per
# period tokens.
_DENSITY_THRESHOLDS = ((2, 200), (4, 50))
_LENGTH_THRESHOLDS = 2 ** np.arange(1, 13)
_DIVERSITY_THRESHOLDS = np.array([0.05, 0.1, 0.2, 0.3, 0.4, 0.5])
_NUM_FEATURES = (1 << _HASH_BITS) + len(_LENGTH_THRESHOLDS) + len(_DIVERSITY_THRESHOLDS)
_TOKEN_BYTE_TABLE = arrays.WORD_BYTE_TABLE.copy()
_TOKEN_BYTE_TABLE[list(string.punctuation.encode())] = 2

# Prior standard deviations of the most informative feature's weight and of the thresholds.
_WEIGHT_SCALE = 8.0
_THRESHOLD_SCALE = 30.0
# Likelihood ratio cutoff that features independent of the grade rarely reach.
_CHANCE_LEVEL = 12.0
_NUM_REFITS = 4
_TYPICAL_CURVATURE = 0.02
_TOLERANCE = 1e-4


def hashed_features(texts: pa.Array) -> pa.ListArray:
    """Return the indices of each text's active features, computed over the full text."""
    data, offsets = arrays.from_string_array(pc.ascii_lower(texts))
    starts, stops, offsets = arrays.token_spans(data, offsets, _TOKEN_BYTE_TABLE)
    row_bits = arrays.offsets_to_row_indices(offsets) << 32
    lengths = np.diff(offsets)

    def hash_tokens(selection: np.ndarray | slice, ends: np.ndarray) -> np.ndarray:
        """Return keys with the row index in the high 32 bits and the feature in the low 32."""
        hashes = arrays.hash_spans(data, starts[selection], ends[selection])
        return row_bits[selection] | (hashes >> (64 - _HASH_BITS)).view(np.int64)

    words = np.sort(hash_tokens(slice(None), stops))
    stems = [
        hash_tokens(np.flatnonzero(stops - starts > size), starts + size)
        for size in _STEM_BYTES
    ]
    present, counts = np.unique(np.concatenate([words, *stems]), return_counts=True)
    dense = [
        present[(counts >= min_count) & (counts * period >= lengths[present >> 32])]
        ^ level
        for level, (min_count, period) in enumerate(_DENSITY_THRESHOLDS, 1)
    ]
    distinct_counts = np.bincount(
        words[arrays.find_runs(words)[0]] >> 32, minlength=len(texts)
    )
    is_short = lengths[:, None] < _LENGTH_THRESHOLDS
    is_repetitive = distinct_counts[:, None] < lengths[:, None] * _DIVERSITY_THRESHOLDS
    flag_rows, flag_ids = np.nonzero(np.hstack([is_short, is_repetitive]))
    features = np.concatenate(
        [present, *dense, flag_rows << 32 | 1 << _HASH_BITS | flag_ids]
    )
    features.sort(kind="stable")
    feature_offsets = np.searchsorted(features, np.arange(len(offsets)) << 32)
    return arrays.to_list_array(features.astype(np.int32), feature_offsets)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _likelihood_ratios(
    features: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return each feature's likelihood ratio (G-test) statistic for presence versus grade."""
    feature_counts = np.bincount(features, minlength=_NUM_FEATURES)
    active = np.flatnonzero(feature_counts)
    entry_ranks = np.repeat(ranks.astype(np.int16), np.diff(offsets))
    statistic = np.zeros(_NUM_FEATURES)
    for rank, num_rows in enumerate(np.bincount(ranks)):
        present = np.bincount(features[entry_ranks == rank], minlength=_NUM_FEATURES)[
            active
        ]
        expected = feature_counts[active] * num_rows / len(ranks)
        for observed, baseline in (
            (present, expected),
            (num_rows - present, num_rows - expected),
        ):
            statistic[active] += (
                2 * observed * np.log(observed.clip(1e-9) / baseline.clip(1e-9))
            )
    return statistic


def cumulative_link_loss(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood of ``ranks`` and its score and threshold gradients."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_margin = scores - edges[ranks]
    upper_margin = edges[ranks + 1] - scores
    # Numerically stable form:
    # P(grade) = logistic(lower_margin) * logistic(upper_margin) * (1 - exp(-gap)).
    gap_factor = -np.expm1(-np.diff(edges))[ranks].clip(max=-1e-300)
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(gap_factor)
    )
    d_lower = _sigmoid(-lower_margin)
    d_upper = -_sigmoid(-upper_margin)
    d_gap = 1 - 1 / gap_factor
    d_edges = np.bincount(ranks, d_lower - d_gap, len(edges))
    d_edges += np.bincount(ranks + 1, d_upper + d_gap, len(edges))
    return loss.sum(), -d_lower - d_upper, d_edges[1:-1]


def _minimize_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the objective converges."""
    value, grad = objective(params)
    history = deque(maxlen=10)
    while True:
        direction, alphas = -grad, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        if history:
            s, y = history[-1]
            direction = direction * (s @ y) / (y @ y)
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction = direction + (alpha - y @ direction / (s @ y)) * s
        step = direction / max(1.0, np.abs(direction).max())
        while (trial := objective(params + step))[0] > value + 1e-4 * (grad @ step):
            step = step / 2
        if not value - trial[0] > _TOLERANCE * value:
            return params + step
        if step @ (trial[1] - grad) > 0:
            history.append((step, trial[1] - grad))
        params, (value, grad) = params + step, trial


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, the thresholds between them, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Return the linear score of the full text. Null text is treated as empty."""
        nonzero_indices = np.flatnonzero(self.weights)
        nonzero_weights = self.weights[nonzero_indices]

        def score_batch(texts: pa.Array) -> pa.Array:
            weights = np.zeros(_NUM_FEATURES)
            weights[nonzero_indices] = nonzero_weights
            features, offsets = arrays.from_list_array(
                arrays.map_slices(hashed_features, texts)
            )
            return pa.array(arrays.row_sums(weights[features], offsets))

        return arrow_udf(score_batch, "double")(or_empty(text))

    def tail_probability(self, score: Column, min_grade: float) -> Column:
        """Return P(grade >= ``min_grade``), or null if the model was fit without ratings."""
        rank = int(np.searchsorted(self.grades, min_grade))
        if 0 < rank < len(self.grades):
            return 1 / (1 + exp(float(self.thresholds[rank - 1]) - score))
        return lit(float(rank == 0) if len(self.grades) else None).cast("double")

    def expected_grade(self, score: Column) -> Column:
        increments = zip(self.grades.tolist(), np.diff(self.grades, prepend=0).tolist())
        terms = [
            increment * self.tail_probability(score, grade)
            for grade, increment in increments
        ]
        return sum(terms) if terms else lit(None).cast("double")


def _fit_map_estimate(
    columns: np.ndarray,
    offsets: np.ndarray,
    ranks: np.ndarray,
    scale: np.ndarray,
    initial: tuple,
) -> tuple[np.ndarray, np.ndarray]:
    """Return MAP estimates of the thresholds and weights, warm-started from ``initial``.

    Weights have normal priors with standard deviation ``scale``. Thresholds are parameterized as
    the first threshold plus log gaps, which keeps them ordered. Each parameter is preconditioned by
    its approximate curvature, which saves most iterations.
    """
    num_thresholds = ranks.max()
    lengths = np.diff(offsets)
    row_counts = np.concatenate(
        [np.full(num_thresholds, len(ranks)), np.bincount(columns, None, len(scale))]
    )
    preconditioner = (
        _TYPICAL_CURVATURE * row_counts + np.append(np.ones(num_thresholds), scale**-2)
    ) ** -0.5

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, log_gaps, weights = np.split(
            params * preconditioner, [1, num_thresholds]
        )
        return np.cumsum([*first, *np.exp(log_gaps)]), weights

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack_params(params)
        scores = arrays.row_sums(weights[columns], offsets)
        loss, d_scores, d_thresholds = cumulative_link_loss(scores, thresholds, ranks)
        d_gaps = np.cumsum((d_thresholds + thresholds / _THRESHOLD_SCALE**2)[::-1])[
            ::-1
        ]
        d_gaps[1:] *= np.diff(thresholds)
        d_weights = (
            np.bincount(columns, d_scores.repeat(lengths), len(scale))
            + weights / scale**2
        )
        penalty = (
            (weights / scale) ** 2
        ).sum() + thresholds @ thresholds / _THRESHOLD_SCALE**2
        return loss + penalty / 2, np.concatenate([d_gaps, d_weights]) * preconditioner

    thresholds, weights = initial
    params = (
        np.concatenate([thresholds[:1], np.log(np.diff(thresholds)), weights])
        / preconditioner
    )
    return unpack_params(_minimize_lbfgs(objective, params))


def fit_features(feature_lists: pa.Array, labels: np.ndarray) -> OrdinalModel:
    """Fit a sparse ordinal model to labeled rows of feature indices.

    A weight's initial prior is wider the further its feature's likelihood ratio exceeds the chance
    level. Each refit derives the priors from the previous weights, which shrinks irrelevant weights
    to zero. This finds the few informative words from a few hundred ratings without overfitting.
    """
    grades, ranks = np.unique(labels, return_inverse=True)
    weights = np.zeros(_NUM_FEATURES)
    thresholds = np.arange(1.0, len(grades))
    if len(grades) > 1:
        features, offsets = arrays.from_list_array(feature_lists)
        evidence = np.maximum(
            _likelihood_ratios(features, offsets, ranks) - _CHANCE_LEVEL, 0
        )
        scale = _WEIGHT_SCALE * np.sqrt(evidence / max(evidence.max(), 1))
        for _ in range(1 + _NUM_REFITS):
            is_active = scale > 0.01
            active, entry_mask = np.flatnonzero(is_active), is_active[features]
            lengths = [
                np.count_nonzero(row) for row in np.split(entry_mask, offsets[1:-1])
            ]
            train_data = (
                active.searchsorted(features[entry_mask]),
                arrays.lengths_to_offsets(lengths),
                ranks,
            )
            initial = (thresholds, weights[active])
            weights = np.zeros(_NUM_FEATURES)
            thresholds, weights[active] = _fit_map_estimate(
                *train_data, scale[active], initial
            )
            scale = np.sqrt(np.abs(weights) * (np.abs(weights) + 0.2))
    return OrdinalModel(grades, thresholds, weights)


def fit_classifier(
    docs: DataFrame,
    ratings: DataFrame,
    max_ratings: int = 10_000,
    max_features: int = 5_000_000,
) -> OrdinalModel:
    """Fit a model on a bounded sample of ``ratings``, which has ``doc_id`` and a numeric ``grade``.

    Ratings whose document is in ``docs`` are sampled deterministically by hash. The sample is
    limited to ``max_ratings`` untruncated documents and ``max_features`` features in total.

    Ratings containing nulls are dropped and exact duplicates count once; conflicting ratings are
    all kept. If several documents share an id, only one is used.
    """
    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
    )
    matched_ratings = valid_ratings.join(docs.select("doc_id"), "doc_id", "left_semi")
    sort_keys = xxhash64("doc_id"), "doc_id", "grade"
    sample = materialize(matched_ratings.orderBy(*sort_keys).limit(max_ratings))

    def extract_features(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(hashed_features, texts)

    rated_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features = F.min(arrow_udf(extract_features, "array<int>")(or_empty("text"))).alias(
        "features"
    )
    examples = materialize(rated_docs.groupBy("doc_id", "grade").agg(features))
    running_total = (
        F.sum(F.size("features")).over(Window.orderBy(*sort_keys)).alias("so_far")
    )
    within_budget = examples.select("doc_id", "grade", running_total).filter(
        col("so_far") <= max_features
    )
    table = (
        examples.join(broadcast(within_budget), ["doc_id", "grade"])
        .toArrow()
        .sort_by("so_far")
    )
    # Arrow would otherwise retain the memory of the unsorted copies for the rest of the job.
    pa.default_memory_pool().release_unused()
    return fit_features(table["features"], np.asarray(table["grade"]))


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, P(grade >= ``min_grade``), to each row.

    Null text is treated as empty, and duplicate rows get identical grades. Both columns are null if
    the model was fit without ratings. Existing columns with these names are overwritten. Empty
    input returns an empty DataFrame.
    """
    score = model.score()
    expected = model.expected_grade(score)
    tail = model.tail_probability(score, min_grade)
    return docs.withColumns({"expected_grade": expected, "tail_probability": tail})


def is_selected(tail_probability: Column, min_probability: float = 0.5) -> Column:
    """Return true if the probability is at least ``min_probability``, or null (no ratings)."""
    return coalesce(tail_probability >= min_probability, lit(True))


def filter_by_grade(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, with P(grade >= ``min_grade``) >= ``min_probability``.

    A grade above the highest one seen in training has probability zero. Empty input returns an
    empty DataFrame.
    """
    tail = model.tail_probability(model.score(), min_grade)
    return docs.filter(is_selected(tail, min_probability))
