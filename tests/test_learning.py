"""Tests that validate models against exact optima or on held-out markets."""

from itertools import product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from oddsledger.operators.logistic import fit_grouped_logistic
from oddsledger.plans import learning
from tests.support import (
    DAY,
    JANUARY,
    make_binary_market,
    data_folder,
    make_sources,
    collect_sorted_rows,
    make_market_sources,
)


@pytest.fixture(params=["odd", "larger"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else data_folder("sf0.1")


def test_logistic_calibration_converges_to_regularized_optimum(spark, folder):
    points = learning.learn_logistic_calibration(spark, folder).toPandas()
    log_odds = np.log(points["last_price"] / (1 - points["last_price"]))
    features = np.column_stack([np.ones(len(points)), log_odds])
    weights = np.zeros(2)
    penalty = np.diag([0.0, 1.0])
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (fitted - points["yes_won"]) + penalty @ weights
        hessian = (features.T * fitted * (1 - fitted)) @ features + penalty
        weights -= np.linalg.solve(hessian, gradient)
    assert points["calibrated"].to_numpy() == pytest.approx(fitted, abs=1e-7)


def test_isotonic_calibration_matches_least_squares_monotone_fit(spark, folder):
    curve = (
        learning.learn_isotonic_calibration(spark, folder)
        .toPandas()
        .sort_values("last_price")
    )
    cum_wins, cum_points = (
        np.append(0, curve[name].cumsum()) for name in ("yes_count", "n_points")
    )

    def compute_isotonic_fit(index: int) -> float:
        starts = np.arange(index + 1)[:, None]
        ends = np.arange(index + 1, len(cum_wins))
        pooled_means = (cum_wins[ends] - cum_wins[starts]) / (
            cum_points[ends] - cum_points[starts]
        )
        return pooled_means.min(axis=1).max()

    expected = [compute_isotonic_fit(index) for index in range(len(curve))]
    assert curve["calibrated"].tolist() == pytest.approx(expected, abs=1e-12)


def test_fitting_is_skipped_for_single_class_labels(spark):
    settlement_times = [JANUARY + 30 * DAY]
    markets = make_binary_market("a", [0.4], settlement_times), make_binary_market(
        "b", [0.7], settlement_times
    )
    sources = make_market_sources(spark, *markets)
    calibrated_df = learning.learn_logistic_calibration(spark, sources)
    assert collect_sorted_rows(calibrated_df, "calibrated") == [(1.0,), (1.0,)]
    forecast_df = learning.learn_outcome_forecast(spark, sources)
    assert collect_sorted_rows(forecast_df, "probability") == [(0.4,), (0.7,)]


def test_forecast_outperforms_price_on_test_split(spark):
    markets = learning.learn_outcome_forecast(spark, data_folder("sf0.1")).toPandas()
    held_out = markets[markets["split"] == "test"]
    brier_scores = (
        held_out[["probability", "price"]]
        .sub(held_out["yes_won"], axis=0)
        .pow(2)
        .mean()
    )
    assert markets["probability"].between(0, 1).all() and len(held_out) >= 300
    assert brier_scores["probability"] < brier_scores["price"]


def test_grouped_logistic_converges_from_distant_initial_point(spark):
    rng = np.random.default_rng(1)
    group, (offset, x) = rng.integers(4, size=300), rng.normal(size=(2, 300))
    offset[group == 0] = 6.9
    label = (rng.logistic(size=300) < np.where(group == 0, -3, offset + x)).astype(int)
    count = rng.integers(1, 50, 300)
    train = pd.DataFrame(
        {"group": group, "offset": offset, "x": x, "label": label, "count": count}
    )
    model = fit_grouped_logistic(
        spark.createDataFrame(train), [lit(1.0), col("x")], [2, 5], 3
    )

    weights = np.append(
        model.coefficients, [bias for _, bias in collect_sorted_rows(model.biases)]
    )
    design_matrix = np.column_stack([np.ones(300), x, np.eye(4)[group]])
    residuals = count * (label - 1 / (1 + np.exp(-offset - design_matrix @ weights)))
    assert design_matrix.T @ residuals == pytest.approx(
        [2, 5, 3, 3, 3, 3] * weights, abs=1e-6
    )
    assert weights[2] < -3


def make_underconfident_markets(spark, seed: int, flip_test_labels: bool = False):
    """Generate 3,000 markets per split with slightly underconfident, category-biased prices."""
    rng, markets = np.random.default_rng(seed), []
    for index in range(6000):
        log_odds, category, is_test = rng.normal(0, 1.2), index % 5, index >= 3000
        yes_won = rng.logistic() < 1.25 * log_odds + 0.15 * (category - 2)
        closes = [
            round(1 / (1 + np.exp(-logit)), 3)
            for logit in (rng.normal(log_odds), log_odds)
        ]
        market = make_binary_market(f"m{index}", closes, [JANUARY + 30 * DAY])
        market["prediction_markets"][0]["category"] = str(category)
        market["resolutions"][0]["released_at"] = 2 * JANUARY if is_test else JANUARY
        if yes_won == (is_test and flip_test_labels):
            market["resolutions"][0]["winning_outcome_instrument_id"] = "no"
        markets.append(market)
    markets[0]["prediction_outcomes"].append({"instrument_id": "no", "label": "No"})
    return make_market_sources(spark, *markets)


@pytest.mark.parametrize("seed", range(3))
def test_forecast_outperforms_price_on_large_synthetic_dataset(spark, seed):
    markets = learning.learn_outcome_forecast(
        spark, make_underconfident_markets(spark, seed)
    ).toPandas()
    held_out = markets[markets["split"] == "test"]
    brier_scores = (
        held_out[["probability", "price"]]
        .sub(held_out["yes_won"], axis=0)
        .pow(2)
        .mean()
    )
    assert len(held_out) == 3000 and brier_scores["probability"] < brier_scores["price"]


def test_held_out_labels_do_not_leak_into_forecast(spark):
    baseline, flipped = (
        learning.learn_outcome_forecast(
            spark, make_underconfident_markets(spark, 0, flip)
        )
        .orderBy("market_id")
        .toPandas()
        for flip in (False, True)
    )
    assert (baseline["yes_won"] != flipped["yes_won"]).sum() == 3000
    assert baseline["probability"].to_numpy() == pytest.approx(
        flipped["probability"], abs=1e-9
    )


def test_rare_word_in_large_vocabulary_determines_prediction(spark):
    words = ["".join(letters) for letters in product(ascii_lowercase[:17], repeat=4)]
    titles = [" ".join(words[start::100]) for start in range(100)]
    rows = [(f"train {n}x", title, str(n % 7)) for n, title in enumerate(titles)]
    rows += [(f"test {n}0", words[n + 83_400], str(n % 7)) for n in range(100)]
    markets = [dict(zip(["market_id", "title", "category"], row)) for row in rows]
    predictions_df = learning.learn_market_category(
        spark, make_sources(spark, prediction_markets=markets)
    )
    assert (
        len(words) > 65_536 and predictions_df.where("predicted = label").count() == 200
    )


def test_category_classifier_outperforms_majority_class_baseline(spark):
    markets = learning.learn_market_category(spark, data_folder("sf0.1")).toPandas()
    train, held_out = (
        markets[markets["split"] == split] for split in ("train", "test")
    )
    baseline = (held_out["label"] == train["label"].mode()[0]).mean()
    assert (held_out["label"] == held_out["predicted"]).mean() >= baseline + 0.4
    assert markets["predicted"].isin(train["label"]).all()


def test_categories_are_learned_from_training_rows_only(spark):
    def predict_categories(*markets: tuple) -> list[tuple]:
        rows = [
            dict(zip(["market_id", "title", "category"], market)) for market in markets
        ]
        sources = make_sources(spark, prediction_markets=rows)
        return collect_sorted_rows(learning.learn_market_category(spark, sources))

    held_out = ("m0", "Cup final", "Sports")
    assert predict_categories(held_out) == [("m0", "sports", "test", None)]
    assert predict_categories(
        held_out, ("m5", None, " Weather "), ("m6", "Rain?", "")
    ) == [
        ("m0", "sports", "test", "weather"),
        ("m5", "weather", "train", "weather"),
        ("m6", None, "unlabelled", "weather"),
    ]


def test_price_paths_form_six_compact_clusters(spark):
    assignments = learning.learn_price_path_clusters(
        spark, data_folder("sf0.1")
    ).toPandas()
    paths = np.stack(assignments["path"])
    cluster_ids = assignments["cluster"].to_numpy()
    assert set(cluster_ids) == set(range(6))
    centroids = np.array(
        [paths[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    distances = ((paths[:, None] - centroids) ** 2).sum(axis=2)
    assert assignments["distance"].to_numpy() == pytest.approx(
        distances[assignments.index, cluster_ids]
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        assignments["distance"].sum()
        <= 0.25 * ((paths - paths.mean(axis=0)) ** 2).sum()
    )


def test_price_path_samples_ten_evenly_spaced_closes(spark):
    closes = [day / 100 for day in range(31)]
    markets = make_binary_market("long", closes, []), make_binary_market(
        "short", closes[:29], []
    )
    paths_df = learning.learn_price_path_clusters(
        spark, make_market_sources(spark, *markets)
    )
    assert collect_sorted_rows(paths_df) == [
        ("long-yes", [closes[i * 30 // 9] for i in range(10)], 0, 0.0)
    ]


def test_kmeans_converges_from_poor_initial_centroids(spark):
    paths_df = spark.range(200).selectExpr("id", "array_repeat(id / 200, 10) AS path")
    initial_centroids = {0: [0.0] * 10, 1: [0.01] * 10}
    clustered_df = learning.refine_kmeans_clusters(
        paths_df, initial_centroids, share=1.0
    )
    assert abs(clustered_df.where("cluster = 0").count() - 100) <= 1
