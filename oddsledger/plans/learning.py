"""Models fitted on calibration points, titles and price paths."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    floor,
    lit,
    log,
    log1p,
    lower,
    nullif,
    regexp_extract_all,
    right,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from oddsledger.config import DEFAULT_TIMESTAMP
from oddsledger.functions.dates import SECONDS_PER_DAY
from oddsledger.functions.numbers import (
    clip,
    from_fixed_point,
    to_fixed_point,
    is_probability,
    logit,
    sigmoid,
)
from oddsledger.operators.logistic import fit_grouped_logistic
from oddsledger.operators.markets import BAR_ORDER, get_daily_closes
from oddsledger.plans import views
from oddsledger.plans.calibration import calibration_points
from oddsledger.session import checkpoint, materialize
from oddsledger.sources.tables import SourceLike, as_sources

PATH_POINTS = 10
_WORD_SMOOTHING = 0.2
# L2 penalty on each category's bias, equivalent in weight to 12 markets priced at 0.5.
_BIAS_PENALTY = 3.0
# L2 penalties on the intercept, the price slope correction and the price drift coefficient.
_SHARED_PENALTIES = (10.0, 25.0, 25.0)


def _category_label() -> Column:
    return nullif(lower(trim("category")), lit(""))


def _summarize_labels(points: DataFrame) -> tuple[int, float | None]:
    """Return the row count and the constant label, which is None if both classes occur."""
    count, min_label, max_label = points.agg(
        F.count("*"), F.min("yes_won"), F.max("yes_won")
    ).first()
    return count, float(min_label or 0) if min_label == max_label else None


def learn_logistic_calibration(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Calibrate last prices with a logistic regression on their log-odds.

    A slope above one indicates long-shot bias. The slope has a unit L2 penalty, which keeps the
    fit finite when prices separate the classes perfectly.
    """
    points = checkpoint(
        calibration_points(spark, source).drop("market_id", "price_bucket")
    )
    count, constant_label = _summarize_labels(points)
    if constant_label is not None:
        return points.withColumn("calibrated", lit(constant_label))
    log_odds = logit(col("last_price"))
    label_counts = points.groupBy("last_price", "yes_won").count()
    model = LogisticRegression(
        labelCol="yes_won",
        weightCol="count",
        regParam=1 / count,
        standardization=False,
        tol=1e-13,
    ).fit(label_counts.withColumn("features", array_to_vector(array(log_odds))))
    score = model.intercept + float(model.coefficients[0]) * log_odds
    return points.withColumn("calibrated", sigmoid(score))


def learn_isotonic_calibration(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Fit a non-decreasing calibration curve with isotonic regression, without binning prices."""
    prices = checkpoint(
        calibration_points(spark, source)
        .groupBy("last_price")
        .agg(F.count("*").alias("n_points"), F.sum("yes_won").alias("yes_count"))
    )
    rates = prices.withColumn("yes_rate", col("yes_count") / col("n_points"))
    if prices.isEmpty():
        return rates.withColumnRenamed("yes_rate", "calibrated")
    model = IsotonicRegression(
        featuresCol="last_price",
        labelCol="yes_rate",
        weightCol="n_points",
        predictionCol="calibrated",
    ).fit(rates)
    return model.transform(prices)


def _log_odds(price: Column) -> Column:
    return logit(clip(price, 0.001, 0.999))


def learn_outcome_forecast(
    spark: SparkSession,
    source: SourceLike,
    lead_days: int = 7,
    train_before: int = DEFAULT_TIMESTAMP,
) -> DataFrame:
    """Forecast each binary market's result from the prices known ``lead_days`` before it resolved.

    The model uses the log-odds of the last price as an offset. It learns a slope correction for
    over- or underconfidence, a coefficient for drift from the market's mean price, and a YES bias
    per category. It is trained only on markets whose result was released before ``train_before``.
    """
    sources = as_sources(spark, source)
    bars = views.get_yes_candles(sources, views.get_settlement_times(sources))
    known_bars = bars.filter(
        col("released_at") <= col("resolved_at") - lead_days * SECONDS_PER_DAY
    )
    category = coalesce(_category_label(), lit("")).alias("group")
    examples = materialize(
        known_bars.filter(is_probability(col("close")))
        .groupBy("market_id")
        .agg(
            F.max(struct(*BAR_ORDER, "close"))["close"].alias("price"),
            F.round(from_fixed_point(avg(to_fixed_point(col("close")))), 3).alias(
                "mean_price"
            ),
        )
        .join(views.get_first_binary_results(sources), "market_id")
        .join(sources["prediction_markets"].select("market_id", category), "market_id")
        .withColumn(
            "split", when(col("released_at") < train_before, "train").otherwise("test")
        )
        .select("market_id", "split", "price", "yes_won", "mean_price", "group")
    ).withColumn("offset", _log_odds(col("price")))

    train = examples.filter("split = 'train'")
    _, constant_label = _summarize_labels(train)
    if constant_label is None:
        grouped = train.groupBy(
            "group", "offset", "mean_price", col("yes_won").alias("label")
        )
        features = [
            lit(1.0),
            col("offset"),
            col("offset") - _log_odds(col("mean_price")),
        ]
        model = fit_grouped_logistic(
            grouped.count(), features, _SHARED_PENALTIES, _BIAS_PENALTY
        )
        scored = model.with_score(examples).withColumn(
            "probability", sigmoid(col("score"))
        )
    else:
        scored = examples.withColumn("probability", col("price"))
    return scored.select("market_id", "split", "price", "yes_won", "probability")


def learn_market_category(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Predict each market's category from the words of its title, with naive Bayes.

    The model is a table of counts per word and label, so the vocabulary size is not capped.
    A title gets the most likely label that shares a word with it, or else the majority label.
    Labelled markets whose id ends in 0, 1 or 2 are held out, so that accuracy can be measured.
    """
    label = _category_label()
    split = (
        when(label.isNull(), "unlabelled")
        .when(right("market_id", lit(1)).isin("0", "1", "2"), "test")
        .otherwise("train")
    )
    words = array_distinct(regexp_extract_all(lower("title"), lit(r"\p{L}+"), 0))
    markets = as_sources(spark, source)["prediction_markets"].select(
        "market_id", label.alias("label"), split.alias("split"), words.alias("words")
    )
    train = markets.filter("split = 'train'")
    word = explode("words").alias("word")
    word_counts = materialize(
        train.select("label", word).groupBy("label", "word").count()
    )
    priors = materialize(train.groupBy("label").agg(F.count("*").alias("titles")))
    vocab_size = word_counts.agg(count_distinct("word")).first()[0]
    majority_label = priors.agg(
        F.min(struct(-col("titles"), "label"))["label"]
    ).first()[0]

    # Score each in-vocabulary word as unseen for the label, then add a gain for its observed count.
    unseen_log_prob = log(
        _WORD_SMOOTHING / (F.sum("count") + _WORD_SMOOTHING * vocab_size)
    )
    label_stats = materialize(
        word_counts.groupBy("label")
        .agg(unseen_log_prob.alias("unseen"))
        .join(priors, "label")
    )
    # Decimal sums are order-independent, so identical titles get identical scores.
    gain = log1p(col("count") / _WORD_SMOOTHING).cast("decimal(8, 6)")
    matches = markets.select("market_id", word).join(word_counts, "word")
    in_vocab_counts = matches.groupBy("market_id").agg(
        count_distinct("word").alias("known")
    )
    score = log("titles") + col("known") * col("unseen") + col("gain")
    predictions = (
        matches.groupBy("market_id", "label")
        .agg(F.sum(gain).alias("gain"))
        .join(label_stats, "label")
        .join(in_vocab_counts, "market_id")
        .groupBy("market_id")
        .agg(F.min(struct(-score, "label"))["label"].alias("predicted"))
    )
    predicted = coalesce("predicted", lit(majority_label).cast("string"))
    return (
        markets.drop("words")
        .join(predictions, "market_id", "left")
        .withColumn("predicted", predicted)
    )


def _squared_distance(centroid: Sequence[float]) -> Column:
    return sum((col("path")[i] - float(value)) ** 2 for i, value in enumerate(centroid))


def _nearest_cluster(centroids: Mapping[int, Sequence[float]]) -> Column:
    candidates = [
        struct(
            _squared_distance(centroid).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in centroids.items()
    ]
    return array_min(array(*candidates))["cluster"]


def refine_kmeans_clusters(
    paths: DataFrame, centroids: Mapping[int, Sequence[float]], share: float = 0.99
) -> DataFrame:
    """Iterate k-means from ``centroids`` until at least ``share`` of the paths keep their cluster.

    Adds ``cluster`` and the squared ``distance`` to its centroid. Each iteration reduces the total
    distance, so the loop terminates.
    """
    while True:
        assigned = paths.withColumn("cluster", _nearest_cluster(centroids))
        mean = array(*[avg(col("path")[i]) for i in range(PATH_POINTS)])
        centroids = dict(assigned.groupBy("cluster").agg(mean).collect())
        is_stable = (_nearest_cluster(centroids) == col("cluster")).cast("int")
        if assigned.agg(avg(is_stable)).first()[0] >= share:
            distances = [
                when(col("cluster") == i, _squared_distance(centroid))
                for i, centroid in centroids.items()
            ]
            return assigned.withColumn("distance", coalesce(*distances))


def learn_price_path_clusters(
    spark: SparkSession,
    source: SourceLike,
    clusters: int = 6,
    min_days: int = 30,
    seed: int = 1,
) -> DataFrame:
    """Cluster YES price histories by shape, such as early certainty, slow drift or late reversal.

    Each history is downsampled to ten evenly spaced closes, which are clustered with k-means.
    """
    closes = sort_array(collect_list(struct("day", "close")))["close"]
    indices = [
        floor(i * (size("closes") - 1) / (PATH_POINTS - 1)) for i in range(PATH_POINTS)
    ]
    points = [col("closes")[index.cast("int")] for index in indices]
    paths = checkpoint(
        get_daily_closes(views.get_yes_candles(as_sources(spark, source)))
        .groupBy("instrument_id")
        .agg(closes.alias("closes"))
        .filter(size("closes") >= min_days)
        .select("instrument_id", array(*points).alias("path"))
    )
    if paths.isEmpty():
        return paths.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    vectors = paths.withColumn("features", array_to_vector("path"))
    # The default solver fails when there are fewer distinct paths than clusters.
    initial_model = KMeans(
        k=clusters, seed=seed, maxIter=40, tol=1e-3, solver="row"
    ).fit(vectors)
    return refine_kmeans_clusters(
        paths, dict(enumerate(initial_model.clusterCenters()))
    )
