"""Mix sources to target weights by systematic sampling.

Within each source, a prefix sum assigns every document an interval whose length is its expected
number of copies. All intervals are shifted by one random offset, and a document is emitted once
per integer in its interval. Its copy count is therefore always the floor or ceiling of its
expectation. Documents are ordered from shortest to longest, which keeps each source's word count
within one document of its target.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from oddsledger.llm.frames import (
    WORD_PATTERN,
    num_salt_buckets,
    null_safe_lookup,
    or_empty,
    with_prefix_sum,
    deterministic_uniform,
    unique_column_names,
)
from oddsledger.operators.series import RUNNING_SUM, with_running_aggregate
from oddsledger.session import materialize

# Decimal sums are exact, so no integer is counted twice or skipped at a partition boundary.
_DECIMAL_TYPE = "decimal(24, 12)"


def round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by name with nulls last."""
    sources_df = docs.select("source").distinct()
    keyed_df = sources_df.selectExpr(
        "source", "source IS NULL AS last", "0 AS list", "1 AS place"
    )
    numbered_df = with_running_aggregate(
        materialize(keyed_df), ["list"], ["last", "source"], "place", RUNNING_SUM
    )
    weight = get(
        lit([float(value) for value in cycle]), (col("place") - 1) % len(cycle)
    )
    return numbered_df.select("source", weight.alias("weight"))


def allocate_source_targets(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target``: ``budget`` split by ``weight``, capped at ``max_epochs`` x ``source_size``.

    The excess from capped sources is redistributed to the others until none exceeds its cap.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    budget_per_weight = 0.0
    while True:
        is_capped = cap <= weight * budget_per_weight
        sums = F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        capped_total, uncapped_weight = sources_df.agg(*sums).first()
        next_budget_per_weight = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else budget_per_weight
        )
        if next_budget_per_weight <= budget_per_weight:
            return sources_df.withColumn(
                "target", least(cap, weight * budget_per_weight)
            )
        budget_per_weight = next_budget_per_weight


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target`` and ``copies`` to every row.

    The mix has ``volume`` times the word count of ``docs``, subject to ``max_epochs``. ``weights``
    has a ``weight`` per ``source``; sources without a positive weight get no copies. The result
    depends only on the rows and ``seed``, not on row order or partitioning.

    A null text has size 0, a null source is treated as a regular source, and a source with no words
    gets no copies. Ties on size are broken by a hash of ``doc_id`` and ``text``, and duplicate rows
    are sampled separately. Empty input gives empty output. Existing columns with the same name as
    an added column are overwritten. Texts are always counted and copied in full, never truncated.
    """
    random_col, bucket_col, expected_col, prefix_sum_col = unique_column_names(
        docs, "draw", "cell", "expected", "before"
    )
    word_count = regexp_count(or_empty("text"), lit(WORD_PATTERN)).cast("long")
    sized_df = docs.withColumns(
        {
            "size": word_count,
            random_col: deterministic_uniform("doc_id", "text", lit(seed)),
        }
    )
    num_buckets = num_salt_buckets(docs.sparkSession, docs.count())
    sized_df = sized_df.withColumn(bucket_col, floor(col(random_col) * num_buckets))
    bucket_counts_df = materialize(
        sized_df.groupBy("source", "size", bucket_col).count()
    )

    source_size = F.sum(col("size") * col("count")).alias("source_size")
    positive_weights = weights.filter("weight > 0").groupBy("source")
    source_weights_df = positive_weights.agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = null_safe_lookup(
        bucket_counts_df.groupBy("source").agg(source_size),
        source_weights_df,
        ["source"],
    )
    sources_df = materialize(sources_df.fillna(0.0, "weight"))
    budget = volume * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _DECIMAL_TYPE
    )
    rates_df = (
        allocate_source_targets(sources_df, budget, max_epochs)
        .withColumn(expected_col, sampling_rate)
        .drop("weight")
    )

    bucket_total = (col(expected_col) * col("count").cast("decimal(12, 0)")).cast(
        _DECIMAL_TYPE
    )
    bucket_totals_df = null_safe_lookup(
        bucket_counts_df, rates_df, ["source"]
    ).withColumn(expected_col, bucket_total)
    with_rate_df = null_safe_lookup(sized_df, rates_df, ["source"])
    cumulative_df = with_prefix_sum(
        with_rate_df,
        bucket_totals_df,
        expected_col,
        ["source"],
        ["size", bucket_col, random_col],
        prefix_sum_col,
    )
    start = col(prefix_sum_col).cast(_DECIMAL_TYPE) + deterministic_uniform(
        "source", lit(seed)
    ).cast(_DECIMAL_TYPE)
    copies = (floor(start + col(expected_col)) - floor(start)).cast("int")
    return cumulative_df.withColumn("copies", copies).drop(
        random_col, bucket_col, expected_col, prefix_sum_col
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its ``copies`` count from ``plan_mix``."""
    wrapped_df = docs.select(struct("*").alias("row"), "doc_id", "text", "source")
    plan_df = plan_mix(wrapped_df, weights, **options)
    return plan_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )
