"""Text preprocessing pipeline: classify, filter, deduplicate, mix and tokenize documents.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last return rows of ``documents`` unchanged, including extra columns. The quality rules drop
null and empty texts, near-duplicate removal drops duplicate rows, and empty input produces empty
output. No stage truncates texts, regardless of their length.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from oddsledger.llm import jaccard_join, mixing, ordinal, pieces, quality_rules
from oddsledger.llm.frames import read_table, tune_session
from oddsledger.llm.queries import (
    CLEAN,
    MIX_OPTIONS,
    SOURCE_WEIGHTS,
    graded_ratings,
    load_standard_tokenizer,
)
from oddsledger.session import get_shared_folder, materialize
from oddsledger.sources.storage import StagingFolder


def keep_well_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents using a classifier trained on ``labels``, if any is clean."""
    model = ordinal.fit_classifier(docs, graded_ratings(spark, sf_dir))
    if CLEAN not in model.grades:
        logging.getLogger(__name__).warning(
            "no document is labelled clean, so none is rejected"
        )
        return docs
    return ordinal.filter_by_grade(docs, model, CLEAN)


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive, or outliers for their language and source."""
    tune_session(spark)
    return quality_rules.filter_by_rules(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    tune_session(spark)
    return jaccard_join.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that every source reaches its target share of words."""
    tune_session(spark)
    return mixing.mix_sources(
        docs, mixing.round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS
    )


def encode_to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    tune_session(spark)
    return pieces.tokenize(docs, load_standard_tokenizer()).drop("text")


STAGES = [
    ("quality_classifier", keep_well_graded),
    ("quality_rules", keep_within_rules),
    ("near_duplicates", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_to_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on ``documents``.

    Each stage's output is materialized as Parquet and deleted once the next output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_staging = None
    for name, stage in STAGES:
        staging = StagingFolder(get_shared_folder(spark), name)
        docs = materialize(stage(spark, docs, sf_dir), f"{staging.uri}/documents")
        if previous_staging is not None:
            previous_staging.discard()
        previous_staging = staging
    return docs
