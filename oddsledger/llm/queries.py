"""Queries that run each corpus operator on a full input table with production parameters."""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, lit, sha2, when

from oddsledger.llm import (
    arrays,
    jaccard_join,
    language_model,
    line_dedup,
    mixing,
    neighbours,
    ordinal,
    pieces,
    quality_rules,
    sharding,
    warc,
    warc_archive,
)
from oddsledger.llm.frames import or_empty, read_table
from oddsledger.llm.piece_model import PieceModel
from oddsledger.session import new_scratch_folder, materialize

NUM_SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_OPTIONS = {"volume": 1.5, "max_epochs": 2}
JUNK, TOXIC, CLEAN = range(3)


def load_standard_tokenizer(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return PieceModel(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def graded_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map the labels to one ordinal grade: junk < well-formed but toxic < clean."""
    toxicity_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, toxicity_grade)
    return read_table(spark, sf_dir, "labels").select("doc_id", grade.alias("grade"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    metrics_df = materialize(
        quality_rules.measure(read_table(spark, sf_dir, "documents")).drop("text")
    )
    flagged_df = quality_rules.apply_thresholds(
        metrics_df, quality_rules.fit_thresholds(metrics_df)
    )
    return flagged_df.select(
        "doc_id", *quality_rules.METRIC_COLUMNS, "base_failed", "kept", "outliers"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = language_model.fit_language_model(docs, held_out=held_out)
    return model.score_corpus().select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts."""
    docs = read_table(spark, sf_dir, "documents")
    with_checksum = docs.select(
        "doc_id", "text", crc32(or_empty("text")).alias("text_crc32")
    )
    assigned = sharding.assign_shards(with_checksum, NUM_SHARDS)
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document for a 150% mix capped at two epochs per source."""
    docs = read_table(spark, sf_dir, "documents")
    mix_plan = mixing.plan_mix(
        docs, mixing.round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def _round_trip_digests(round_trips: pa.Array) -> pa.Array:
    def hash_rows(values, offsets) -> pa.Array:
        hashes = [
            hashlib.sha256(values[start:stop]) for start, stop in pairwise(offsets)
        ]
        return pa.array([digest.hexdigest() for digest in hashes], pa.string())

    ids, offsets = arrays.from_list_array(round_trips.field("ids"))
    columns = {
        "n_tokens": offsets[1:] - offsets[:-1],
        "ids_sha256": hash_rows(ids.astype("<u4"), offsets),
        "decoded_sha256": hash_rows(
            *arrays.from_string_array(round_trips.field("decoded"))
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, and return the token count and checksums of the results."""
    digest_udf = arrow_udf(
        _round_trip_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    summary = digest_udf(pieces.round_trip("text", load_standard_tokenizer())).alias(
        "summary"
    )
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", summary).select("doc_id", "summary.*")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each page to a new WARC archive, then read the records back and summarise them."""
    archive_dir = new_scratch_folder(spark, "archive")
    warc_archive.write_archive(
        warc.build_page_records(read_table(spark, sf_dir, "pages")), archive_dir
    )
    return warc.describe_records(warc_archive.read_archive(spark, archive_dir))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 rows by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), queries, k=20)


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is more likely clean than not."""
    docs = read_table(spark, sf_dir, "documents")
    model = ordinal.fit_classifier(docs, graded_ratings(spark, sf_dir))
    is_kept = ordinal.is_selected(col("tail_probability")).alias("kept")
    graded = ordinal.grade_documents(docs, model, CLEAN)
    return graded.select("doc_id", "expected_grade", "tail_probability", is_kept)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity 0.8 on five-word shingles."""
    return jaccard_join.cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them only in the last one."""
    docs = read_table(spark, sf_dir, "documents")
    deduplicated = line_dedup.drop_repeated_lines(
        docs, min_chars=20, min_documents=3, keep="last"
    )
    digest = sha2(or_empty("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)
