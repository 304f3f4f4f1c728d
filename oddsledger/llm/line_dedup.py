"""Deduplicate lines shared by many documents, such as menus and licence notices.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position
to avoid skew: a line that makes up a third of the corpus is spread over a third of the tasks. Tasks
scan the sorted hashes and keep each line's first document. The output is one bitmap per document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    asc,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    desc,
    flatten,
    greatest,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from oddsledger.functions.batches import Batches, coalesce_batches
from oddsledger.llm import arrays
from oddsledger.llm.frames import (
    ascii_lower,
    null_safe_lookup,
    or_empty,
    split_by_bloom_filter,
    unique_column_names,
)
from oddsledger.session import rows_per_task, materialize

_WHITESPACE = " \t\n\x0b\x0c\r"
# Include the text hash so that rows with the same id but different texts get separate bitmaps.
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def _split_lines() -> Column:
    return split(or_empty("text"), "\n")


def _line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each long line's 128-bit hash and position. Short first lines get a null hash."""
    split_df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), _split_lines().alias("lines")
    )
    counted_df = split_df.withColumn("n_lines", size("lines"))
    lines_df = counted_df.select(
        *_DOCUMENT_KEY, "n_lines", posexplode("lines").alias("position", "line")
    )
    keyed_df = lines_df.withColumn("key", btrim("line", lit(_WHITESPACE)))
    digest = substring(unhex(sha2(ascii_lower(col("key")), 256)), 1, 16)
    is_long = F.length("key") >= min_chars
    filtered_df = keyed_df.filter(is_long | (col("position") == 0))
    return filtered_df.select(
        when(is_long, digest).alias("hash"), *_DOCUMENT_KEY, "position", "n_lines"
    )


def _differs_from_previous(column: pa.Array) -> np.ndarray:
    """Return a mask of values that differ from the previous one, treating nulls as equal."""
    codes = np.asarray(pc.dictionary_encode(column, null_encoding="encode").indices)
    return np.diff(codes, prepend=-1) != 0


def _scan_sorted_occurrences(
    batches: Batches, min_documents: int, chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted occurrences that are ``dropped`` or cannot be resolved within their chunk.

    A chunk's first and last hash may continue in adjacent chunks, so their remaining occurrences
    are left unresolved. ``holders`` is the line's document count within the chunk.
    """
    for chunk in coalesce_batches(batches, chunk_rows):
        is_new_line = _differs_from_previous(chunk["hash"])
        line_index = np.cumsum(is_new_line) - 1
        line_starts = np.flatnonzero(is_new_line)
        is_new_doc = is_new_line | _differs_from_previous(chunk["doc_id"])
        doc_index = np.cumsum(is_new_doc)
        doc_counts = arrays.row_sums(
            is_new_doc, np.append(line_starts, len(line_index)), np.int64
        )[line_index]
        is_dropped = (doc_counts >= min_documents) & (
            doc_index > doc_index[line_starts][line_index]
        )
        is_boundary = (line_index == 0) | (line_index == len(line_starts) - 1)
        annotated = chunk.append_column("holders", pa.array(doc_counts))
        yield annotated.append_column("dropped", pa.array(is_dropped)).filter(
            is_dropped | is_boundary
        )


def _find_dropped_lines(
    occurrences_df: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    sort_direction, survivor_agg = (asc, F.min) if keep == "first" else (desc, F.max)
    sort_keys = ["hash", sort_direction("doc_id"), "position", "copy"]
    # Break ties on the file row index so that even identical rows are spread across partitions.
    indexed_df = occurrences_df.withColumn("copy", col("_metadata.row_index"))
    hashes_df = indexed_df.filter("hash IS NOT NULL").drop("n_lines")
    sorted_df = (
        hashes_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("copy")
    )
    chunk_rows = rows_per_task(occurrences_df.sparkSession)
    scan_partition = partial(
        _scan_sorted_occurrences, min_documents=min_documents, chunk_rows=chunk_rows
    )
    schema = (
        sorted_df.schema.toNullable().add("holders", "long").add("dropped", "boolean")
    )
    flagged_df = materialize(sorted_df.mapInArrow(scan_partition, schema))

    # If a line is below the threshold in every chunk, all its rows are here, so the count is exact.
    unresolved_df = flagged_df.filter("NOT dropped").withColumn(
        "holder", struct("doc_id")
    )
    line_stats_df = unresolved_df.groupBy("hash").agg(
        greatest(F.max("holders"), count_distinct("holder")).alias("found_in"),
        survivor_agg("holder").alias("keeper"),
    )
    cross_chunk_df = unresolved_df.join(
        line_stats_df.filter(col("found_in") >= min_documents), "hash"
    )
    line_key = [*_DOCUMENT_KEY, "position"]
    boundary_drops_df = cross_chunk_df.filter("holder <> keeper").select(*line_key)
    return flagged_df.filter("dropped").select(*line_key).union(boundary_drops_df)


def _run_length_encode(dropped_df: DataFrame) -> DataFrame:
    """Add ``keep``, the run lengths derived from dropped line ``positions`` and ``n_lines``."""
    next_positions = transform("positions", lambda position: position + 1)
    transitions = concat(
        array_except("positions", next_positions),
        array_except(next_positions, "positions"),
    )
    boundaries = concat(array(lit(0)), sort_array(transitions), array("n_lines"))
    run_count = size("borders") - 1
    starts, ends = (F.slice("borders", first, run_count) for first in (1, 2))
    lengths = zip_with(starts, ends, lambda start, end: end - start)
    return dropped_df.withColumn("borders", boundaries).withColumn("keep", lengths)


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, keep: str = "first"
) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and the ``keep`` bitmap per ``doc_id`` and ``text_hash``.

    The bitmap is run-length encoded as alternating counts of kept and dropped lines, kept first.
    Lines are split on line feeds and compared after trimming whitespace and lowercasing A-Z. A line
    of at least ``min_chars`` code points that appears in at least ``min_documents`` documents is
    kept only in the "first" or "last" of them by id, where all its occurrences are retained.

    A null or empty text is one empty line, and texts are never truncated. Rows with the same id
    count as one document, and a null id sorts first. Duplicate rows share a bitmap, other columns
    are ignored, and empty input gives empty output.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    occurrences_df = materialize(_line_occurrences(docs, min_chars))
    line_counts_df = occurrences_df.filter("position = 0").select(
        *_DOCUMENT_KEY, "n_lines"
    )
    dropped_df = _find_dropped_lines(occurrences_df, min_documents, keep)
    per_doc_df = (
        line_counts_df.unionByName(dropped_df, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.max("n_lines").alias("n_lines"),
            collect_set("position").alias("positions"),
        )
    )
    return _run_length_encode(per_doc_df).select(
        *_DOCUMENT_KEY,
        col("n_lines").cast("long"),
        size("positions").cast("long").alias("n_dropped"),
        "keep",
    )


def decode_bitmap(bitmap: Column | str) -> Column:
    """Decode a run-length encoded bitmap into one boolean per line."""
    return flatten(
        transform(
            bitmap, lambda length, run_index: array_repeat(run_index % 2 == 0, length)
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from each row's ``text``, and add ``n_lines`` and ``n_dropped``.

    Existing columns with those two names are overwritten. Null texts and texts without a bitmap are
    unchanged. Texts with no dropped lines bypass the join. ``bitmaps`` is read more than once.
    """
    text_hash_col, keep_col, n_dropped_col = unique_column_names(
        docs, "text_hash", "keep", "n_dropped"
    )
    changes_df = bitmaps.filter("n_dropped > 0").select(
        *_DOCUMENT_KEY, "keep", "n_dropped"
    )
    changes_df = changes_df.toDF("doc_id", text_hash_col, keep_col, n_dropped_col)
    hashed_df = docs.withColumn(text_hash_col, xxhash64("text"))
    candidates_df, unchanged_df = split_by_bloom_filter(
        hashed_df, changes_df, text_hash_col
    )
    joined_df = null_safe_lookup(candidates_df, changes_df, ["doc_id", text_hash_col])

    kept_lines = zip_with(
        _split_lines(),
        decode_bitmap(keep_col),
        lambda line, is_kept: when(is_kept, line),
    )
    has_dropped_lines = col(keep_col).isNotNull() & col("text").isNotNull()
    output_columns = {
        "text": when(has_dropped_lines, array_join(kept_lines, "\n")).otherwise(
            col("text")
        ),
        "n_lines": size(_split_lines()).cast("long"),
        "n_dropped": coalesce(n_dropped_col, lit(0)),
    }
    combined_df = joined_df.union(
        unchanged_df.withColumns({keep_col: lit(None), n_dropped_col: lit(None)})
    )
    return combined_df.withColumns(output_columns).drop(
        text_hash_col, keep_col, n_dropped_col
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, keep: str = "first"
) -> DataFrame:
    """Deduplicate lines across ``docs`` by applying the result of ``build_keep_bitmaps``."""
    return apply_bitmaps(
        docs, materialize(build_keep_bitmaps(docs, min_chars, min_documents, keep))
    )
