"""Group misspellings under their canonical form, using edit neighbourhoods in a reduced alphabet.

Letters are hashed to a few symbols, which keeps each word's list of single-edit variants short in
any language. The variants are joined with the reduced vocabulary, and candidate matches are
verified against the original words.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    overlay,
    regexp_extract_all,
    struct,
    try_divide,
    when,
    xxhash64,
)

from oddsledger.functions.batches import Batches
from oddsledger.llm import arrays
from oddsledger.llm.frames import ascii_lower, split_by_bloom_filter
from oddsledger.schemas import parse_columns, to_ddl
from oddsledger.session import repartition_by_keys, materialize

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# End-of-word marker, outside the Unicode code point range.
_END_SENTINEL = 0x110000
_NO_DELETION = -1
_LINK_SCHEMA = parse_columns(
    "reduced long, neighbour long, reduced_cut int, neighbour_cut int"
)


class _EditHasher:
    """Hash words and their single edits, in constant time per edit regardless of word length.

    A hash is the sum of one term per (letter, position). Arrays have one entry per letter plus an
    end-of-word sentinel. If ``symbols`` is set, letters are first hashed to that many values.
    """

    def __init__(self, words: pa.Array, symbols: int | None = None):
        self.offsets = arrays.lengths_to_offsets(np.asarray(pc.utf8_length(words)) + 1)
        self.word = arrays.offsets_to_row_indices(self.offsets)
        self.place = np.arange(len(self.word)) - self.offsets[self.word]
        text = "".join(f"{word} " for word in words.to_pylist())
        self.letters = np.frombuffer(text.encode("utf-32-le"), "<u4") % (
            symbols or _END_SENTINEL
        )
        self.letters[self.offsets[1:] - 1] = _END_SENTINEL
        self.is_letter = self.letters != _END_SENTINEL
        self._own = self._terms(self.letters)
        self.hashes = arrays.row_sums(self._own, self.offsets, np.uint64)
        self._head = self.hashes[self.word] - self._tail(0)

    def _terms(self, letters: np.ndarray | int, shift: int = 0) -> np.ndarray:
        return arrays.mix64(((self.place + shift + 2) << 21) + letters)

    def _tail(self, shift: int) -> np.ndarray:
        """Return the suffix sums of each word's terms, with positions offset by ``shift``."""
        terms = self._terms(self.letters, shift)
        prefix_sums = np.cumsum(terms)
        return prefix_sums[self.offsets[1:] - 1][self.word] - prefix_sums + terms

    def deleted(self) -> np.ndarray:
        return self._head + self._tail(-1) - self._terms(self.letters, -1)

    def replaced(self, symbols: int) -> Iterator[np.ndarray]:
        base_hashes = self.hashes[self.word] - self._own
        return (base_hashes + self._terms(symbol) for symbol in range(symbols))

    def inserted(self, symbols: int) -> Iterator[np.ndarray]:
        base_hashes = self._head + self._tail(1)
        return (base_hashes + self._terms(symbol) for symbol in range(symbols))


def _generate_edit_links(batches: Batches, symbols: int) -> Iterator[pa.RecordBatch]:
    """Yield every deletion, substitution and insertion of reduced words as a link between hashes.

    A link records the position to delete from each word to make the two equal. It is generated from
    both endpoints but emitted only from the smaller hash. A reduced word links to itself if it is
    ``shared`` by several original words.
    """
    for batch in batches:
        hasher = _EditHasher(batch["word"], symbols)
        word_hashes = hasher.hashes[hasher.word]
        is_shared = np.asarray(batch["shared"])[hasher.word]
        positions = hasher.place.astype(np.int32)
        no_deletion = np.full_like(positions, _NO_DELETION)
        edits = [
            ([hasher.deleted()], hasher.is_letter, positions, no_deletion),
            (hasher.replaced(symbols), hasher.is_letter, positions, positions),
            (hasher.inserted(symbols), True, no_deletion, positions),
        ]
        for variants, is_valid, *delete_positions in edits:
            for edit_hashes in variants:
                mask = is_valid & (
                    (word_hashes < edit_hashes)
                    | (is_shared & (word_hashes == edit_hashes))
                )
                columns = (
                    word_hashes.view(np.int64),
                    edit_hashes.view(np.int64),
                    *delete_positions,
                )
                yield pa.record_batch(
                    [column[mask] for column in columns], names=list(_LINK_SCHEMA)
                )


def _hash_remainders(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield a join key for each of a word's ``links``, hashing the link and remaining letters."""
    for batch in batches:
        hasher = _EditHasher(batch["word"])
        row_indices = np.asarray(pc.list_parent_indices(batch["links"]))
        link_hashes, delete_positions = map(
            np.asarray, pc.list_flatten(batch["links"]).flatten()
        )
        deletion_hashes = hasher.deleted()[
            hasher.offsets[row_indices] + delete_positions
        ]
        remainder_hashes = np.where(
            delete_positions == _NO_DELETION,
            hasher.hashes[row_indices],
            deletion_hashes,
        ).view(np.int64)
        yield pa.record_batch(
            {
                "key": link_hashes + remainder_hashes,
                "id": batch["id"].take(row_indices),
                "cut": delete_positions,
            }
        )


def _candidates(words: DataFrame, symbols: int) -> DataFrame:
    """Return id pairs whose reduced forms are one edit apart, with the edit position as ``place``.

    The original words are joined on a hash of the letters the edit leaves unchanged. When many
    words share a reduced form, the cost is then the sum of the two group sizes, not their product.
    """
    reduced_words = words.groupBy("reduced").agg(
        F.min("word").alias("word"), (count("*") > 1).alias("shared")
    )
    generate_links = partial(_generate_edit_links, symbols=symbols)
    all_links = repartition_by_keys(reduced_words, "word").mapInArrow(
        generate_links, to_ddl(_LINK_SCHEMA)
    )
    vocabulary_hashes = words.select(col("reduced").alias("neighbour")).distinct()
    candidate_links, _ = split_by_bloom_filter(
        all_links, vocabulary_hashes, "neighbour"
    )
    links = materialize(
        candidate_links.join(vocabulary_hashes, "neighbour", "left_semi")
    )

    def build_join_keys(endpoint: str) -> DataFrame:
        link = struct(
            xxhash64(*links.columns).alias("link"), col(f"{endpoint}_cut").alias("cut")
        )
        endpoint_links = links.groupBy(col(endpoint).alias("end")).agg(
            collect_list(link).alias("links")
        )
        with_links = words.join(endpoint_links, col("reduced") == col("end")).select(
            "id", "word", "links"
        )
        return with_links.mapInArrow(_hash_remainders, "key long, id long, cut int")

    neighbour_keys = build_join_keys("neighbour").toDF("key", "other_id", "other_cut")
    pairs = (
        build_join_keys("reduced").join(neighbour_keys, "key").filter("id <> other_id")
    )
    return pairs.groupBy(
        least("id", "other_id").alias("id"),
        greatest("id", "other_id").alias("other_id"),
    ).agg(F.min(greatest("cut", "other_cut")).alias("place"))


def find_single_edit_pairs(vocabulary: DataFrame, symbols: int = 8) -> DataFrame:
    """Return all (``word``, ``other``) pairs at edit distance 1 in a ``count_words`` table.

    Each pair appears in both directions, with counts ``n`` and ``other_n``. An edit inserts, deletes
    or substitutes one code point. ``symbols`` affects performance only, never the result.
    """
    if symbols < 1:
        raise ValueError(f"an alphabet needs at least one symbol, not {symbols}")

    def hash_reduced_words(texts: pa.Array) -> pa.Array:
        return pa.array(_EditHasher(texts, symbols).hashes.view(np.int64))

    def drop_edited_char(word_col: str, other_col: str) -> Column:
        num_chars = (length(word_col) >= length(other_col)).cast("int")
        return overlay(word_col, lit(""), col("place") + 1, num_chars)

    reduced_hash = arrow_udf(hash_reduced_words, "long")("word").alias("reduced")
    with_ids = vocabulary.select(
        "word", "n", reduced_hash, monotonically_increasing_id().alias("id")
    )
    words = materialize(with_ids)
    other_words = words.selectExpr("id AS other_id", "word AS other", "n AS other_n")
    candidates = (
        _candidates(words, symbols).join(words, "id").join(other_words, "other_id")
    )
    verified_pairs = candidates.filter(
        drop_edited_char("word", "other") == drop_edited_char("other", "word")
    )
    forward_pair = "struct(word, n, other, other_n)"
    reverse_pair = "struct(other AS word, other_n AS n, word AS other, n AS other_n)"
    return verified_pairs.selectExpr(f"inline(array({forward_pair}, {reverse_pair}))")


def extract_words(
    docs: DataFrame, min_length: int = 1, letter: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of letters, lowercasing ASCII only.

    Texts are never truncated, and null or empty text yields no rows. Other columns are ignored.
    """
    tokens = regexp_extract_all("text", lit(f"{letter}{{{max(min_length, 1)},}}"), 0)
    occurrences = docs.select("doc_id", explode(tokens).alias("word"))
    return occurrences.withColumn("word", ascii_lower(col("word")))


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``.

    Length is measured in code points. Duplicate rows are counted and null words are dropped.
    """
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # One combined predicate prevents pushdown, so length is checked per word, not per occurrence.
    return counts.filter(when(col("n") >= min_count, length("word") >= min_length))


def _resolve_roots(forms: DataFrame, max_depth: float) -> DataFrame:
    """Resolve each word's ``form`` chain to its root by pointer jumping (path doubling)."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    for _ in range(math.ceil(math.log2(max(max_depth, 1)))):
        joined = roots.join(roots.toDF("root", "further"), "root", "left")
        roots = materialize(
            joined.selectExpr("word", "coalesce(further, root) AS root")
        )
    return roots


def group_variants(
    vocabulary: DataFrame, dominance: float = 5, symbols: int = 8
) -> DataFrame:
    """Add ``form``, ``root``, ``n_near`` and ``form_n`` to each word of a ``count_words`` table.

    ``form`` is the most frequent word one edit away, with ties broken by code point order. It is
    null unless that word is at least ``dominance`` times as frequent. ``root`` is the end of the
    ``form`` chain, or the word itself if it has no form. Empty input returns an empty DataFrame.
    """
    if dominance <= 1:
        raise ValueError(
            f"a form must be more frequent than its variants, not {dominance} times"
        )
    words = materialize(vocabulary.select("word", "n"))
    best_neighbour = F.min(struct((-col("other_n")).alias("rarity"), "other")).alias(
        "best"
    )
    neighbour_stats = (
        find_single_edit_pairs(words, symbols)
        .groupBy("word")
        .agg(count("*").alias("n_near"), best_neighbour)
    )
    best_count = -col("best.rarity")
    is_dominant = best_count >= col("n") * dominance
    forms = words.join(neighbour_stats, "word", "left").select(
        "word",
        when(is_dominant, col("best.other")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_dominant, best_count).alias("form_n"),
    )
    forms = materialize(forms)
    # Each hop multiplies the count by at least ``dominance``, which bounds the chain length.
    max_count_ratio = forms.agg(try_divide(F.max("form_n"), F.min("n"))).first()[0] or 1
    with_roots = forms.join(
        _resolve_roots(forms, math.log(max_count_ratio, dominance)), "word", "left"
    )
    root = coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_spelling_variants(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, dominance: float = 5
) -> DataFrame:
    """Run ``group_variants`` on the words in ``docs`` that meet the minimum length and count."""
    occurrences = extract_words(docs, min_length)
    return group_variants(count_words(occurrences, min_length, min_count), dominance)
