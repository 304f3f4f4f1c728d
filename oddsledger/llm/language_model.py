"""Score whole documents with a gated recurrent (GRU) language model trained on the corpus.

A text is tokenized into words, with A-Z lowercased, followed by an end token. The network first
predicts a symbol: the end token, one of the most common words, or a bucket of all other words with
the same last two bytes. Within a bucket, the word's hash selects a path through a class hierarchy,
with each level conditioned on the hidden state, to a leaf that also identifies its input embedding.
Words that collide in one of the million leaves split its probability by their add-one counts, and
each bucket reserves one slot for an unseen word. The model is therefore a distribution over the
whole vocabulary, regardless of its size.

Words are identified by a 64-bit hash. Their counts stay in a DataFrame: frequent tokens are shipped
to the tasks, and the rest are looked up with a join. Texts are scanned twice, once to count and
once to encode; training and scoring read the materialized codes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    when,
)

from oddsledger.functions.batches import Batches
from oddsledger.llm import arrays, gru
from oddsledger.llm.class_trees import ClassTrees
from oddsledger.llm.frames import or_empty, deterministic_uniform
from oddsledger.session import materialize

_END_TOKEN = 0
_NUM_BUCKETS = 256
# Minimum share of all tokens to count as frequent, which caps the frequent set at two million.
_FREQUENT_SHARE = 1 / 2_000_000
_CHUNK_TOKENS = 5_000_000
_CODE, _CHANGE = np.dtype("<u4"), np.dtype("<f2")
_DELTAS_PER_ROW = 1024
_SCORE_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, log_mass double"
)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets. The lowest byte of a word's hash is its bucket."""
    data, offsets = arrays.from_string_array(pc.ascii_lower(texts))
    starts, stops, offsets = arrays.token_spans(data, offsets)
    bucket = data[stops - 1] + np.uint8(37) * data[np.maximum(stops - 2, starts)]
    word_hashes = (arrays.hash_spans(data, starts, stops) << 8 | bucket).view(np.int64)
    return np.insert(word_hashes, offsets[1:], _END_TOKEN), offsets + np.arange(
        len(offsets)
    )


def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"tokens": arrays.to_list_array(*_hash_tokens(batch["text"]))}
        )

    for chunk in _iter_chunks(map(tokenize, arrays.slice_batches(batches)), "tokens"):
        token_counts = pc.value_counts(pc.list_flatten(chunk["tokens"]))
        yield pa.record_batch(token_counts.flatten(), ["token", "count"])


def _iter_chunks(batches: Batches, column: str) -> Iterator[pa.Table]:
    """Buffer batches and yield a table once the lists in ``column`` reach ``_CHUNK_TOKENS``."""
    pending, num_tokens = [], 0
    for batch in batches:
        pending.append(batch)
        num_tokens += len(batch[column].values)
        if num_tokens >= _CHUNK_TOKENS:
            yield pa.Table.from_batches(pending)
            pending, num_tokens = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _leaf_indices(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return each word's leaf index. Bits above the lowest byte encode the path from its bucket."""
    return (tokens & _NUM_BUCKETS - 1) << depth | tokens >> 8 & (1 << depth) - 1


@dataclass(frozen=True)
class _Lexicon:
    """Frequent tokens (end token first, then by descending count) and each symbol's count mass."""

    tokens: pd.Index
    counts: np.ndarray
    mass: np.ndarray
    depth: int

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each text's sums over frequent tokens, remaining ``rare`` tokens, and codes."""
        tokens, offsets = _hash_tokens(batch["text"])
        ranks = self.tokens.get_indexer(tokens)
        num_common = len(self.mass) - _NUM_BUCKETS
        is_common = (ranks >= 0) & (ranks < num_common)
        leaves = _leaf_indices(tokens, self.depth)
        symbols = np.where(is_common, ranks, num_common + (leaves >> self.depth))
        counts = self.counts[ranks]
        rare_indices = np.flatnonzero(ranks < 0)
        counts[rare_indices] = 0
        rare_offsets = np.searchsorted(rare_indices, offsets)
        rare_positions = (
            rare_indices - offsets[arrays.offsets_to_row_indices(rare_offsets)]
        ).astype(np.int32)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": arrays.row_sums(counts > 0, offsets, np.int64),
            "log_counts": arrays.row_sums(np.log10(counts + 1), offsets),
            "log_mass": arrays.row_sums(
                np.log10(np.maximum(self.mass, 1))[symbols], offsets
            ),
            "rare": arrays.to_list_array(tokens[rare_indices], rare_offsets),
            "rare_at": arrays.to_list_array(rare_positions, rare_offsets),
            "codes": arrays.pack(
                np.where(is_common, ranks, num_common + leaves).astype(_CODE), offsets
            ),
            "draw": batch["draw"],
        }
        return pa.record_batch(columns)


def _build_vocabulary(
    counts_df: DataFrame, total_tokens: int, shape: gru.NetworkShape
) -> tuple[_Lexicon, ClassTrees]:
    words_df = counts_df.where(col("token") != _END_TOKEN)
    frequent_words = words_df.where(
        col("count") >= total_tokens * _FREQUENT_SHARE
    ).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    leaf_mass = np.zeros(_NUM_BUCKETS << shape.depth, np.int64)
    by_leaf = words_df.groupBy(col("token").bitwiseAND(len(leaf_mass) - 1))
    leaf_stats = by_leaf.agg(F.sum("count"), count("*")).toArrow()
    low_bits, occurrences, distinct_counts = map(np.asarray, leaf_stats.columns)
    tokens = np.append(_END_TOKEN, np.asarray(frequent_words["token"]))
    token_counts = np.append(
        total_tokens - occurrences.sum(), np.asarray(frequent_words["count"])
    )

    num_common = shape.symbols - _NUM_BUCKETS
    mass = np.zeros(shape.symbols, np.int64)
    leaf_mass[_leaf_indices(low_bits, shape.depth)] = occurrences + distinct_counts
    np.subtract.at(
        leaf_mass,
        _leaf_indices(tokens[1:num_common], shape.depth),
        token_counts[1:num_common] + 1,
    )
    mass[: min(num_common, len(tokens))] = token_counts[:num_common] + 1
    mass[num_common:] = leaf_mass.reshape(_NUM_BUCKETS, -1).sum(1) + 1
    lexicon = _Lexicon(pd.Index(tokens), token_counts, mass, shape.depth)
    return lexicon, ClassTrees.grow(num_common, shape.depth, leaf_mass, shape.rows)


def _encode_documents(docs: DataFrame, lexicon: _Lexicon, draw: Column) -> DataFrame:
    """Encode and materialize the texts. ``draw`` selects the training round; null means none."""

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        return map(lexicon.encode, arrays.slice_batches(batches))

    texts_df = docs.select(
        col("doc_id").cast("long"), or_empty("text").alias("text"), draw.alias("draw")
    )
    schema = f"{_SCORE_SUMS_SCHEMA}, rare array<long>, rare_at array<int>, codes binary, draw double"
    encoded_df = texts_df.mapInArrow(encode, schema)
    return materialize(encoded_df.withColumn("row", monotonically_increasing_id()))


def _iter_code_chunks(batches: Batches) -> Iterator[pa.Table]:
    def unpack_codes(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = arrays.to_list_array(*arrays.unpack(batch["codes"], _CODE))
        return batch.drop_columns("codes").append_column("codes", codes)

    return _iter_chunks(map(unpack_codes, batches), "codes")


def _average_deltas(deltas_df: DataFrame, size: int) -> np.ndarray:
    """Average vectors stored in blocks, weighted by ``seen``. Tasks aggregate incrementally."""

    def average(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums, total_weights = np.zeros((2, size))
        for batch in batches:
            values, offsets = arrays.unpack(batch["change"], _CHANGE)
            block_starts = batch["place"].to_pylist()
            block_weights = np.asarray(batch["seen"])
            for start, weight, block in zip(
                block_starts, block_weights, np.split(values, offsets[1:-1])
            ):
                sums[start : start + len(block)] += weight * block.astype(sums.dtype)
                total_weights[start : start + len(block)] += weight
        nonzero = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": nonzero, "mean": sums[nonzero] / total_weights[nonzero]}
        )

    means = (
        deltas_df.repartition("place")
        .mapInArrow(average, "place long, mean double")
        .toArrow()
    )
    return np.bincount(np.asarray(means["place"]), np.asarray(means["mean"]), size)


def _train_and_average(
    encoded_df: DataFrame,
    shape: gru.NetworkShape,
    trees: Broadcast,
    initial_weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train a model replica in each task, then average the replicas weighted by token count."""

    def train(batches: Batches) -> Iterator[pa.RecordBatch]:
        weights, num_tokens = initial_weights.copy(), 0.0
        for chunk in _iter_code_chunks(batches):
            codes, _ = arrays.from_list_array(chunk["codes"])
            gru.train(shape, trees.value, weights, codes, learning_rate)
            num_tokens += len(codes)
        if num_tokens:
            block_starts = np.arange(0, len(initial_weights), _DELTAS_PER_ROW)
            deltas = arrays.pack(
                (weights - initial_weights).astype(_CHANGE),
                np.append(block_starts, len(initial_weights)),
            )
            yield pa.record_batch(
                {
                    "place": block_starts,
                    "change": deltas,
                    "seen": [num_tokens] * len(block_starts),
                }
            )

    deltas_df = encoded_df.select("codes").mapInArrow(
        train, "place long, change binary, seen double"
    )
    return initial_weights + _average_deltas(deltas_df, len(initial_weights)).astype(
        initial_weights.dtype
    )


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: _Lexicon
    shape: gru.NetworkShape
    trees: Broadcast
    weights: np.ndarray
    corpus: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` per row.

        ``score`` is the log10 probability of the whole text under the model, and ``base_score``
        under an add-one unigram baseline. Known tokens are those seen in training.

        A null text is treated as empty and has only the end token. Rows are scored independently,
        even with null or duplicate ids. Other columns are ignored. Empty input gives empty output.
        """
        return self._scores(
            _encode_documents(docs, self.lexicon, lit(None).cast("double"))
        )

    def score_corpus(self) -> DataFrame:
        """Score all documents passed to the fit, including held-out ones, without a rescan."""
        return self._scores(self.corpus)

    def _network_scores(self, encoded_df: DataFrame) -> DataFrame:
        """Compute the network's log-likelihood for each document.

        Rare tokens' log-probability adjustments (``tilt``) are returned separately, because only
        the later join determines whether those tokens were seen in training.
        """
        shape = self.shape
        trees = self.trees
        weights = self.weights

        def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_code_chunks(batches):
                codes, offsets = arrays.from_list_array(chunk["codes"])
                symbol_log_probs, adjustments = gru.log_likelihoods(
                    shape, trees.value, weights, codes, offsets
                )
                rare_positions, rare_offsets = arrays.from_list_array(chunk["rare_at"])
                rare_indices = (
                    rare_positions
                    + offsets[arrays.offsets_to_row_indices(rare_offsets)]
                )
                scored = chunk.append_column(
                    "tilt",
                    arrays.to_list_array(adjustments[rare_indices], rare_offsets),
                )
                adjustments[rare_indices] = 0
                log_probs = pa.array(
                    arrays.row_sums(symbol_log_probs + adjustments, offsets)
                )
                scored = scored.append_column("log_network", log_probs)
                yield from scored.drop_columns(["codes", "rare_at"]).to_batches()

        schema = f"{_SCORE_SUMS_SCHEMA}, rare array<long>, row long, tilt array<float>, log_network double"
        return materialize(encoded_df.drop("draw").mapInArrow(score_batches, schema))

    def _scores(self, encoded_df: DataFrame) -> DataFrame:
        scored_df = self._network_scores(encoded_df)
        rare_df = scored_df.select(
            "row", inline(arrays_zip("rare", "tilt")).alias("token", "tilt")
        )
        known_rare_df = rare_df.join(self.counts, "token")
        rare_stats_df = known_rare_df.groupBy("row").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
            F.sum("tilt").alias("rare_tilts"),
        )
        log_network = col("log_network") + coalesce("rare_tilts", lit(0.0))
        log_counts = col("log_counts") + coalesce("rare_logs", lit(0.0))
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        score = log_network / math.log(10) + log_counts - col("log_mass")
        return scored_df.join(rare_stats_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(lit(10.0), -score / col("n_tokens")).alias("perplexity"),
        )


def fit_language_model(
    docs: DataFrame,
    shape: gru.NetworkShape = gru.NetworkShape(),
    averagings: int = 4,
    learning_rate: float = 0.03,
    seed: int = 0,
    held_out: Column | None = None,
) -> LanguageModel:
    """Count the tokens of ``docs`` and train for one epoch with truncated backpropagation.

    The documents are split across ``averagings`` sequential rounds. In each round, every task
    trains the current weights on its partition, and Spark averages the results. The weights, unlike
    the counts, therefore depend slightly on the input partitioning. Rows where ``held_out`` is true
    are excluded from counting and training, and are only used by ``score_corpus``.

    Null texts are treated as empty, and duplicate rows are counted each time. With no documents,
    the model is uniform over its buckets and the end token.
    """
    if not _NUM_BUCKETS < shape.symbols <= 1 << 16:
        raise ValueError(
            f"the network needs more than {_NUM_BUCKETS} symbols, and at most 65,536"
        )
    is_training = lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    texts_df = docs.where(is_training).select(or_empty("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_tokens, "token long, count long")
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total_tokens, distinct_tokens = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    lexicon, class_trees = _build_vocabulary(counts_df, total_tokens, shape)
    # The broadcast size depends only on the network shape: 12 MB by default.
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(class_trees)
    corpus_df = _encode_documents(
        docs,
        lexicon,
        when(is_training, deterministic_uniform("doc_id", "text", lit(seed))),
    )

    weights = shape.initial(lexicon.mass, seed)
    for round_index in range(averagings):
        round_df = corpus_df.where(floor(col("draw") * averagings) == round_index)
        weights = _train_and_average(
            round_df,
            shape,
            broadcast_trees,
            weights,
            learning_rate * (1 - round_index / averagings),
        )
    return LanguageModel(
        counts_df,
        total_tokens,
        distinct_tokens,
        lexicon,
        shape,
        broadcast_trees,
        weights,
        corpus_df,
    )
