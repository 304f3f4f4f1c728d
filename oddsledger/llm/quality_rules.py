"""Quality rules with adaptive thresholds per language and source. Everything runs in the JVM.

A fixed cutoff on, say, word length works for one language but not for another. Instead, each signal
is summarised in a quantile sketch per language and source, and a document is rejected when it is an
outlier by its group's interquartile range (Tukey's fences). Unlike a percentile cutoff, this
rejects nothing from an entirely clean group. It cannot detect a group that is mostly low quality.

A sketch counts values in logarithmic buckets, as DDSketch does (Masson, Rim and Lee, VLDB 2019).
Sketches merge by adding counts, so thresholds do not depend on how the corpus is partitioned, and
sketches from separate batches can be persisted and merged without rereading any text.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    log,
    octet_length,
    regexp_count,
    regexp_extract_all,
    rint,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from oddsledger.llm.frames import (
    WORD_PATTERN,
    bind_once,
    null_safe_lookup,
    or_empty,
    split_by_bloom_filter,
    unique_column_names,
)
from oddsledger.session import materialize

GROUP_COLUMNS = ("lang", "source")
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 8
_MIN_WORDS = 20
_MAX_REPEATED_PERCENT = 30
# Ratio between consecutive bucket widths. Bounds the relative error of a quantile at 0.25%.
_BUCKET_GROWTH = 1.005
_MIN_SKETCH_VALUE = 1e-9


@dataclass(frozen=True)
class Signal:
    """A per-word metric. ``min_spread`` is a floor on the IQR, for groups with equal quartiles."""

    name: str
    measure: str
    min_spread: float
    low_is_bad: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.measure, "n_words")


SIGNALS = (
    Signal("word_length", "word_chars", min_spread=0.5, low_is_bad=True),
    Signal("symbols", "n_symbols", min_spread=0.03),
    Signal("duplicate_lines", "n_dup_lines", min_spread=0.02),
    Signal("repeated_words", "n_repeat_words", min_spread=0.08),
)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(lines, lambda arr: size(arr) - size(array_distinct(arr)))


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicates in a sorted array of ``(words, start)`` windows."""

    def is_duplicate(window: Column, index: Column) -> Column:
        previous = get(windows, index - 1)
        following = get(windows, index + 1)
        return (window["words"] == previous["words"]) | (
            window["words"] == following["words"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(start - get(starts, index - 1), lit(_WINDOW_WORDS))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Windows are only sorted if two hashes match."""
    starts = sequence(lit(1), size(words) - (_WINDOW_WORDS - 1))

    def build_window(start: Column) -> Column:
        window = concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))
        return struct(window.alias("words"), start.alias("start"))

    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, _WINDOW_WORDS))
    )
    repeated_starts = bind_once(
        sort_array(transform(starts, build_window)), _repeated_window_starts
    )
    return (
        when(size(words) <= _WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) == size(words) - (_WINDOW_WORDS - 1), 0)
        .otherwise(bind_once(repeated_starts, _count_covered_words))
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS``, computed over the full ``text``, and the ``base_failed`` flag.

    The metrics count words, code points in words, ``#*$%&|<>`` characters, duplicate lines that
    contain a word, and words inside 8-word windows that occur more than once. A text fails the
    base rules if it has fewer than 20 words or more than 30% repeated words.

    Null text is treated as empty and therefore fails. All rows are preserved, including duplicates,
    and existing columns with the same name as an output column are overwritten.
    """
    text = or_empty("text")

    def compute_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit("[#*$%&|<>]")),
            _count_duplicate_lines(text),
            _count_repeated_words(words),
        )
        return struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            ]
        )

    # Use a generator: a filter would be pushed below a plain projection and recompute every metric.
    metrics = inline(
        transform(
            array(regexp_extract_all(text, lit(WORD_PATTERN), 0)), compute_metrics
        )
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > _MAX_REPEATED_PERCENT * n_words
    metrics_df = docs.drop(*METRIC_COLUMNS).select("*", metrics)
    return metrics_df.withColumn("base_failed", (n_words < _MIN_WORDS) | is_repetitive)


def sketch_signals(metrics_df: DataFrame) -> DataFrame:
    """Count documents that pass the base rules by language, source, ``signal`` and ``bucket``."""

    def build_entry(signal: Signal) -> Column:
        bucket = rint(
            log(_BUCKET_GROWTH, greatest(signal.value, lit(_MIN_SKETCH_VALUE)))
        )
        return struct(
            lit(signal.name).alias("signal"), bucket.cast("int").alias("bucket")
        )

    passed_df = metrics_df.filter(~col("base_failed"))
    entries = passed_df.select(
        *GROUP_COLUMNS, inline(array(*map(build_entry, SIGNALS)))
    )
    return entries.groupBy(*entries.columns).agg(count("*").alias("documents"))


def _quantile(sketch: Column, rank: Column) -> Column:
    """Return the value at ``rank`` in a sketch whose buckets are sorted in ascending order."""

    def accumulate_to_rank(acc: Column, entry: Column) -> Column:
        cumulative = entry.withField("documents", acc["documents"] + entry["documents"])
        return when(acc["documents"] >= rank, acc).otherwise(cumulative)

    entry_at_rank = aggregate(
        F.slice(sketch, 2, size(sketch)), get(sketch, 0), accumulate_to_rank
    )
    return F.pow(_BUCKET_GROWTH, entry_at_rank["bucket"])


def _compute_quartiles(sketches: DataFrame) -> DataFrame:
    """Compute ``size`` and each signal's Q1 and Q3 at corpus, language and group level.

    ``depth`` identifies the rollup level. A merged sketch has at most a few thousand buckets,
    regardless of the document count.
    """
    group_keys = ["depth", *GROUP_COLUMNS]
    expanded = sketches.withColumn(
        "depth", explode(lit([*range(len(group_keys))]))
    ).withColumns(
        {
            name: when(col("depth") > depth, col(name))
            for depth, name in enumerate(GROUP_COLUMNS)
        }
    )
    merged = expanded.groupBy(*group_keys, "signal", "bucket").agg(
        F.sum("documents").alias("documents")
    )
    signal_names = [signal.name for signal in SIGNALS]
    entries = [
        when(col("signal") == name, struct("bucket", "documents"))
        for name in signal_names
    ]
    sketch_arrays = merged.groupBy(*group_keys).agg(
        (F.sum("documents") / len(SIGNALS)).alias("size"),
        array(*[sort_array(collect_list(entry)) for entry in entries]).alias(
            "sketches"
        ),
    )

    def get_quartiles(sketch: Column) -> Column:
        return array(
            *[_quantile(sketch, col("size") * fraction) for fraction in (0.25, 0.75)]
        )

    return sketch_arrays.select(
        *group_keys,
        "size",
        flatten(transform("sketches", get_quartiles)).alias("quartiles")
    )


def _shrink_quartiles(quartiles: DataFrame, prior_strength: float) -> DataFrame:
    """Shrink language quartiles towards the corpus, then group quartiles towards their language."""
    weight = 1 / (1 + (prior_strength / col("size")) ** 2)
    shrunk = zip_with(
        "quartiles",
        "wider",
        lambda observed, prior: weight * observed + (1 - weight) * prior,
    )
    corpus, languages, groups = (
        quartiles.filter(col("depth") == depth) for depth in range(3)
    )
    languages = languages.withColumn("wider", corpus.select("quartiles").scalar())
    groups = null_safe_lookup(
        groups, languages.select("lang", shrunk.alias("wider")), ["lang"]
    )
    return groups.select(*GROUP_COLUMNS, shrunk.alias("quartiles"))


def thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, prior_strength: float = 20
) -> DataFrame:
    """Compute ``fences``, each signal's lower and upper bound, per language and source.

    The bounds lie ``iqr_multiplier`` interquartile ranges beyond the quartiles. The same shrinkage
    applies at every group size: the quartiles of ``n`` documents get weight ``n**2``, and those of
    their language get ``prior_strength**2``. Languages shrink towards the corpus in the same way.
    """

    def compute_fences(index: int, signal: Signal) -> Column:
        q1, q3 = (col("quartiles")[2 * index + offset] for offset in (0, 1))
        margin = iqr_multiplier * greatest(q3 - q1, lit(signal.min_spread))
        low = q1 - margin if signal.low_is_bad else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)

    quartiles = _shrink_quartiles(
        materialize(_compute_quartiles(sketches)), prior_strength
    )
    return quartiles.select(
        *GROUP_COLUMNS,
        struct(*starmap(compute_fences, enumerate(SIGNALS))).alias("fences")
    )


def fit_thresholds(metrics_df: DataFrame, **options) -> DataFrame:
    """Compute and materialize the ``thresholds`` of a corpus."""
    return materialize(thresholds(sketch_signals(metrics_df), **options))


def apply_thresholds(metrics_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add ``outliers``, the signals outside the bounds of the document's group, and ``kept``.

    Bounds are inclusive. A null language or source is a regular group key, and groups missing
    from ``thresholds_df`` are checked against the base rules only.
    """
    (fences_col,) = unique_column_names(metrics_df, "fences")
    joined = null_safe_lookup(
        metrics_df, thresholds_df.withColumnRenamed("fences", fences_col), GROUP_COLUMNS
    )

    def is_in_bounds(signal: Signal) -> Column:
        bounds = col(fences_col)[signal.name]
        return coalesce(signal.value.between(bounds["low"], bounds["high"]), lit(True))

    outliers = array_compact(array(*[when(~is_in_bounds(s), s.name) for s in SIGNALS]))
    is_kept = reduce(and_, map(is_in_bounds, SIGNALS), ~col("base_failed"))
    return joined.withColumns({"kept": is_kept, "outliers": outliers}).drop(fences_col)


def filter_by_rules(docs: DataFrame, **options) -> DataFrame:
    """Fit thresholds on all of ``docs`` and return the rows that pass, unchanged.

    Duplicate rows are kept or dropped together. Empty input returns an empty DataFrame.
    """
    # Materialize the results without the text, and join only the rows that might be rejected.
    content_hash = xxhash64("text", *GROUP_COLUMNS, *map(isnull, GROUP_COLUMNS))
    wrapped = docs.select(struct("*").alias("row"), "text", *GROUP_COLUMNS)
    keyed = wrapped.withColumns(
        {"content": content_hash, "bytes": octet_length("text")}
    )
    metrics_df = materialize(measure(keyed).drop("row", "text"))
    flagged_df = apply_thresholds(metrics_df, fit_thresholds(metrics_df, **options))
    rejected_keys = materialize(
        flagged_df.filter("NOT kept").select("content", "bytes").distinct()
    )
    candidates, non_candidates = split_by_bloom_filter(keyed, rejected_keys, "content")
    false_positives = null_safe_lookup(
        candidates, rejected_keys, rejected_keys.columns, "left_anti"
    )
    return non_candidates.select("row.*").union(false_positives.select("row.*"))
