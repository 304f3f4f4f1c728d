"""Tests for the array and DataFrame helpers shared by the corpus operators."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oddsledger.llm import arrays, frames
from oddsledger.session import create_metadata_df
from tests.llm.corpus import words_of
from tests.support import collect_sorted_rows


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.text("ab\x00 \n", max_size=60) | st.text("a\x00")
    )
)
def test_token_spans_match_reference_and_hashes_are_equal_only_for_equal_words(texts):
    data, offsets = arrays.from_string_array(
        pa.array(["left out", *texts], pa.string())[1:]
    )
    starts, stops, bounds = arrays.token_spans(data, offsets)
    words = [data[start:stop].tobytes().decode() for start, stop in zip(starts, stops)]
    assert arrays.to_list_array(pa.array(words), bounds).to_pylist() == list(
        map(words_of, texts)
    )
    hashes = arrays.hash_spans(data, starts, stops).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 65535))), st.sampled_from(["<u2", "<i8"]))
def test_pack_unpack_round_trips_sliced_column(rows, dtype):
    values, offsets = arrays.from_list_array(
        pa.array([[7], *rows], pa.list_(pa.int64()))
    )
    packed = arrays.pack(values.astype(dtype), offsets)[1:]
    assert (
        arrays.to_list_array(*arrays.unpack(packed, np.dtype(dtype))).to_pylist()
        == rows
    )


def test_slice_batches_preserves_texts_and_order():
    texts = [
        "x" * size for size in (0, 900_000, 5_000_000, 10, 900_000, 900_000, 900_000)
    ]
    batch = pa.record_batch({"text": texts})
    parts = [part["text"].to_pylist() for part in arrays.slice_batches([batch])]
    assert len(parts) > 1 and sum(parts, []) == texts


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-5000, 5000).union(
        create_metadata_df(spark, [(None,)], "id bigint")
    )
    candidate_df, unmatched_df = frames.split_by_bloom_filter(
        df, df.filter("id % 7 = 0 OR id IS NULL"), "id"
    )
    assert (
        unmatched_df.filter("id % 7 = 0").isEmpty()
        and candidate_df.filter("id IS NULL").isEmpty()
    )
    assert 1429 <= candidate_df.count() == 10_001 - unmatched_df.count() < 1440


def test_prefix_sum_spans_buckets_and_treats_null_as_a_key(spark):
    rng, keys = random.Random(1), ["hot", "hot", None]
    rows = [
        (rng.choice(keys), n // 40, n // 7, n, rng.randint(0, 9)) for n in range(200)
    ]
    df = create_metadata_df(
        spark, rows, "key string, band int, cell int, step int, value bigint"
    )
    totals_df = df.groupBy("key", "band", "cell").agg(F.sum("value").alias("value"))
    result_df = frames.with_prefix_sum(
        df, totals_df, "value", ["key"], ["band", "cell", "step"], "before"
    )
    actual = dict(collect_sorted_rows(result_df, "step", "before"))
    running_totals = Counter()
    for key, _, _, step, value in rows:
        assert actual[step] == running_totals[key]
        running_totals[key] += value
