"""Test BPE encoding and decoding against the sentencepiece library."""

import hashlib
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsledger.llm import pieces, queries
from oddsledger.llm.piece_model import NO_PIECE, PieceModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_from_texts,
    collect_sorted_records,
    with_conflicting_columns,
)

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "a",
    "aa",
    "the",
    "ing",
    "=",
    "-",
    ".",
    "\n",
    "\r",
    "1",
    "é",
    "漢",
    "𝔘",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel(MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL_FILE, num_threads=1)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
)
def test_encode_matches_sentencepiece(model, library, texts):
    actual = pieces.encode_batch(model, pa.array(texts, pa.string()), marks=False)
    assert actual.to_pylist() == [library.encode(text) for text in texts]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 270) | st.integers(0, 31_999) | st.just(28_705)))
)
def test_decode_matches_sentencepiece(model, library, id_lists):
    actual = pieces.decode_batch(model, pa.array(id_lists, pa.list_(pa.int32())))
    assert actual.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_long_words_match_sentencepiece(model, library):
    long_word = "".join(random.Random(1).choices("aeinrst", k=20_000))
    texts = [
        unit * count
        for unit in (" ", "a", "ab", "-")
        for count in (127, 255, 256, 257, 9001)
    ]
    actual = pieces.encode_batch(model, pa.array([*texts, long_word]))
    assert actual.to_pylist() == library.encode(
        [*texts, long_word], add_bos=True, add_eos=True
    )


@settings(database=None, deadline=None, max_examples=100)
@given(
    st.lists(
        st.tuples(st.text("aeinst -=.", min_size=1, max_size=7), st.integers(1, 400))
    )
)
def test_repeating_patterns_at_any_offset_match_sentencepiece(model, library, repeats):
    runs = [unit * count for unit, count in repeats]
    actual = pieces.encode_batch(model, pa.array([*runs, "".join(runs)]), marks=False)
    assert actual.to_pylist() == library.encode([*runs, "".join(runs)])


def test_merge_window_size_is_bounded_for_long_words(model, library, monkeypatch):
    max_lengths = []
    original_merge = pieces._merge_in_passes

    def merge_spy(model, text, starts, lengths):
        max_lengths.append(lengths.max(initial=0))
        original_merge(model, text, starts, lengths)

    monkeypatch.setattr(pieces, "_merge_in_passes", merge_spy)
    texts = [
        "".join(random.Random(2).choices("aeinrst", k=300_000)),
        "a" * 100_001,
        " " * 100_001,
    ]
    actual = pieces.encode_batch(model, pa.array(texts), marks=False)
    assert actual.to_pylist() == library.encode(texts)
    assert max(max_lengths) < 100 and sum(max_lengths) < 3000


class CascadingMergeModel:
    """Stub model in which symbol n merges with n + 1 and later pairs always take priority.

    As a result, a word's last symbol determines how its first symbols merge, regardless of length.
    """

    longest_piece = 2
    ranks = np.append(np.arange(2000)[::-1], 2000)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where((right == left + 1) & (right < 1000), 1000 + left, NO_PIECE)


@pytest.mark.parametrize("length", [63, 64, 65, 300, 301, 999])
def test_merge_windows_expand_to_cover_long_range_dependencies(length):
    expected, actual = np.tile(np.arange(length, dtype=np.int32), (2, 2))
    word_spans = np.array([0, length + 1]), np.array([length, length - 1])
    pieces._merge_in_passes(CascadingMergeModel(), expected, *word_spans)
    pieces._merge_in_windows(CascadingMergeModel(), actual, *word_spans)
    assert actual.tolist() == expected.tolist()


def test_column_functions_round_trip_edge_case_texts(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "a▁b"] * 2
    docs = with_conflicting_columns(
        make_documents_from_texts(spark, texts), "ids", "n_tokens"
    )
    tokenized_df = pieces.tokenize(docs, model)
    round_trip_df = tokenized_df.withColumn(
        "again", pieces.decode(pieces.encode("text", model), model)
    )
    for row, text in zip(collect_sorted_records(round_trip_df), texts, strict=True):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (row["ids"], row["n_tokens"], row["again"]) == (
            ids,
            len(ids),
            library.decode(ids),
        )
        assert row["lossless"] == (text != "a▁b")
    assert pieces.tokenize(make_documents_from_texts(spark, []), model).collect() == []


def test_null_ids_out_of_range_ids_and_unsupported_models(model, tmp_path):
    assert pieces.decode_batch(
        model, pa.array([None], pa.list_(pa.int32()))
    ).to_pylist() == [""]
    with pytest.raises(ValueError, match="ids must lie"):
        pieces.decode_batch(model, pa.array([[32_000]]))
    # Deliberately alter the model by appending a second normalizer entry that removes extra spaces.
    (tmp_path / "other.model").write_bytes(
        Path(MODEL_FILE).read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="removes spaces"):
        PieceModel(str(tmp_path / "other.model"))


def test_query_digests_match_sentencepiece(spark, typical_folder, library):
    docs = collect_sorted_records(pq.read_table(f"{typical_folder}/documents.parquet"))
    for row, doc in zip(
        collect_sorted_records(queries.token_digests(spark, typical_folder)),
        docs,
        strict=True,
    ):
        ids = library.encode(doc["text"], add_bos=True, add_eos=True)
        assert row == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(library.decode(ids).encode()).hexdigest(),
        }
