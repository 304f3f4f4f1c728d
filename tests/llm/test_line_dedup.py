"""Test line deduplication against a reference implementation. All texts are synthetic."""

import random
import string
from collections import defaultdict

import pytest

from oddsledger.llm import line_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BOILERPLATE_LINE = "Subscribe to our Newsletter"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_dedup(
    rows: list[tuple], min_chars=20, min_documents=3, keep="first"
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(_TO_LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(
                float("-inf") if doc_id is None else doc_id
            )

    def should_keep(line: str, doc_id: int | None) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        canonical_id = min(doc_ids) if keep == "first" else max(doc_ids)
        is_canonical = canonical_id == (float("-inf") if doc_id is None else doc_id)
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_documents
            or is_canonical
        )

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return sorted(result, key=repr)


def run_line_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    docs = make_documents_df(spark, [(*row, None, None) for row in rows])
    deduped_df = line_dedup.drop_repeated_lines(docs, **options)
    return collect_sorted_rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped")


def make_mixed_rows() -> list[tuple]:
    """Build rows with one very common line, many rare ones, edge cases, and duplicate and null IDs."""
    rng = random.Random(13)
    pool = [random_text(rng, rng.randint(3, 6)) for _ in range(150)] + [
        "É" * 19,
        "É" * 20,
        "é" * 20,
        "",
    ]

    def random_line() -> str:
        base_line = BOILERPLATE_LINE if rng.random() < 0.35 else rng.choice(pool)
        parts = ["", " ", "\t"], [base_line, base_line.upper()], ["", "\r"]
        return "".join(map(rng.choice, parts))

    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 9))) for _ in range(140)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS * 3]))
    return (
        rows
        + [rows[5]] * 50
        + [(7, texts[8]), (None, texts[9]), (None, BOILERPLATE_LINE)]
    )


def test_builds_and_decodes_keep_bitmaps(spark):
    repeated_line = f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"
    texts = [
        f"a\n{repeated_line}",
        f" {BOILERPLATE_LINE.upper()}\r\nb\nc",
        f"d\n{repeated_line}\ne",
        None,
    ]
    bitmaps = line_dedup.build_keep_bitmaps(make_documents_from_texts(spark, texts))
    assert "text" not in bitmaps.columns
    assert collect_sorted_rows(bitmaps, "doc_id", "n_lines", "n_dropped", "keep") == [
        (0, 3, 0, [3]),
        (1, 3, 1, [0, 1, 2]),
        (2, 4, 2, [1, 2, 1]),
        (3, 1, 0, [1]),
    ]
    masks = bitmaps.filter("doc_id = 2").select(line_dedup.decode_bitmap("keep"))
    assert masks.first()[0] == [True, False, False, True]


@pytest.mark.parametrize(
    "options",
    [{}, {"keep": "last"}, {"min_chars": 0, "min_documents": 2}, {"min_documents": 5}],
)
def test_matches_reference_across_chunk_boundaries(spark, settings, options):
    small_batch_conf = {
        "spark.oddsledger.rowsPerTask": 4,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
    }
    settings(
        small_batch_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = make_mixed_rows()
    assert run_line_dedup(spark, rows, **options) == reference_dedup(rows, **options)


def test_matches_reference_with_default_chunk_size_and_long_document(spark):
    long_text = "\n".join(
        f"{BOILERPLATE_LINE}\nline {number}" for number in range(30_000)
    )
    rows = [*make_mixed_rows(), (1000, long_text)]
    assert run_line_dedup(spark, rows) == reference_dedup(rows)


def test_stale_bitmap_is_not_applied_to_modified_text(spark):
    bitmaps = line_dedup.build_keep_bitmaps(
        make_documents_from_texts(spark, [BOILERPLATE_LINE] * 3)
    )
    result_df = line_dedup.apply_bitmaps(
        make_documents_from_texts(
            spark, [BOILERPLATE_LINE, BOILERPLATE_LINE, "edited"]
        ),
        bitmaps,
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (0, BOILERPLATE_LINE),
        (1, ""),
        (2, "edited"),
    ]


def test_conflicting_columns_empty_table_and_invalid_keep_option(spark):
    conflicting_cols = ["keep", "_keep", "text_hash", "hash", "position", "lines"]
    docs = with_conflicting_columns(
        make_documents_from_texts(spark, [BOILERPLATE_LINE] * 3),
        *conflicting_cols,
        "n_lines",
    )
    deduped_df = line_dedup.drop_repeated_lines(docs)
    assert deduped_df.columns == [*docs.columns, "n_dropped"]
    assert (
        collect_sorted_rows(deduped_df, "n_lines", *conflicting_cols)
        == [(1, *["mine"] * len(conflicting_cols))] * 3
    )
    assert run_line_dedup(spark, []) == []
    with pytest.raises(ValueError, match="first"):
        line_dedup.build_keep_bitmaps(docs, keep="middle")
