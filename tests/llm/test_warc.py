"""Test byte-exact round trips through the archive and WARC files. All pages are synthetic."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddsledger.llm import queries, warc
from oddsledger.llm.warc_archive import read_archive, write_archive
from oddsledger.session import create_metadata_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_records,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Mimics the start of another record, to test header injection through a payload or URL.
FORGED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    (page_id, f"http://example.com/{page_id}", html)
    for page_id, html in enumerate(EDGE_CASE_TEXTS)
]
PAGES += [
    (20, None, FORGED_WARC_HEADER),
    (21, FORGED_WARC_HEADER, FORGED_WARC_HEADER),
    (22, "", "one"),
    (None, "http://é/", "one"),
]
PAGES += [
    (page_id, "http://example.com/hot", "<p>hot</p>")
    for page_id in (*range(30, 50), 49)
]


def make_pages_df(spark, rows):
    return create_metadata_df(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)


def reference_description(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id or 0
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        rows.append((page_id, len(payload), digest, *type_and_reference))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("min_bytes", [0, 11])
def test_archive_round_trips_records_and_deduplicates_payloads(
    spark, tmp_path, min_bytes
):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, PAGES), "digest", "header", "payload", "original"
    )
    records_df = warc.build_page_records(pages_df, min_bytes)
    write_archive(records_df, str(tmp_path))
    restored_df = read_archive(spark, str(tmp_path))
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(records_df)
    description_df = warc.describe_records(restored_df).drop("url")
    assert collect_sorted_rows(description_df) == reference_description(
        PAGES, min_bytes
    )
    stored_payloads = pq.read_table(tmp_path / "payloads")["payload"].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {html.encode() for _, _, html in PAGES if html}
    )


def test_warc_files_round_trip_generated_and_external_records(spark, tmp_path):
    records_df = warc.build_page_records(make_pages_df(spark, PAGES))
    warc.write_warc_files(records_df, str(tmp_path / "own"))
    assert collect_sorted_rows(
        warc.read_warc_files(spark, str(tmp_path / "own"))
    ) == collect_sorted_rows(records_df)

    external_record = (
        b"WARC/1.0\r\nwarc-type:resource\r\nX: \xff\r\ncontent-length:  256\r\n\r\n"
    )
    external_record += bytes(range(256)) + b"\r\n\r\n"
    (tmp_path / "two members.warc.gz").write_bytes(gzip.compress(external_record) * 2)
    write_archive(
        warc.read_warc_files(spark, str(tmp_path / "*.gz")), str(tmp_path / "archive")
    )
    restored_df = read_archive(spark, str(tmp_path / "archive"))
    actual_df = restored_df.select(warc.record_bytes(), warc.header_field("WARC-Type"))
    assert collect_sorted_rows(actual_df) == [(external_record, "resource")] * 2
    warc.write_warc_files(restored_df.coalesce(1), str(tmp_path / "out"), "none")
    assert [path.read_bytes() for path in (tmp_path / "out").glob("part-*")] == [
        external_record * 2
    ]

    (tmp_path / "cut.warc").write_bytes(external_record[:-9])
    with pytest.raises(Exception, match="cut off"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


@pytest.mark.parametrize("payloads", [[b"altered"], []])
def test_read_archive_raises_on_corrupt_or_missing_payload(spark, tmp_path, payloads):
    # Deliberately corrupted for the test.
    content_address = hashlib.sha256(b"original").digest()
    headers = pa.table(
        {"header": [b"WARC/1.1\r\n\r\n"], "address": [content_address], "witness": [0]}
    )
    columns = [
        pa.array(values, pa.binary())
        for values in ([content_address] * len(payloads), payloads)
    ]
    pq.write_table(headers, tmp_path / "headers")
    pq.write_table(pa.table(columns, ["address", "payload"]), tmp_path / "payloads")
    with pytest.raises(Exception, match="missing or altered"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archive(warc.build_page_records(make_pages_df(spark, [])), str(tmp_path))
    assert warc.describe_records(read_archive(spark, str(tmp_path))).isEmpty()


def test_archived_pages_query_describes_every_page(spark, typical_folder):
    pages = collect_sorted_records(
        pq.read_table(f"{typical_folder}/pages.parquet"), "page_id"
    )
    expected = reference_description([tuple(page.values()) for page in pages])
    assert (
        collect_sorted_rows(queries.archived_pages(spark, typical_folder).drop("url"))
        == expected
    )
