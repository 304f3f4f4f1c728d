"""Test corpus queries against their SQL equivalents in DuckDB. Edge-case rows are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddsledger.llm import queries
from oddsledger.schemas import to_arrow_schema, parse_columns
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_matches_equivalent_sql

# Only adjacent texts are near-duplicates, and the first pair is exactly at the similarity threshold.
NEAR_DUPLICATE_CHAIN = [" ".join("abcdefghijk"[:length]) for length in (8, 9, 10, 11)]
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *NEAR_DUPLICATE_CHAIN, *EDGE_CASE_TEXTS, "ONE"]),
    (3, "one"),
    (None, "one"),
    (None, "x"),
]
BOILERPLATE_LINE = "All rights are reserved here"
ROWS += [
    (40, BOILERPLATE_LINE),
    (41, f"own\n {BOILERPLATE_LINE.upper()}\r\n"),
    (None, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
]


def write_corpus(folder, rows: list[tuple]) -> str:
    urls = [None, "", "http://example.com/a b\r\n"]
    pages = [(page_id, urls[i % 3], html) for i, (page_id, html) in enumerate(rows)]
    tables = {
        "documents": (rows, "doc_id bigint, text string"),
        "pages": (pages, "page_id bigint, url string, html string"),
    }
    folder.mkdir()
    for name, (table_rows, schema_ddl) in tables.items():
        schema = to_arrow_schema(parse_columns(schema_ddl))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in table_rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [queries.archived_pages, queries.near_duplicate_groups, queries.deduplicated_lines],
)
def test_query_matches_equivalent_sql(spark, query, typical_folder, tmp_path):
    edge_case_dir = write_corpus(tmp_path / "odd", ROWS)
    empty_dir = write_corpus(tmp_path / "empty", [])
    assert_matches_equivalent_sql(
        spark, query, typical_folder, edge_case_dir, empty_dir
    )
