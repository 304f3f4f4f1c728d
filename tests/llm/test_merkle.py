"""Test the Merkle manifest against a reference implementation. All documents are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import count_distinct

from oddsledger.llm import merkle
from oddsledger.session import create_metadata_df
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows

CORPUS_SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest_of(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    encoded_fields = [
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    ]
    return digest_of(encoded_fields)


def reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each node's inclusion proof as a list of (slot, siblings) steps."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = reference_merkle_tree(list(map(digest_of, groups)), fanout)
    return root, [
        [(slot, group[:slot] + group[slot + 1 :]), *steps]
        for group, steps in zip(groups, parent_proofs)
        for slot in range(len(group))
    ]


def reference_proofs(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    """Return (row, leaf, subroot, root, proof) for each row."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda name: (name is not None, name or "")
    )
    sort_keys = {
        row: (row[0] is not None, row[0] or 0, plain_leaf(row)) for row in rows
    }
    groups = [
        sorted((row for row in rows if row[1] == name), key=sort_keys.get)
        for name in sources
    ]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, group)), fanout) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (row, plain_leaf(row), subroot, root, steps + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, steps in zip(group, proofs)
    ]


def compute_root_from_proof(leaf: str, proof: list[tuple]) -> str:
    for slot, siblings in proof:
        leaf = digest_of([*siblings[:slot], leaf, *siblings[slot:]])
    return leaf


def make_corpus_rows(sizes: dict[str | None, int]) -> list[tuple]:
    rng = random.Random(12)
    sources = [name for name, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-50, 5000), len(sources))
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 3) for _ in sources)]
    return [
        (doc_id, source, rng.choice(["en", "", None]), text and len(text) or None, text)
        for doc_id, source, text in zip(ids, sources, texts)
    ]


@pytest.mark.parametrize(
    "fanout, sizes",
    [
        (16, {None: 1, "": 16, "B": 17, "a": 257, "～": 2, "\U0001f600": 15}),
        (3, {f"source {number}": number % 5 + 1 for number in range(11)}),
        (16, {"only": 1}),
    ],
)
def test_proofs_match_reference_tree(spark, settings, fanout, sizes):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_corpus_rows(sizes)
    if fanout == 3:
        rows += [rows[3]] * 20 + [(rows[4][0], *rows[5][1:]), (None, *rows[4][1:])]
    manifest = merkle.build_manifest(
        create_metadata_df(spark, rows, CORPUS_SCHEMA), fanout=fanout
    )
    actual = [
        (row.doc_id, row.leaf, row.subroot, row.root, list(map(tuple, row.proof)))
        for row in manifest.proofs().collect()
    ]
    expected = reference_proofs(rows, fanout)
    assert sorted(actual, key=repr) == sorted(
        [(row[0], *rest) for row, *rest in expected], key=repr
    )
    expected_subroots = {(row[1], subroot) for row, _, subroot, *_ in expected}
    assert (
        set(collect_sorted_rows(manifest.sources, "source", "subroot"))
        == expected_subroots
    )
    assert manifest.root == expected[0][3]


def test_detects_changed_missing_and_added_rows_in_copy(spark):
    rows = [(doc_id, "web", "en", 2, f"T{doc_id}") for doc_id in range(20)]
    rows += [(0, "web", "en", 0, ""), (None, None, None, None, None)]
    conflicting_cols = [
        "digest",
        "leaf",
        "tree",
        "position",
        "proof",
        "root",
        "shown",
        "copy",
        "_listed",
    ]
    manifest = merkle.build_manifest(
        with_conflicting_columns(
            create_metadata_df(spark, rows, CORPUS_SCHEMA), *conflicting_cols
        )
    )
    changed_rows = [
        (3, "web", "en", 2, "t3"),
        (4, "news", "en", 2, "T4"),
        (5, "web", None, 2, "T5"),
    ]
    copy_rows = (
        [row for row in rows if row[0] not in (3, 4, 5, 6)]
        + changed_rows
        + [(99, *rows[0][1:])]
    )
    copy_df = with_conflicting_columns(
        create_metadata_df(spark, copy_rows, CORPUS_SCHEMA), *conflicting_cols
    )

    verification_df = manifest.verify(copy_df)
    proofs = {row[0]: proof for row, *_, proof in reference_proofs(rows)}
    expected = [
        (row[0], compute_root_from_proof(plain_leaf(row), proofs[row[0]]))
        for row in changed_rows
    ]
    assert collect_sorted_rows(
        verification_df.filter("NOT verified"), "doc_id", "folded_root"
    ) == [*expected, (6, None)]
    assert verification_df.count() == len(rows)
    assert collect_sorted_rows(manifest.unlisted(copy_df), "doc_id") == [
        (3,),
        (4,),
        (5,),
        (99,),
    ]


def test_leaf_digest_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [("a", "bc"), ("ab", "c"), (None, "abc"), ("", "abc"), ("-", "abc")]
    df = create_metadata_df(spark, pairs, "lang string, text string")
    assert df.agg(count_distinct(merkle.leaf_digest(["lang", "text"]))).first()[
        0
    ] == len(pairs)


def test_empty_corpus_has_no_root(spark):
    docs = create_metadata_df(spark, [], CORPUS_SCHEMA)
    manifest = merkle.build_manifest(docs)
    assert manifest.root is None and manifest.verify(docs).isEmpty()
    with pytest.raises(ValueError, match="two children"):
        merkle.build_manifest(docs, fanout=1)
