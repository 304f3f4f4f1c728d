"""Build a Merkle manifest: one root hash for a corpus and a short inclusion proof per document.

Each source has a tree over its documents, and a top-level tree is built over the sources' roots
(*subroots*). Each level is computed with a pivot: conditional aggregates put a parent's children
into one column per slot. Hashing the concatenated columns gives the parent's digest, and omitting
a child's own column gives that child's siblings.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_insert,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
    when,
)

from oddsledger.llm.frames import null_safe_lookup, unique_column_names
from oddsledger.operators.relational import union_all
from oddsledger.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_EMPTY_PROOF = "CAST(array() AS array<struct<slot int, siblings array<string>>>)"
# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``BYTES:VALUE``, or ``-`` if null."""

    def encode_field(field: str) -> Column:
        value = col(field).cast("string")
        size = octet_length(value).cast("string")
        return coalesce(concat(size, lit(":"), value), lit("-"))

    return sha2(concat(*map(encode_field, fields)), 256)


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. Only the original leaf matches the manifest."""

    def hash_parent(digest: Column, step: Column) -> Column:
        children = array_insert(step["siblings"], step["slot"] + 1, digest)
        return sha2(array_join(children, ""), 256)

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all siblings in a proof, ordered leaf to root and left to right."""
    return sha2(array_join(flatten(proof["siblings"]), ""), 256)


def _with_row_number(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Add a consecutive ``number`` ordered by ``sort_keys``, avoiding a single-partition sort.

    ``df`` must be file-backed: the file row index breaks ties so that duplicate rows can be split
    across partitions.
    """
    sort_keys = [*sort_keys, "copy"]
    partitioned_df = df.withColumn(
        "copy", col("_metadata.row_index")
    ).repartitionByRange(*sort_keys)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).drop("copy")
    with_id_df = materialize(
        sorted_df.withColumn("serial", monotonically_increasing_id())
    )
    with_partition_df = with_id_df.withColumn("part", shiftright("serial", _ROW_BITS))
    # This global window is cheap because its input has only one row per partition.
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets_df = (
        with_partition_df.groupBy("part")
        .count()
        .select("part", partition_offset.alias("ahead"))
    )
    row_number = col("ahead") + col("serial") % (1 << _ROW_BITS)
    return with_partition_df.join(broadcast(offsets_df), "part").select(
        *df.columns, row_number.alias("number")
    )


class _MerkleForest:
    """Merkle trees over leaves with ``tree``, ``width``, ``position`` and ``digest`` columns."""

    def __init__(self, leaves_df: DataFrame, max_width: int, fanout: int):
        self.leaves, self.fanout = leaves_df, fanout
        self.slots = [f"slot_{i}" for i in range(fanout)]
        self.levels, nodes_df = [], leaves_df
        while max_width > fanout ** len(self.levels):
            nodes_df = materialize(self._parents(nodes_df.filter("width > 1")))
            self.levels.append(nodes_df)

    def _placed(self, nodes_df: DataFrame) -> DataFrame:
        slot = (col("position") % self.fanout).cast("int")
        return nodes_df.withColumns(
            {"parent": expr(f"position DIV {self.fanout}"), "slot": slot}
        )

    def _parents(self, nodes_df: DataFrame) -> DataFrame:
        pivot_aggs = [
            F.max(when(col("slot") == i, col("digest"))).alias(name)
            for i, name in enumerate(self.slots)
        ]
        pivoted_df = (
            self._placed(nodes_df).groupBy("tree", "width", "parent").agg(*pivot_aggs)
        )
        return pivoted_df.select(
            "tree",
            expr(f"(width + {self.fanout - 1}) DIV {self.fanout}").alias("width"),
            col("parent").alias("position"),
            sha2(concat_ws("", *self.slots), 256).alias("digest"),
            *self.slots,
        )

    def roots(self) -> DataFrame:
        levels = [self.leaves, *self.levels]
        return union_all(
            nodes_df.filter("width = 1").select("tree", "digest") for nodes_df in levels
        )

    def prove(self, leaves_df: DataFrame, root_proofs_df: DataFrame) -> DataFrame:
        """Add each leaf's ``proof``, ending with its tree's proof from ``root_proofs_df``.

        Proofs are propagated top-down one level at a time, so each node joins only to its direct
        children. The other columns of ``root_proofs_df`` are propagated with them.
        """
        inherited_cols = root_proofs_df.drop("tree").columns
        siblings = [
            when(col("slot") != i, col(name)) for i, name in enumerate(self.slots)
        ]
        step = struct("slot", array_compact(array(*siblings)).alias("siblings"))
        proofs_df = None
        for nodes_df in reversed([leaves_df, *self.levels]):
            current_df = nodes_df.select(
                "tree", "width", "position", struct("*").alias("node")
            )
            level_df = (
                current_df.filter("width = 1")
                .join(root_proofs_df, "tree")
                .select("node.*", *inherited_cols)
            )
            if proofs_df is not None:
                parents_df = proofs_df.selectExpr(
                    "tree", "position AS parent", *self.slots, *inherited_cols
                )
                children_df = self._placed(current_df).join(
                    parents_df, ["tree", "parent"]
                )
                extended_df = children_df.withColumn(
                    "proof", array_prepend("proof", step)
                )
                level_df = level_df.union(extended_df.select("node.*", *inherited_cols))
            proofs_df = level_df
        return proofs_df


@dataclass(frozen=True)
class Manifest:
    """The ``root`` hash of a corpus, and its ``sources`` with ``n_documents`` and ``subroot``."""

    root: str | None
    sources: DataFrame
    fields: Sequence[str]
    _forest: _MerkleForest
    _crowns: DataFrame

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``proof`` and ``root`` per row.

        A proof lists each node's ``slot`` and ``siblings``, from the leaf up to the root.
        """
        return self._proved(self._forest.leaves)

    def verify(self, replica_df: DataFrame) -> DataFrame:
        """Return ``proofs`` with the replica's recomputed ``folded_root`` and a ``verified`` flag.

        A modified row gives a different root, and a missing row gives null. Rows are matched by id,
        then by content for duplicate ids. Use ``unlisted`` to find rows only in the replica.
        """
        leaves_df = self._forest.leaves
        digests_df = materialize(
            replica_df.select("doc_id", leaf_digest(self.fields).alias("digest"))
        )
        exact_df = digests_df.distinct().withColumn("same", col("digest"))
        fallback_df = digests_df.groupBy("doc_id").agg(F.min("digest").alias("other"))
        joined_df = null_safe_lookup(
            null_safe_lookup(leaves_df, exact_df, ["doc_id", "digest"]),
            fallback_df,
            ["doc_id"],
        )
        candidates_df = joined_df.select(
            *leaves_df.columns, coalesce("same", "other").alias("shown")
        )
        computed_root = when(
            col("shown").isNotNull(), root_from_proof("shown", "proof")
        )
        recomputed_df = self._proved(materialize(candidates_df)).withColumn(
            "folded_root", computed_root
        )
        return recomputed_df.withColumn("verified", expr("folded_root <=> root")).drop(
            "shown"
        )

    def unlisted(self, replica_df: DataFrame) -> DataFrame:
        """Return the replica's rows that are not in the manifest, i.e. added or modified rows."""
        (digest_col,) = unique_column_names(replica_df, "listed")
        digests_df = self._forest.leaves.select(
            col("digest").alias(digest_col)
        ).distinct()
        return replica_df.join(
            digests_df, leaf_digest(self.fields) == col(digest_col), "left_anti"
        )

    def _proved(self, leaves_df: DataFrame) -> DataFrame:
        proofs_df = self._forest.prove(leaves_df, self._crowns).withColumnRenamed(
            "digest", "leaf"
        )
        with_root_df = proofs_df.withColumn("root", lit(self.root).cast("string"))
        return with_root_df.drop("tree", "width", "position")


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fanout: int = 16
) -> Manifest:
    """Hash each row of ``docs`` into a leaf and build the Merkle trees over the leaves.

    Each source's leaves are sorted by ``doc_id``, and every ``fanout`` consecutive nodes are hashed
    into a parent until one node remains. The subroots are then combined the same way, in bytewise
    order of source. Null sources and ids sort first, and rows with the same id sort by leaf hash.
    Duplicate rows get separate leaves. Texts are hashed in full, null and empty texts hash
    differently, and columns outside ``fields`` are not hashed. Empty input gives a root of None and
    no proofs.
    """
    if fanout < 2:
        raise ValueError(f"a parent needs room for at least two children, not {fanout}")
    hashed_df = materialize(
        docs.select("doc_id", "source", leaf_digest(fields).alias("digest"))
    )
    numbered_df = _with_row_number(hashed_df, ["source", "doc_id", "digest"])
    # A source's tree id is the row number of its first leaf.
    tree_aggs = F.min("number").alias("tree"), count("*").alias("width")
    sources_df = materialize(numbered_df.groupBy("source").agg(*tree_aggs))
    num_sources, max_width = sources_df.agg(
        count("*"), coalesce(F.max("width"), lit(0))
    ).first()
    leaves_df = null_safe_lookup(numbered_df, sources_df, ["source"]).withColumn(
        "position", expr("number - tree")
    )
    forest = _MerkleForest(materialize(leaves_df.drop("number")), max_width, fanout)

    subroots_df = _with_row_number(materialize(forest.roots()), ["tree"]).selectExpr(
        "tree AS below",
        "digest",
        "0L AS tree",
        f"{num_sources}L AS width",
        "number AS position",
    )
    top_tree = _MerkleForest(materialize(subroots_df), num_sources, fanout)
    top_proofs_df = top_tree.prove(
        top_tree.leaves, top_tree.roots().selectExpr("tree", f"{_EMPTY_PROOF} AS proof")
    )
    subroot_proofs_df = materialize(
        top_proofs_df.selectExpr("below AS tree", "digest AS subroot", "proof")
    )
    summary_df = sources_df.join(subroot_proofs_df, "tree").selectExpr(
        "source", "width AS n_documents", "subroot"
    )
    return Manifest(
        top_tree.roots().first().digest if num_sources else None,
        summary_df,
        fields,
        forest,
        subroot_proofs_df,
    )
