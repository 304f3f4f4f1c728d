"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Identical shingle sets are deduplicated, each represented by its smallest ``doc_id``.
2. ``shingle_blocks`` assigns each set to the blocks of its short posting lists.
3. ``divide_skip`` finds the matches of every set in a block. A pair is counted only in the first
   block it shares, and each task returns link counts and a spanning forest instead of pairs.
4. Connected components merges the forests.

Large blocks are split into tiles, and each task searches a pair of tiles. Tiles of the same clique
are never compared, because all their pairs are known to be similar. Tiles of passive sets are not
compared with each other either, because none of their pairs can depend on this block for a link.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from oddsledger.llm import arrays
from oddsledger.llm.divide_skip import BlockIndex
from oddsledger.llm.frames import or_empty, split_by_bloom_filter
from oddsledger.llm.shingle_blocks import (
    CommonShingles,
    clique_block_key,
    describe_sets,
    assign_candidate_blocks,
    shingle_sets,
)
from oddsledger.operators.checks import total
from oddsledger.operators.components import find_component_roots
from oddsledger.operators.relational import first_per_key
from oddsledger.session import repartition_by_keys, materialize, get_task_count

_SET_KEY_COLUMNS = ["set_key", "set_check"]
_MIN_SETS_PER_TILE = 64
# Types of block member, in tile order.
_SIDES = ("passive", "outer", "inner")


@dataclass(frozen=True)
class JoinSettings:
    """Shingle size (``words``) and similarity threshold (``percent``). Other fields only size tiles."""

    words: int = 5
    percent: int = 80
    tile_sets: int = 2048
    tile_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be 1 to 100 percent"
            )


def _distinct_sets(doc_sets_df: DataFrame, percent: int) -> DataFrame:
    valid_df = doc_sets_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
    first_doc = F.min(struct("doc_id", "text_hash", "n_shingles", "common")).alias(
        "first"
    )
    sets_df = valid_df.groupBy(*_SET_KEY_COLUMNS).agg(
        first_doc, count("*").alias("copies")
    )
    return sets_df.select(*_SET_KEY_COLUMNS, "copies", "first.*").withColumn(
        "clique", clique_block_key(percent)
    )


def _tile_counts(members_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the number of tiles per side for each block that needs to be searched.

    A block is skipped if its members are all inner, all passive, or all covered by the same clique
    or earlier block. Tiles are made smaller than the configured limits when there would otherwise
    be too few pairs to keep all tasks busy.
    """
    side_filters = {side: col("side") == side for side in _SIDES}
    first_block = coalesce(get("earlier", 0), "block")
    n_passive, n_outer, n_inner = (
        col(f"{side}_sets").cast("double") for side in _SIDES
    )
    n_pairs = n_outer * ((n_outer - 1) / 2 + n_inner + n_passive) + n_inner * n_passive
    blocks_df = materialize(
        members_df.groupBy("block")
        .agg(
            *[
                count_if(cond).alias(f"{side}_sets")
                for side, cond in side_filters.items()
            ],
            *[
                total(when(cond, col("n_shingles"))).alias(side)
                for side, cond in side_filters.items()
            ],
            (
                (F.min(first_block) == F.max(first_block))
                & (F.min(first_block) != col("block"))
            ).alias("settled"),
        )
        .filter(~col("settled") & (n_pairs > 0))
    )
    pairs_per_task = blocks_df.agg(total(n_pairs)).first()[0] / get_task_count(
        members_df.sparkSession
    )
    sets_per_tile = min(
        settings.tile_sets, max(_MIN_SETS_PER_TILE, math.sqrt(pairs_per_task / 2))
    )

    def count_tiles(side: str) -> Column:
        n_sets = col(f"{side}_sets")
        tiles_by_shingles = col(side) / settings.tile_shingles
        return least(ceil(greatest(n_sets / sets_per_tile, tiles_by_shingles)), n_sets)

    return blocks_df.select(
        "block", *[count_tiles(side).alias(f"{side}_tiles") for side in side_filters]
    )


def _assign_tile_pairs(candidates_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row for each set and tile pair (``left``, ``right``) in which it is searched.

    ``earlier`` lists the set's clique and the earlier blocks in which it was active, and ``passive``
    lists the earlier blocks in which it was passive. A pair that shares one of these is handled
    there, unless both sets were passive. A set is an *inner* member of the block that is its clique.
    """
    clique_marker = array_compact(array(bitwise_not("clique")))
    earlier_blocks = F.slice("blocks", 1, col("place"))
    side = when(col("clique") == col("block"), "inner")
    side = side.when(array_contains("passive", col("block")), "passive").otherwise(
        "outer"
    )
    members_df = candidates_df.select(
        "*", posexplode("blocks").alias("place", "block")
    ).withColumns(
        {
            "earlier": concat(clique_marker, array_except(earlier_blocks, "passive")),
            "passive": array_intersect(earlier_blocks, "passive"),
            "side": side,
        }
    )

    def select_by_side(*values: Column) -> Column:
        return coalesce(
            *[when(col("side") == name, v) for name, v in zip(_SIDES, values)]
        )

    tile_counts = [col(f"{side}_tiles") for side in _SIDES]
    zero, first_outer, first_inner, end = accumulate(tile_counts, initial=lit(0))
    tile = select_by_side(zero, first_outer, first_inner) + pmod(
        "set_check", select_by_side(*tile_counts)
    )
    other_tiles = sequence(
        select_by_side(first_outer, zero, zero),
        select_by_side(end, end, first_inner) - 1,
    )
    tiled_df = members_df.join(_tile_counts(members_df, settings), "block").withColumn(
        "tile", tile
    )
    return tiled_df.withColumn("other", explode(other_tiles)).select(
        "block",
        least("tile", "other").alias("left"),
        greatest("tile", "other").alias("right"),
        *[
            "tile",
            "earlier",
            "passive",
            *_SET_KEY_COLUMNS,
            "doc_id",
            "text_hash",
            "copies",
        ],
    )


def _search_tile_pair(table: pa.Table, settings: JoinSettings) -> pa.Table:
    """Return the link count and lowest reachable id of each set with a match in the tile pair."""
    table = table.take(np.unique(table["set_check"], return_index=True)[1])

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(*shingle_sets(texts, settings.words))

    sets = arrays.map_slices(build_shingle_sets, table["text"].combine_chunks())
    index = BlockIndex(*arrays.from_list_array(sets), settings.percent)
    table = table.drop_columns("text").take(index.rows)
    doc_counts = np.asarray(table["copies"])
    root_ids = np.asarray(table["doc_id"]).copy()

    active_blocks = table["earlier"].to_pylist()
    if table["left"][0] != table["right"][0]:
        for blocks, tile in zip(active_blocks, table["tile"].to_pylist()):
            blocks.append(("tile", tile))
    passive_blocks = table["passive"].to_pylist()
    is_present, is_active = (
        defaultdict(lambda: np.zeros(len(doc_counts), bool)) for _ in range(2)
    )
    link_counts = np.zeros(len(doc_counts), np.int64)
    for member, blocks in enumerate(active_blocks):
        handled_elsewhere = np.zeros(member, bool)
        for block in blocks:
            handled_elsewhere |= is_present[block][:member]
            is_present[block][member] = is_active[block][member] = True
        for block in passive_blocks[member]:
            handled_elsewhere |= is_active[block][:member]
            is_present[block][member] = True
        if handled_elsewhere.all():
            continue
        matches = index.earlier_partners(member)
        matches = matches[~handled_elsewhere[matches]]
        link_counts[matches] += doc_counts[member]
        link_counts[member] += doc_counts[matches].sum()
        merged_roots = np.unique(np.append(root_ids[matches], root_ids[member]))
        root_ids[np.isin(root_ids, merged_roots)] = merged_roots[0]
    result = table.select([*_SET_KEY_COLUMNS, "doc_id"]).append_column(
        "lowest", pa.array(root_ids)
    )
    return result.append_column("links", pa.array(link_counts)).filter(link_counts > 0)


def _find_tile_links(
    texts_df: DataFrame, candidates_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    def search(table: pa.Table) -> pa.Table:
        return _search_tile_pair(table, settings)

    group_cols = ["block", "left", "right"]
    candidate_texts_df, _ = split_by_bloom_filter(texts_df, candidates_df, "doc_id")
    tile_texts_df = _assign_tile_pairs(candidates_df, settings).join(
        candidate_texts_df, ["doc_id", "text_hash"]
    )
    schema = "set_key long, set_check long, doc_id long, lowest long, links long"
    return (
        repartition_by_keys(tile_texts_df, *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(search, schema)
    )


def _find_clique_links(sets_df: DataFrame) -> DataFrame:
    agg_exprs = F.min("doc_id").alias("lowest"), F.sum("copies").alias("documents")
    members_df = sets_df.filter("clique IS NOT NULL")
    joined_df = members_df.join(
        materialize(members_df.groupBy("clique").agg(*agg_exprs)), "clique"
    )
    return joined_df.selectExpr(
        *_SET_KEY_COLUMNS, "doc_id", "lowest", "documents - copies AS links"
    )


def cluster_near_duplicates(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. Two rows are linked if their similarity is at least the threshold.
    ``n_links`` counts a row's matches, and ``component_id`` is the smallest id reachable by links.

    A row with no words, text or id has no links and is its own component. Duplicate rows link to
    each other. Different texts should not share an id, as that may merge their components. Texts
    are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long"), or_empty("text").alias("text")
    )
    texts_df = texts_df.withColumn("text_hash", xxhash64("text"))
    common_shingles = CommonShingles.of(texts_df, settings.words)
    doc_sets_df = materialize(describe_sets(texts_df, settings.words, common_shingles))
    sets_df = materialize(_distinct_sets(doc_sets_df, settings.percent))
    candidates_df = assign_candidate_blocks(
        texts_df, sets_df, settings.words, settings.percent, common_shingles
    )
    edges_df = materialize(
        _find_tile_links(texts_df, candidates_df, settings).union(
            _find_clique_links(sets_df)
        )
    )

    components_df = find_component_roots(edges_df.select("doc_id", "lowest")).toDF(
        "doc_id", "lowest"
    )
    link_counts_df = edges_df.groupBy(*_SET_KEY_COLUMNS).agg(
        F.sum("links").alias("links")
    )
    # Materialize first: duplicates skew the next join, and Spark only splits skew between two plain tables.
    set_clusters_df = materialize(
        sets_df.join(components_df, "doc_id", "left")
        .join(link_counts_df, _SET_KEY_COLUMNS, "left")
        .selectExpr(
            *_SET_KEY_COLUMNS,
            "coalesce(lowest, doc_id) AS lowest",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    return doc_sets_df.join(set_clusters_df, _SET_KEY_COLUMNS, "left").selectExpr(
        "doc_id",
        "n_shingles",
        "if(doc_id IS NULL, NULL, coalesce(lowest, doc_id)) AS component_id",
        "if(doc_id IS NULL, 0, coalesce(links, 0)) AS n_links",
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``cluster_near_duplicates`` component.

    Ties on id are broken by the smallest text. Rows with a null id are always kept.
    """
    by_id = (
        cluster_near_duplicates(docs_df, settings)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    is_root = bool_or(col("doc_id") == col("component_id")).alias("leads")
    duplicate_ids_df = materialize(
        by_id.agg(is_root, count("*").alias("rows")).filter("NOT leads OR rows > 1")
    )
    rows_df = docs_df.select(
        struct("*").alias("row"), col("doc_id").cast("long"), "text"
    )
    candidates_df, unique_df = split_by_bloom_filter(
        rows_df, duplicate_ids_df, "doc_id"
    )
    roots_df = candidates_df.join(
        duplicate_ids_df.filter("NOT leads"), "doc_id", "left_anti"
    )
    return unique_df.unionByName(first_per_key(roots_df, ["doc_id"], ["text"])).select(
        "row.*"
    )
