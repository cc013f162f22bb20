"""Group cards into families: versions of the same card with similar stats."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    pandas_udf,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, IntegerType, StringType

from cardtape.functions.cards import has_all_stats, stat_vector
from cardtape.operators.components import connected_components
from cardtape.operators.skew import join_lookup
from cardtape.operators.stat_blocks import (
    BLOCK_SIZE,
    GAPS_TO_BOX,
    StatBlocks,
    as_matrix,
)
from cardtape.sources.scratch import materialize

# Cards with the same name are linked by an edge if no stat differs by more than this.
MAX_STAT_DIFF = 3

_POINT_KEYS = ["card_name", "stats"]


def find_families(card_stats: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each card's `family_id` and `family_size`.

    A family is a connected component, identified by its smallest `p_oid`. Components are first
    computed within each block. Only names with more versions than fit in one block can have
    cross-block edges, and only those need a distributed pass.
    """
    linkable_name = when(has_all_stats(), col("card_name")).alias("card_name")
    cards = card_stats.select("p_oid", linkable_name, stat_vector())
    points = (
        cards.dropna(subset="card_name")
        .groupBy(*_POINT_KEYS)
        .agg(F.min("p_oid").alias("p_oid"))
    )
    keyed_points = points.select("p_oid", *_POINT_KEYS)
    blocks = StatBlocks.of(
        keyed_points, "card_name", block_size, first_block=F.min("block")
    )
    families = _families_within_blocks(blocks)
    if blocks.levels:
        families = _merge_across_blocks(materialize(families), blocks)
    family_id = coalesce("family_id", "p_oid").alias("family_id")
    members = materialize(
        cards.join(families, _POINT_KEYS, "left").select("p_oid", family_id)
    )
    sizes = materialize(
        members.groupBy("family_id").agg(count("*").alias("family_size"))
    )
    return join_lookup(members, sizes, ["family_id"]).select(
        "p_oid", "family_id", "family_size"
    )


def _families_within_blocks(blocks: StatBlocks) -> DataFrame:
    # Members are sorted by `p_oid`, so the root (lowest index) provides the family ID.
    labelled = zip_with(
        "members",
        "firsts",
        lambda member, root: struct(
            member["stats"].alias("stats"),
            get("members", root)["p_oid"].alias("family_id"),
        ),
    )
    with_roots = blocks.packs.withColumn(
        "firsts", _component_roots_udf(flatten("members.stats"))
    )
    return with_roots.select("card_name", "block", inline(labelled))


def _merge_across_blocks(families: DataFrame, blocks: StatBlocks) -> DataFrame:
    max_gap = greatest(*map(expr, GAPS_TO_BOX))
    # Edges are undirected, so searching from the later block is sufficient.
    is_candidate = (col("first_block") < col("block")) & (max_gap <= MAX_STAT_DIFF)
    candidates = blocks.visit(
        families.where(col("block") > 0), lambda boxes: boxes.where(is_candidate)
    )
    pairs = _linked_families(
        flatten("visitors.stats"),
        "visitors.family_id",
        flatten("members.stats"),
        "members.p_oid",
    )
    edge = col("link")
    edges = candidates.select(explode(pairs).alias("link")).select(edge[0], edge[1])
    components = connected_components(edges).withColumnRenamed("node", "family_id")
    joined = families.join(components, "family_id", "left")
    return joined.select(
        *_POINT_KEYS, coalesce("component", "family_id").alias("family_id")
    )


@pandas_udf(ArrayType(IntegerType()))
def _component_roots_udf(member_stats: pd.Series) -> pd.Series:
    return pd.Series(
        [_find_component_roots(as_matrix(stats)) for stats in member_stats],
        dtype=object,
    )


@pandas_udf(ArrayType(ArrayType(StringType())))
def _linked_families(
    visitor_stats: pd.Series,
    visitor_ids: pd.Series,
    member_stats: pd.Series,
    member_ids: pd.Series,
) -> pd.Series:
    """Return distinct family ID pairs for edges from query points (visitors) to block members."""
    pairs = []
    for visitors, visitor_families, members, member_keys in zip(
        map(as_matrix, visitor_stats),
        visitor_ids,
        map(as_matrix, member_stats),
        member_ids,
    ):
        visitor_idx, member_idx = np.nonzero(_are_linked(visitors, members))
        member_families = (
            member_keys[_find_component_roots(members)]
            if len(member_idx)
            else member_keys
        )
        pairs.append(
            sorted(set(zip(visitor_families[visitor_idx], member_families[member_idx])))
        )
    return pd.Series(pairs, dtype=object)


def _are_linked(stats: np.ndarray, other_stats: np.ndarray) -> np.ndarray:
    rows = stats.T[:, :, None]
    columns = np.ascontiguousarray(other_stats.T)[:, None, :]
    return ((rows - MAX_STAT_DIFF <= columns) & (columns <= rows + MAX_STAT_DIFF)).all(
        axis=0
    )


def _find_component_roots(stats: np.ndarray) -> np.ndarray:
    """Return the lowest index in each card's connected component within the block."""
    adjacency = _are_linked(stats, stats)
    roots = np.arange(len(stats))
    while True:
        min_roots = np.where(adjacency, roots, len(stats)).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
