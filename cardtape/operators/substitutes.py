"""Nearest-neighbour search for each card's most similar cheaper card in the same position."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    pandas_udf,
    sqrt,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, IntegerType

from cardtape.functions.amounts import to_cents
from cardtape.functions.cards import squared_distance, stat_vector
from cardtape.operators.costly import compute_once
from cardtape.operators.stat_blocks import (
    BLOCK_SIZE,
    GAPS_TO_BOX,
    StatBlocks,
    as_matrix,
)
from cardtape.sources.scratch import materialize

_POINT_KEYS = ["card_position", "stats"]

# Keeps each distance matrix small enough to fit in the CPU cache.
_QUERY_BATCH_SIZE = 32


def find_nearest_cheaper(cards: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Find the nearest strictly cheaper card in the same position, by distance over the six stats.

    Cards with identical stats are deduplicated to the cheapest before the search. It is the
    substitute for its more expensive duplicates, while equally priced ones share its substitute.
    """
    cards = materialize(cards.select("p_oid", "card_position", stat_vector(), "price"))
    points = (
        cards.groupBy(*_POINT_KEYS)
        .agg(F.min(struct("price", "p_oid")).alias("card"))
        .withColumns({"cents": to_cents(col("card.price")), "bound": lit(np.inf)})
    )
    cheapest = F.min(struct("cents", "stats"))
    matches = _search_blocks(
        StatBlocks.of(points, "card_position", block_size, cheapest=cheapest)
    )
    exact_match = when(
        col("price") > col("card.price"), _match_struct(lit(0.0), col("card"))
    )
    return (
        cards.join(matches, _POINT_KEYS)
        .withColumn("match", coalesce(exact_match, "match"))
        .where(isnotnull("match"))
        .select(
            "p_oid",
            "price",
            col("match.card.p_oid").alias("substitute"),
            col("match.card.price").alias("substitute_price"),
            sqrt("match.squared_distance").alias("distance"),
        )
    )


def _search_blocks(blocks: StatBlocks) -> DataFrame:
    """Find each point's best `match` in its own block, then in any block that could improve it.

    A point's `bound` is the squared distance within which a match is known to exist.
    """
    local_matches = _best_matches(blocks.packs.withColumn("visitors", col("members")))
    if not blocks.levels:
        return local_matches
    local_matches = materialize(local_matches)
    queries = local_matches.withColumn(
        "bound", least("bound", "match.squared_distance")
    ).drop("match")
    has_bound = col("bound") < np.inf
    candidate_blocks = blocks.visit(
        queries.where(has_bound), _filter_candidate_boxes
    ).unionByName(blocks.visit(queries.where(~has_bound), _nearest_candidate_boxes))
    all_matches = local_matches.unionByName(_best_matches(candidate_blocks)).where(
        isnotnull("match")
    )
    best_matches = all_matches.groupBy("card").agg(F.min("match").alias("match"))
    return local_matches.drop("match").join(best_matches, "card", "left")


def _filter_candidate_boxes(boxes: DataFrame) -> DataFrame:
    """Keep the boxes that contain a cheaper card and are within the query's distance `bound`."""
    with_cheaper = boxes.where(col("cheapest.cents") < col("cents"))
    squared_gap = expr(" + ".join(f"pow({gap}, 2)" for gap in GAPS_TO_BOX))
    return compute_once(with_cheaper, is_near=squared_gap <= col("bound")).where(
        "is_near"
    )


def _nearest_candidate_boxes(boxes: DataFrame) -> DataFrame:
    """Prune boxes so a query with no local match need not scan every block with a cheaper card.

    The cheapest card in a candidate box is itself a possible match, so it gives an upper bound.
    """
    candidate_bound = squared_distance(col("stats"), col("cheapest.stats"))
    bound = least(
        "bound", F.min(candidate_bound).over(Window.partitionBy("card.p_oid"))
    )
    return _filter_candidate_boxes(
        _filter_candidate_boxes(boxes).withColumn("bound", bound)
    )


def _best_matches(meetings: DataFrame) -> DataFrame:
    """Return one row per query, with the nearest cheaper member within its bound as `match`."""

    def with_match(query: Column, index: Column) -> Column:
        member = get("members", index)
        match = _match_struct(
            squared_distance(query["stats"], member["stats"]), member["card"]
        )
        return struct(query.alias("visitor"), when(index >= 0, match).alias("match"))

    nearest_indices = _nearest_indices_udf(
        flatten("visitors.stats"),
        "visitors.cents",
        "visitors.bound",
        flatten("members.stats"),
        "members.cents",
    )
    return (
        meetings.withColumn("places", nearest_indices)
        .select(
            "card_position", "block", inline(zip_with("visitors", "places", with_match))
        )
        .select("card_position", "block", "visitor.*", "match")
    )


def _match_struct(distance: Column, card: Column) -> Column:
    return struct(distance.alias("squared_distance"), card.alias("card"))


@pandas_udf(ArrayType(IntegerType()))
def _nearest_indices_udf(*meetings: pd.Series) -> pd.Series:
    return pd.Series(map(_find_nearest_indices, *meetings), dtype=object)


def _find_nearest_indices(
    visitor_stats: np.ndarray,
    budgets: np.ndarray,
    bounds: np.ndarray,
    member_stats: np.ndarray,
    prices: np.ndarray,
) -> list[int]:
    """For each query, return the index of the nearest cheaper member within its bound, or -1."""
    queries = as_matrix(visitor_stats)
    members = as_matrix(member_stats)
    nearest = np.empty(len(queries), int)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        # Squared distance minus the query's squared norm, which is constant across members.
        scores = queries[batch] @ (-2 * members.T) + np.einsum(
            "ij,ij->i", members, members
        )
        nearest[batch] = np.where(budgets[batch, None] > prices, scores, np.inf).argmin(
            axis=1
        )
    within_bound = ((queries - members[nearest]) ** 2).sum(axis=1) <= bounds
    return np.where(within_bound & (prices[nearest] < budgets), nearest, -1).tolist()
