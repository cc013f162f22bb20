"""Compute fair prices by sigma clipping: iteratively remove each card's outlier offers.

Bounds use exact arithmetic on integer cents, so the in-task and distributed paths treat a price
on the boundary identically.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate, count
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardtape.operators.cards import filter_offers
from cardtape.operators.skew import hot_group_min_rows, join_lookup
from cardtape.sources.scratch import materialize

# An offer is an outlier if its distance from the mean exceeds this many standard deviations
# plus 0.001 coins.
CLIP_STDDEVS = 3

_SCHEMA = "p_oid string, fair_price double, kept_ticks bigint, dropped_ticks bigint, rounds int"

# Summing squared prices would overflow a decimal, so prices are split into nine-digit parts.
_SPLIT_BASE = 10**9


def fair_prices(ticks: DataFrame) -> DataFrame:
    """Return each card's sigma-clipped mean price, with tick counts and the number of rounds.

    Offers are first counted per distinct price. Cards with few enough distinct prices are clipped
    within a single task. Hot keys are clipped by iterative distributed aggregation.
    """
    cents = (col("price") * 100).cast("bigint").alias("cents")
    price_counts = materialize(
        filter_offers(ticks).groupBy("p_oid", cents).agg(F.count("*").alias("ticks"))
    )
    hot_keys = (
        price_counts.groupBy("p_oid")
        .count()
        .where(col("count") > hot_group_min_rows(ticks))
    )
    if hot_keys.isEmpty():
        return _clip_within_tasks(price_counts)
    bounds = materialize(
        hot_keys.select("p_oid", lit(0).alias("low"), lit(_SPLIT_BASE**2).alias("high"))
    )
    non_hot_counts = join_lookup(price_counts, bounds, ["p_oid"], "left").where(
        isnull("low")
    )
    return _clip_within_tasks(non_hot_counts).unionByName(
        _clip_across_tasks(price_counts, bounds)
    )


def compute_clip_bounds(ticks: int, total: int, sum_squares: int) -> tuple[int, int]:
    """Return the inclusive clipping bounds in cents, given the count, sum and sum of squares."""
    # The margin is in tenths of a cent, scaled by the number of ticks.
    scaled_variance = (
        (10 * CLIP_STDDEVS) ** 2
        * ticks
        * (ticks * sum_squares - total**2)
        // max(ticks - 1, 1)
    )
    margin = isqrt(scaled_variance) + ticks
    return -((margin - 10 * total) // (10 * ticks)), (10 * total + margin) // (
        10 * ticks
    )


def _clip_within_tasks(price_counts: DataFrame) -> DataFrame:
    sorted_levels = sort_array(collect_list(struct("cents", "ticks"))).alias("levels")
    cards = (
        price_counts.groupBy("p_oid")
        .agg(sorted_levels)
        .select("p_oid", "levels.cents", "levels.ticks")
    )
    return _map_cards(cards, _clip_card, _SCHEMA)


def _clip_card(card: str, cents: list[int], ticks: list[int]) -> tuple:
    prefix_sums = [
        list(
            accumulate(
                (frequency * price**power for price, frequency in zip(cents, ticks)),
                initial=0,
            )
        )
        for power in range(3)
    ]
    start, stop = 0, len(cents)
    for passes in count():
        kept_ticks, total, sum_squares = (
            sums[stop] - sums[start] for sums in prefix_sums
        )
        low, high = compute_clip_bounds(kept_ticks, total, sum_squares)
        if low <= cents[start] and cents[stop - 1] <= high:
            return (
                card,
                total / (100 * kept_ticks),
                kept_ticks,
                prefix_sums[0][-1] - kept_ticks,
                passes,
            )
        start, stop = bisect_left(cents, low, start, stop), bisect_right(
            cents, high, start, stop
        )


def _clip_across_tasks(price_counts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Iteratively tighten each card's bounds without collecting its prices into one task."""
    cents = when(col("cents").between(col("low"), col("high")), col("cents"))
    ticks = when(isnotnull(cents), col("ticks")).cast("decimal(18,0)")
    upper = expr(f"cents div {_SPLIT_BASE}")
    lower = col("cents") % _SPLIT_BASE
    terms = (lit(1), cents, upper * upper, upper * lower, lower * lower)
    converged = []
    for passes in count():
        sums = (
            join_lookup(price_counts, bounds, ["p_oid"])
            .groupBy("p_oid")
            .agg(
                lit(passes).alias("passes"),
                F.sum("ticks").alias("offered"),
                F.min(cents).alias("cheapest"),
                F.max(cents).alias("dearest"),
                array(
                    *(F.sum(ticks * term.cast("decimal(19,0)")) for term in terms)
                ).alias("sums"),
            )
        )
        schema = f"{_SCHEMA}, low bigint, high bigint, is_settled boolean"
        cards = materialize(_map_cards(sums, _evaluate_clip_pass, schema))
        converged.append(cards.where("is_settled").drop("low", "high", "is_settled"))
        bounds = cards.where(~col("is_settled")).select("p_oid", "low", "high")
        if bounds.isEmpty():
            return reduce(DataFrame.unionByName, converged)


def _evaluate_clip_pass(
    card: str, passes: int, offered: int, cheapest: int, dearest: int, sums: list
) -> tuple:
    kept_ticks, total, upper_sq, cross_term, lower_sq = map(int, sums)
    low, high = compute_clip_bounds(
        kept_ticks,
        total,
        (upper_sq * _SPLIT_BASE + 2 * cross_term) * _SPLIT_BASE + lower_sq,
    )
    result = (
        card,
        total / (100 * kept_ticks),
        kept_ticks,
        offered - kept_ticks,
        passes,
    )
    return (
        *result,
        max(low, cheapest),
        min(high, dearest),
        low <= cheapest and dearest <= high,
    )


def _map_cards(cards: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                func(*(value.as_py() for value in card)) for card in zip(*batch.columns)
            )
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return cards.mapInArrow(map_batches, schema)
