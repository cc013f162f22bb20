"""Estimates from mergeable sketches. Tasks shuffle a fixed-size summary per group, not ticks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
)

from cardtape.functions.amounts import PRICE_TYPE, to_cents
from cardtape.functions.times import price_date
from cardtape.operators.cards import filter_offers
from cardtape.operators.index import cheapest_ticks

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Keeps the rank error below 0.2 percent, with 99 percent confidence.
_QUANTILE_SKETCH_SIZE = 1600

# 2^14 registers give a standard error of 0.8 percent.
_DISTINCT_SKETCH_BITS = 14

# Keeps the count error below 0.1 percent of all ticks. Counts are never underestimated.
_MAX_TRACKED_CARDS = 4096


def daily_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate price quantiles per rating and day. Sketching cents makes each an observed price."""
    sketch = kll_sketch_agg_bigint(to_cents(col("price")), _QUANTILE_SKETCH_SIZE)
    by_rating_day = filter_offers(ticks).groupBy("rating", price_date())
    ranks = lit(list(QUANTILES.values()))
    quantiles = by_rating_day.agg(
        count("*").alias("ticks"),
        kll_sketch_get_quantile_bigint(sketch, ranks).alias("cents"),
    )
    prices = {
        name: (col("cents")[index].cast("decimal(20,0)") / 100).cast(PRICE_TYPE)
        for index, name in enumerate(QUANTILES)
    }
    return quantiles.withColumns(prices).drop("cents")


def market_breadth(ticks: DataFrame) -> DataFrame:
    """Estimate distinct cards on offer per rating, for each day and its trailing 7-day window."""
    by_rating_day = filter_offers(ticks).groupBy("rating", price_date())
    daily_sketches = by_rating_day.agg(
        count("*").alias("ticks"),
        hll_sketch_agg("p_oid", _DISTINCT_SKETCH_BITS).alias("cards"),
    )
    week_window = (
        Window.partitionBy("rating")
        .orderBy(unix_date("price_date"))
        .rangeBetween(-6, 0)
    )
    estimates = {
        "cards_day": hll_sketch_estimate("cards"),
        "cards_week": hll_sketch_estimate(hll_union_agg("cards").over(week_window)),
    }
    return daily_sketches.withColumns(estimates).drop("cards")


def frequent_fodder(ticks: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find cards with at least `min_percent` of their rating's cheapest ticks.

    Counts are approximate, so a few cards just below the threshold may be included.
    """
    # With k at twice the number of cards that can reach this share, none of them can be evicted.
    top_k = call_function(
        "approx_top_k", col("p_oid"), lit(200 // min_percent), lit(_MAX_TRACKED_CARDS)
    )
    by_rating = cheapest_ticks(ticks, ties=["p_oid"]).groupBy("rating")
    return (
        by_rating.agg(count("*").alias("rating_ticks"), top_k.alias("top"))
        .select("rating", "rating_ticks", inline("top").alias("p_oid", "kept_ticks"))
        .where(col("kept_ticks") * 100 >= col("rating_ticks") * min_percent)
        .select("rating", "p_oid", "rating_ticks", "kept_ticks")
    )
