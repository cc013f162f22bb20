"""Card-level market views: current prices, catalog, listings and rankings.

Ticks are aggregated to one row per card before any join. Map-side partial aggregation prevents
skew, so a card with much of the history costs no more than its share of the scan.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    when,
)

from cardtape.functions.amounts import (
    fraction_sort_key,
    mean_price,
    latest_price,
    safe_divide,
)
from cardtape.functions.cards import (
    card_version,
    has_all_stats,
    fill_unknown,
    stat_total,
)
from cardtape.functions.times import DAY, timestamp_literal
from cardtape.market import FODDER_RATINGS, SPECIAL_RATINGS, SPECIAL_VERSION
from cardtape.operators.ordered import OrderedGroups, max_before, with_row_number
from cardtape.operators.skew import join_lookup
from cardtape.sources.scratch import materialize


def filter_offers(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a positive price, meaning the card was available to buy."""
    return ticks.where(col("price") > 0)


def current_prices(ticks: DataFrame) -> DataFrame:
    """Return the latest `price` and highest `rating` among each card's offers."""
    by_card = filter_offers(ticks).groupBy("p_oid")
    return by_card.agg(F.max("rating").alias("rating"), latest_price().alias("price"))


def comparable_cards(ticks: DataFrame, card_stats: DataFrame) -> DataFrame:
    """Return cards that have a position, all six stats and a latest `price`."""
    complete_stats = card_stats.where(isnotnull("card_position") & has_all_stats())
    return complete_stats.join(current_prices(ticks).drop("rating"), "p_oid")


def catalog(
    ticks: DataFrame, card_types: DataFrame, card_stats: DataFrame
) -> DataFrame:
    """Return one row per card present in any of the three tables."""
    attribute_cols = ("card_position", "strong_foot", "weak_foot", "skills")
    offered_at = when(col("price") > 0, col("dttm_price"))
    prices = ticks.groupBy("p_oid").agg(
        count("*").alias("ticks"),
        latest_price(offered_at).alias("last_price"),
        F.max(offered_at).alias("last_priced_at"),
    )
    types = card_types.select("p_oid", "card_type", lit(True).alias("has_type"))
    stats = card_stats.select("p_oid", *attribute_cols, lit(True).alias("has_stats"))
    return (
        prices.join(types, "p_oid", "full")
        .join(stats, "p_oid", "full")
        .fillna({"has_type": False, "has_stats": False, "ticks": 0})
        .select(
            "p_oid",
            "has_type",
            "has_stats",
            "card_type",
            *attribute_cols,
            *prices.columns[1:]
        )
    )


def paged_listings(
    ticks: DataFrame, card_types: DataFrame, page_size: int = 30
) -> DataFrame:
    """Paginate the `all` and `special` listings for each rating, cheapest card first."""
    rating = col("rating")
    is_special = rating.between(*SPECIAL_RATINGS) & (card_version() == SPECIAL_VERSION)
    is_fodder = rating.between(*FODDER_RATINGS)
    listings = array(when(is_fodder, "all"), when(is_special, "special"))
    listed_cards = materialize(
        current_prices(ticks)
        .join(card_types.select("p_oid", "card_type"), "p_oid", "left")
        .select(
            explode(array_compact(listings)).alias("listing"),
            "rating",
            "p_oid",
            "price",
        )
    )
    offset = col("place") - 1
    return with_row_number(
        listed_cards, ["listing", "rating"], ["price", "p_oid"], "place"
    ).select(
        "listing",
        "rating",
        (floor(offset / page_size) + 1).cast("int").alias("page_no"),
        (offset % page_size + 1).cast("int").alias("line_no"),
        "p_oid",
        "price",
    )


def biggest_movers(ticks: DataFrame, as_of: datetime, top_n: int = 10) -> DataFrame:
    """Rank each rating's top gainers and losers by week-over-week change in mean price."""
    price = col("price")
    timestamp = col("dttm_price")
    is_recent = timestamp >= timestamp_literal(as_of - 7 * DAY)
    recent_price = when(is_recent, price)
    prior_price = when(~is_recent, price)
    # Express the ratio of the two means as a fraction of integers so comparisons are exact.
    numerator = col("above")
    denominator = col("below")
    price_changes = (
        filter_offers(ticks)
        .where(timestamp >= timestamp_literal(as_of - 14 * DAY))
        .groupBy("rating", "p_oid")
        .agg(
            mean_price(recent_price).alias("last_week"),
            mean_price(prior_price).alias("previous_week"),
            (F.sum(recent_price) * 100 * count(prior_price)).alias("above"),
            (F.sum(prior_price) * 100 * count(recent_price)).alias("below"),
        )
        .where(numerator != denominator)
        .withColumn("direction", when(numerator > denominator, "up").otherwise("down"))
        .withColumn(
            "size",
            fraction_sort_key(
                greatest(numerator, denominator), least(numerator, denominator)
            ),
        )
    )
    rank_window = Window.partitionBy("rating", "direction").orderBy(
        desc("size"), "p_oid"
    )
    return price_changes.select(
        "rating",
        "direction",
        row_number().over(rank_window).alias("place"),
        "p_oid",
        "last_week",
        "previous_week",
        safe_divide(numerator, denominator).alias("ratio"),
    ).where(col("place") <= top_n)


def pareto_optimal_cards(ticks: DataFrame, card_stats: DataFrame) -> DataFrame:
    """Return the cards on each position's Pareto frontier of price and stat total.

    A card is non-dominated if it has the highest stat total at its price and exceeds every cheaper
    card's, so a running maximum in price order finds the frontier without pairwise comparisons.
    """
    cards = materialize(
        comparable_cards(ticks, card_stats).select(
            "p_oid", "card_position", stat_total().alias("stat_total"), "price"
        )
    )
    frontier = (
        OrderedGroups.of(
            cards, ["card_position"], ["price"], stat_total=F.max("stat_total")
        )
        .scan(best_cheaper=max_before("stat_total"))
        .where(isnull("best_cheaper") | (col("stat_total") > col("best_cheaper")))
    )
    frontier_points = materialize(frontier.rows().drop("best_cheaper"))
    return join_lookup(cards, frontier_points, frontier_points.columns).select(
        *cards.columns
    )


def price_cube(
    ticks: DataFrame, card_types: DataFrame, card_stats: DataFrame
) -> DataFrame:
    """Aggregate latest prices over a cube of rating, version and position; null means all values."""
    cards = (
        current_prices(ticks)
        .join(
            card_types.select("p_oid", card_version().alias("card_type")),
            "p_oid",
            "left",
        )
        .join(card_stats.select("p_oid", "card_position"), "p_oid", "left")
        .withColumns(
            {name: fill_unknown(name) for name in ("card_type", "card_position")}
        )
    )
    return cards.cube("rating", "card_type", "card_position").agg(
        count("*").alias("cards"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        mean_price().alias("avg_price"),
    )
