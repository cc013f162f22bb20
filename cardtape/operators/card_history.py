"""Per-card price history. Computations ordered by time or price use `OrderedGroups`."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from cardtape.functions.amounts import (
    PRICE_TYPE,
    mean_price,
    latest_price,
    earliest_price,
)
from cardtape.functions.times import FIVE_MINUTES, floor_time, price_date
from cardtape.operators import ordered
from cardtape.operators.cards import filter_offers
from cardtape.operators.ordered import OrderedGroups
from cardtape.operators.skew import join_lookup
from cardtape.operators.trailing import compute_trailing_averages
from cardtape.sources.scratch import materialize


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate each card's offers into daily OHLC bars with a mean price and tick count."""
    by_card_and_day = filter_offers(ticks).groupBy("p_oid", price_date())
    return by_card_and_day.agg(
        earliest_price().alias("open_price"),
        latest_price().alias("close_price"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        mean_price().alias("avg_price"),
        count("*").alias("ticks"),
    )


def trailing_card_means(ticks: DataFrame, as_of: datetime) -> DataFrame:
    """Compute trailing average prices for every card with at least one offer."""
    bucket = floor_time("dttm_price", FIVE_MINUTES).alias("rounded_date")
    buckets = (
        filter_offers(ticks)
        .groupBy("p_oid", bucket)
        .agg(mean_price().alias("avg_price"))
    )
    return compute_trailing_averages(buckets, "p_oid", as_of)


def price_periods(ticks: DataFrame) -> DataFrame:
    """Collapse consecutive observations at the same price into validity periods (SCD type 2).

    Each period ends where the next begins. A card's last period has a null `valid_to`.
    """
    period_starts = (
        observations(ticks)
        .scan(
            previous=ordered.lag("price"),
            place=ordered.sum_before(lit(1)),
            end=ordered.group_sum(lit(1)),
        )
        .where(~col("price").eqNullSafe(col("previous")))
        .scan(following=ordered.lead(struct("dttm_price", "place")))
    )
    return period_starts.rows().select(
        "p_oid",
        col("dttm_price").alias("valid_from"),
        col("following.dttm_price").alias("valid_to"),
        "price",
        (coalesce("following.place", "end") - col("place")).alias("observations"),
    )


def best_trades(ticks: DataFrame) -> DataFrame:
    """Find each card's most profitable purchase and later sale, taking the earliest on a tie.

    The best purchase for a sale is the cheapest preceding observation. The best sale is selected
    while the card's rows are still sorted, to avoid sorting and buffering them a second time.
    """
    running_min = ordered.min_before(struct("price", "dttm_price"))
    sales = observations(ticks).scan(purchase=running_min)
    gain = (col("price") - col("purchase.price")).cast(PRICE_TYPE)
    trade = struct(
        col("purchase.dttm_price").alias("bought_at"),
        col("purchase.price").alias("buy_price"),
        col("dttm_price").alias("sold_at"),
        col("price").alias("sell_price"),
        gain.alias("gain"),
    )
    best_trade = min_by(trade, struct(-gain, "dttm_price")).alias("best")
    best_by_card = sales.where(gain > 0).rows(
        lambda df: df.groupBy("p_oid").agg(best_trade)
    )
    return best_by_card.select("p_oid", "best.*")


def median_prices(ticks: DataFrame) -> DataFrame:
    """Compute each card's exact `median_price` as a decimal from its price frequencies."""
    count_below = col("cheaper")
    middle_prices = (
        OrderedGroups.of(filter_offers(ticks), ["p_oid"], ["price"], ticks=count("*"))
        .scan(cheaper=ordered.sum_before("ticks"), total=ordered.group_sum("ticks"))
        .where(col("total").between(count_below * 2, (count_below + col("ticks")) * 2))
    )
    return middle_prices.rows().groupBy("p_oid").agg(avg("price").alias("median_price"))


def find_outliers(ticks: DataFrame, factor: int = 2) -> DataFrame:
    """Return offers priced more than `factor` times above or below their card's median."""
    price = col("price")
    median = col("median_price")
    side = when(price > median * factor, "high").when(price * factor < median, "low")
    return (
        join_lookup(filter_offers(ticks), materialize(median_prices(ticks)), ["p_oid"])
        .select(
            "p_oid", "dttm_price", "price", median.cast("double"), side.alias("side")
        )
        .where(isnotnull("side"))
    )


def observations(ticks: DataFrame) -> OrderedGroups:
    """Return each card's lowest offer per capture timestamp, ordered by time."""
    return OrderedGroups.of(
        filter_offers(ticks), ["p_oid"], ["dttm_price"], price=F.min("price")
    )
