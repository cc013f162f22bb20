"""Fodder market views, built on the index's cheapest ticks and bucket prices.

Window partitions hold one rating's buckets or days, so their size is bounded by the date range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    explode,
    hour,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    stddev_pop,
    struct,
    when,
)

from cardtape.functions.amounts import mean_price, safe_divide
from cardtape.functions.times import (
    DAY,
    FIVE_MINUTES,
    QUARTER_HOUR,
    Phase,
    capture_phase,
    day_name,
    floor_time,
    is_weekend,
    price_date,
)
from cardtape.market import FODDER_RATINGS
from cardtape.operators.cards import filter_offers
from cardtape.operators.index import IndexSpec, bucket_prices, cheapest_ticks
from cardtape.operators.skew import join_lookup
from cardtape.sources.scratch import materialize

# A bucket price older than this is too stale to use as a reference.
MAX_PRICE_AGE = DAY

_MIN_SHARED_DAYS = 3


def daily_rating_prices(ticks: DataFrame) -> DataFrame:
    """Aggregate the cheapest ticks into `avg_price`, `price_sum` and `ticks` per rating and day."""
    daily_prices = bucket_prices(ticks, IndexSpec(bucket=DAY))
    return daily_prices.select(
        price_date("rounded_date"), "rating", "price_sum", "ticks", "avg_price"
    )


def daily_market_price(ticks: DataFrame) -> DataFrame:
    """Return the daily mean price of the cheapest ticks across all fodder ratings."""
    daily_prices = daily_rating_prices(
        ticks.where(col("rating").between(*FODDER_RATINGS))
    )
    return daily_prices.groupBy("price_date").agg(
        safe_divide(F.sum("price_sum"), F.sum("ticks")).alias("average_fodder_price"),
        F.sum("ticks").alias("ticks"),
        count("*").cast("int").alias("ratings"),
    )


def forward_fill_buckets(buckets: DataFrame, last_slot: Column) -> DataFrame:
    """Forward-fill each regular bucket into every 15-minute `slot` until the next bucket.

    This turns an as-of join into an equi-join. No bucket is filled beyond `last_slot`.
    """
    next_start = lead("rounded_date").over(
        Window.partitionBy("rating").orderBy("rounded_date")
    )
    intervals = buckets.withColumn(
        "held_until", least(next_start - QUARTER_HOUR, last_slot)
    )
    slots = sequence("rounded_date", "held_until", lit(QUARTER_HOUR))
    return intervals.withColumn("slot", explode(slots)).drop("held_until")


def fill_calendar(index: DataFrame) -> DataFrame:
    """Forward-fill each rating's index every 15 minutes, up to the latest bucket of any rating."""
    with_max_date = index.withColumn(
        "newest", index.select(F.max("rounded_date")).scalar()
    )
    return forward_fill_buckets(with_max_date, col("newest")).select(
        "rating",
        "slot",
        col("rounded_date").alias("observed_at"),
        "index",
        "avg_price",
        (col("rounded_date") < col("slot")).alias("is_filled"),
        is_weekend("slot").alias("is_weekend"),
    )


def weekly_profile(buckets: DataFrame) -> DataFrame:
    """Return each rating's mean price by weekday and hour, and the ratio to its overall mean."""
    hourly_totals = buckets.groupBy(
        "rating",
        day_name("rounded_date").alias("day_of_week"),
        hour("rounded_date").alias("hour_of_day"),
    ).agg(count("*").alias("buckets"), F.sum("avg_price").alias("total"))
    rating_window = Window.partitionBy("rating")
    mean = col("total") / col("buckets")
    overall_mean = F.sum("total").over(rating_window) / F.sum("buckets").over(
        rating_window
    )
    profile = hourly_totals.withColumns(
        {"mean_price": mean, "relative_price": safe_divide(mean, overall_mean)}
    )
    return profile.drop("total")


def premiums(ticks: DataFrame, max_age: timedelta = MAX_PRICE_AGE) -> DataFrame:
    """Return the price ratio of each special bucket to the latest regular bucket of its rating."""
    active_ticks = ticks.where(capture_phase() != Phase.IDLE.value)
    is_regular = capture_phase("rounded_date") == Phase.REGULAR.value
    bucket = struct(
        col("rounded_date").alias("regular_date"),
        col("avg_price").alias("regular_price"),
    )
    rating_window = Window.partitionBy("rating").orderBy("rounded_date")
    latest_regular = last(when(is_regular, bucket), ignorenulls=True).over(
        rating_window
    )
    is_recent = col("latest.regular_date") >= col("rounded_date") - max_age
    return (
        bucket_prices(active_ticks, IndexSpec(phase=None))
        .withColumn("latest", latest_regular)
        .where(~is_regular)
        .withColumn("latest", when(is_recent, col("latest")))
        .select(
            "rating",
            "rounded_date",
            col("avg_price").alias("special_price"),
            "latest.*",
        )
        .withColumn("premium", safe_divide(col("special_price"), col("regular_price")))
    )


def change_correlations(ticks: DataFrame) -> DataFrame:
    """Return the correlation of day-over-day price changes, with one row per pair of ratings.

    Ticks are first aggregated to one change per rating and day, so the cost of the self-join
    is independent of tick volume.
    """
    daily_prices = daily_rating_prices(ticks).where(col("price_sum") > 0)
    rating_window = Window.partitionBy("rating").orderBy("price_date")
    # Exact products give identical doubles for equal changes, so constant series can be detected.
    change = safe_divide(
        col("price_sum") * col("before.ticks"), col("before.price_sum") * col("ticks")
    )
    changes = materialize(
        daily_prices.withColumn(
            "before",
            lag(struct("price_date", "price_sum", "ticks")).over(rating_window),
        )
        .where(datediff("price_date", "before.price_date") == 1)
        .select("price_date", "rating", change.alias("change"))
    )
    left, right = (changes.toDF("price_date", f"rating_{side}", side) for side in "ab")
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = safe_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        left.join(right, "price_date")
        .where(col("rating_a") < col("rating_b"))
        .groupBy("rating_a", "rating_b")
        .agg(
            count("*").cast("int").alias("shared_days"),
            when(both_vary, correlation).alias("correlation"),
        )
        .where(col("shared_days") >= _MIN_SHARED_DAYS)
    )


def constituents(ticks: DataFrame) -> DataFrame:
    """Return each card's index weight: its share of the cheapest ticks per rating and day."""
    cards = materialize(
        cheapest_ticks(ticks, ties=["p_oid"])
        .groupBy(price_date(), "rating", "p_oid")
        .agg(
            count("*").alias("kept_ticks"),
            count_if(col("price_rank") == 1).alias("times_cheapest"),
            mean_price().alias("avg_price"),
        )
    )
    # The number of cards per day is unbounded, so join the totals back instead of using a window.
    join_keys = ["price_date", "rating"]
    totals = materialize(
        cards.groupBy(*join_keys).agg(F.sum("kept_ticks").alias("total"))
    )
    weight = (col("kept_ticks") / col("total")).alias("weight")
    return join_lookup(cards, totals, join_keys).select(*cards.columns, weight)


def find_bargains(ticks: DataFrame, max_age: timedelta = MAX_PRICE_AGE) -> DataFrame:
    """Return distinct offers below 75% of their rating's last completed bucket price."""
    reference_prices = materialize(
        forward_fill_buckets(bucket_prices(ticks), col("rounded_date") + max_age)
    )
    tick_time = col("dttm_price")
    offers = filter_offers(ticks).withColumn(
        "slot", floor_time(tick_time - FIVE_MINUTES, QUARTER_HOUR)
    )
    return (
        join_lookup(offers, reference_prices, ["rating", "slot"])
        .where(col("rounded_date") >= tick_time - max_age)
        .where(col("price") * col("ticks") * 4 < col("price_sum") * 3)
        .select(
            "p_oid",
            "rating",
            "dttm_price",
            "price",
            col("rounded_date").alias("reference_date"),
            col("avg_price").alias("reference_price"),
        )
        .distinct()
    )
