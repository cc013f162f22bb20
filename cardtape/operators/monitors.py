"""Transformations for the live monitors. The aggregations support streaming and batch input."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    stack,
    struct,
    to_date,
    unix_micros,
    when,
    window,
)

from cardtape.functions.times import DAY, HOUR, to_micros, price_date
from cardtape.operators.cards import filter_offers

# A card that is not seen for longer than this is considered delisted, which ends its session.
SESSION_GAP = 6 * HOUR

# A daily low at or below this percentage of the previous day's low raises an alert.
ALERT_PERCENT = 80


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each card's latest and previous price, using the lowest offer per capture time."""
    observations = (
        filter_offers(ticks)
        .groupBy("p_oid", "dttm_price")
        .agg(F.min("price").alias("price"))
    )
    recency_window = Window.partitionBy("p_oid").orderBy(desc("dttm_price"))
    rank = col("age")
    latest_two = observations.withColumn(
        "age", row_number().over(recency_window)
    ).where(rank <= 2)
    return latest_two.groupBy("p_oid").agg(
        F.max(when(rank == 1, col("price"))).alias("last_price"),
        F.max(when(rank == 1, col("dttm_price"))).alias("last_priced_at"),
        F.max(when(rank == 2, col("price"))).alias("previous_price"),
        F.max(when(rank == 2, col("dttm_price"))).alias("previous_priced_at"),
    )


def as_ticks(latest: DataFrame) -> DataFrame:
    """Unpivot the output of `latest_prices` back into ticks."""
    unpivoted = stack(
        lit(2), "last_priced_at", "last_price", "previous_priced_at", "previous_price"
    )
    return latest.select("p_oid", unpivoted.alias("dttm_price", "price"))


def sliding_sums(ticks: DataFrame) -> DataFrame:
    """Aggregate each rating's offers over one-hour windows that slide every 15 minutes."""
    windows = filter_offers(ticks).groupBy(
        "rating", window("dttm_price", "1 hour", "15 minutes")
    )
    aggregated = windows.agg(
        count("*").alias("ticks"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.sum("price").cast("decimal(38,2)").alias("price_sum"),
    )
    window_start = col("window.start").alias("window_start")
    return aggregated.select(
        "rating", window_start, *aggregated.columns[2:], price_date("window.start")
    )


def daily_lows(ticks: DataFrame) -> DataFrame:
    """Return each card's lowest offer for each day and the previous day, or null without offers.

    Each offer is emitted for its own day and the next, so a single aggregation computes both.
    """
    day_offset = col("days_later")
    exploded = filter_offers(ticks).withColumn("days_later", explode(lit([0, 1])))
    day = date_add(to_date("dttm_price"), day_offset).alias("price_date")
    return exploded.groupBy("p_oid", day).agg(
        F.min(when(day_offset == 0, col("price"))).alias("low_price"),
        F.min(when(day_offset == 1, col("price"))).alias("previous_low"),
    )


def price_drops(lows: DataFrame) -> DataFrame:
    """Filter the output of `daily_lows` to rows at or below the alert threshold."""
    return lows.where(col("low_price") * 100 <= col("previous_low") * ALERT_PERCENT)


def daily_activity_spans(ticks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate each card's daily offers into `spans`, one per time bucket of length `gap`.

    Offers in the same bucket always belong to the same session. The result has one fixed-size
    row per card and day, regardless of tick volume.
    """
    bucket = floor(pmod(unix_micros("dttm_price"), to_micros(DAY)) / to_micros(gap))

    def aggregate_span(index: int) -> Column:
        seen_at, price = (
            when(bucket == index, col(name)) for name in ("dttm_price", "price")
        )
        return struct(
            F.min(seen_at).alias("first_seen"),
            F.max(seen_at).alias("last_seen"),
            count(seen_at).alias("ticks"),
            F.min(price).alias("low_price"),
        )

    spans = array(*map(aggregate_span, range(math.ceil(DAY / gap))))
    return filter_offers(ticks).groupBy("p_oid", price_date()).agg(spans.alias("spans"))


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each key's spans or sessions that overlap or are at most `gap` apart."""
    key_window = Window.partitionBy(*keys).orderBy("first_seen")
    max_previous_end = F.max("last_seen").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_seen") > col("seen_until") + gap
    return (
        spans.withColumn("seen_until", max_previous_end)
        .withColumn("session", count_if(is_new_session).over(key_window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("ticks").alias("ticks"),
            F.min("low_price").alias("low_price"),
        )
        .drop("session")
    )
