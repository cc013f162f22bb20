"""Backtest a trading strategy on the price history without look-ahead bias.

The moving average and the open position are computed without iterating over a card's history. The
average uses a running sum in which each price is added and later subtracted, and a position is open
exactly while the latest signal is a buy. Both are prefix scans, so a hot key can span several tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, struct, when

from cardtape.functions.amounts import PRICE_TYPE
from cardtape.functions.times import DAY
from cardtape.operators import ordered
from cardtape.operators.card_history import observations


def backtest_dip_strategy(
    ticks: DataFrame, lookback: timedelta = 7 * DAY, dip_percent: int = 10
) -> DataFrame:
    """Buy more than `dip_percent` below the moving average and sell when the price recovers to it.

    The average covers the card's earlier observations within `lookback`; an empty window gives no
    signal. Positions that are never closed have null sale and gain columns.
    """
    timestamp = col("dttm_price")
    price = col("price")
    is_window_exit = col("leaves")

    def explode_window_events(df: DataFrame) -> DataFrame:
        events = df.withColumn("leaves", explode(lit([False, True])))
        return events.withColumn(
            "dttm_price",
            when(is_window_exit, timestamp + lookback).otherwise(timestamp),
        )

    sign = when(is_window_exit, -1).otherwise(1)
    count = col("count")
    total = col("total")
    is_dip = price * count * 100 < total * (100 - dip_percent)
    has_recovered = (count > 0) & (price * count >= total)
    trades = (
        observations(ticks)
        .reordered(explode_window_events, ["dttm_price", "leaves"])
        .scan(count=ordered.sum_before(sign), total=ordered.sum_before(sign * price))
        .where(~is_window_exit & (is_dip | has_recovered))
        .scan(was_held=ordered.lag(is_dip))
        .where(is_dip != col("was_held").eqNullSafe(True))
        .scan(sale=ordered.lead(struct(timestamp, price)))
    )
    purchases = trades.rows().where(is_dip)
    return purchases.select(
        "p_oid",
        timestamp.alias("bought_at"),
        price.alias("buy_price"),
        col("sale.dttm_price").alias("sold_at"),
        col("sale.price").alias("sell_price"),
        (col("sale.price") - price).cast(PRICE_TYPE).alias("gain"),
    )
