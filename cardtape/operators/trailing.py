"""Trailing averages of bucket means. Buckets are weighted equally, regardless of tick count."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, unix_micros, when, zeroifnull

from cardtape.functions.amounts import safe_divide
from cardtape.functions.times import DAY, timestamp_literal, to_micros


class TrailingWindow(NamedTuple):
    """The interval [t - `start`, t - `end`) for a reference time t; open-ended without `end`."""

    start: timedelta
    end: timedelta | None = None


TRAILING_WINDOWS = {
    "avg_price_last_day": TrailingWindow(DAY),
    "avg_price_last_3_days": TrailingWindow(3 * DAY),
    "avg_price_last_week": TrailingWindow(7 * DAY),
    "avg_price_previous_week": TrailingWindow(14 * DAY, 7 * DAY),
}


def compute_trailing_averages(
    buckets: DataFrame, key: str, as_of: datetime
) -> DataFrame:
    """Average `avg_price` per key over each trailing window at `as_of`; null if it is empty."""
    bucket_time = col("rounded_date")
    averages = []
    for name, window in TRAILING_WINDOWS.items():
        in_window = bucket_time >= timestamp_literal(as_of - window.start)
        if window.end:
            in_window &= bucket_time < timestamp_literal(as_of - window.end)
        averages.append(avg(when(in_window, col("avg_price"))).alias(name))
    return buckets.groupBy(key).agg(*averages)


def compute_moving_averages(buckets: DataFrame) -> DataFrame:
    """Compute each rating's trailing averages as of each of its buckets.

    A window's sum is the difference of two exact cumulative sums. This takes one pass, whereas
    Spark re-aggregates a sliding frame for every row.
    """
    by_time = Window.partitionBy("rating").orderBy("elapsed")

    def running_totals(end_offset: int) -> tuple[Column, Column]:
        frame = by_time.rangeBetween(Window.unboundedPreceding, end_offset)
        return zeroifnull(F.sum("exact_price").over(frame)), count("*").over(frame)

    averages = []
    for name, window in TRAILING_WINDOWS.items():
        sum_to_end, count_to_end = running_totals(
            -to_micros(window.end) - 1 if window.end else 0
        )
        sum_before, count_before = running_totals(-to_micros(window.start) - 1)
        averages.append(
            safe_divide(sum_to_end - sum_before, count_to_end - count_before).alias(
                name
            )
        )
    window_input = buckets.withColumns(
        {
            "elapsed": unix_micros("rounded_date"),
            "exact_price": col("avg_price").cast("decimal(33,16)"),
        }
    )
    return window_input.select("rating", "rounded_date", "avg_price", *averages)
