"""Calendar dimension tables for gap-filling and grouping sparse time series."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    dayofyear,
    timestamp_micros,
    to_date,
    unix_micros,
    weekofyear,
)

from cardtape.functions.times import (
    DAY,
    QUARTER_HOUR,
    day_name,
    timestamp_literal,
    is_weekend,
    to_micros,
)
from cardtape.session import set_utc_timezone

# Minimum date range covered by the calendars.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2030, 12, 31)


def daily_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Return one row per date in the inclusive range, with ISO week numbers."""
    dates = _timestamp_range(spark, start_date, end_date, DAY).select(
        to_date("timestamp").alias("date")
    )
    return dates.select(
        "date",
        day_name("date").alias("day_of_week"),
        weekofyear("date").alias("week_of_year"),
        dayofyear("date").alias("day_of_year"),
        is_weekend("date").alias("is_weekend"),
    )


def quarter_hour_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Return one row per quarter hour in the range, through 23:45 on `end_date`."""
    return _timestamp_range(spark, start_date, end_date, QUARTER_HOUR).select(
        "timestamp",
        day_name("timestamp").alias("day_of_week"),
        weekofyear("timestamp").alias("week_of_year"),
        is_weekend("timestamp").alias("is_weekend"),
    )


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's sorted distinct dates. The result size is bounded by the date range."""
    return sorted(day for (day,) in df.select(to_date(column)).distinct().collect())


def get_covering_date_range(df: DataFrame, column: str) -> tuple[date, date]:
    """Return the default calendar's start and end dates, extended to cover a column's dates."""
    dates = [FIRST_DAY, LAST_DAY, *collect_distinct_dates(df, column)]
    return min(dates), max(dates)


def _timestamp_range(
    spark: SparkSession, start_date: date, end_date: date, step: timedelta
) -> DataFrame:
    set_utc_timezone(spark)
    start_micros = unix_micros(
        timestamp_literal(datetime.combine(start_date, time.min))
    )
    offsets = spark.range((end_date - start_date + DAY) // step)
    return offsets.select(
        timestamp_micros(start_micros + col("id") * to_micros(step)).alias("timestamp")
    )
