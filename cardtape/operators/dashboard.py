"""Format the published reports for the dashboard's table and chart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    max_by,
    row_number,
    when,
)

from cardtape.functions.amounts import format_amount
from cardtape.functions.times import DAY
from cardtape.market import FODDER_RATINGS
from cardtape.operators.index import INDEX_COLUMNS

# Table headers, chart lines visible by default, and the chart's range selector options.
SUMMARY_LABELS = ("Rating", "1 Day", "3 Days", "7 Days", "7-14 Days")
SHOWN_RATINGS = (84, 85, 87, 88)
CHART_RANGES = {"1d": DAY, "7d": 7 * DAY, "14d": 14 * DAY, "30d": 30 * DAY, "All": None}
DEFAULT_RANGE = "1d"


def row_number_by_rating() -> Column:
    """Return `row_no` in ascending rating order, for a summary with only one row per rating."""
    return row_number().over(Window.orderBy(asc_nulls_last("rating"))).alias("row_no")


def rename_columns(table: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Rename columns by position, or return the table unchanged if the label count differs."""
    return table.toDF(*labels) if len(labels) == len(table.columns) else table


def summary_cells(
    summary: DataFrame, labels: Sequence[str] = SUMMARY_LABELS
) -> DataFrame:
    """Unpivot a published summary into one formatted cell per rating and header.

    Expects string columns, with the rating first.
    """
    table = rename_columns(summary, labels)
    rating_col, *value_cols = table.columns
    amounts = (
        coalesce(format_amount(table[name]), lit("")).alias(name) for name in value_cols
    )
    formatted_table = table.select(
        table[rating_col].cast("int").alias("rating"), *amounts
    )
    cells = formatted_table.select("*", row_number_by_rating()).unpivot(
        ["rating", "row_no"], None, "label", "cell"
    )
    return cells.select("rating", "label", "row_no", "cell")


def chart_lines(series: DataFrame) -> DataFrame:
    """Return labelled chart points for each fodder rating, numbered in time order."""
    rating = col("rating")
    time_window = Window.partitionBy("rating").orderBy("rounded_date")
    return series.where(rating.between(*FODDER_RATINGS)).select(
        "rating",
        row_number().over(time_window).alias("point_no"),
        "rounded_date",
        "index",
        concat(lit("Rating "), rating).alias("label"),
        rating.isin(*SHOWN_RATINGS).alias("shown_by_default"),
    )


def series_overview(series: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the point count, first timestamp and latest index for each rating in the summary."""
    series_stats = series.groupBy("rating").agg(
        count("*").alias("points"),
        F.min("rounded_date").alias("first_point_at"),
        max_by("index", "rounded_date").alias("latest_index"),
    )
    joined = summary.join(series_stats, "rating", "left").fillna(0, "points")
    return joined.select(*series_stats.columns, "avg_price_last_week")


def split_by_chart_range(index: DataFrame) -> DataFrame:
    """Return the index rows in each chart range, relative to the latest timestamp of any rating."""
    latest_timestamp = index.select(F.max("rounded_date")).scalar()
    age = col("newest") - col("rounded_date")
    range_labels = (
        when(age <= lookback, label) if lookback else lit(label)
        for label, lookback in CHART_RANGES.items()
    )
    return (
        index.withColumn("newest", latest_timestamp)
        .select(
            explode(array_compact(array(*range_labels))).alias("range_label"),
            *INDEX_COLUMNS
        )
        .withColumn("is_default", col("range_label") == DEFAULT_RANGE)
    )
