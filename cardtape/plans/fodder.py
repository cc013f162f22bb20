"""Reports on the fodder market: the cheap, highly rated cards consumed by challenges."""

from pyspark.sql import DataFrame, SparkSession

from cardtape.operators import fodder, sketches
from cardtape.operators.index import bucket_prices, price_index
from cardtape.operators.trailing import compute_moving_averages
from cardtape.sources.inputs import read_ticks
from cardtape.sources.scratch import materialize


def daily_fodder_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean price across the fodder market."""
    return fodder.daily_market_price(read_ticks(spark, data_dir))


def index_on_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the regular index to 15-minute intervals, forward-filling missed captures."""
    return fodder.fill_calendar(materialize(price_index(read_ticks(spark, data_dir))))


def trailing_averages_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's trailing averages as of every time bucket."""
    return compute_moving_averages(bucket_prices(read_ticks(spark, data_dir)))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's price seasonality by weekday and hour."""
    return fodder.weekly_profile(bucket_prices(read_ticks(spark, data_dir)))


def special_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price premium of special cards over regular cards of the same rating."""
    return fodder.premiums(read_ticks(spark, data_dir))


def rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily price changes between ratings."""
    return fodder.change_correlations(read_ticks(spark, data_dir))


def index_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily constituent cards and their weights for each rating's index."""
    return fodder.constituents(read_ticks(spark, data_dir))


def bargain_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks priced far below their rating's point-in-time fodder price."""
    return fodder.find_bargains(read_ticks(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper price quantiles per rating and day."""
    return sketches.daily_quantiles(read_ticks(spark, data_dir))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and weekly distinct count of listed cards per rating."""
    return sketches.market_breadth(read_ticks(spark, data_dir))


def approx_frequent_fodder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards that are most often among the four cheapest of their rating."""
    return sketches.frequent_fodder(read_ticks(spark, data_dir))
