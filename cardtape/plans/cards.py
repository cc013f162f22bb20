"""Card-level reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardtape.functions.times import DAY, to_utc
from cardtape.market import DEFAULT_AS_OF
from cardtape.operators import card_history, cards
from cardtape.operators.backtest import backtest_dip_strategy
from cardtape.operators.fair_prices import fair_prices
from cardtape.operators.families import find_families
from cardtape.operators.squads import find_cheapest_squads
from cardtape.operators.substitutes import find_nearest_cheaper
from cardtape.sources.inputs import read_dated_ticks, read_table, read_ticks
from cardtape.sources.warehouse import Warehouse


def card_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join type, attributes and latest price into one row per card, flagging missing data."""
    return cards.catalog(
        *_read(spark, data_dir, "price_ticks", "card_types", "card_stats")
    )


def cheapest_listing_pages(
    spark: SparkSession, data_dir: str, page_size: int = 30
) -> DataFrame:
    """Paginate the stored market listings by rating and version, cheapest first."""
    return cards.paged_listings(
        *_read(spark, data_dir, "price_ticks", "card_types"), page_size
    )


def market_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current prices by rating, version and position, with all subtotals."""
    return cards.price_cube(
        *_read(spark, data_dir, "price_ticks", "card_types", "card_stats")
    )


def top_movers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    places: int = 10,
) -> DataFrame:
    """Return each rating's top price gainers and losers over the last week."""
    is_recent = col("price_date") >= (to_utc(as_of) - 14 * DAY).date()
    return cards.biggest_movers(
        read_dated_ticks(spark, data_dir).where(is_recent), as_of, places
    )


def best_value_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's Pareto-optimal cards by price and stats."""
    return cards.pareto_optimal_cards(
        *_read(spark, data_dir, "price_ticks", "card_stats")
    )


def cheapest_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest eleven cards that reach each team rating, at current prices."""
    return find_cheapest_squads(cards.current_prices(read_ticks(spark, data_dir)))


def approx_cheaper_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each card's approximate nearest neighbor among cheaper cards of the same position."""
    ticks, card_stats = _read(spark, data_dir, "price_ticks", "card_stats")
    return find_nearest_cheaper(cards.comparable_cards(ticks, card_stats))


def card_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group card versions whose keys changed on upgrade, keeping same-name players separate."""
    return find_families(read_table(spark, data_dir, "card_stats"))


def card_daily_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each card's daily open, high, low, close (OHLC) and mean price."""
    bars = card_history.daily_bars(read_ticks(spark, data_dir))
    return Warehouse(spark, out_dir).replace_report("card_daily_prices", bars)


def card_trailing_averages(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute per-card trailing averages over the windows that the dashboard uses per rating."""
    return card_history.trailing_card_means(read_ticks(spark, data_dir), as_of)


def card_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each card's ticks into constant-price intervals for point-in-time lookups."""
    return card_history.price_periods(read_ticks(spark, data_dir))


def best_trade_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most profitable buy and subsequent sell in each card's price history."""
    return card_history.best_trades(read_ticks(spark, data_dir))


def backtest_dip_buying(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = 7 * DAY,
    dip_percent: int = 10,
) -> DataFrame:
    """Backtest buying each card below its trailing average and selling it on recovery."""
    return backtest_dip_strategy(read_ticks(spark, data_dir), lookback, dip_percent)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag mistyped or manipulated prices: above twice or below half the card's median."""
    return card_history.find_outliers(read_ticks(spark, data_dir))


def clipped_card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's fair price by iteratively removing outliers until none remain."""
    return fair_prices(read_ticks(spark, data_dir))


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
