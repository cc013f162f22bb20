"""Jobs that build the price indexes and report on their inputs."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from cardtape.functions.times import HOUR, timestamp_literal
from cardtape.market import BASE_DAY, DEFAULT_AS_OF
from cardtape.operators import index
from cardtape.operators.calendars import collect_distinct_dates
from cardtape.operators.dashboard import row_number_by_rating
from cardtape.operators.index import IndexSpec
from cardtape.operators.trailing import TRAILING_WINDOWS, compute_trailing_averages
from cardtape.plans.stored_index import StoredIndex
from cardtape.sources.history import HistorySnapshot
from cardtape.sources.inputs import read_dated_ticks, read_table, read_ticks
from cardtape.sources.warehouse import Warehouse

INDEX_VARIANTS = {
    "cheapest": IndexSpec(depth=1),
    "five_cheapest": IndexSpec(depth=5),
    "hourly_all": IndexSpec(bucket=HOUR, phase=None),
    "rebased": IndexSpec(base_day=date(2024, 10, 21)),
}


def price_index_regular(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_day: date = BASE_DAY,
) -> DataFrame:
    """Rebuild the main index: each rating's four cheapest regular cards relative to `base_day`."""
    return write_index_report(
        Warehouse(spark, out_dir), read_ticks(spark, data_dir), base_day
    )


def price_index_special(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_day: date = BASE_DAY,
) -> DataFrame:
    """Rebuild the index for special cards, which have their own capture minutes and base prices."""
    index_df = index.price_index(
        read_ticks(spark, data_dir), replace(index.SPECIAL, base_day=base_day)
    )
    return Warehouse(spark, out_dir).replace_report("price_index_special", index_df)


def trailing_averages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild each rating's mean price over the last day, three days, week and prior week."""
    warehouse = Warehouse(spark, out_dir)
    return write_summary_report(
        warehouse, write_index_report(warehouse, read_ticks(spark, data_dir)), as_of
    )


def index_base_prices(
    spark: SparkSession, data_dir: str, base_day: date = BASE_DAY
) -> DataFrame:
    """Return each index's base price (index = 100) and the number of ticks used to compute it."""
    ticks = read_dated_ticks(spark, data_dir).where(col("price_date") == base_day)
    regular, special = (
        index.base_prices(ticks, replace(spec, base_day=base_day)).select(
            lit(phase).alias("phase"), "*"
        )
        for phase, spec in (("regular", index.REGULAR), ("special", index.SPECIAL))
    )
    return regular.unionByName(special)


def rank_in_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the full price ranking of every regular snapshot."""
    ranking = index.rank_snapshots(read_ticks(spark, data_dir))
    return Warehouse(spark, out_dir).replace_report("price_rank", ranking)


def cheapest_with_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular index's input ticks, enriched with the card version."""
    card_types = read_table(spark, data_dir, "card_types")
    return index.cheapest_with_types(read_ticks(spark, data_dir), card_types)


def price_index_by_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index per card version, classifying cards by type instead of capture minute."""
    card_types = read_table(spark, data_dir, "card_types")
    return index.index_by_version(read_ticks(spark, data_dir), card_types)


def price_index_variants(
    spark: SparkSession,
    data_dir: str,
    variants: Mapping[str, IndexSpec] = INDEX_VARIANTS,
) -> DataFrame:
    """Build index variants with different depths, bucket widths, capture minutes and base days."""
    return index.price_indexes(read_ticks(spark, data_dir), variants)


def incremental_index_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_since: datetime = datetime(2024, 11, 1),
) -> DataFrame:
    """Refresh the stored index with newly loaded ticks and return the old and new values.

    Old values reflect the ticks loaded before `loaded_since`, regardless of later refreshes. Only
    the first run ranks the full history. Later runs rank only the days with ticks loaded since
    `loaded_since` or in files added since the last run.
    """
    warehouse = Warehouse(spark, out_dir)
    snapshot = HistorySnapshot(spark, data_dir)
    history = read_dated_ticks(spark, data_dir)
    stored_index = StoredIndex(warehouse, "incremental_index")
    is_old = col("loaded_at") < timestamp_literal(loaded_since)
    old_ticks = history.where(is_old)
    new_ticks = history.where(~is_old | isnull("loaded_at"))
    refresh_days = collect_distinct_dates(index.eligible_ticks(new_ticks), "price_date")
    stale_days = stored_index.stale_days(snapshot)
    if stale_days is None:
        stored_index.revise(old_ticks, None)
        old_index = stored_index.read()
    else:
        refresh_days = sorted({*refresh_days, *stale_days})
        old_index = stored_index.preview(old_ticks, refresh_days)
    old_index = warehouse.replace_report("index_before_refresh", old_index)
    stored_index.revise(history, refresh_days, parts=snapshot)
    old_index = old_index.withColumnsRenamed(
        {"index": "old_index", "avg_price": "old_avg_price"}
    )
    return stored_index.read().join(old_index, ["rounded_date", "rating"], "left")


def write_index_report(
    warehouse: Warehouse, ticks: DataFrame, base_day: date = BASE_DAY
) -> DataFrame:
    index_df = index.price_index(ticks, IndexSpec(base_day=base_day))
    return warehouse.replace_report("price_index_regular", index_df)


def write_summary_report(
    warehouse: Warehouse, regular_index: DataFrame, as_of: datetime
) -> DataFrame:
    averages = compute_trailing_averages(regular_index, "rating", as_of)
    summary = averages.select("rating", row_number_by_rating(), *TRAILING_WINDOWS)
    return warehouse.replace_report("trailing_averages", summary)
