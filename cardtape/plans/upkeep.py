"""Data quality and maintenance jobs for the price history. None of them modifies its input."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from cardtape.functions.times import DAY, QUARTER_HOUR, floor_time, price_date
from cardtape.market import DEFAULT_AS_OF
from cardtape.operators import calendars, upkeep
from cardtape.sources.inputs import read_dated_ticks, read_table, read_ticks
from cardtape.sources.scratch import materialize
from cardtape.sources.warehouse import Warehouse


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, late and unmatched ticks per day and rating."""
    card_types = read_table(spark, data_dir, "card_types")
    return upkeep.quality_counts(read_ticks(spark, data_dir), card_types)


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collector outages: the 15-minute intervals in which a rating's page was not captured."""
    return upkeep.outages(read_ticks(spark, data_dir))


def calendar_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily calendar to cover the history, and count ticks per day."""
    day = to_date("dttm_price").alias("date")
    counts = materialize(upkeep.capture_counts(read_ticks(spark, data_dir), day))
    calendar = calendars.daily_calendar(
        spark, *calendars.get_covering_date_range(counts, "date")
    )
    stored_calendar = Warehouse(spark, out_dir).replace_report(
        "calendar_daily", calendar
    )
    return stored_calendar.join(counts, "date", "left").fillna(0)


def calendar_15min(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the 15-minute calendar to cover the history, and count ticks per interval."""
    slot = floor_time("dttm_price", QUARTER_HOUR).alias("timestamp")
    counts = materialize(upkeep.capture_counts(read_ticks(spark, data_dir), slot))
    calendar = calendars.quarter_hour_calendar(
        spark, *calendars.get_covering_date_range(counts, "timestamp")
    )
    stored_calendar = Warehouse(spark, out_dir).replace_report(
        "calendar_15min", calendar
    )
    return stored_calendar.join(counts, "timestamp", "left").fillna(0)


def compact_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the history without the duplicates caused by loading files twice.

    The result is committed only if its `copies` column sums to the original row count. Reports
    read it when `spark.cardtape.history` is `compacted`.
    """
    ticks = read_dated_ticks(spark, data_dir, "all").drop("price_date")

    def validate_row_count(written: DataFrame) -> None:
        actual = written.agg(F.sum("copies")).first()[0] or 0
        expected = ticks.count()
        if actual != expected:
            raise RuntimeError(
                f"the compacted history stands for {actual} of {expected} ticks"
            )

    table = Warehouse(spark, out_dir).compacted_ticks()
    table.replace(
        upkeep.without_repeats(ticks).select("*", price_date()),
        check=validate_row_count,
    )
    return table.read().drop("price_date")


def archive_old_ticks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    keep: timedelta = 30 * DAY,
) -> DataFrame:
    """Split the history into archive and live stores, and return a daily summary of each.

    Both stores are updated in one commit, so a crash cannot leave a tick in both or in neither.
    Stored ticks are retained even if they are no longer in the input. Only days that gain ticks or
    change stores are rewritten. Reports read the live store when `spark.cardtape.history` is `live`.
    """
    stores = Warehouse(spark, out_dir).tick_stores()
    target_store = upkeep.retention_store(as_of, keep)
    ticks = read_dated_ticks(spark, data_dir, "all")
    changed_days = set()
    if stores.commits():
        existing_ticks = stores.read(
            calendars.collect_distinct_dates(ticks, "price_date")
        ).select(*ticks.columns)
        new_ticks = materialize(ticks.exceptAll(existing_ticks))
        ticks_to_move = stores.read().where(col("store_name") != target_store)
        changed_days = {
            *calendars.collect_distinct_dates(new_ticks, "price_date"),
            *calendars.collect_distinct_dates(ticks_to_move, "price_date"),
        }
        ticks = new_ticks.unionByName(stores.read(changed_days).select(*ticks.columns))
    stores.replace_days(ticks.select("*", target_store), changed_days)
    return upkeep.daily_holdings(stores.read(), "store_name").drop("last_seen_at")
