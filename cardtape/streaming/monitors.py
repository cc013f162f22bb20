"""Streaming jobs that maintain market metrics from ticks that may arrive out of order.

Running sums, lows and activity spans are streaming aggregations with Spark-managed state. Results
are stored in date-partitioned catalog tables, and each batch overwrites only affected partitions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from cardtape.functions.amounts import safe_divide
from cardtape.functions.times import price_date
from cardtape.operators import monitors
from cardtape.operators.calendars import collect_distinct_dates
from cardtape.operators.index import cheapest_ticks, eligible_ticks
from cardtape.plans.stored_index import StoredIndex
from cardtape.sources.inputs import stream_ticks
from cardtape.sources.scratch import cached
from cardtape.sources.warehouse import Warehouse
from cardtape.streaming.runner import sync_aggregation_to_table, run_micro_batches

_CANDIDATES_SCHEMA = (
    "rating int, dttm_price timestamp, price decimal(18,2), price_date date"
)
_LATEST_SCHEMA = (
    "p_oid string, last_price decimal(18,2), last_priced_at timestamp, "
    "previous_price decimal(18,2), previous_priced_at timestamp"
)
_WINDOWS_SCHEMA = (
    "rating int, window_start timestamp, ticks bigint, low_price decimal(18,2), "
    "high_price decimal(18,2), avg_price double, price_date date"
)
_ALERTS_SCHEMA = (
    "p_oid string, low_price decimal(18,2), previous_low decimal(18,2), price_date date"
)
_SESSIONS_SCHEMA = (
    "p_oid string, first_seen timestamp, last_seen timestamp, ticks bigint, "
    "low_price decimal(18,2), price_date date"
)


def stream_price_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the regular price index, revising it when late ticks arrive.

    A tick outside the cheapest in its snapshot can never qualify later, so only the cheapest
    are stored as candidates to rank new ticks against.
    """
    warehouse = Warehouse(spark, out_dir)
    candidates_table = warehouse.table_by_day("index_candidates", _CANDIDATES_SCHEMA)
    index = StoredIndex(warehouse, "live_index")

    def select_candidates(ticks: DataFrame) -> DataFrame:
        return cheapest_ticks(ticks).select(
            "rating", "dttm_price", "price", price_date()
        )

    def process_batch(ticks: DataFrame, batch_label: str) -> None:
        with cached(select_candidates(ticks)) as new_candidates:
            affected_dates = collect_distinct_dates(new_candidates, "price_date")
            merged_candidates = new_candidates
            if candidates_table.commits():
                merged_candidates = select_candidates(
                    candidates_table.read(affected_dates).unionByName(new_candidates)
                )
            # Commit the candidates last so a retried batch is never ranked against itself.
            revise_index = partial(
                index.revise, merged_candidates, affected_dates, batch_label
            )
            candidates_table.replace_days(
                merged_candidates, affected_dates, batch_label, meanwhile=[revise_index]
            )

    tick_stream = eligible_ticks(stream_ticks(spark, data_dir))
    run_micro_batches(
        candidates_table,
        tick_stream.select("rating", "dttm_price", "price"),
        process_batch,
        every,
    )
    return index.read()


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each card's latest and previous price, ordered by capture time, not arrival time."""
    latest_table = Warehouse(spark, out_dir).table("latest_prices", _LATEST_SCHEMA)

    def process_batch(ticks: DataFrame, batch_label: str) -> None:
        existing_ticks = monitors.as_ticks(latest_table.read())
        latest_table.replace(
            monitors.latest_prices(ticks.unionByName(existing_ticks)), batch_label
        )

    tick_stream = stream_ticks(spark, data_dir).select("p_oid", "dttm_price", "price")
    run_micro_batches(latest_table, tick_stream, process_batch, every)
    return latest_table.read()


def stream_sliding_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate prices per rating over one-hour windows that slide every 15 minutes."""
    windows_table = Warehouse(spark, out_dir).table_by_day(
        "sliding_prices", _WINDOWS_SCHEMA
    )

    def with_avg_price(window_sums: DataFrame) -> DataFrame:
        avg_price = safe_divide(col("price_sum"), col("ticks"))
        return window_sums.withColumn("avg_price", avg_price).drop("price_sum")

    window_sums = monitors.sliding_sums(stream_ticks(spark, data_dir))
    sync_aggregation_to_table(
        windows_table, window_sums, ["rating", "window_start"], with_avg_price, every
    )
    return windows_table.read().drop("price_date")


def stream_price_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert when a card's daily low drops by 20%, and retract alerts that no longer apply."""
    alerts_table = Warehouse(spark, out_dir).table_by_day(
        "price_drop_alerts", _ALERTS_SCHEMA
    )
    daily_lows = monitors.daily_lows(stream_ticks(spark, data_dir))
    sync_aggregation_to_table(
        alerts_table, daily_lows, ["p_oid"], monitors.price_drops, every
    )
    return alerts_table.read().select(
        "p_oid", "price_date", "low_price", "previous_low"
    )


def stream_listing_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize ticks into continuous listing periods per card. A late tick can merge two sessions.

    Sessions are split by date for storage and merged across midnight on read.
    """
    sessions_table = Warehouse(spark, out_dir).table_by_day(
        "listing_sessions", _SESSIONS_SCHEMA
    )

    def build_daily_sessions(activity: DataFrame) -> DataFrame:
        spans = activity.select("p_oid", "price_date", inline("spans")).where(
            "ticks > 0"
        )
        return monitors.merge_sessions(spans, ["p_oid", "price_date"])

    daily_activity = monitors.daily_activity_spans(stream_ticks(spark, data_dir))
    sync_aggregation_to_table(
        sessions_table, daily_activity, ["p_oid"], build_daily_sessions, every
    )
    return monitors.merge_sessions(sessions_table.read(), ["p_oid"])
