"""Streaming ingestion of landing files, listing pages and ticks into warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardtape.functions.times import price_date
from cardtape.operators import listings
from cardtape.operators.calendars import collect_distinct_dates
from cardtape.operators.costly import ensure_min_parallelism
from cardtape.plans import loaders
from cardtape.sources.inputs import stream_table, stream_ticks
from cardtape.sources.landing import (
    TableLandingSource,
    resolve_landing_source,
    stream_landing,
)
from cardtape.sources.layouts import PRICES
from cardtape.sources.schemas import TICK_SCHEMA
from cardtape.sources.scratch import cached
from cardtape.sources.tables import null_safe_join
from cardtape.sources.warehouse import Warehouse
from cardtape.streaming.runner import run_micro_batches

_PAGE_TICKS_SCHEMA = f"capture_id bigint, card_no int, {TICK_SCHEMA}"
_DISTINCT_TICKS_SCHEMA = "p_oid string, rating int, dttm_price timestamp, price decimal(18,2), price_date date"


def stream_ingest_ticks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
    processed_dir: str | None = None,
) -> DataFrame:
    """Append each incoming price file to the price history exactly once."""
    loader = loaders.build_price_loader(Warehouse(spark, out_dir))
    return _run_streaming_load(loader, data_dir, landing_dir, processed_dir, every)


def stream_upsert_card_types(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
    processed_dir: str | None = None,
) -> DataFrame:
    """Upsert card types from version files. The file name that sorts last wins, in any arrival order."""
    loader = loaders.build_type_loader(Warehouse(spark, out_dir), data_dir)
    return _run_streaming_load(loader, data_dir, landing_dir, processed_dir, every)


def stream_upsert_challenges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    every: str | None = None,
    processed_dir: str | None = None,
) -> DataFrame:
    """Upsert incoming challenge lists into the challenge table with their arrival timestamps."""
    loader = loaders.build_challenge_loader(
        Warehouse(spark, out_dir), data_dir, as_of=None
    )
    return _run_streaming_load(loader, data_dir, landing_dir, processed_dir, every)


def stream_pages_to_ticks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming listing pages into typed ticks without intermediate landing files."""
    warehouse = Warehouse(spark, out_dir)
    history_table = warehouse.tick_table("page_ticks", _PAGE_TICKS_SCHEMA)

    def process_batch(pages: DataFrame, batch_label: str) -> None:
        pages = ensure_min_parallelism(pages, "capture_id")
        with cached(
            listings.validate_pages(pages, PRICES, check_values=True)
        ) as validated_pages:
            rejected_pages = listings.rejected_pages(validated_pages, PRICES)
            warehouse.quarantined("streamed_pages", rejected_pages).append(
                rejected_pages, batch_label
            )
            history_table.append(
                listings.page_ticks(validated_pages).select("*", price_date()),
                batch_label,
            )

    run_micro_batches(
        history_table,
        stream_table(spark, data_dir, "listing_pages"),
        process_batch,
        every,
    )
    return history_table.read().drop("price_date")


def stream_distinct_ticks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the tick stream, regardless of how late a duplicate arrives.

    The target table serves as the deduplication state. Each batch reads only the affected date
    partitions and is compared only against stored ticks with the same capture times.
    """
    target_table = Warehouse(spark, out_dir).table(
        "distinct_ticks", _DISTINCT_TICKS_SCHEMA, ["price_date"]
    )

    def process_batch(ticks: DataFrame, batch_label: str) -> None:
        incoming_ticks = ticks.distinct().select("*", price_date())
        if not target_table.commits():
            target_table.append(incoming_ticks, batch_label)
            return
        with cached(ticks.select("dttm_price").distinct()) as capture_times:
            same_day_ticks = target_table.read().where(
                col("price_date").isin(
                    collect_distinct_dates(capture_times, "dttm_price")
                )
            )
            existing_ticks = same_day_ticks.join(
                capture_times, "dttm_price", "left_semi"
            )
            target_table.append(
                null_safe_join(
                    incoming_ticks, existing_ticks, ticks.columns, "left_anti"
                ),
                batch_label,
            )

    tick_stream = stream_ticks(spark, data_dir).select(
        "p_oid", "rating", "dttm_price", "price"
    )
    run_micro_batches(target_table, tick_stream, process_batch, every)
    return target_table.read().drop("price_date")


def _run_streaming_load(
    loader: loaders.Loader,
    data_dir: str,
    landing_dir: str | None,
    processed_dir: str | None,
    every: str | None,
) -> DataFrame:
    """Run the loader on each micro-batch. Its processed-file log makes batch retries idempotent."""
    spark = loader.table.spark
    landing_source = (
        resolve_landing_source(spark, data_dir, landing_dir, processed_dir)
        if processed_dir
        else None
    )
    matching_files = stream_landing(spark, data_dir, landing_dir).where(
        loader.layout.owns_file()
    )
    run_micro_batches(
        loader.table,
        matching_files,
        lambda batch_df, _: loader.drain(TableLandingSource(batch_df, landing_source)),
        every,
    )
    return loader.rows()
