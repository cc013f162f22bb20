"""End-to-end jobs from raw input to final report. Each job stops at the first failed step."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardtape.market import DEFAULT_AS_OF
from cardtape.plans import loaders, publishing
from cardtape.plans.capture import land_cards, parse_listing_pages
from cardtape.plans.indexes import write_index_report, write_summary_report
from cardtape.plans.stored_index import StoredIndex
from cardtape.session import run_concurrently
from cardtape.sources.history import HistorySnapshot
from cardtape.sources.inputs import read_dated_ticks
from cardtape.sources.landing import FolderLandingSource, resolve_landing_source
from cardtape.sources.layouts import PRICES
from cardtape.sources.warehouse import Warehouse


def refresh_market_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    processed_dir: str | None = None,
) -> DataFrame:
    """Load landed prices and challenges, update the index and its summary, and publish both.

    If `data_dir` differs from `out_dir`, the first run copies its price history and challenges.
    Later runs load that history incrementally and recompute only the days that have new ticks.
    Returns the published series joined to the published summary on `rating`.
    """
    warehouse = Warehouse(spark, out_dir)
    landing_source = resolve_landing_source(spark, data_dir, landing_dir, processed_dir)
    price_loader = loaders.build_price_loader(warehouse)
    challenge_loader = loaders.build_challenge_loader(warehouse, data_dir, as_of)

    def load_prices() -> None:
        if not warehouse.is_at(data_dir):
            loaders.copy_history(spark, data_dir, price_loader)
        price_loader.drain(landing_source)

    run_concurrently(
        spark, [load_prices, lambda: challenge_loader.drain(landing_source)]
    )
    index = warehouse.replace_report("price_index_regular", _refresh_index(warehouse))
    write_summary_report(warehouse, index, as_of)
    publishing.export_all(warehouse, publishing.EXPORTS, as_of, all_or_none=True)

    series = warehouse.extract(publishing.SERIES).read(publishing.SERIES_SCHEMA)
    summary = warehouse.extract(publishing.SUMMARY).read(publishing.SUMMARY_SCHEMA)
    return series.join(summary, "rating").select(*series.columns, *summary.columns[1:])


def pages_to_price_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill the regular index from captured pages, via landing files and a history table.

    Each run uses its own landing folder and history under `backfills`, isolated from production.
    """
    warehouse = Warehouse(spark, out_dir)
    backfill = warehouse.backfill(as_of)
    land_cards(
        backfill,
        parse_listing_pages(backfill, data_dir, [PRICES]),
        PRICES,
        as_of,
        strict=True,
    )
    loader = loaders.build_price_loader(backfill)
    loader.drain(FolderLandingSource(spark, backfill.landing_dir))
    return write_index_report(warehouse, loader.rows())


def _refresh_index(warehouse: Warehouse) -> DataFrame:
    """Update the stored index to cover all ticks in the warehouse, and return it."""
    spark = warehouse.spark
    stored_index = StoredIndex(warehouse, "refreshed_index")
    snapshot = HistorySnapshot(spark, warehouse.root, "all")
    if (stale_days := stored_index.stale_days(snapshot)) != []:
        stored_index.revise(
            read_dated_ticks(spark, warehouse.root, "all"), stale_days, parts=snapshot
        )
    return stored_index.read()
