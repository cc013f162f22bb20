"""Jobs that parse captured pages into landing files, and data quality checks on those pages."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardtape.functions.times import format_run_stamp
from cardtape.market import DEFAULT_AS_OF
from cardtape.operators import challenge_pages, listings
from cardtape.operators.costly import ensure_min_parallelism
from cardtape.session import run_concurrently
from cardtape.sources.inputs import read_table
from cardtape.sources.landing import (
    select_layout_fields,
    read_link_manifest,
    write_landing,
)
from cardtape.sources.layouts import (
    ATTRIBUTES,
    CHALLENGES,
    PRICES,
    SEGMENTS,
    TYPES,
    Layout,
)
from cardtape.sources.scratch import materialize
from cardtape.sources.warehouse import Warehouse

LINK_MANIFEST = "sbc_links"


class CaptureResult(NamedTuple):
    """The card rows landed by a run, and the counts collected during its writes."""

    rows: DataFrame
    rejected_pages: int
    records: int
    refused_records: int


def capture_price_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Land the raw price rows of all listing pages whose fields are aligned."""
    return _capture_cards(Warehouse(spark, out_dir), data_dir, PRICES, as_of)


def capture_type_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Land each listed card's version."""
    return _capture_cards(Warehouse(spark, out_dir), data_dir, TYPES, as_of)


def capture_stat_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Land each listed card's feet, skills, position and stats."""
    return _capture_cards(Warehouse(spark, out_dir), data_dir, ATTRIBUTES, as_of)


def capture_all_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Land prices, versions and attributes from a single read of the pages, and report counts.

    For each dataset, the report counts quarantined pages, landed records, and landed records that
    a loader will reject. The counts are collected during the writes and need no extra scan.
    """
    layouts = (PRICES, TYPES, ATTRIBUTES)
    warehouse = Warehouse(spark, out_dir)
    land_layout = partial(
        land_cards,
        warehouse,
        parse_listing_pages(warehouse, data_dir, layouts),
        as_of=as_of,
    )
    results = run_concurrently(
        spark, [partial(land_layout, layout) for layout in layouts]
    )
    counts = [(layout.dataset, *result[1:]) for layout, result in zip(layouts, results)]
    counts_schema = ", ".join(f"{name} bigint" for name in CaptureResult._fields[1:])
    report = spark.createDataFrame(counts, f"dataset string, {counts_schema}")
    return report.where(col("rejected_pages") + col("records") > 0)


def capture_challenge_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    origin: str = challenge_pages.SITE_ORIGIN,
) -> DataFrame:
    """Land the challenges from the list pages and publish them as the latest link manifest."""
    return land_challenge_list(Warehouse(spark, out_dir), data_dir, as_of, origin)


def capture_challenge_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    manifest: str | None = None,
) -> DataFrame:
    """Land the summaries and squads from the detail pages listed in the link manifest.

    `manifest` is a challenge list in CSV or Parquet, by default the `challenge_links` table.
    """
    links = read_link_manifest(spark, manifest or f"{data_dir}/challenge_links.parquet")
    return land_challenge_details(Warehouse(spark, out_dir), data_dir, links, as_of)


def listing_field_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field's matches on each listing page, before any validation."""
    pages = _read_pages(spark, data_dir, "listing_pages")
    return listings.extract_field_lists(pages).select(
        "capture_id", *listings.FIELD_PATTERNS
    )


def listing_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pages each capture job would drop, to help detect markup changes."""
    return listings.alignment_report(_read_pages(spark, data_dir, "listing_pages"))


def challenge_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid challenge list pages and how many tiles use another tile's price."""
    validated = challenge_pages.validate_list_pages(
        _read_pages(spark, data_dir, "challenge_list_pages")
    )
    return validated.select(
        "capture_id", "status", "tiles", "broken_tiles", "borrowed_prices"
    )


def parse_listing_pages(
    warehouse: Warehouse, data_dir: str, layouts: Sequence[Layout]
) -> DataFrame:
    """Parse the listing pages once, extracting the fields required by all the layouts."""
    pages = _read_pages(warehouse.spark, data_dir, "listing_pages")
    return materialize(
        listings.extract_field_lists(pages, listings.required_field_names(*layouts))
    )


def land_cards(
    warehouse: Warehouse,
    lists: DataFrame,
    layout: Layout,
    as_of: datetime,
    strict: bool = False,
    in_order: bool = False,
) -> CaptureResult:
    """Quarantine parsed pages that fail validation for the layout, and land the valid pages' cards.

    `strict` also rejects pages containing a value that a loader would reject.
    """
    validated = listings.validate_field_lists(lists, layout, check_values=strict)
    cards = listings.extract_card_rows(validated, layout, "fetched_at")
    rejected = listings.rejected_pages(validated, layout)
    order = ("fetched_at", "capture_id", "card_no") if in_order else ()
    writes = [
        lambda: _quarantine_pages(
            warehouse, f"{layout.dataset}_pages", rejected, as_of
        ),
        lambda: write_landing(cards, layout, warehouse.landing_dir, as_of, order=order),
    ]
    rejected_count, write_result = run_concurrently(warehouse.spark, writes)
    return CaptureResult(
        cards.drop("fetched_at"),
        rejected_count,
        write_result.records,
        write_result.refused_records,
    )


def land_challenge_list(
    warehouse: Warehouse,
    data_dir: str,
    as_of: datetime,
    origin: str,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid list pages; write valid pages' tiles to landing files and the manifest.

    `strict` also rejects pages with an empty name, and lands the tiles in capture order.
    """
    pages = _read_pages(warehouse.spark, data_dir, "challenge_list_pages")
    validated = materialize(
        challenge_pages.validate_list_pages(pages, require_names=strict)
    )
    rejected = validated.where(col("status").isin("broken", "nameless"))
    challenges = challenge_pages.extract_challenges(validated, origin)
    order = ("fetched_at", "capture_id", "tile_no") if strict else ()
    writes = [
        lambda: _quarantine_pages(warehouse, "challenge_pages", rejected, as_of),
        lambda: write_landing(
            challenges, CHALLENGES, warehouse.landing_dir, as_of, order=order
        ),
        lambda: warehouse.extract(LINK_MANIFEST).publish(
            select_layout_fields(challenges, CHALLENGES), as_of
        ),
    ]
    run_concurrently(warehouse.spark, writes)
    return challenges.drop("fetched_at", "tile_no")


def land_challenge_details(
    warehouse: Warehouse,
    data_dir: str,
    links: DataFrame,
    as_of: datetime,
    in_order: bool = False,
) -> DataFrame:
    pages = read_table(warehouse.spark, data_dir, "challenge_detail_pages")
    latest_pages = ensure_min_parallelism(
        challenge_pages.get_latest_valid_pages(links, pages), "capture_id", pages
    )
    details = materialize(
        challenge_pages.extract_challenge_details(links, latest_pages)
    )
    order = ("sbc_link", "segment_no") if in_order else ()
    write_landing(details, SEGMENTS, warehouse.landing_dir, as_of, "sbc_link", order)
    return details


def _capture_cards(
    warehouse: Warehouse, data_dir: str, layout: Layout, as_of: datetime
) -> DataFrame:
    return land_cards(
        warehouse, parse_listing_pages(warehouse, data_dir, [layout]), layout, as_of
    ).rows


def _quarantine_pages(
    warehouse: Warehouse, name: str, pages: DataFrame, as_of: datetime
) -> int:
    """Quarantine and count rejected pages. Idempotent for the same pages and `as_of`."""
    return warehouse.quarantined(name, pages).append_once(
        pages, format_run_stamp(as_of)
    )


def _read_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, name), "capture_id")
