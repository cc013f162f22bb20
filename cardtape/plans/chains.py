"""End-to-end pipelines that load captured pages into the card and challenge tables.

Records go through regular landing files. The files are written in capture order so that the
loaders' last-write-wins rule keeps the latest record for each key.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardtape.market import DEFAULT_AS_OF
from cardtape.operators import challenge_pages, challenges, upserts
from cardtape.plans import capture, loaders
from cardtape.session import run_concurrently
from cardtape.sources.inputs import read_parquet_table
from cardtape.sources.landing import FolderLandingSource, read_link_manifest
from cardtape.sources.layouts import CHALLENGES
from cardtape.sources.schemas import SCHEMAS
from cardtape.sources.tables import create_empty_df
from cardtape.sources.warehouse import Warehouse


def pages_to_card_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert cards from the listing pages into the type and stats tables and report the changes.

    A page that is misaligned or has an invalid value is quarantined only for the affected record
    type. Each card's rows are compared with `data_dir` and marked `added`, `changed` or `same`.
    """
    warehouse = Warehouse(spark, out_dir)
    type_loader = loaders.build_type_loader(warehouse, data_dir)
    stats_loader = loaders.build_attribute_loader(warehouse, data_dir)
    listings = capture.parse_listing_pages(
        warehouse, data_dir, [type_loader.layout, stats_loader.layout]
    )
    land_cards = partial(
        capture.land_cards, warehouse, listings, as_of=as_of, strict=True, in_order=True
    )
    run_concurrently(
        spark,
        [partial(land_cards, loader.layout) for loader in (type_loader, stats_loader)],
    )
    source = FolderLandingSource(spark, warehouse.landing_dir)
    run_concurrently(
        spark, [partial(loader.drain, source) for loader in (type_loader, stats_loader)]
    )

    def detect_changes(
        loader: loaders.UpsertLoader, table: str, change_col: str
    ) -> DataFrame:
        parquet_df = read_parquet_table(spark, data_dir, table)
        baseline_df = loader.initial if parquet_df is None else parquet_df
        return upserts.with_change(loader.rows(), baseline_df, "p_oid", change_col)

    type_changes = detect_changes(type_loader, "card_types", "type_change")
    stats_changes = detect_changes(stats_loader, "card_stats", "stats_change")
    output_cols = ("card_type", "card_position", "strong_foot", "weak_foot", "skills")
    joined_df = type_changes.join(stats_changes, "p_oid", "full")
    return joined_df.select("p_oid", *output_cols, "type_change", "stats_change")


def pages_to_challenge_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    origin: str = challenge_pages.SITE_ORIGIN,
) -> DataFrame:
    """Rebuild the challenge catalog, with costs, rewards and requirements, from captured pages.

    Each run has its own landing directory, manifest and tables under `backfills`. The catalog is
    replaced last, so a failed step leaves the previous catalog intact.
    """
    warehouse = Warehouse(spark, out_dir)
    backfill = warehouse.backfill(as_of)
    capture.land_challenge_list(backfill, data_dir, as_of, origin, strict=True)
    links = read_link_manifest(
        spark, backfill.extract(capture.LINK_MANIFEST).path
    ).distinct()
    details = capture.land_challenge_details(
        backfill, data_dir, links, as_of, in_order=True
    )

    empty_df = create_empty_df(spark, SCHEMAS["challenges"])
    upsert = upserts.ChallengeUpsert(as_of)
    challenge_loader = loaders.UpsertLoader(
        CHALLENGES, backfill.loaded_table("challenges"), empty_df, upsert
    )
    segment_loader = loaders.build_segment_loader(backfill)
    source = FolderLandingSource(spark, backfill.landing_dir)
    run_concurrently(
        spark,
        [
            partial(loader.drain, source)
            for loader in (challenge_loader, segment_loader)
        ],
    )

    # A squad can have the same name as the summary, so landed records cannot distinguish the two.
    links_with_summary = details.where(col("segment_no") == 0).select("sbc_link")
    catalog = challenges.catalog(
        challenge_loader.rows(), segment_loader.table.read(), links_with_summary
    )
    return warehouse.replace_report("challenge_catalog", catalog)
