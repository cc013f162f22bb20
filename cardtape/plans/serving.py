"""Refresh the dashboard extracts from stored reports without rebuilding the reports."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardtape.functions.times import HOUR, timestamp_literal
from cardtape.market import DEFAULT_AS_OF
from cardtape.operators.dashboard import series_overview
from cardtape.plans import publishing
from cardtape.plans.indexes import write_index_report, write_summary_report
from cardtape.sources.inputs import read_ticks
from cardtape.sources.scratch import materialize
from cardtape.sources.warehouse import Warehouse

PUBLISHING_TIMES = (
    datetime(2024, 11, 4, 23, 30),
    datetime(2024, 11, 5, 0, 15),
    datetime(2024, 11, 5, 0, 30),
)


def publish_stored_reports(
    spark: SparkSession,
    out_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    max_age: timedelta = HOUR,
) -> DataFrame:
    """Export each missing or stale extract from its stored report, and return an overview.

    Ticks are never read, and a report is not read if its extract is still fresh.
    """
    publishing.export_all(Warehouse(spark, out_dir), publishing.EXPORTS, as_of, max_age)
    return view_extracts(spark, out_dir)


def view_extracts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the dashboard overview for each rating, reading only the published extracts."""
    warehouse = Warehouse(spark, out_dir)
    series, summary = map(warehouse.extract, (publishing.SERIES, publishing.SUMMARY))
    overview = series_overview(
        series.read(publishing.SERIES_SCHEMA), summary.read(publishing.SUMMARY_SCHEMA)
    )
    published_at = timestamp_literal(series.published_at()).alias("published_at")
    return overview.select("rating", published_at, *overview.columns[1:])


def serve_stored_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    max_age: timedelta = HOUR,
    run_times: Sequence[datetime] = PUBLISHING_TIMES,
) -> DataFrame:
    """Publish the stored reports at each run time, and return the overview after each run.

    The index and its summary at `as_of` are built only if they are missing from `out_dir`.
    """
    warehouse = Warehouse(spark, out_dir)
    if not warehouse.has_report("price_index_regular"):
        write_index_report(warehouse, read_ticks(spark, data_dir))
    if not warehouse.has_report("trailing_averages"):
        write_summary_report(warehouse, warehouse.report("price_index_regular"), as_of)

    def publish_and_snapshot(run_at: datetime) -> DataFrame:
        overview = publish_stored_reports(spark, warehouse.root, run_at, max_age)
        # Materialize now, because the next run may replace the underlying files.
        return materialize(
            overview.select(timestamp_literal(run_at).alias("run_at"), "*")
        )

    return reduce(
        DataFrame.union, [publish_and_snapshot(run_at) for run_at in run_times]
    )
