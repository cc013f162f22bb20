"""Helpers for writing streams to tables with `foreachBatch`."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cardtape.operators.calendars import collect_distinct_dates
from cardtape.sources.catalog import PartitionedTable
from cardtape.sources.scratch import cached
from cardtape.sources.tables import CommitStore, null_safe_join

BatchHandler = Callable[[DataFrame, str], object]


def run_micro_batches(
    table: CommitStore,
    stream: DataFrame,
    process_batch: BatchHandler,
    trigger_interval: str | None,
) -> None:
    """Process micro-batches until input is exhausted, or indefinitely if `trigger_interval` is set.

    For aggregations, each batch contains only the updated rows. On restart, Spark retries the
    unfinished batch with the same label, so writes using that label happen exactly once. The
    checkpoint is stored in the table's directory because neither is usable without the other.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        )
        .outputMode("update")
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def sync_aggregation_to_table(
    table: PartitionedTable,
    aggregation: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    trigger_interval: str | None,
) -> None:
    """Apply `transform` to a streaming aggregation and sync it to `table` by `keys` and `price_date`.

    Running aggregates are kept in Spark's state store. All stored rows for an updated key are
    replaced, and only the affected date partitions are read and rewritten.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df) as updated_rows:
            if affected_dates := collect_distinct_dates(updated_rows, "price_date"):
                unchanged_rows = null_safe_join(
                    table.read(affected_dates),
                    updated_rows,
                    [*keys, "price_date"],
                    "left_anti",
                )
                table.replace_days(
                    unchanged_rows.unionByName(transform(updated_rows)),
                    affected_dates,
                    batch_label,
                )

    run_micro_batches(table, aggregation, process_batch, trigger_interval)
