"""Pre-load steps shared by all loaders: find the pending files and validate them.

Each file name is loaded at most once. A file that was not loaded is retried when a new delivery
arrives under the same name.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from cardtape.operators import landing
from cardtape.operators.costly import ensure_min_parallelism
from cardtape.operators.skew import hot_group_min_rows
from cardtape.session import run_concurrently
from cardtape.sources.landing import LandingSource
from cardtape.sources.layouts import Layout
from cardtape.sources.scratch import cached, materialize
from cardtape.sources.tallies import observe_metrics

FILE_STATUS_SCHEMA = (
    "file_name string, dataset string, status string, records bigint, bad_records bigint, "
    "delivery bigint"
)
QUARANTINE_SCHEMA = (
    "file_name string, record_no bigint, reason string, field_name string, field_value string, "
    "header string, raw_record string, delivery bigint"
)


class Batch(NamedTuple):
    """Validation results: each file's status, and the records of the valid and rejected files."""

    verdicts: DataFrame
    records: DataFrame
    rejected: DataFrame
    size: int

    def only(self, condition: Column) -> "Batch":
        """Filter the batch by a condition on `file_name`, keeping all records of matching files."""
        return Batch(*(df.where(condition) for df in self[:3]), self.size)


class PendingFiles(NamedTuple):
    """The listed files still to be loaded, and the log entries relevant to the listing."""

    pending: DataFrame
    log: DataFrame


def find_pending_files(
    source: LandingSource,
    layout: Layout,
    read_log_range: Callable[[str, str], DataFrame],
) -> PendingFiles:
    """Anti-join the layout's listed files to the log by name and delivery, without reading them.

    Only log entries between the first and last listed name are requested. File names include the
    run timestamp, so once processed files are archived that range no longer grows with the log.
    """
    listing = source.listed.where(layout.owns_file()).drop("file_text")
    listing, get_metrics = observe_metrics(
        listing, first=F.min("file_name"), last=F.max("file_name")
    )
    listed = materialize(listing).alias("listed")
    name_range = get_metrics()
    log = read_log_range(name_range["first"] or "", name_range["last"] or "")
    is_processed = expr(
        "listed.file_name = log.file_name AND (listed.delivery = log.delivery OR status = 'sound')"
    )
    pending = listed.join(log.alias("log"), is_processed, "left_anti")
    latest = F.max(struct("landed_at", "delivery", "stored_at")).alias("newest")
    return PendingFiles(
        pending.groupBy("file_name").agg(latest).select("file_name", "newest.*"), log
    )


@contextmanager
def checked_batch(files: DataFrame, layout: Layout) -> Iterator[Batch | None]:
    """Validate the files once, caching the result for all writes. Yield None if there are none."""
    with cached(
        landing.validate_files(ensure_min_parallelism(files, "file_name"), (layout,))
    ) as checked:
        collect_counts = checked.agg(F.max("records"), F.sum("records")).first
        # Building the plans takes about as long as validating a small batch, so run both at once.
        actions = [collect_counts, partial(_split_valid_and_rejected, checked, layout)]
        (max_file_records, total_records), split_dfs = run_concurrently(
            files.sparkSession, actions
        )
        if (max_file_records or 0) > (skew_threshold := hot_group_min_rows(checked)):
            split_dfs = _split_valid_and_rejected(
                landing.split_large_files(checked, skew_threshold), layout
            )
        yield (
            None
            if total_records is None
            else Batch(landing.verdicts(checked, "delivery"), *split_dfs, total_records)
        )


def _split_valid_and_rejected(
    checked: DataFrame, layout: Layout
) -> tuple[DataFrame, DataFrame]:
    rejected = landing.rejected_records(checked, layout, "delivery")
    return landing.parse_valid_records(checked, layout), rejected
