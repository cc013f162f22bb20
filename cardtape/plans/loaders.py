"""Loaders that ingest landing files into a table, shared by batch and streaming jobs.

Loaded rows, quarantined records and the load log are written in one atomic commit, so an
interruption at any point cannot lose a file or cause a duplicate load.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from cardtape.functions.times import price_date
from cardtape.operators.upserts import CARDS, ChallengeUpsert, Upsert
from cardtape.plans.work_list import (
    QUARANTINE_SCHEMA,
    FILE_STATUS_SCHEMA,
    Batch,
    checked_batch,
    find_pending_files,
)
from cardtape.sources.history import HistorySnapshot
from cardtape.sources.inputs import read_dated_ticks, read_table
from cardtape.sources.landing import LandingSource
from cardtape.sources.layouts import (
    ATTRIBUTES,
    CHALLENGES,
    PRICES,
    SEGMENTS,
    TYPES,
    Layout,
)
from cardtape.sources.scratch import short_lived
from cardtape.sources.tables import Attachments, Commit, Table
from cardtape.sources.warehouse import Warehouse

_LOG_SCHEMA = f"{FILE_STATUS_SCHEMA}, drain_no int"

# A commit label consists of one of these prefixes, the load run count and the commit index.
_DRAIN, _COPY = "drain", "copy"


@dataclass(frozen=True)
class Loader:
    """Appends all records from valid files matching its layout to a table."""

    layout: Layout
    table: Table

    def drain(self, source: LandingSource) -> None:
        """Load pending files matching this loader's layout, then retire all processed files."""
        commits = self.table.commits()
        num_prior_commits = len(commits)
        run_no = _count_load_runs(commits) + 1

        def read_log_range(min_name: str, max_name: str) -> DataFrame:
            return self._log(commits).where(
                col("file_name").between(min_name, max_name)
            )

        with short_lived(self.table.spark):
            batches, logs = [source.listed.where(self.layout.owns_file())], []
            if run_no > 1:
                pending, log = find_pending_files(source, self.layout, read_log_range)
                batches, logs = source.open(pending), [log]
            for files in batches:
                with checked_batch(files, self.layout) as batch:
                    if batch:
                        commits.append(self._commit(batch, run_no, commits))
        source.retire(
            lambda: reduce(DataFrame.union, logs, self._log(commits, num_prior_commits))
        )

    def rows(self) -> DataFrame:
        return self.table.read().drop(
            "record_no", "loaded_at", *self.table.partition_by
        )

    def processed_files(self) -> DataFrame:
        """Return every processed file delivery, loaded or not, with its status and `drain_no`."""
        return self._log(self.table.commits())

    def quarantine(self) -> DataFrame:
        """Return the records from rejected files, with the rejection reason.

        Once a file with the same name has loaded, only the invalid records are returned.
        """
        rejected = self.table.read_attachment("quarantine", QUARANTINE_SCHEMA).alias(
            "rejected"
        )
        is_released = "rejected.file_name = log.file_name AND reason IN ('same_file', 'bad_header')"
        return rejected.join(
            self._loaded_files().alias("log"), expr(is_released), "left_anti"
        )

    def _loaded_files(self) -> DataFrame:
        return self.processed_files().where(col("status") == "sound")

    def _log(self, commits: Sequence[Commit], start: int = 0) -> DataFrame:
        """Read the load log for `commits[start:]`, possibly including earlier entries.

        The log is compacted: every second commit holds the entries of the last two, every fourth
        those of the last four, and so on. At most ten log segments cover 1,000 commits.
        """
        commit_no, covering_commits = len(commits), []
        while commit_no > start:
            covering_commits.append(commits[commit_no - 1])
            commit_no &= commit_no - 1
        return self.table.read_attachment(
            "processed_files", _LOG_SCHEMA, covering_commits
        )

    def _next_list(
        self, log_entries: DataFrame, commits: Sequence[Commit]
    ) -> Attachments:
        """Build the next commit's log segment, sorted by file name for efficient range scans."""
        if len(commits) % 2:
            log_entries = log_entries.unionByName(
                self._log(commits, len(commits) & (len(commits) + 1))
            )
        return {
            "processed_files": log_entries.hint("rebalance").sortWithinPartitions(
                "file_name"
            )
        }

    def _commit(self, batch: Batch, run_no: int, commits: Sequence[Commit]) -> Commit:
        log_entries = batch.verdicts.withColumn("drain_no", lit(run_no))
        attachments = {
            "quarantine": batch.rejected,
            **self._next_list(log_entries, commits),
        }
        label = f"{_DRAIN}-{run_no}-{len(commits)}"
        return self._store(batch.records, commits, label=label, attachments=attachments)

    def _store(
        self, records: DataFrame, commits: Sequence[Commit], **commit_options
    ) -> Commit:
        df = records.withColumnRenamed("landed_at", "loaded_at")
        if "price_date" in self.table.partition_by:
            df = df.select("*", price_date())
        return self.table.append(df, earlier=commits, **commit_options)


@dataclass(frozen=True)
class UpsertLoader(Loader):
    """Upserts records into a bucketed table with one row per key, seeded from `initial`.

    Existing rows are read and written bucket by bucket. Only incoming records are shuffled.
    """

    initial: DataFrame
    upsert: Upsert

    def rows(self) -> DataFrame:
        latest = self.table.commits()[-1:]
        return (
            self.table.read(latest).select(*self.initial.columns)
            if latest
            else self.initial
        )

    def merged(self, records: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Return the result of upserting `records` into the table, without writing it."""
        if commits:
            existing_df = self.table.read_buckets(commits[-1])
        else:
            existing_df = self.table.deal(self.upsert.untouched(self.initial))
        return self.upsert.merge(
            existing_df, self.table.deal(self.upsert.changes(records))
        )

    def _store(
        self, records: DataFrame, commits: Sequence[Commit], **commit_options
    ) -> Commit:
        return self.table.replace(
            self.merged(records, commits), earlier=commits, **commit_options
        )


def build_price_loader(warehouse: Warehouse) -> Loader:
    return Loader(PRICES, warehouse.loaded_table("price_ticks"))


def build_segment_loader(warehouse: Warehouse) -> Loader:
    return Loader(SEGMENTS, warehouse.loaded_table("challenge_segments"))


def build_type_loader(warehouse: Warehouse, data_dir: str) -> UpsertLoader:
    initial = read_table(warehouse.spark, data_dir, "card_types")
    return UpsertLoader(TYPES, warehouse.loaded_table("card_types"), initial, CARDS)


def build_attribute_loader(warehouse: Warehouse, data_dir: str) -> UpsertLoader:
    initial = read_table(warehouse.spark, data_dir, "card_stats")
    return UpsertLoader(
        ATTRIBUTES, warehouse.loaded_table("card_stats"), initial, CARDS
    )


def build_challenge_loader(
    warehouse: Warehouse, data_dir: str, as_of: datetime | None
) -> UpsertLoader:
    """Build the challenge loader. Audit timestamps use `as_of`, or file landing time if None."""
    initial = read_table(warehouse.spark, data_dir, "challenges")
    table = "challenges"
    return UpsertLoader(
        CHALLENGES, warehouse.loaded_table(table), initial, ChallengeUpsert(as_of)
    )


def build_all_loaders(
    warehouse: Warehouse, data_dir: str, as_of: datetime
) -> list[Loader]:
    return [
        build_price_loader(warehouse),
        build_type_loader(warehouse, data_dir),
        build_attribute_loader(warehouse, data_dir),
        build_challenge_loader(warehouse, data_dir, as_of),
        build_segment_loader(warehouse),
    ]


def copy_history(spark: SparkSession, data_dir: str, target: Loader) -> None:
    """Incrementally copy ticks from another data directory into the target price loader's table.

    Only files and loads added since the last copy are read. If a copied file was rewritten, fall
    back to a row-level diff and raise ValueError if any copied rows are missing from the source.
    """
    snapshot = HistorySnapshot(spark, data_dir, "all")
    commits = target.table.commits()
    copy_commits = [commit for commit in commits if _COPY in commit.label]
    added_names = (
        snapshot.added_since(target.table, copy_commits[-1])
        if copy_commits
        else snapshot.names()
    )
    if added_names is None:
        added_names = snapshot.names()
        parquet_ticks = _find_uncopied_ticks(snapshot.plain_ticks(added_names), target)
    elif added_names:
        parquet_ticks = snapshot.plain_ticks(added_names)
    elif copy_commits:
        return
    else:
        parquet_ticks = read_dated_ticks(spark, data_dir, "all")
    source = Loader(PRICES, snapshot.table)
    loaded_ticks = source.table.read(snapshot.loads(added_names))
    log_entries = source._log(snapshot.writes)
    if _count_load_runs(commits):
        loaded_ticks = loaded_ticks.join(
            target._loaded_files(), "file_name", "left_anti"
        )
        log_entries = log_entries.join(target._log(commits), "delivery", "left_anti")
    target.table.append(
        loaded_ticks.unionByName(parquet_ticks, allowMissingColumns=True),
        f"{_COPY}-{max(_count_load_runs(commits), _count_load_runs(snapshot.writes))}-{len(commits)}",
        {**target._next_list(log_entries, commits), **snapshot.attachment()},
        earlier=commits,
    )


def _find_uncopied_ticks(source_ticks: DataFrame, target: Loader) -> DataFrame:
    copied_ticks = (
        target.table.read().where(isnull("file_name")).select(*source_ticks.columns)
    )
    if missing_count := copied_ticks.exceptAll(source_ticks).count():
        raise ValueError(
            f"{missing_count} copied ticks have left the history; use a new output folder"
        )
    return source_ticks.exceptAll(copied_ticks)


def _count_load_runs(commits: Sequence[Commit]) -> int:
    """Count the load runs that processed at least one file."""
    label_counters = commits[-1].label.split("-")[1:] if commits else []
    return int(label_counters[0]) if len(label_counters) == 2 else len(commits)
