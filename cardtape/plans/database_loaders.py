"""Loaders that ingest landing files into a relational database.

A batch's rows, quarantined records and load log entries are staged first and then committed in one
transaction. Readers never see a partially loaded file, and an interruption cannot cause a duplicate
load. The load log's primary key enforces this even with concurrent loaders.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    pmod,
    sha2,
    when,
    xxhash64,
)

from cardtape.functions.text import null_safe_key
from cardtape.operators.upserts import CARDS, ChallengeUpsert, Upsert
from cardtape.plans.work_list import (
    QUARANTINE_SCHEMA,
    FILE_STATUS_SCHEMA,
    Batch,
    checked_batch,
    find_pending_files,
)
from cardtape.sources.database import ROW_KEY, ROW_ORDER, Database, Staged
from cardtape.sources.inputs import read_table
from cardtape.sources.landing import LandingSource
from cardtape.sources.layouts import ATTRIBUTES, CHALLENGES, PRICES, TYPES, Layout
from cardtape.sources.schemas import SCHEMAS, TICK_SCHEMA
from cardtape.sources.scratch import short_lived

# Approximate records per transaction. Larger backlogs are split on file boundaries.
TRANSACTION_SIZE_SETTING = "spark.cardtape.recordsPerTransaction"
_DEFAULT_TRANSACTION_SIZE = "5000000"

LEDGER = "processed_files"
QUARANTINE = "quarantined_records"
COPIES = "copied_tables"

_ROW_KEY_SCHEMA = f"{ROW_KEY} string, {ROW_ORDER} string"

# Rows to stage, and a function that builds the SQL to write them to the target table.
StagedWrite = tuple[DataFrame, Callable[[Staged], str]]


@dataclass(frozen=True)
class DatabaseLoader:
    """Appends all records from valid files matching its layout to a database table."""

    database: Database
    layout: Layout
    table: str

    def prepare(self) -> None:
        """Create any missing tables."""
        self.database.create_table(
            LEDGER, f"{_ROW_KEY_SCHEMA}, {FILE_STATUS_SCHEMA}", is_keyed=True
        )
        self.database.create_table(QUARANTINE, QUARANTINE_SCHEMA)
        self._create_table()

    def drain(self, source: LandingSource) -> None:
        """Load pending files matching this loader's layout, then retire all processed files."""
        # A digit always follows the prefix, so this range covers all of the layout's file names.
        name_range = (f"{self.layout.prefix}0", f"{self.layout.prefix}:")
        with short_lived(self.database.spark):
            batches = [source.listed.where(self.layout.owns_file())]
            if self.database.count(LEDGER, self._is_named_between(*name_range)):
                batches = source.open(
                    find_pending_files(
                        source, self.layout, self._ledger_between
                    ).pending
                )
            for files in batches:
                with checked_batch(files, self.layout) as batch:
                    if batch:
                        self._load(batch)
        source.retire(partial(self._ledger_between, *name_range))

    def _load(self, batch: Batch) -> None:
        transaction_size = int(
            self.database.spark.conf.get(
                TRANSACTION_SIZE_SETTING, _DEFAULT_TRANSACTION_SIZE
            )
        )
        num_chunks = max(-(-batch.size // transaction_size), 1)
        for chunk_no in range(num_chunks):
            chunk = batch.only(pmod(xxhash64("file_name"), lit(num_chunks)) == chunk_no)
            self._commit(
                (
                    _build_load_log_entries(chunk.verdicts),
                    partial(Staged.insert_into, table=LEDGER),
                ),
                (chunk.rejected, partial(Staged.insert_into, table=QUARANTINE)),
                self._move(chunk.records),
            )

    def _commit(self, *writes: StagedWrite) -> None:
        with ExitStack() as stack:
            staging_tables = [
                stack.enter_context(self.database.staged(df)) for df, _ in writes
            ]
            self.database.transact(
                *(
                    build_sql(staged)
                    for staged, (_, build_sql) in zip(staging_tables, writes)
                )
            )

    def _create_table(self) -> None:
        self.database.create_table(self.table, f"file_name string, {TICK_SCHEMA}")

    def _move(self, records: DataFrame) -> StagedWrite:
        return records.drop("landed_at", "record_no"), partial(
            Staged.insert_into, table=self.table
        )

    def _is_named_between(self, min_name: str, max_name: str) -> str:
        min_name, max_name = (
            name.encode().hex().upper() for name in (min_name, max_name)
        )
        return f"{self.database.quote(ROW_ORDER)} BETWEEN '{min_name}' AND '{max_name}'"

    def _ledger_between(self, min_name: str, max_name: str) -> DataFrame:
        query = (
            f"SELECT * FROM {LEDGER} WHERE {self._is_named_between(min_name, max_name)}"
        )
        return self.database.query(query, split_by=ROW_KEY).drop(ROW_KEY, ROW_ORDER)


@dataclass(frozen=True)
class DatabaseMerger(DatabaseLoader):
    """Upserts records into a table with one row per key, seeded from `initial`.

    Spark sends only the latest record per key, and existing rows are merged inside the database.
    """

    initial: DataFrame
    upsert: Upsert
    keep: Sequence[str] = ()
    touch: Sequence[str] = ()

    def drain(self, source: LandingSource) -> None:
        if not self.database.count(
            COPIES, f"{self.database.quote(ROW_KEY)} = '{self.table}'"
        ):
            with self.database.staged(
                self._keyed(self.upsert.untouched(self.initial))
            ) as staged:
                mark_seeded_sql = f"INSERT INTO {COPIES} VALUES ('{self.table}')"
                self.database.transact(mark_seeded_sql, staged.insert_into(self.table))
        super().drain(source)

    def _create_table(self) -> None:
        self.database.create_table(COPIES, f"{ROW_KEY} string", is_keyed=True)
        self.database.create_table(
            self.table, f"{_ROW_KEY_SCHEMA}, {SCHEMAS[self.table]}", is_keyed=True
        )

    def _move(self, records: DataFrame) -> StagedWrite:
        build_merge_sql = partial(
            Staged.merge_into, table=self.table, keep=self.keep, touch=self.touch
        )
        return self._keyed(self.upsert.changes(records)), build_merge_sql

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add row and sort keys. The file name is null-terminated so rows sort in load order."""
        sort_key = concat(
            F.hex("file_name"), lit("00"), lpad(F.hex("record_no"), 16, "0")
        )
        return df.select(
            _hash_row_key(col(self.upsert.key)),
            coalesce(sort_key, lit("0")).alias(ROW_ORDER),
            *self.initial.columns,
        )


def build_database_loaders(
    database: Database, data_dir: str, as_of: datetime
) -> list[DatabaseLoader]:
    """Build the price, card type, card stats and challenge loaders and create their tables."""

    def build_merger(
        layout: Layout, table: str, upsert: Upsert, **audit_cols: list[str]
    ) -> DatabaseMerger:
        initial = read_table(database.spark, data_dir, table)
        return DatabaseMerger(database, layout, table, initial, upsert, **audit_cols)

    audit_cols = {"keep": ["dttm_created"], "touch": ["dttm_updated"]}
    loaders = [
        DatabaseLoader(database, PRICES, "price_ticks"),
        build_merger(TYPES, "card_types", CARDS),
        build_merger(ATTRIBUTES, "card_stats", CARDS),
        build_merger(CHALLENGES, "challenges", ChallengeUpsert(as_of), **audit_cols),
    ]
    for loader in loaders:
        loader.prepare()
    return loaders


def _build_load_log_entries(file_statuses: DataFrame) -> DataFrame:
    """Build log entries, keying loaded files by name so the database rejects duplicate loads."""
    attempt = when(col("status") != "sound", col("delivery"))
    return file_statuses.withColumn("attempt", attempt).select(
        _hash_row_key(null_safe_key("file_name", "attempt")),
        F.hex("file_name").alias(ROW_ORDER),
        *file_statuses.columns,
    )


def _hash_row_key(key: Column) -> Column:
    return sha2(key, 256).alias(ROW_KEY)
