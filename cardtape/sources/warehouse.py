"""Storage locations for job output tables, reports and files."""

from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardtape.functions.times import format_run_stamp
from cardtape.session import set_utc_timezone
from cardtape.sources import files
from cardtape.sources.catalog import BucketedTable, PartitionedTable
from cardtape.sources.extracts import Extract
from cardtape.sources.schemas import PRIMARY_KEYS, SCHEMAS
from cardtape.sources.scratch import create_scratch_folder
from cardtape.sources.tables import Table

# Sort order within each date partition, chosen for queries that filter on rating and time.
_TICK_SORT_COLUMNS = ("rating", "dttm_price")
_DATED_TICKS_SCHEMA = f"{SCHEMAS['price_ticks']}, price_date date"


class Warehouse:
    """An output directory whose reports are registered in the `reporting` catalog namespace.

    Without `out_dir`, the job is a trial run. It writes to a scratch directory that lasts for the
    application's lifetime and registers reports under `reporting_trial`, isolated from production.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, out_dir or create_scratch_folder(spark, "trial")
        )
        self.namespace = "reporting" if out_dir else "reporting_trial"
        self.landing_dir = f"{self.root}/landing"
        self._rebuilt: dict[str, DataFrame] = {}

    def is_at(self, path: str) -> bool:
        return files.qualify_path(self.spark, path) == self.root

    def backfill(self, as_of: datetime) -> "Warehouse":
        """Return a new warehouse that isolates a backfill's landing files and tables from production."""
        return Warehouse(
            self.spark,
            f"{self.root}/backfills/{format_run_stamp(as_of)}_{uuid4().hex[:8]}",
        )

    def table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/tables/{name}", schema, partition_by, sort_by
        )

    def table_by_day(
        self,
        name: str,
        schema: str,
        subpartition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> PartitionedTable:
        path = f"{self.root}/tables/{name}"
        partition_by = ["price_date", *subpartition_by]
        return PartitionedTable(self.spark, path, schema, partition_by, sort_by)

    def tick_table(self, name: str, schema: str) -> Table:
        """Return a tick table partitioned by date and sorted by rating and time."""
        return self.table(
            name, f"{schema}, price_date date", ["price_date"], _TICK_SORT_COLUMNS
        )

    def loaded_table(self, name: str) -> Table:
        """Return a loader's target table, which records the source file of each row."""
        schema = f"file_name string, record_no bigint, {SCHEMAS[name]}"
        bucket_key = "p_oid"
        if name == "price_ticks":
            return self.tick_table(name, schema)
        if name not in PRIMARY_KEYS:
            return self.table(name, schema)
        if name == "challenges":
            bucket_key = "challenge_key"
            schema += f", created_on_landing boolean, {bucket_key} string"
        return BucketedTable(
            self.spark, f"{self.root}/tables/{name}", schema, bucket_key
        )

    def history(self, store: str) -> Table | PartitionedTable:
        """Return the named price history table for use in reports."""
        table_factories = {
            "all": lambda: self.loaded_table("price_ticks"),
            "live": self.tick_stores,
            "compacted": self.compacted_ticks,
            "imported": self.imported_ticks,
        }
        if store not in table_factories:
            raise ValueError(
                f"the history must be one of {', '.join(table_factories)}, not {store!r}"
            )
        return table_factories[store]()

    def tick_stores(self) -> PartitionedTable:
        """Return the retention-managed history. Filters on `store_name` prune partitions."""
        schema = f"{_DATED_TICKS_SCHEMA}, store_name string"
        return self.table_by_day(
            "tick_stores", schema, ["store_name"], _TICK_SORT_COLUMNS
        )

    def compacted_ticks(self) -> Table:
        return self.tick_table(
            "compacted_ticks", f"{SCHEMAS['price_ticks']}, copies bigint"
        )

    def imported_ticks(self) -> PartitionedTable:
        return self.table_by_day(
            "imported_ticks", _DATED_TICKS_SCHEMA, sort_by=_TICK_SORT_COLUMNS
        )

    def quarantined(self, name: str, df: DataFrame) -> Table:
        """Return the `quarantined_<name>` table for rejected input, using the schema of `df`."""
        return self.table(f"quarantined_{name}", df.schema.toDDL())

    def extract(self, name: str) -> Extract:
        return Extract(self.spark, f"{self.root}/published", name)

    def report(self, name: str) -> DataFrame:
        """Read the latest version of a report in this warehouse, regardless of which run wrote it."""
        if name in self._rebuilt:
            return self._rebuilt[name]
        if not self.has_report(name):
            raise FileNotFoundError(f"{self.root} holds no report {name}")
        set_utc_timezone(self.spark)
        return self.spark.read.parquet(self._versions(name).location())

    def stored_reports(self) -> dict[str, DataFrame]:
        names = files.list_names(self.spark, f"{self.root}/reporting")
        return {name: self.report(name) for name in names if self.has_report(name)}

    def has_report(self, name: str) -> bool:
        return bool(self._versions(name).commits())

    def replace_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the report `<namespace>.<name>` with `df` and return the stored rows.

        The catalog location is switched atomically once the new files are fully written.
        """
        report = self._versions(name, df.schema.toDDL())
        report.replace(df)
        sql_params = {
            "namespace": self.namespace,
            "home": f"{self.root}/reporting",
            "report": f"{self.namespace}.{name}",
            "folder": report.location(),
        }
        for statement in (
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :home",
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:report) ({report.schema}) "
            "USING parquet LOCATION :folder",
            "ALTER TABLE IDENTIFIER(:report) SET LOCATION :folder",
        ):
            self.spark.sql(statement, sql_params)
        self._rebuilt[name] = report.read()
        return self._rebuilt[name]

    def _versions(self, report_name: str, schema: str = "") -> Table:
        return Table(self.spark, f"{self.root}/reporting/{report_name}", schema)
