"""Detect new ticks in a data folder by tracking the files and commits that contain them.

Timestamps cannot serve as a watermark, since a tick may arrive long after its `loaded_at`.
Instead, each job stores a manifest of the parts it has processed alongside its output.
"""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, unix_micros

from cardtape.functions.times import price_date
from cardtape.session import set_utc_timezone
from cardtape.sources import files
from cardtape.sources.inputs import NO_GLOB_OPTIONS, resolve_history_store
from cardtape.sources.schemas import SCHEMAS
from cardtape.sources.tables import Attachments, Commit, Table, create_empty_df
from cardtape.sources.warehouse import Warehouse

_ATTACHMENT = "history_parts"
_SCHEMA = "part string, version string"


class HistorySnapshot:
    """A point-in-time listing of the parts (Parquet files and commits) of a price history."""

    def __init__(self, spark: SparkSession, data_dir: str, store: str | None = None):
        set_utc_timezone(spark)
        self.spark = spark
        warehouse = Warehouse(spark, data_dir)
        self.path = f"{warehouse.root}/price_ticks.parquet"
        self.store = resolve_history_store(spark, store)
        self.table = warehouse.history(self.store)
        self.writes = self.table.commits()
        names = pa.array([commit.name for commit in self.writes], pa.string())
        self.listing = spark.createDataFrame(
            pa.table({"part": names, "version": names})
        )
        if self.store == "all" and files.exists(spark, self.path):
            files_df = spark.read.load(
                self.path, "binaryFile", recursiveFileLookup=True
            )
            version = concat_ws("@", "length", unix_micros("modificationTime"))
            self.listing = self.listing.union(files_df.select("path", version))

    def attachment(self) -> Attachments:
        """Return the manifest to attach to a commit that has processed all these parts."""
        return {_ATTACHMENT: self.listing.coalesce(1)}

    def names(self) -> set[str]:
        return {part for (part,) in self.listing.select("part").collect()}

    def added_since(self, table: Table, commit: Commit) -> set[str] | None:
        """Return the parts added since `commit`, or None unless all changes are known appends.

        Collecting the names is safe, since Spark already keeps file listings on the driver.
        """
        if not table.has_attachment(_ATTACHMENT, commit):
            return None
        seen_df = table.read_attachment(_ATTACHMENT, _SCHEMA, [commit]).withColumn(
            "side", lit(-1)
        )
        combined_df = self.listing.withColumn("side", lit(1)).union(seen_df)
        diff_df = combined_df.groupBy("part", "version").agg(
            F.sum("side").alias("side")
        )
        changes = diff_df.where("side != 0").collect()
        if any(change["side"] < 0 or self.store != "all" for change in changes):
            return None
        return {change["part"] for change in changes}

    def loads(self, parts: Collection[str]) -> list[Commit]:
        return [commit for commit in self.writes if commit.name in parts]

    def plain_ticks(self, parts: Collection[str]) -> DataFrame:
        """Read ticks from the plain Parquet files among `parts` and add `price_date`."""
        df = create_empty_df(self.spark, SCHEMAS["price_ticks"])
        if paths := [part for part in parts if part.startswith(self.path)]:
            reader = self.spark.read.schema(SCHEMAS["price_ticks"]).options(
                **NO_GLOB_OPTIONS
            )
            if paths != [self.path]:
                reader = reader.option("basePath", self.path)
            df = reader.parquet(*paths)
        return df.select("*", price_date())

    def ticks(self, parts: Collection[str]) -> DataFrame:
        df = self.plain_ticks(parts)
        commits = self.loads(parts)
        return df.union(self.table.read(commits).select(*df.columns)) if commits else df
