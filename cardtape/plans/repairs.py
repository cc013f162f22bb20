"""Repair rejected files and redeliver them under their original names.

Repairs read from the quarantine table, which holds every raw record of a rejected file, so the
original file is never reopened or modified. Repaired deliveries are stored as rows of a table next
to the loader's target table, and the regular loader ingests them like any other landing table.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cardtape.functions.times import timestamp_literal
from cardtape.operators import landing
from cardtape.plans.loaders import Loader
from cardtape.sources.landing import TableLandingSource
from cardtape.sources.schemas import SCHEMAS
from cardtape.sources.scratch import cached
from cardtape.sources.tables import Table

_SCHEMA = f"{SCHEMAS['landing_files']}, delivery bigint, repaired_delivery bigint"


class FileRepairs:
    """Repairs and reloads the rejected files of one loader."""

    def __init__(self, loader: Loader):
        self.loader = loader
        self.table = Table(loader.table.spark, f"{loader.table.path}_repairs", _SCHEMA)

    def reload(self, as_of: datetime) -> None:
        """Redeliver the repairable files, then load all pending repaired files."""
        self.deliver(as_of)
        if self.table.commits():
            repaired = self.table.read().drop("repaired_delivery")
            self.loader.drain(
                TableLandingSource(repaired.withColumn("stored_at", col("landed_at")))
            )

    def deliver(self, as_of: datetime) -> None:
        """Repair each file whose latest delivery was rejected for bad records, once per delivery.

        A file with an invalid header stays rejected, because its fields cannot be interpreted.
        """
        latest = max_by(struct("delivery", "status"), "drain_no").alias("latest")
        latest_per_file = self.loader.processed_files().groupBy("file_name").agg(latest)
        rejected = latest_per_file.select("latest.*").where(
            col("status") == "bad_record"
        )
        already_repaired = self.table.read().select(
            col("repaired_delivery").alias("delivery")
        )
        with cached(
            rejected.join(already_repaired, "delivery", "left_anti")
        ) as pending:
            if pending.isEmpty():
                return
            records = self.loader.quarantine().join(pending, "delivery", "left_semi")
            repaired = landing.rebuild_clean_files(records, "delivery").select(
                "file_name",
                timestamp_literal(as_of).alias("landed_at"),
                "file_text",
                xxhash64("delivery").alias("delivery"),
                col("delivery").alias("repaired_delivery"),
            )
            self.table.append(repaired)


def build_delivery_report(loader: Loader) -> DataFrame:
    """Return each processed price file's status with its loaded tick count and price sum."""
    loaded = loader.table.read().groupBy("file_name", lit("loaded").alias("status"))
    loaded = loaded.agg(count("*").alias("ticks"), F.sum("price").alias("price_sum"))
    status = col("status")
    load_status = when(status == "sound", "loaded").when(status == "empty", "empty")
    log = loader.processed_files().withColumn(
        "status", load_status.otherwise("rejected")
    )
    return log.join(loaded, ["file_name", "status"], "left").select(
        "file_name",
        "drain_no",
        "status",
        "records",
        zeroifnull("ticks").alias("ticks"),
        "price_sum",
    )
