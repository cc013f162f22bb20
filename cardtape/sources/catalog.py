"""Date-partitioned and key-bucketed tables registered in the Spark catalog.

These are external tables. Each write goes to a new folder and then updates the catalog location,
so files are never overwritten. Each output folder has its own namespace. If the catalog is missing
a table or has missed a write, it is synced the next time the table is used.
"""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardtape.functions.times import is_on_days
from cardtape.session import run_concurrently
from cardtape.sources import files
from cardtape.sources.tables import (
    WriteValidator,
    Commit,
    Table,
    CommitStore,
    create_empty_df,
)

# Number of buckets in a keyed table; defaults to the number of shuffle partitions. Changing it
# causes a one-time shuffle of the table on the next merge.
BUCKETS_SETTING = "spark.cardtape.keyBuckets"

_LAST_WRITE_PROPERTY = "cardtape.lastWrite"


class PartitionedTable(CommitStore):
    """A catalog table whose first partition column is `price_date`."""

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given days (all by default). Other partitions are pruned without listing."""
        if not (commits := self.commits()):
            return create_empty_df(self.spark, self.schema)
        df = self.spark.table(self._register(commits))
        return df if days is None else df.where(is_on_days(days))

    def replace_days(
        self,
        df: DataFrame,
        days: Iterable[date],
        label: str = "",
        validator: WriteValidator | None = None,
        meanwhile: Iterable[Callable[[], object]] = (),
    ) -> None:
        """Overwrite the partitions for `days` and for any other day present in `df`.

        Does nothing if `label` is already committed. The `meanwhile` actions run concurrently with
        the write, which is committed only after they finish.
        """
        previous_commits = self.commits()
        if commit := Commit.after(previous_commits, "days", label):
            folder = self._folder("rows", commit)
            run_concurrently(
                self.spark, [partial(self._write_rows, df, folder), *meanwhile]
            )
            if validator:
                validator(self._as_written(folder))
            for empty_partition in {f"price_date={day}" for day in days} - {
                *self._partitions(folder)
            }:
                files.make_folder(self.spark, f"{folder}/{empty_partition}")
            self._mark(commit)
            self._register([*previous_commits, commit])
            for day in self._partitions(folder):
                self._note_version(day, f"{folder}/{day}")

    def _register(self, commits: list[Commit]) -> str:
        """Sync the catalog with any unregistered commits, and return the qualified table name."""
        name = _get_catalog_name(self)
        if not self.spark.catalog.tableExists(name):
            layout_clause = f"PARTITIONED BY ({', '.join(self.partition_by)})"
            _create_table(self, name, layout_clause, f"{self.path}/rows")
        last_synced = self.spark.sql(
            f"SHOW TBLPROPERTIES {name} ('{_LAST_WRITE_PROPERTY}')"
        ).collect()[0]["value"]
        commit_names = [commit.name for commit in commits]
        if last_synced != commit_names[-1]:
            unsynced = (
                commits[commit_names.index(last_synced) + 1 :]
                if last_synced in commit_names
                else commits
            )
            folders = (self._folder("rows", commit) for commit in unsynced)
            folder_by_day = {
                day: folder for folder in folders for day in self._partitions(folder)
            }
            self._point(name, folder_by_day)
            properties = f"SET TBLPROPERTIES ('{_LAST_WRITE_PROPERTY}' = :last)"
            self.spark.sql(
                f"ALTER TABLE {name} {properties}", {"last": commit_names[-1]}
            )
        return name

    def _point(self, name: str, folder_by_day: dict[str, str]) -> None:
        """Add, relocate and drop catalog partitions so that each day matches its commit folder."""
        targets = folder_by_day
        for _ in self.partition_by[1:]:
            targets = {
                f"{parent}/{child}": folder
                for parent, folder in targets.items()
                for child in self._partitions(f"{folder}/{parent}")
            }
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        existing = {
            partition
            for (partition,) in partition_rows
            if partition.split("/")[0] in folder_by_day
        }
        if missing := sorted(targets.keys() - existing):
            # Use named parameters, as Spark mixes up many positional ones in this kind of statement.
            locations = {
                f"place_{i}": f"{targets[path]}/{path}"
                for i, path in enumerate(missing)
            }
            clauses = " ".join(
                map(
                    "{} LOCATION :{}".format,
                    map(_to_partition_spec, missing),
                    locations,
                )
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}", locations)
        for partition in existing & targets.keys():
            location = f"{targets[partition]}/{partition}"
            self.spark.sql(
                f"ALTER TABLE {name} {_to_partition_spec(partition)} SET LOCATION ?",
                [location],
            )
        if obsolete := existing - targets.keys():
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_to_partition_spec, obsolete))}"
            )

    def _partitions(self, folder: str) -> list[str]:
        return [name for name in files.list_names(self.spark, folder) if "=" in name]


class BucketedTable(Table):
    """A table that is overwritten in full, bucketed and sorted by a non-null `key`.

    A join on the key reads the buckets in place and shuffles only the other side.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        super().__init__(spark, path, schema)
        self.key = key

    @property
    def buckets(self) -> int:
        conf = self.spark.conf
        return int(conf.get(BUCKETS_SETTING, conf.get("spark.sql.shuffle.partitions")))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by the key to match the table's bucketing."""
        return df.repartition(self.buckets, self.key)

    def read_buckets(self, commit: Commit) -> DataFrame:
        """Read the table at the given commit, with one partition per bucket."""
        folder = self._folder("rows", commit)
        name = f"{_get_catalog_name(self)}_in_{self.buckets}"
        if not files.exists(self.spark, f"{folder}/_buckets_{self.buckets}"):
            return self.deal(self.read([commit]))
        layout_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS"
        _create_table(self, name, layout_clause, folder)
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION ?", [folder])
        return self.spark.table(name)

    def _write_rows(self, df: DataFrame, folder: str) -> None:
        """Write via a temporary table, since Spark supports bucketing only with `saveAsTable`."""
        _create_namespace(self)
        temp_table = f"{_get_catalog_name(self)}_{uuid4().hex}"
        writer = df.write.bucketBy(self.buckets, self.key).sortBy(self.key)
        writer.saveAsTable(temp_table, "parquet", path=folder)
        self.spark.sql(f"DROP TABLE {temp_table}")
        files.create_marker(self.spark, f"{folder}/_buckets_{self.buckets}")


def _get_catalog_name(table: CommitStore) -> str:
    parent_dir, _, name = table.path.rpartition("/")
    return f"cardtape_{sha256(parent_dir.encode()).hexdigest()[:12]}.{name}"


def _create_namespace(table: CommitStore) -> None:
    namespace = _get_catalog_name(table).partition(".")[0]
    parent_dir = table.path.rpartition("/")[0]
    table.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION ?", [parent_dir]
    )


def _create_table(
    table: CommitStore, name: str, layout_clause: str, folder: str
) -> None:
    _create_namespace(table)
    definition = f"({table.schema}) USING parquet {layout_clause} LOCATION ?"
    table.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}", [folder])


def _to_partition_spec(partition: str) -> str:
    """Convert a partition path, such as `price_date=2024-10-01`, to a SQL partition spec."""
    values = (
        "{} = '{}'".format(*segment.split("=")) for segment in partition.split("/")
    )
    return f"PARTITION ({', '.join(values)})"
