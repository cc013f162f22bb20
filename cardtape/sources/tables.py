"""Parquet tables with atomic commits.

Plain Parquet has no transactions, so each write goes to a new folder and is committed by creating
a marker file. A failed job leaves an uncommitted folder that readers ignore. Readers scan whole
folders, with no merge-on-read. Each table must have only one writer at a time.

    <table>/rows/commit=<name>/          the data files of one commit
    <table>/<attachment>/commit=<name>/  sidecar data committed with them, such as rejected input
    <table>/_commits/<name>              the commit marker
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cardtape.session import estimate_size_bytes, run_concurrently
from cardtape.sources import files
from cardtape.sources.tallies import content_digest, observe_metrics

# Number of superseded table versions that a running job retains for in-flight readers.
# A job deletes only older versions it wrote itself; versions from earlier runs are always kept.
RETAINED_VERSIONS_SETTING = "spark.cardtape.keptVersions"
_DEFAULT_RETAINED_VERSIONS = "10"

# Row group size for sorted tables, which is the minimum a lookup has to read from a file.
ROW_GROUP_SETTING = "spark.cardtape.rowGroupBytes"
_DEFAULT_ROW_GROUP_BYTES = str(8 * 2**20)

_SMALL_WRITE_BYTES = 32 * 2**20

Attachments = Mapping[str, DataFrame]
WriteValidator = Callable[[DataFrame], None]


class Commit(NamedTuple):
    """A committed write. `label` serves as its idempotency key."""

    number: str
    kind: str
    attempt: str
    label: str

    @property
    def name(self) -> str:
        return "_".join(self)

    @classmethod
    def after(
        cls, earlier: Sequence["Commit"], kind: str, label: str
    ) -> "Commit | None":
        """Return the next commit, or None if `label` is set and has already been committed."""
        if label and any(commit.label == label for commit in earlier):
            return None
        return cls(f"{len(earlier):09d}", kind, uuid4().hex[:8], label)


class CommitStore:
    """A folder of commits and their marker files.

    Rows are sorted by `sort_by` within each file, so that a filter on those columns skips most
    row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self._own_versions: dict[str, list[str]] = {}

    def commits(self) -> list[Commit]:
        names = files.list_names(self.spark, f"{self.path}/_commits")
        return [Commit(*name.split("_", 3)) for name in names if name[0].isdigit()]

    def _write_rows(self, df: DataFrame, folder: str) -> None:
        options = {}
        if self.partition_by:
            df = _repartition_for_write(df, self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            row_group_bytes = self.spark.conf.get(
                ROW_GROUP_SETTING, _DEFAULT_ROW_GROUP_BYTES
            )
            options["parquet.block.size"] = row_group_bytes
        df.write.options(**options).parquet(folder, partitionBy=self.partition_by)

    def _mark(self, commit: Commit) -> None:
        files.create_marker(self.spark, f"{self.path}/_commits/{commit.name}")

    def _note_version(self, key: str, version_dir: str) -> None:
        """Track a new version of `key` and delete this job's versions past the retention limit."""
        versions = self._own_versions.setdefault(key, [])
        versions.append(version_dir)
        retention = int(
            self.spark.conf.get(RETAINED_VERSIONS_SETTING, _DEFAULT_RETAINED_VERSIONS)
        )
        while len(versions) > 1 + retention:
            files.remove(self.spark, versions.pop(0))

    def _folder(self, subdir: str, commit: Commit) -> str:
        return f"{self.path}/{subdir}/commit={commit.name}"

    def _as_written(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)


class Table(CommitStore):
    """A table that supports appends and full overwrites.

    A labelled write is a no-op if that label has already been committed. The `check` callback
    validates the written rows and may raise to abort the commit.

    Appends are staged and moved under `rows` only after their marker exists, so a file stream
    can read that folder without ever seeing uncommitted data.
    """

    def commits(self) -> list[Commit]:
        commits = super().commits()
        if commits and commits[-1].kind == "append":
            self._reveal(commits[-1])
        return commits

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits, defaulting to the last overwrite and all later appends."""
        commits = _get_active_commits(self.commits()) if commits is None else commits
        return self._scan("rows", self.schema, commits)

    def read_attachment(
        self, name: str, schema: str, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read the named attachment from the given commits, defaulting to all that have it."""
        if commits is None:
            folders = set(files.list_names(self.spark, f"{self.path}/{name}"))
            commits = [
                commit
                for commit in self.commits()
                if f"commit={commit.name}" in folders
            ]
        return self._scan(name, schema, commits)

    def has_attachment(self, name: str, commit: Commit) -> bool:
        return files.exists(self.spark, self._folder(name, commit))

    def append(
        self,
        df: DataFrame,
        label: str = "",
        attachments: Attachments | None = None,
        check: WriteValidator | None = None,
        earlier: Sequence[Commit] | None = None,
    ) -> Commit | None:
        """Append rows. Pass freshly listed commits as `earlier` to avoid listing them again."""
        if commit := Commit.after(
            self.commits() if earlier is None else earlier, "append", label
        ):
            self._write(commit, self._staged(commit), df, attachments, check)
            self._mark(commit)
            self._reveal(commit)
        return commit

    def append_once(self, df: DataFrame, run_id: str) -> int:
        """Append `df` unless this run already committed identical rows. Return its row count."""
        earlier = self.commits()
        pending_commit = Commit.after(earlier, "append", "")
        df, get_metrics = observe_metrics(
            df, content=content_digest(df), count=count("*")
        )
        self._write_rows(df, self._staged(pending_commit))
        metrics = get_metrics()
        commit = pending_commit._replace(label=f"{run_id}-{metrics['content']}")
        if Commit.after(earlier, commit.kind, commit.label):
            self._mark(commit)
            self._reveal(commit)
        else:
            files.remove(self.spark, self._staged(pending_commit))
        return metrics["count"]

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        attachments: Attachments | None = None,
        check: WriteValidator | None = None,
        earlier: Sequence[Commit] | None = None,
    ) -> Commit | None:
        if commit := Commit.after(
            self.commits() if earlier is None else earlier, "replace", label
        ):
            self._write(commit, self._folder("rows", commit), df, attachments, check)
            self._mark(commit)
            self._note_version("rows", self._folder("rows", commit))
        return commit

    def location(self) -> str:
        """Return the data folder of the latest commit."""
        return self._folder("rows", self.commits()[-1])

    def _write(
        self,
        commit: Commit,
        folder: str,
        df: DataFrame,
        attachments: Attachments | None,
        check: WriteValidator | None,
    ) -> None:
        writes = [partial(self._write_rows, df, folder)]
        for name, attachment_df in (attachments or {}).items():
            writes.append(
                partial(attachment_df.write.parquet, self._folder(name, commit))
            )
        run_concurrently(df.sparkSession, writes)
        if check:
            check(self._as_written(folder))

    def _staged(self, commit: Commit) -> str:
        return f"{self.path}/_staged/{commit.number}_{commit.attempt}"

    def _reveal(self, commit: Commit) -> None:
        """Publish a committed append from staging, unless its writer or a reader already has."""
        if files.exists(self.spark, staging_dir := self._staged(commit)):
            try:
                files.move(self.spark, staging_dir, self._folder("rows", commit))
            except Exception:
                if files.exists(self.spark, staging_dir):
                    raise

    def _scan(self, subdir: str, schema: str, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(f"{schema}, commit string")
        folders = (self._folder(subdir, commit) for commit in commits)
        return (
            reader.option("basePath", f"{self.path}/{subdir}")
            .parquet(*folders)
            .drop("commit")
        )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    # LIMIT 0 lets the optimizer eliminate joins and unions with this empty relation.
    return spark.sql("SELECT inline(array(from_json(NULL, ?))) LIMIT 0", [schema])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    conditions = [col(f"kept.{key}").eqNullSafe(col(f"other.{key}")) for key in keys]
    return left.alias("kept").join(right.alias("other"), conditions, how)


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition to avoid small files while splitting skewed partitions across tasks.

    Small writes have no oversized partitions and are dominated by file-open overhead. Rebalancing
    would coalesce them into one task, so their partitions are spread across all cores instead.
    """
    if estimate_size_bytes(df) > _SMALL_WRITE_BYTES:
        return df.hint("rebalance", *partition_by)
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_by
    )


def _get_active_commits(commits: Sequence[Commit]) -> Sequence[Commit]:
    replace_indices = [
        i for i, commit in enumerate(commits) if commit.kind == "replace"
    ]
    return commits[max(replace_indices, default=0) :]
