"""The landing zone, where collectors write CSV files for the loaders to ingest."""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count, islice
from typing import NamedTuple, Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    replace,
    substr,
    unix_micros,
    url_decode,
    xxhash64,
)

from cardtape.functions.times import format_run_stamp
from cardtape.session import set_utc_timezone
from cardtape.sources import files
from cardtape.sources.extracts import read_csv, write_csv
from cardtape.sources.inputs import (
    NO_GLOB_OPTIONS,
    get_file_stream_options,
    read_table,
    stream_table,
)
from cardtape.sources.layouts import Layout
from cardtape.sources.scratch import materialize
from cardtape.sources.tables import null_safe_join
from cardtape.sources.tallies import content_digest, observe_metrics

_log = logging.getLogger(__name__)

# Each file is validated by a single task, so collectors keep their files small.
_RECORDS_PER_FILE = 50_000

# A larger backlog in a folder is read, loaded and archived in multiple batches.
_FILES_PER_BATCH = 100_000
_MAX_CONCURRENT_MOVES = 16

# Emptied run folders are kept here as a record that their rows have already landed.
_ARCHIVED_RUNS_DIR = "_retired"

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

_FOLDER_OPTIONS = {
    "recursiveFileLookup": "true",
    # Hadoop's checksummed local file system cannot open files whose names contain a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Accepted names for a manifest's link column: the table column and the CSV header.
_LINK_COLUMNS = ("sbc_link", "SBC Link")


class LandingResult(NamedTuple):
    """A run's output folder, record count and number of records that will fail validation."""

    folder: str
    records: int
    refused_records: int


class LandingSource(Protocol):
    """A source of files awaiting ingestion. `listed` has the same schema as `read_landing`."""

    listed: DataFrame

    def open(self, pending_df: DataFrame) -> Iterator[DataFrame]:
        """Yield batches of the listed files that are in `pending_df`, including their text."""

    def retire(self, get_processed: Callable[[], DataFrame]) -> None:
        """Archive processed deliveries so they are no longer listed, if supported and enabled."""


class TableLandingSource:
    """Landed files stored as rows of a table, or of a micro-batch read from `origin`."""

    def __init__(self, listed_df: DataFrame, origin: LandingSource | None = None):
        self.listed = listed_df
        self.origin = origin

    def open(self, pending_df: DataFrame) -> Iterator[DataFrame]:
        """Yield pending files, pruning older part files and row groups outside their name range."""
        name = col("file_name")
        mtime = unix_micros("stored_at")
        pending_df, get_metrics = observe_metrics(
            pending_df, first=F.min(name), last=F.max(name), since=F.min(mtime)
        )
        materialized_df = materialize(pending_df)
        min_name, max_name, min_mtime = map(
            get_metrics().get, ("first", "last", "since")
        )
        if min_name is not None:
            pruned_df = self.listed.where(
                name.between(min_name, max_name) & (mtime >= min_mtime)
            )
            yield pruned_df.join(
                materialized_df, ["file_name", "delivery"], "left_semi"
            )

    def retire(self, get_processed: Callable[[], DataFrame]) -> None:
        if self.origin:
            self.origin.retire(get_processed)


class FolderLandingSource:
    """A folder of landed files. Processed files are moved to `processed_dir` if it is set.

    Nothing is overwritten: a later delivery with the same name gets its delivery ID as a suffix.
    """

    def __init__(
        self, spark: SparkSession, path: str, processed_dir: str | None = None
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path).rstrip("/")
        self.processed_dir = processed_dir and files.qualify_path(spark, processed_dir)
        if f"{self.processed_dir}/".startswith(f"{self.path}/"):
            raise ValueError(
                "the folder for processed files must lie outside the landing folder"
            )
        self.listed = self._read([self.path])

    def open(self, pending_df: DataFrame) -> Iterator[DataFrame]:
        for batch in _iter_file_batches(pending_df.select("file_name")):
            yield self._read([f"{self.path}/{name}" for (name,) in batch])

    def retire(self, get_processed: Callable[[], DataFrame]) -> None:
        """Archive processed files, relisting the folder to skip any replaced since their load."""
        if not self.processed_dir:
            return
        join_keys = ["file_name", "delivery"]
        processed_df = (
            self._read([self.path])
            .select(*join_keys)
            .join(get_processed(), join_keys, "left_semi")
        )
        for batch in _iter_file_batches(processed_df):
            with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
                list(pool.map(self._move, *zip(*batch)))
            for run_name in {
                name.partition("/")[0] for name, _ in batch if "/" in name
            }:
                self._hide_emptied(run_name)

    def _read(self, paths: list[str]) -> DataFrame:
        options = {**_FOLDER_OPTIONS, **NO_GLOB_OPTIONS}
        files_df = self.spark.read.load(paths, "binaryFile", _FILE_SCHEMA, **options)
        return _as_landed_files(files_df, self.path)

    def _move(self, name: str, delivery_id: int) -> None:
        target = f"{self.processed_dir}/{name}"
        if files.exists(self.spark, target):
            target += f".{delivery_id % 2**64:016x}"
        files.move(self.spark, f"{self.path}/{name}", target)

    def _hide_emptied(self, run_name: str) -> None:
        remaining_names = files.list_names(self.spark, f"{self.path}/{run_name}")
        has_marker = any(name.startswith("_content_") for name in remaining_names)
        if has_marker and all(name.startswith(("_", ".")) for name in remaining_names):
            files.move(
                self.spark,
                f"{self.path}/{run_name}",
                f"{self.path}/{_ARCHIVED_RUNS_DIR}/{run_name}",
            )


def resolve_landing_source(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    processed_dir: str | None = None,
) -> LandingSource:
    """Return a source for `landing_dir` if given, otherwise for the `landing_files` table."""
    if landing_dir:
        return FolderLandingSource(spark, landing_dir, processed_dir)
    if processed_dir:
        raise ValueError(
            "only the files of a landing folder can be moved; give landing_dir too"
        )
    return TableLandingSource(
        _with_delivery_id(read_table(spark, data_dir, "landing_files"))
    )


def read_landing(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return one row per landed file, with `file_name`, `landed_at`, `file_text` and `delivery`.

    `delivery` is an ID that distinguishes files with the same name without reading their contents.
    `stored_at` is the modification time of the file, or of the table's part file that contains it.
    """
    return resolve_landing_source(spark, data_dir, landing_dir).listed


def stream_landing(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Stream landed files as they arrive, with the same schema as `read_landing`."""
    if landing_dir is None:
        return _with_delivery_id(stream_table(spark, data_dir, "landing_files"))
    options = {**_FOLDER_OPTIONS, **get_file_stream_options(spark)}
    files_df = spark.readStream.load(landing_dir, "binaryFile", _FILE_SCHEMA, **options)
    return _as_landed_files(files_df, landing_dir)


def select_layout_fields(
    df: DataFrame, layout: Layout, *extra_cols: Column | str
) -> DataFrame:
    """Select the layout's fields, renaming any table column names to their CSV headers."""
    headers = {field.column: field.header for field in layout.fields}
    return df.withColumnsRenamed(headers).select(*headers.values(), *extra_cols)


def write_landing(
    df: DataFrame,
    layout: Layout,
    landing_dir: str,
    run_at: datetime,
    page_col: str = "capture_id",
    order: Sequence[str] = (),
) -> LandingResult:
    """Write `df` as CSV part files to a landing folder named by dataset and run time.

    Output is staged and renamed once complete. Writing the same rows for the same run time is
    idempotent; different rows go to a numbered sibling folder. Loaders reject whole files, so
    pages with invalid records are written to separate part files; only then is the input read
    more than once. If `order` is given, loaders see the records sorted by those columns.
    """
    spark = df.sparkSession
    sort_keys = {f"place_{i}": col(name) for i, name in enumerate(order)}
    records_df = select_layout_fields(
        df.withColumns({"page": col(page_col), **sort_keys}), layout, "page", *sort_keys
    )
    is_invalid = ~layout.accepts_record()

    def write_with_metrics(part_df: DataFrame, folder: str) -> dict:
        part_df, get_metrics = observe_metrics(
            part_df.orderBy(*sort_keys) if sort_keys else part_df,
            content=content_digest(part_df),
            records=F.count("*"),
            refused=count_if(is_invalid),
        )
        write_csv(
            part_df.drop("page", *sort_keys),
            folder,
            "append",
            maxRecordsPerFile=_RECORDS_PER_FILE,
        )
        return get_metrics()

    staging_dir = f"{landing_dir}/_staged/{uuid4().hex}"
    metrics = write_with_metrics(records_df, staging_dir)
    marker = f"_content_{metrics['content']}"
    folder, is_new = _resolve_run_folder(
        spark, landing_dir, f"{layout.prefix}{format_run_stamp(run_at)}", marker
    )
    if metrics["refused"] or not is_new:
        files.remove(spark, staging_dir)
    if is_new:
        if metrics["refused"]:
            invalid_pages_df = records_df.where(is_invalid).select("page").distinct()
            for how in ("anti", "semi"):
                write_with_metrics(
                    null_safe_join(records_df, invalid_pages_df, ["page"], how),
                    staging_dir,
                )
        files.create_marker(spark, f"{staging_dir}/{marker}")
        files.move(spark, staging_dir, folder)
    _log.info(
        "%s %s: %s", "landed" if is_new else "had already landed", folder, metrics
    )
    return LandingResult(folder, metrics["records"], metrics["refused"])


def read_link_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the `sbc_link` column from a CSV or Parquet challenge manifest."""
    manifest_df = (
        read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)
    )
    for name in _LINK_COLUMNS:
        if name in manifest_df.columns:
            return manifest_df.select(col(name).alias("sbc_link"))
    raise ValueError(
        f"the manifest {path} has no link column among {manifest_df.columns}"
    )


def _resolve_run_folder(
    spark: SparkSession, landing_dir: str, run_name: str, marker: str
) -> tuple[str, bool]:
    """Return `(folder, is_new)` for the run folder containing `marker`, or the first unused one."""
    for name in (
        run_name if suffix == 1 else f"{run_name}_{suffix:04d}" for suffix in count(1)
    ):
        paths = (f"{landing_dir}/{name}", f"{landing_dir}/{_ARCHIVED_RUNS_DIR}/{name}")
        existing_paths = [path for path in paths if files.exists(spark, path)]
        if not existing_paths or files.exists(spark, f"{existing_paths[0]}/{marker}"):
            return paths[0], not existing_paths


def _iter_file_batches(files_df: DataFrame) -> Iterator[list]:
    rows = files_df.toLocalIterator()
    while batch := list(islice(rows, _FILES_PER_BATCH)):
        yield batch


def _with_delivery_id(landed_df: DataFrame) -> DataFrame:
    delivery_id = xxhash64("file_name", "landed_at").alias("delivery")
    return landed_df.select("*", delivery_id, _stored_at_column())


def _stored_at_column() -> Column:
    return col("_metadata.file_modification_time").alias("stored_at")


def _as_landed_files(files_df: DataFrame, landing_dir: str) -> DataFrame:
    """Map files to the landing schema, naming each by relative path to include its run name."""
    spark = files_df.sparkSession
    set_utc_timezone(spark)
    root = files.qualify_path(spark, landing_dir).rstrip("/")
    # A filter on the metadata path, unlike one on `path`, prunes files without opening them.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    name = substr(path, lit(len(root) + 2))
    delivery_id = xxhash64(
        name, "_metadata.file_size", "_metadata.file_modification_time"
    )
    return files_df.select(
        name.alias("file_name"),
        col("modificationTime").alias("landed_at"),
        col("content").cast("string").alias("file_text"),
        delivery_id.alias("delivery"),
        _stored_at_column(),
    )
