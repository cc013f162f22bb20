"""Read and write CSV with headers, and publish extracts under a fixed name."""

import re
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from cardtape.functions.times import STAMP_FORMAT, to_utc, format_run_stamp
from cardtape.session import set_utc_timezone
from cardtape.sources import files

# RFC 4180: quotes are doubled, backslashes are literal and values are not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

_PUBLISHED_MARKER_PREFIX = "_published_"


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV with a header, as strings if there is no schema. Fail on a bad header or value."""
    set_utc_timezone(spark)
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", **options: int
) -> None:
    """Write CSV part files with headers. Arrays, maps and structs are serialized as JSON."""
    nested_columns = (
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct"))
    )
    serialized_df = df.withColumns(
        {name: to_json(f"`{name}`") for name in nested_columns}
    )
    serialized_df.write.options(**_CSV_OPTIONS, **options).csv(path, mode)


class Extract:
    """A folder of CSV part files at `<folder>/<name>.csv`, fully replaced on each publish.

    A new version is staged and moved into place once complete, so a failed export leaves the
    previous version intact. The replaced version is kept under `_replaced`, and reads fall back
    to it if a job was killed between moving it out and moving the new one in.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        if not name.isidentifier():
            raise ValueError(
                f"an extract's name must be a plain identifier, not {name!r}"
            )
        self.spark = spark
        self.folder = folder
        self.name = name
        self.path = f"{folder}/{name}.csv"

    def read(self, schema: str | None = None) -> DataFrame:
        return read_csv(self.spark, self._current(), schema)

    def published_at(self) -> datetime | None:
        """Return the publish timestamp of the current version, or None if there is none."""
        for name in files.list_names(self.spark, self._current()):
            if name.startswith(_PUBLISHED_MARKER_PREFIX):
                return to_utc(
                    datetime.strptime(
                        name.removeprefix(_PUBLISHED_MARKER_PREFIX), STAMP_FORMAT
                    )
                )
        return None

    def is_fresh(self, as_of: datetime, max_age: timedelta) -> bool:
        """Return whether the extract was published less than `max_age` before `as_of`."""
        published_at = self.published_at()
        return (
            published_at is not None
            and timedelta(0) <= to_utc(as_of) - published_at < max_age
        )

    def publish(self, df: DataFrame, as_of: datetime) -> None:
        self.release(self.stage(df, as_of))

    def stage(self, df: DataFrame, as_of: datetime) -> str:
        """Write a new version to the staging folder, hidden from readers, and return its name."""
        version = f"{self.name}_{format_run_stamp(as_of)}_{uuid4().hex[:8]}"
        staging_path = f"{self.folder}/_staged/{version}"
        write_csv(df, staging_path)
        files.create_marker(
            self.spark,
            f"{staging_path}/{_PUBLISHED_MARKER_PREFIX}{format_run_stamp(as_of)}",
        )
        return version

    def release(self, version: str) -> None:
        """Promote a staged version to replace the current one."""
        staging_path, backup_path = self._places(version)
        if files.exists(self.spark, current_path := self._current()):
            files.move(self.spark, current_path, backup_path)
        try:
            files.move(self.spark, staging_path, self.path)
        except Exception:
            self._restore(backup_path)
            raise

    def recall(self, version: str) -> None:
        """Roll back the release of the current version."""
        staging_path, backup_path = self._places(version)
        files.move(self.spark, self.path, staging_path)
        self._restore(backup_path)

    def _restore(self, backup_path: str) -> None:
        if files.exists(self.spark, backup_path):
            files.move(self.spark, backup_path, self.path)

    def _places(self, version: str) -> tuple[str, str]:
        """Return a version's staging path and the backup path for the version it replaces."""
        return f"{self.folder}/_staged/{version}", f"{self.folder}/_replaced/{version}"

    def _current(self) -> str:
        if not files.exists(self.spark, self.path):
            for version in files.list_names(self.spark, f"{self.folder}/_staged"):
                backup_path = self._places(version)[1]
                matches_extract = re.fullmatch(
                    rf"{self.name}_\d{{8}}_\d{{6}}_\w{{8}}", version
                )
                if matches_extract and files.exists(self.spark, backup_path):
                    return backup_path
        return self.path
