"""Test helpers for building input tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardtape.definitions import load_definition
from cardtape.jobs import JOBS
from cardtape.market import STATS
from cardtape.operators.skew import HOT_ROWS_SETTING
from cardtape.sources import files
from cardtape.sources.schemas import SCHEMAS

PRICE_HEADER = ",".join(["name", "rating", "price", *STATS, "dttm_price"])
TYPE_HEADER = ",".join(["name", "rating", *STATS, "player_type"])
CHALLENGE_HEADER = "Player Name,Rating,Description,Total Challenges,Expires In,Price,SBC Link,dttm_scraped,Type"
SEGMENT_HEADER = "sbc_link,scrape_timestamp,segment_name,reward,requirements"

# Lower the hot-key threshold so that small tables exercise the skew-handling code paths.
LOW_SKEW_THRESHOLD_SETTINGS = {HOT_ROWS_SETTING: "20"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def tick(
    time: str, price, card: str = "a", rating: int = 84, loaded: str | None = None
) -> dict:
    return {
        "p_oid": card,
        "rating": rating,
        "price": None if price is None else Decimal(str(price)),
        "dttm_price": at(time),
        "loaded_at": at(loaded or time),
    }


def card(
    p_oid: str, stats, name: str | None = "a", position: str | None = "CM"
) -> dict:
    return {
        "p_oid": p_oid,
        "card_name": name,
        "card_position": position,
        **dict(zip(STATS, stats)),
    }


def make_landing_file(name: str, *lines: str, when: str = "2024-11-01") -> dict:
    return {"file_name": name, "landed_at": at(when), "file_text": "\n".join(lines)}


def make_price_file(
    name: str, *prices: str, day: str = "2024-09-27", when: str = "2024-11-01"
) -> dict:
    records = (f"ada,84,{price},80,71,82,83,64,075,{day} 00:00:12" for price in prices)
    return make_landing_file(
        f"card_prices_{name}.csv", PRICE_HEADER, *records, when=when
    )


def write_landing_files(landing_dir: Path, *landing_files: dict) -> str:
    """Write files to a landing directory on disk and return its path."""
    landing_dir.mkdir(exist_ok=True)
    for file in landing_files:
        (landing_dir / file["file_name"]).write_bytes(file["file_text"].encode())
    return str(landing_dir)


def add_rows(data_dir: Path, table: str, rows: list[dict]) -> str:
    """Append rows to a table in data_dir as a new Parquet file; omitted columns are null."""
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{uuid4().hex}.parquet"
    )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def query(data_dir: str, text: str) -> pa.Table:
    """Run DuckDB SQL over the tables in data_dir."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(text).to_arrow_table()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    if actual == expected:
        return
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    expected = query(data_dir, load_definition(name))
    assert result.schema.names == expected.schema.names
    assert_same_rows(collect_rows(result), collect_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_requested_jobs(
    request, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Run the jobs that tests using this fixture are parametrized with; return futures by name.

    Jobs on small tables spend most of their time waiting, so several run concurrently.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = [item.callspec.params["name"] for item in test_items]

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(table: str) -> AbstractContextManager:
    """Simulate a crash after rows are written to this table but before they are committed."""
    create_marker = files.create_marker

    def create_marker_or_crash(spark, path: str) -> None:
        if f"/{table}/_commits/" in path:
            raise SimulatedCrash(table)
        create_marker(spark, path)

    return patch.object(files, "create_marker", create_marker_or_crash)


def get_last_written_days(table: Path) -> list[str]:
    """Return the price_date partition values in a table's latest write."""
    latest_dir = max((table / "rows").iterdir())
    return sorted(
        partition.name.removeprefix("price_date=")
        for partition in latest_dir.glob("price_date=*")
    )


def get_last_ranked_days(index_dir: Path) -> list[str]:
    """Return the days whose buckets were computed in a stored index's latest revision."""
    latest_dir = max((index_dir / "rows").iterdir())
    buckets = pq.read_table(
        latest_dir, filters=[("revision", "=", int(latest_dir.name[7:16]))]
    )
    return sorted({str(start.date()) for start in buckets["rounded_date"].to_pylist()})


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Run a query and sum the output rows of the file scans that read the given column."""
    df.collect()

    def sum_scan_rows(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            reads_column = column in list(plan.requiredSchema().fieldNames())
            return reads_column * plan.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_rows(
                plan.executedPlan() if node_type.startswith("Adaptive") else plan.plan()
            )
        return sum(
            sum_scan_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


def corrupt_files(paths: Iterable[Path]) -> None:
    """Overwrite files with invalid bytes so that reads fail, preserving size and timestamps."""
    file_stats = [(path, path.stat()) for path in paths]
    assert file_stats
    for path, original_stat in file_stats:
        path.write_bytes(b"?" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted


def _sort_key(row: tuple) -> list:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    exact_values = [None if isinstance(value, float) else value for value in row]
    return [(value is not None, value) for value in (*exact_values, *row)]
