"""Spark session configuration and helpers."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh compiles more classes than the default cache holds, and streams reuse theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing two months of daily partitions sequentially is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # Late ticks must not be dropped, so monitor state never expires and must stay off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the library's defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("cardtape")
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def set_utc_timezone(spark: SparkSession) -> None:
    """Set the session time zone to UTC, so dates and CSV timestamps match stored timestamps."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(table: DataFrame) -> bool:
    """Tell whether a table's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently to keep the cluster busy.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
