"""Batch and streaming readers for the input tables of a data folder.

A table is the Parquet file or folder `<data_dir>/<table>.parquet`. The loaders' output folder is
also a valid data folder, so reports can run on loaded data. If a folder has both, loaded ticks and
segments are unioned with the Parquet rows. Upserted tables are seeded from the Parquet rows and
therefore supersede them.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cardtape.functions.times import price_date
from cardtape.session import set_utc_timezone
from cardtape.sources import files
from cardtape.sources.schemas import PRIMARY_KEYS, SCHEMAS
from cardtape.sources.warehouse import Warehouse

# Maximum input size per micro-batch while a stream catches up on a backlog.
BATCH_SIZE_SETTING = "spark.cardtape.stream.maxBytesPerTrigger"
_DEFAULT_BATCH_SIZE = str(256 * 2**30)

# Which ticks reports read: `all`, or the folder's `live`, `compacted` or `imported` store.
HISTORY_SETTING = "spark.cardtape.history"

# Disable glob expansion so that paths containing brackets or asterisks are read literally.
NO_GLOB_OPTIONS = {"__globPaths__": "false"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps without a time zone are treated as UTC."""
    return _require_table(spark, data_dir, name).drop("price_date")


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_ticks")


def read_dated_ticks(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Read ticks with `price_date`, which enables partition pruning on a loaded history.

    `store` overrides `HISTORY_SETTING`.
    """
    return _require_table(spark, data_dir, "price_ticks", store)


def read_parquet_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read only `<name>.parquet`, or return None if it does not exist."""
    set_utc_timezone(spark)
    path = f"{data_dir}/{name}.parquet"
    return (
        spark.read.schema(SCHEMAS[name]).parquet(path)
        if files.exists(spark, path)
        else None
    )


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register the folder's tables and stored reports as temp views. Ticks include `price_date`."""
    tables = {name: _find_table(spark, data_dir, name) for name in SCHEMAS}
    for name, df in (tables | Warehouse(spark, data_dir).stored_reports()).items():
        if df is not None:
            df.createOrReplaceTempView(name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` as a stream: existing files first, then new files as they arrive."""
    _require_table(spark, data_dir, name, "all")
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **get_file_stream_options(spark)
    )
    # The file source accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks from the folder's Parquet table and its committed loads."""
    table = Warehouse(spark, data_dir).loaded_table("price_ticks")
    reader = spark.readStream.schema(SCHEMAS["price_ticks"]).options(
        **get_file_stream_options(spark)
    )
    loaded_df = reader.parquet(f"{table.path}/rows/commit=*", recursiveFileLookup=True)
    return stream_table(spark, data_dir, "price_ticks").unionByName(loaded_df)


def resolve_history_store(spark: SparkSession, store: str | None = None) -> str:
    return store or spark.conf.get(HISTORY_SETTING, "all")


def get_file_stream_options(spark: SparkSession) -> dict[str, str]:
    return {
        "maxBytesPerTrigger": spark.conf.get(BATCH_SIZE_SETTING, _DEFAULT_BATCH_SIZE),
        # By default, Spark ignores files more than a week older than the newest it has seen.
        "maxFileAge": "36500d",
    }


def _require_table(
    spark: SparkSession, data_dir: str, name: str, store: str | None = None
) -> DataFrame:
    df = _find_table(spark, data_dir, name, store)
    if df is None:
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return df


def _find_table(
    spark: SparkSession, data_dir: str, name: str, store: str | None = None
) -> DataFrame | None:
    warehouse = Warehouse(spark, data_dir)
    columns = StructType.fromDDL(SCHEMAS[name]).names
    parquet_df = read_parquet_table(spark, data_dir, name)
    dfs = [] if parquet_df is None else [parquet_df]
    if name == "price_ticks":
        columns.append("price_date")
        if (store := resolve_history_store(spark, store)) != "all":
            return _read_tick_store(warehouse, store).select(*columns)
        dfs = [df.select("*", price_date()) for df in dfs]
    table = warehouse.loaded_table(name)
    if table.commits():
        dfs = [table.read().select(*columns), *([] if name in PRIMARY_KEYS else dfs)]
    return reduce(DataFrame.unionByName, dfs) if dfs else None


def _read_tick_store(warehouse: Warehouse, store: str) -> DataFrame:
    table = warehouse.history(store)
    if not table.commits():
        raise FileNotFoundError(f"{warehouse.root} holds no {store} ticks")
    return (
        table.read().where(col("store_name") == "live")
        if store == "live"
        else table.read()
    )
