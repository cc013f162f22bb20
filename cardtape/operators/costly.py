"""Helpers for CPU-bound steps, where parsing a row costs more than shuffling it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def ensure_min_parallelism(
    df: DataFrame, partition_key: str, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition `df` if its scan has fewer partitions than cores; otherwise return it unchanged.

    HTML and CSV compress so well that a single input split can hold most of the parsing work. If
    `df` has already been shuffled, pass its original scan as `source_df` to check that instead.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if source_df is None else source_df).rdd.getNumPartitions()
    return (
        df.repartition(parallelism, partition_key)
        if num_partitions < parallelism
        else df
    )


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like `withColumns`, but evaluate them only once per row.

    Predicate pushdown would inline a column's expression into downstream filters, once per
    reference. A generator acts as an optimizer barrier, even if it yields a single row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = (name for name in df.columns if name not in columns)
    return df.select(*passthrough_cols, inline(array(values)))
