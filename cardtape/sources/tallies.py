"""Collect metrics during a write, without running a separate Spark job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, xxhash64


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a function that fetches its metrics after an action.

    There must be no shuffle between the observation and the write: Spark counts retried tasks
    exactly once only in a job's final stage.
    """
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]

    def get_metrics() -> dict:
        # A plan that is known to be empty may be optimized away along with its observation.
        if not observation._jo.getRow().length():
            return df.limit(0).agg(*metric_exprs).first().asDict()
        return observation.get

    return df.observe(observation, *metric_exprs), get_metrics


def content_digest(df: DataFrame) -> Column:
    """Return an order-independent checksum aggregate built from the row count and row hashes."""
    columns = [col(f"`{name}`") for name in df.columns]
    # xxhash64 skips nulls, so include null flags to distinguish which column holds a value.
    hash_sum = F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)"))
    return concat_ws("x", count("*"), F.abs(hash_sum))
