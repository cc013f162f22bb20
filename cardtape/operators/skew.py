"""Detection of hot keys, which have too many rows for one task, and skew-tolerant joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from cardtape.session import can_broadcast

# Groups with at most this many rows are never split, regardless of their share of the table.
HOT_ROWS_SETTING = "spark.cardtape.hotGroupMinRows"
_DEFAULT_HOT_ROWS = "50000"

# Target rows per task for operations that buffer all their input, such as a sort.
TASK_ROWS_SETTING = "spark.cardtape.rowsPerTask"
_DEFAULT_TASK_ROWS = "500000"


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join `df` to a stored lookup table that has one row per join key.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, except for
    rows with hot keys, which are broadcast-joined to their few matching lookup rows.
    """
    keys = list(keys)
    if can_broadcast(table):
        return df.join(broadcast(table), keys, how)
    is_hot = _hot_key_predicate(df, keys)
    if is_hot is None:
        return df.join(table, keys, how)
    hot_joined = df.where(is_hot).join(broadcast(table.where(is_hot)), keys, how)
    return df.where(~is_hot).join(table, keys, how).unionByName(hot_joined)


def split_hot_groups(
    df: DataFrame, keys: Sequence[Column | str], row_count: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and hot groups. The latter is None if no group is hot.

    Given `row_count`, a group is also hot if it is too large for a `repartition_by_size` task.
    """
    is_hot = _hot_key_predicate(df, keys, row_count)
    return (df, None) if is_hot is None else (df.where(~is_hot), df.where(is_hot))


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition up to `row_count` rows by key, scaling task count rather than task size.

    Adaptive execution cannot do this for a window or an aggregate. It only coalesces their
    partitions, and uses compressed size, which is a poor estimate of in-memory size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, _required_task_count(df, row_count)), *keys)


def target_partition_count(df: DataFrame, row_count: int) -> int:
    """Return the session's shuffle partition count, or more if `row_count` rows require it."""
    return max(shuffle_partitions(df), _required_task_count(df, row_count))


def hot_group_min_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_ROWS_SETTING, _DEFAULT_HOT_ROWS))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _required_task_count(df: DataFrame, row_count: int) -> int:
    return math.ceil(
        row_count / int(df.sparkSession.conf.get(TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS))
    )


def _hot_key_predicate(
    df: DataFrame, keys: Sequence[Column | str], row_count: int | None = None
) -> Column | None:
    """Build a predicate for keys too large for one shuffle partition, or None if there are none.

    There are fewer such keys than partitions, which bounds the list collected to the driver.
    Keys are counted by hash; a collision only causes a regular key to be treated as hot.
    """
    partition_count = target_partition_count(df, row_count or 0)
    key_hash = xxhash64(*keys)
    key_counts = df.groupBy(key_hash).count()
    candidates = key_counts.where(col("count") > hot_group_min_rows(df))
    top_counts = candidates.orderBy(desc("count")).take(partition_count)
    if top_counts and row_count is None:
        row_count = df.count()
    hot_hashes = [
        hash_value
        for hash_value, count in top_counts
        if count * partition_count > row_count
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
