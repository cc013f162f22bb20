"""Joins, running totals and sampling that tolerate skew, such as a key with a third of the rows."""

from collections.abc import Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cardtape.operators.skew import join_lookup, shuffle_partitions
from cardtape.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_LABELS = 1_000

# Only the largest groups are salted. Any other group holds at most 1 / `_SALTED_GROUPS` of the rows.
_SALTED_GROUPS = 100_000
_ROWS_PER_SALT = 32


def private_name(stem: str) -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"{stem}_{uuid4().hex}"


def join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a narrow, materialized lookup table.

    Text is expensive to shuffle, so the lookup table is counted and broadcast if it has at most
    `MAX_BROADCAST_ROWS` rows. Larger tables use a shuffle join that handles hot keys separately.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(keys), how)
    return join_lookup(df, lookup_df, keys, how)


def join_to_groups(
    members_df: DataFrame, groups_df: DataFrame, key: str, member_col: str
) -> DataFrame:
    """Inner join on `key` to a narrow, materialized group table whose `size` is the member count.

    Uses a broadcast join for up to `MAX_BROADCAST_ROWS` groups, and a salted join otherwise.
    """
    if groups_df.count() <= MAX_BROADCAST_ROWS:
        return members_df.join(broadcast(groups_df), key)
    return salted_join(members_df, groups_df, groups_df, key, member_col)


def salted_join(
    members_df: DataFrame,
    table: DataFrame,
    sizes_df: DataFrame,
    key: str,
    member_col: str,
) -> DataFrame:
    """Inner join to a table of any size with one row per `key`, salting hot keys.

    `sizes_df` is a materialized table of member counts per key. A hot key's members are spread
    across tasks by a hash of `member_col`, and its row in `table` is replicated for each salt.
    """
    hot_keys_df = sizes_df.where(col("size") > _ROWS_PER_SALT).orderBy(
        desc("size"), key
    )
    salts_needed = ceil(col("size") / _ROWS_PER_SALT).alias("salts")
    salt_counts_df = broadcast(
        hot_keys_df.limit(_SALTED_GROUPS).select(key, salts_needed)
    )
    num_salts = least(
        coalesce("salts", lit(1)), lit(8 * shuffle_partitions(members_df))
    )
    member_salt = pmod(xxhash64(member_col), num_salts)
    all_salts = sequence(lit(0), num_salts - 1)
    members_df = members_df.join(salt_counts_df, key, "left").withColumn(
        "salt", member_salt
    )
    table = table.join(salt_counts_df, key, "left").withColumn(
        "salt", explode(all_salts)
    )
    return (
        members_df.drop("salts").join(table.drop("salts"), [key, "salt"]).drop("salt")
    )


def with_start_offsets(df: DataFrame, order: Sequence[str], size: str) -> DataFrame:
    """Add `start`, the sum of `size` over all preceding rows. `order` must have no ties.

    Each range partition is summed independently. Only the partition totals go to a single task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("range", spark_partition_id())
    )

    def sum_preceding(column: str, window) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    totals_df = partitioned_df.groupBy("range").agg(F.sum(size).alias("total"))
    base_offsets_df = totals_df.select(
        "range", sum_preceding("total", Window.orderBy("range")).alias("base")
    )
    local_offset = sum_preceding(size, Window.partitionBy("range").orderBy(*order))
    result_df = partitioned_df.join(broadcast(base_offsets_df), "range").withColumn(
        "start", col("base") + local_offset
    )
    return result_df.drop("range", "base")


def collect_labelled_sample(
    df: DataFrame, rows_per_label: int, total_bytes: int
) -> pa.Table:
    """Collect the result of `sample_by_label` to the driver."""
    return sample_by_label(df, rows_per_label, total_bytes).toArrow()


def sample_by_label(df: DataFrame, rows_per_label: int, total_bytes: int) -> DataFrame:
    """Return a stratified sample of distinct `label` and `text` rows for training a classifier.

    Each label's distinct texts are sampled at the rate that yields `rows_per_label` rows or its
    share of `total_bytes`, whichever is less, so duplicates have no effect. The sample is capped at
    `rows_per_label` times the number of labels. Nulls, empty texts and texts larger than
    `total_bytes` / 16 are excluded.
    """
    has_valid_size = octet_length("text").between(1, total_bytes // 16)
    df = df.select("label", "text").where(col("label").isNotNull() & has_valid_size)
    hashed_df = df.select("label", xxhash64("text"), octet_length("text").alias("size"))
    label_stats = hashed_df.distinct().groupBy("label").agg(count("*"), F.sum("size"))
    label_stats = label_stats.orderBy("label").take(MAX_LABELS + 1)
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")
    fraction = when(lit(False), 0.0)
    for label, num_rows, num_bytes in label_stats:
        label_fraction = min(
            rows_per_label / num_rows, total_bytes / len(label_stats) / num_bytes
        )
        fraction = fraction.when(col("label") == label, label_fraction)
    return _sample_by_hash(df, fraction, rows_per_label * len(label_stats))


def collect_text_sample(
    df: DataFrame, fraction: Column | float, max_rows: int
) -> pa.Table:
    """Collect a deterministic sample of distinct rows, selected and ordered by a hash of `text`."""
    return _sample_by_hash(df, fraction, max_rows).toArrow()


def _sample_by_hash(
    df: DataFrame, fraction: Column | float, max_rows: int
) -> DataFrame:
    normalized_hash = pmod(xxhash64("text"), lit(2**52)) / 2**52
    return (
        df.where(normalized_hash < fraction)
        .distinct()
        .orderBy(normalized_hash, *df.columns)
        .limit(max_rows)
    )
