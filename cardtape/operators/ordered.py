"""Skew-tolerant window functions over ordered groups.

A window function processes each group in a single task. This module first detects the few hot
groups that are too large for that and range-partitions them into slices. Each slice is scanned
independently, then adjusted using summaries of the other slices. All other groups use a regular
window. Rows are counted up front so that task count scales with the table and slice size is stable.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from cardtape.operators.skew import (
    repartition_by_size,
    hot_group_min_rows,
    target_partition_count,
    shuffle_partitions,
    split_hot_groups,
)
from cardtape.sources.scratch import materialize

_SLICES_PER_PARTITION = 2
_BUCKETS_PER_PARTITION = 64
_SLICE = "_slice"

Value = Column | str
Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningFunction:
    """A window function that can be computed slice by slice.

    `summarize` reduces a slice to one value, given the sort key. `over` is applied to the rows
    of a slice and again to a group's slice summaries, and `merge` combines the two results.
    """

    value: Value
    over: Callable[[Value, WindowSpec], Column]
    summarize: Callable[[Value, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Value) -> RunningFunction:
    """Sum `value` over the group's preceding rows, or return zero if there are none."""
    return _aggregate_preceding(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def min_before(value: Value) -> RunningFunction:
    return _aggregate_preceding(value, F.min, least)


def max_before(value: Value) -> RunningFunction:
    return _aggregate_preceding(value, F.max, greatest)


def lag(value: Value) -> RunningFunction:
    """Return `value` from the previous row. `value` must never be null."""
    return RunningFunction(
        value, lambda column, window: F.lag(column).over(window), max_by, coalesce
    )


def lead(value: Value) -> RunningFunction:
    """Return `value` from the next row. `value` must never be null."""
    return RunningFunction(
        value, lambda column, window: F.lead(column).over(window), min_by, coalesce
    )


def group_sum(value: Value) -> RunningFunction:
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return _aggregate_over_frame(
        value, F.sum, frame, lambda local, total: coalesce(total, local)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows with a fixed sort order, over which a `RunningFunction` can be evaluated."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None
    slice_count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], **ties: Column
    ) -> "OrderedGroups":
        """Order each group. If sort keys can repeat, pass `ties` aggregates to merge those rows."""
        aggregates = [aggregate.alias(name) for name, aggregate in ties.items()]

        def aggregate_ties(subset: DataFrame) -> DataFrame:
            return (
                subset.groupBy(*keys, *order).agg(*aggregates) if aggregates else subset
            )

        row_count = df.count()
        regular, hot = split_hot_groups(df, keys, row_count)
        slice_count = _slice_count(df, row_count)
        if hot is not None and ties:
            hot = _aggregate_hot_ties(hot, [*keys, *order], aggregate_ties, row_count)
        sliced = None if hot is None else _slice(hot, keys, order, slice_count)
        # The tie aggregation and the subsequent windows share one shuffle on the group keys.
        return cls(
            keys,
            order,
            aggregate_ties(repartition_by_size(regular, keys, row_count)),
            sliced,
            slice_count,
        )

    def scan(self, **columns: RunningFunction) -> "OrderedGroups":
        """Add a column for each window function."""
        whole = _scan_groups(self.whole, self.keys, self.order, columns)
        if self.sliced is None:
            return replace(self, whole=whole)
        sliced = _scan_slices(
            self.sliced, self.keys, self.order, columns, self.slice_count
        )
        return replace(self, whole=whole, sliced=sliced)

    def where(self, condition: Column) -> "OrderedGroups":
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def reordered(self, transform: Step, order: Sequence[str]) -> "OrderedGroups":
        """Apply `transform`, which must keep every row in its group, and set a new sort order.

        Only the hot groups are reshuffled.
        """
        whole, sliced = transform(self.whole), self.sliced
        if sliced is not None:
            sliced = _slice(
                transform(sliced.drop(_SLICE)), self.keys, order, self.slice_count
            )
        return replace(self, order=order, whole=whole, sliced=sliced)

    def rows(self, transform: Step = lambda df: df) -> DataFrame:
        """Return all rows. `transform` runs before the union, so regular groups avoid a shuffle."""
        if self.sliced is None:
            return transform(self.whole)
        return transform(self.whole).unionByName(transform(self.sliced.drop(_SLICE)))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 in ascending order, as `row_number` does."""
    row_count = df.count()
    regular, hot = split_hot_groups(df, keys, row_count)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    result = repartition_by_size(regular, keys, row_count).withColumn(
        output_col, row_number.cast("bigint")
    )
    if hot is None:
        return result
    # Range partitioning cannot split duplicate rows, so collapse them to a count and expand later.
    distinct = hot.groupBy(*df.columns).agg(count("*").alias("_copies"))
    slice_count = _slice_count(df, row_count)
    sliced = _slice(distinct, keys, order, slice_count)
    with_offsets = _scan_slices(
        sliced, keys, order, {"_ahead": sum_before("_copies")}, slice_count
    )
    return result.unionByName(
        _expand_duplicates(with_offsets, output_col).select(*result.columns)
    )


def _aggregate_preceding(
    value: Value, aggregate: Callable, merge: Callable
) -> RunningFunction:
    return _aggregate_over_frame(
        value, aggregate, (Window.unboundedPreceding, -1), merge
    )


def _aggregate_over_frame(
    value: Value, aggregate: Callable, frame: tuple[int, int], merge: Callable
) -> RunningFunction:
    def over(column: Value, window: WindowSpec) -> Column:
        return aggregate(column).over(window.rowsBetween(*frame))

    return RunningFunction(value, over, lambda column, _: aggregate(column), merge)


def _aggregate_hot_ties(
    df: DataFrame, tie_keys: Sequence[str], aggregate_ties: Step, row_count: int
) -> DataFrame:
    """Aggregate tied rows in hot groups, keeping task size independent of group size.

    Most tie keys have one or two rows and are repartitioned first. A hot tie key would overload one
    task, so it is aggregated before the shuffle. Counting by hash bucket detects the hot tie keys
    without tracking every key.
    """
    bucket = pmod(
        xxhash64(*tie_keys),
        _BUCKETS_PER_PARTITION * target_partition_count(df, row_count),
    )
    regular, hot = split_hot_groups(df, [bucket], row_count)
    aggregated = aggregate_ties(repartition_by_size(regular, tie_keys, row_count))
    return aggregated if hot is None else aggregated.unionByName(aggregate_ties(hot))


def _slice_count(df: DataFrame, row_count: int) -> int:
    return _SLICES_PER_PARTITION * target_partition_count(df, row_count)


def _slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_count: int
) -> DataFrame:
    """Range-partition groups into ordered slices, materialized because the bounds are sampled."""
    partitioned = df.repartitionByRange(slice_count, *keys, *order)
    slice_id = struct(spark_partition_id().alias("_part"), *keys)
    return materialize(partitioned.withColumn(_SLICE, slice_id))


def _scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            name: func.merge(func.over(func.value, window), lit(None))
            for name, func in columns.items()
        }
    )


def _scan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningFunction],
    slice_count: int,
) -> DataFrame:
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE)
    summary_cols, carry_cols, merged_cols = [], [], {}
    for name, func in columns.items():
        summary_cols.append(func.summarize(func.value, struct(*order)).alias(name))
        carry_cols.append(func.over(name, summary_window).alias(name))
        merged_cols[name] = func.merge(col(name), col("_carried")[name])
    # A group's rows compress so well that a file split or adaptive execution would coalesce its
    # slices. The summaries also need this repartition, since aggregating structs requires a sort.
    partitioned = df.repartition(slice_count, _SLICE)
    summaries = partitioned.groupBy(*keys, _SLICE).agg(*summary_cols)
    # One row per slice: at most the range partitions plus the hot groups, regardless of data size.
    carries = broadcast(summaries.select(_SLICE, struct(*carry_cols).alias("_carried")))
    scanned = _scan_groups(partitioned, [_SLICE], order, columns)
    return scanned.join(carries, _SLICE).withColumns(merged_cols).drop("_carried")


def _expand_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Expand each counted row into numbered duplicates, spreading large counts across tasks."""
    chunk_size = lit(hot_group_min_rows(df))
    first = col("_ahead") + 1
    last = col("_ahead") + col("_copies")
    chunks = df.withColumn("_from", explode(sequence(first, last, chunk_size)))
    row_numbers = sequence("_from", least(col("_from") + chunk_size - 1, last))
    return chunks.repartition(shuffle_partitions(chunks), "_from").withColumn(
        output_col, explode(row_numbers)
    )
