"""Test that hot groups are distributed across tasks and match standard window function results."""

from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, row_number, spark_partition_id

from cardtape.operators import ordered, skew
from cardtape.operators.costly import ensure_min_parallelism
from tests.support import get_executed_plan, collect_rows

pytestmark = pytest.mark.usefixtures("split_small_groups")


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third share one key and a third are duplicates of one null-key row."""
    return spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key",
        "if(id % 3 = 2, 7, pmod(hash(id), 1500)) AS value",
    )


def largest_partition_share(df) -> float:
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_only_groups_exceeding_partition_size_are_hot(rows):
    regular_df, hot_df = skew.split_hot_groups(rows, ["key"])
    assert collect_rows(hot_df.groupBy("key").count()) == [(None, 2000), ("hot", 2000)]
    assert regular_df.count() == 2000
    assert skew.split_hot_groups(regular_df, ["key"])[1] is None
    assert skew.split_hot_groups(rows.limit(0), ["key"])[1] is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_is_broadcast_only_for_hot_keys(rows, configure, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = rows.where(col("key") != "7").groupBy("key").count()
    joined_df = skew.join_lookup(rows, lookup_df, ["key"], how)
    assert collect_rows(joined_df) == collect_rows(rows.join(lookup_df, "key", how))
    plan = get_executed_plan(joined_df)
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (1, 1)


def test_with_row_number_matches_window_row_number(rows):
    expected = rows.select(
        "*", row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert collect_rows(
        ordered.with_row_number(rows, ["key"], ["value"], "place")
    ) == collect_rows(expected)


@pytest.mark.parametrize("key", ["hot", None])
def test_with_row_number_distributes_hot_group_across_partitions(rows, key):
    result = ordered.with_row_number(rows, ["key"], ["value"], "place")
    assert largest_partition_share(result.where(col("key").eqNullSafe(key))) < 0.35


def test_window_functions_match_sequential_reference(rows):
    groups = (
        ordered.OrderedGroups.of(rows, ["key"], ["value"], copies=count("*"))
        .scan(
            ahead=ordered.sum_before("copies"),
            fewest=ordered.min_before("copies"),
            most=ordered.max_before("copies"),
            previous=ordered.lag("value"),
            size=ordered.group_sum("copies"),
        )
        .where(col("value") % 7 == 0)
        .scan(following=ordered.lead("value"))
    )
    expected = []
    for key, group in groupby(
        collect_rows(rows.groupBy("key", "value").count()), lambda row: row[0]
    ):
        _, values, counts = zip(*group)
        for i, value in enumerate(values):
            prior_counts = counts[:i]
            min_max_lag = (
                (min(prior_counts), max(prior_counts), values[i - 1])
                if prior_counts
                else [None] * 3
            )
            lead_value = next((v for v in values[i + 1 :] if v % 7 == 0), None)
            window_values = (sum(prior_counts), *min_max_lag, sum(counts), lead_value)
            expected.append((key, value, counts[i], *window_values))
    assert collect_rows(groups.rows()) == [row for row in expected if row[1] % 7 == 0]


def test_repartitions_only_when_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=parallelism * 2)
    assert ensure_min_parallelism(df, "id") is df
    assert (
        ensure_min_parallelism(df.coalesce(1), "id").rdd.getNumPartitions()
        == parallelism
    )
