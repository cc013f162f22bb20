"""Test that the number of tasks grows with the input while task size stays bounded."""

import re
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from cardtape.operators.card_history import observations
from cardtape.operators.ordered import OrderedGroups, with_row_number
from cardtape.plans import cards
from cardtape.sources.inputs import read_ticks
from tests.support import (
    add_rows,
    assert_matches_definition,
    at,
    get_executed_plan,
    collect_rows,
    tick,
)

TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(
        {
            "spark.cardtape.rowsPerTask": str(TASK_ROWS),
            "spark.sql.shuffle.partitions": "2",
        }
    )


def write_hourly_market(data_dir, ticks_by_card: list[int]) -> str:
    """Write ticks in which every card's price changes hourly and return the data directory."""
    ticks = [
        tick(
            str(at("2024-10-01") + timedelta(hours=hour)),
            50 + (card_id + hour) * 37 % 90,
            str(card_id),
        )
        for card_id, tick_count in enumerate(ticks_by_card)
        for hour in range(tick_count)
    ]
    return add_rows(data_dir, "price_ticks", ticks)


def max_partition_rows(df) -> int:
    return max(
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    )


def test_backtest_partition_size_is_bounded(spark, tmp_path):
    data_dir = write_hourly_market(tmp_path, [10] * 600)
    trades_df = cards.backtest_dip_buying(spark, data_dir)
    assert_matches_definition(trades_df, "backtest_dip_buying", data_dir)
    assert max_partition_rows(trades_df) / trades_df.count() < 2 * TASK_ROWS / 6000


@pytest.mark.parametrize("count", [2000, 8000])
def test_row_number_partition_size_is_bounded(spark, count):
    df = spark.range(count).withColumn("key", expr("id div 4"))
    assert (
        max_partition_rows(
            with_row_number(df, ["key"], ["id"], "place").where("place > 0")
        )
        < 2 * TASK_ROWS
    )


@pytest.mark.usefixtures("split_small_groups")
def test_skewed_card_is_sliced_without_changing_best_trade(spark, tmp_path):
    data_dir = write_hourly_market(tmp_path, [900, *[10] * 110])
    sliced_df = observations(read_ticks(spark, data_dir)).sliced
    assert sliced_df is not None and collect_rows(
        sliced_df.groupBy("p_oid").count()
    ) == [("0", 900)]
    best_trades_df = cards.best_trade_per_card(spark, data_dir)
    assert_matches_definition(best_trades_df, "best_trade_per_card", data_dir)


@pytest.mark.usefixtures("split_small_groups")
def test_skewed_card_adds_no_sort_or_shuffle_for_other_cards(spark, tmp_path):
    data_dir = write_hourly_market(tmp_path, [900, *[10] * 110])
    best_trades_df = cards.best_trade_per_card(spark, data_dir)
    assert_matches_definition(best_trades_df, "best_trade_per_card", data_dir)
    plan = get_executed_plan(best_trades_df)
    post_window_plan = plan[: plan.index("Window")]
    assert "Union" in post_window_plan
    assert "Sort [" not in post_window_plan and "Exchange" not in post_window_plan


@pytest.mark.parametrize("job", [cards.best_trade_per_card, cards.card_price_periods])
@pytest.mark.usefixtures("split_small_groups")
def test_skewed_card_is_shuffled_before_sort_or_aggregation(spark, tmp_path, job):
    plan = get_executed_plan(job(spark, write_hourly_market(tmp_path, [3000])))
    nodes = re.findall(r"Exchange |Sort |Aggregate|FileScan", plan)
    assert {parent for parent, child in pairwise(nodes) if child == "FileScan"} == {
        "Exchange "
    }


@pytest.mark.parametrize(
    "ticks_by_card", [[10] * 400, [3000]], ids=["many cards", "one card"]
)
@pytest.mark.usefixtures("split_small_groups")
def test_price_periods_partition_size_is_bounded(spark, tmp_path, ticks_by_card):
    data_dir = write_hourly_market(tmp_path, ticks_by_card)
    periods_df = cards.card_price_periods(spark, data_dir)
    assert_matches_definition(periods_df, "card_price_periods", data_dir)
    assert max_partition_rows(periods_df) < 3 * TASK_ROWS


@pytest.mark.parametrize(
    "copies", [1, 3000], ids=["single ticks", "one crowded moment"]
)
@pytest.mark.usefixtures("split_small_groups")
def test_skewed_card_ties_are_aggregated_in_bounded_partitions(spark, copies):
    timestamps = [*[0] * copies, *range(1, 6000)]
    ticks_df = spark.createDataFrame(
        [("busy", timestamp) for timestamp in timestamps], ["card", "moment"]
    )
    tie_aggs = {"copies": F.count("*"), "task": spark_partition_id()}
    aggregated_df = OrderedGroups.of(ticks_df, ["card"], ["moment"], **tie_aggs).rows()
    assert collect_rows(aggregated_df.drop("task")) == collect_rows(
        ticks_df.groupBy("card", "moment").count()
    )
    assert (
        max(size for _, size in collect_rows(aggregated_df.groupBy("task").count()))
        < 2 * TASK_ROWS
    )
