"""Test the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from cardtape.jobs import JOBS
from cardtape.operators import challenge_pages
from cardtape.operators.index import price_index
from cardtape.operators.stat_blocks import StatBlocks
from cardtape.sources.inputs import read_table, read_ticks
from tests.support import assert_matches_definition, get_executed_plan, collect_rows


def test_index_scans_three_columns_once_and_limits_before_shuffle(spark, sample_market):
    plan = get_executed_plan(price_index(read_ticks(spark, sample_market)))
    assert plan.count("FileScan") == 1
    assert (
        "ReadSchema: struct<rating:int,price:decimal(18,2),dttm_price:timestamp>"
        in plan
    )
    assert "Not(EqualTo(price,0.00))" in plan
    assert plan.index("row_number(), 4, Partial") > plan.rindex("Exchange")
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name", ["top_movers", "cheapest_squads", "cheapest_with_card_type"]
)
def test_top_n_jobs_apply_map_side_limit(spark, sample_market, name):
    assert ", Partial" in get_executed_plan(JOBS[name](spark, sample_market))


@pytest.mark.parametrize("name", ["listing_alignment_check"])
def test_text_validation_runs_in_jvm_without_shuffle(
    spark, sample_market, configure, name
):
    configure({"spark.sql.files.maxPartitionBytes": "512"})
    plan = get_executed_plan(JOBS[name](spark, sample_market))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize(
    "name",
    [
        "price_outliers",
        "price_index_by_card_type",
        "bargain_ticks",
        "tick_quality_report",
    ],
)
@pytest.mark.usefixtures("split_small_groups")
def test_jobs_broadcast_only_hot_keys_of_large_lookup(
    spark, awkward_market, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = JOBS[name](spark, awkward_market)
    plan = get_executed_plan(result)
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (1, 1)
    assert_matches_definition(result, name, awkward_market)


def test_detail_pages_are_scanned_once_and_limited_before_shuffle(
    spark, sample_market, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    links, pages = (
        read_table(spark, sample_market, f"challenge_{name}")
        for name in ("links", "detail_pages")
    )
    plan = get_executed_plan(challenge_pages.get_latest_valid_pages(links, pages))
    assert len(re.findall(r"FileScan parquet \[[^\]]*html", plan)) == 1
    assert "row_number(), 1, Partial" in plan


def test_query_points_in_large_group_are_salted_across_join_keys(spark):
    points = spark.sql(
        "SELECT 'ada' AS card_name, array(id % 20, id div 20, 1, 1, 1, 1) AS stats FROM range(160)"
    )
    blocks = StatBlocks.of(points, "card_name", 4)
    levels = []

    def record_without_pruning(candidate_boxes):
        levels.append(candidate_boxes)
        return candidate_boxes

    blocks.visit(
        blocks.packs.selectExpr("card_name", "block", "inline(members)"),
        record_without_pruning,
    )
    assert [level.count() for level in levels] == [160 * 3, 160 * 40]
    assert collect_rows(levels[0].groupBy("box", "lane").count()) == [
        (0, salt, 60) for salt in range(8)
    ]
