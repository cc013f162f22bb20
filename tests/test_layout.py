"""Test that table layouts limit the data scanned by lookups and shuffled by merges."""

from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from cardtape.operators import normalized
from cardtape.plans import layout, loaders
from cardtape.plans.work_list import checked_batch
from cardtape.sources.catalog import BUCKETS_SETTING
from cardtape.sources.landing import resolve_landing_source
from cardtape.sources.tables import ROW_GROUP_SETTING
from cardtape.sources.warehouse import Warehouse
from tests.support import (
    PRICE_HEADER,
    TYPE_HEADER,
    SimulatedCrash,
    add_rows,
    at,
    get_executed_plan,
    make_landing_file,
    collect_rows,
    count_scanned_rows,
    crash_before_commit,
    tick,
)

PERIOD = (at("2024-10-02 06:00"), at("2024-10-02 12:00"))


@pytest.fixture
def shuffled_ticks(configure) -> list[dict]:
    configure({ROW_GROUP_SETTING: "8192"})
    rng = Random(1)
    offsets = (rng.randrange(3 * 86_400) for _ in range(30_000))
    timestamps = (at("2024-10-01") + timedelta(seconds=offset) for offset in offsets)
    return [
        tick(str(timestamp), index, f"card-{index % 50}", 80 + index % 10)
        for index, timestamp in enumerate(timestamps)
    ]


def prices_in_period(ticks: list[dict], **filters) -> list[tuple]:
    matching_rows = (row for row in ticks if filters.items() <= row.items())
    return sorted(
        (row["price"],)
        for row in matching_rows
        if PERIOD[0] <= row["dttm_price"] < PERIOD[1]
    )


def test_card_price_lookup_scans_small_fraction_of_table(
    spark, tmp_path, shuffled_ticks
):
    data_dir = add_rows(tmp_path, "price_ticks", shuffled_ticks)
    for table in ("card_types", "card_stats"):
        add_rows(tmp_path, table, [])
    layout.normalize_price_history(spark, data_dir, data_dir, load_ends=())
    prices_df = layout.fetch_card_prices(spark, data_dir, "card-7", *PERIOD)
    assert collect_rows(prices_df.select("price")) == prices_in_period(
        shuffled_ticks, p_oid="card-7"
    )
    assert prices_df.count() <= count_scanned_rows(prices_df, "price") < 700
    assert layout.fetch_card_prices(spark, data_dir, "no card", *PERIOD).count() == 0


@pytest.fixture
def normalize(spark, tmp_path):
    add_rows(
        tmp_path,
        "card_types",
        [{"p_oid": "m", "card_type": " Normal"}, {"p_oid": "idle"}],
    )
    add_rows(tmp_path, "card_stats", [{"p_oid": "a", "card_position": "ST"}])

    def run(*ticks: dict) -> list[tuple]:
        data_dir = add_rows(tmp_path, "price_ticks", list(ticks))
        cards_df = layout.normalize_price_history(
            spark, data_dir, str(tmp_path / "out")
        )
        return collect_rows(cards_df.drop(*normalized.ATTRIBUTES[3:]))

    return run


def test_card_ids_are_stable_across_crashes_reruns_and_appends(normalize):
    initial_ticks = [
        tick("2024-09-26", 1, "m", 83) | {"card_name": "Old", "pace": 70},
        tick("2024-09-27", None, "m", 84) | {"card_name": "Ada"},
        tick("2024-09-27", -3, "m", 82, loaded="2024-09-28") | {"card_name": "ada"},
        tick("2024-09-25", 0, "m", 99, loaded="2024-10-01") | {"pace": 99},
        *[tick("2024-09-26", None, "a", loaded="2024-09-28")] * 2,
    ]
    with crash_before_commit("card_prices"), pytest.raises(SimulatedCrash):
        normalize(*initial_ticks)
    expected = [
        ("a", None, 84, None, 2, 2, None, "ST", 2, None),
        ("m", "ada", 84, 70, 1, 1, " Normal", None, 4, -2),
    ]
    assert normalize() == normalize() == expected
    updated_cards = normalize(initial_ticks[-1], tick("2024-09-26", 5, "A"))
    assert [(row[0], *row[4:6], row[8]) for row in updated_cards] == [
        ("A", 3, 1, 1),
        ("a", 2, 2, 3),
        ("m", 1, 1, 4),
    ]


@pytest.mark.parametrize("card_id", ["1L", "if(p_oid = 'a', 1L, NULL)"])
def test_price_load_fails_on_duplicate_or_null_card_ids(
    normalize, tmp_path, monkeypatch, card_id
):
    original_extend = normalized.extend_cards

    def extend_with_invalid_ids(*args):
        return original_extend(*args).withColumn("card_id", expr(card_id))

    monkeypatch.setattr(normalized, "extend_cards", extend_with_invalid_ids)
    with pytest.raises(RuntimeError, match="no single card"):
        normalize(tick("2024-09-26", 1, "a"), tick("2024-09-26", 1, "b"))
    assert not (tmp_path / "out/tables/card_prices/_commits").exists()


@pytest.mark.parametrize(
    ("table", "buckets"), [("card_types", "8"), ("challenges", "3")]
)
def test_merge_shuffles_only_incoming_batch(
    spark, awkward_market, configure, table, buckets
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", BUCKETS_SETTING: buckets})
    warehouse = Warehouse(spark)
    source = resolve_landing_source(spark, awkward_market)
    loader = loaders.build_type_loader(warehouse, awkward_market)
    if table == "challenges":
        loader = loaders.build_challenge_loader(warehouse, awkward_market, None)
    loader.drain(source)
    with checked_batch(
        source.listed.where(loader.layout.owns_file()), loader.layout
    ) as batch:
        merged_df = loader.merged(batch.records, loader.table.commits())
        plan_above_scan, _, target_scan = get_executed_plan(merged_df).partition(
            "FileScan parquet spark_catalog"
        )
        assert collect_rows(merged_df.select(*loader.initial.columns)) == collect_rows(
            loader.rows()
        )
        loader.table.replace(merged_df)
    assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    assert (
        f"SelectedBucketsCount: {buckets} out of {buckets}"
        in target_scan.splitlines()[0]
    )
    assert len(loader.table.read().inputFiles()) <= int(buckets)
