"""Test the price index and its trailing averages against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from cardtape.functions.times import price_date
from cardtape.operators.index import SPECIAL, IndexSpec, price_index, price_indexes
from cardtape.operators.trailing import compute_trailing_averages
from cardtape.plans.indexes import incremental_index_refresh, price_index_regular
from cardtape.plans.stored_index import StoredIndex
from cardtape.sources.inputs import read_ticks
from cardtape.sources.warehouse import Warehouse
from tests.support import (
    add_rows,
    assert_same_rows,
    at,
    get_last_ranked_days,
    collect_rows,
    tick,
)

SNAPSHOTS = [
    (84, "2024-09-27 00:00:12", [0, 1000, 1100, 1200, 1300, 9000]),
    (84, "2024-09-27 00:05:10", [10000, 12000]),
    (84, "2024-09-27 00:10:00", [1]),
    (84, "2024-09-27 00:15:40", [1400]),
    (84, "2024-09-28 00:00:05", [1500] * 5),
    (84, "2024-09-28 00:04:59.999999", [3000, None]),
    (84, "2024-10-05 12:30:00", [600]),
    (84, "2024-10-05 12:35:00", [16500]),
    (85, "2024-09-28 00:00:05", [5000]),
]

REGULAR_INDEX = [
    (at("2024-09-27 00:00"), 84, 1150 / 12, 1150.0),
    (at("2024-09-27 00:15"), 84, 1400 / 12, 1400.0),
    (at("2024-09-28 00:00"), 84, 150.0, 1800.0),
    (at("2024-10-05 12:30"), 84, 50.0, 600.0),
]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    rows = [
        tick(time, price, rating=rating)
        for rating, time, prices in SNAPSHOTS
        for price in prices
    ]
    return add_rows(tmp_path_factory.mktemp("market"), "price_ticks", rows)


@pytest.fixture
def ticks(spark, market):
    return read_ticks(spark, market)


def test_regular_index(ticks):
    assert_same_rows(collect_rows(price_index(ticks)), REGULAR_INDEX)


def test_special_index_uses_separate_base_price(ticks):
    assert collect_rows(price_index(ticks, SPECIAL)) == [
        (at("2024-09-27 00:05"), 84, 100.0, 11000.0),
        (at("2024-10-05 12:35"), 84, 150.0, 16500.0),
    ]


def test_doubling_all_prices_does_not_change_index(ticks):
    doubled_df = price_index(ticks.withColumn("price", col("price") * 2)).drop(
        "avg_price"
    )
    assert_same_rows(collect_rows(doubled_df), [row[:3] for row in REGULAR_INDEX])


def test_index_is_independent_of_session_time_zone(spark, market, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    assert_same_rows(collect_rows(price_index_regular(spark, market)), REGULAR_INDEX)


@pytest.mark.parametrize(
    ("as_of", "means"),
    [("2024-10-05", (600, 600, 1200, 1275)), ("2024-10-07", (None, 600, 600, 1450))],
)
def test_trailing_averages(ticks, as_of, means):
    assert collect_rows(
        compute_trailing_averages(price_index(ticks), "rating", at(as_of))
    ) == [(84, *means)]


def test_index_variants_require_same_series_keys(ticks):
    with pytest.raises(ValueError, match="same series"):
        price_indexes(ticks, {"a": IndexSpec(), "b": IndexSpec(series=("p_oid",))})


def test_rebuild_replaces_report_in_catalog(spark, market, tmp_path):
    out_dir = str(tmp_path / "the team's reports")
    other_data_dir = add_rows(
        tmp_path / "other", "price_ticks", [tick("2024-09-27", 5)]
    )
    price_index_regular(spark, other_data_dir, out_dir)
    assert spark.table("reporting.price_index_regular").count() == 1
    price_index_regular(spark, market, out_dir)
    price_index_regular(spark, other_data_dir)
    assert_same_rows(
        collect_rows(spark.table("reporting.price_index_regular")), REGULAR_INDEX
    )


def test_late_base_day_tick_recomputes_index_for_its_rating(spark, tmp_path):
    rows = [tick("2024-09-27", 100), tick("2024-10-01", 300)]
    rows += [
        tick("2024-09-27", 200, loaded="2024-11-02"),
        tick("2024-10-01", 7, rating=85),
    ]
    rows += [tick("2024-09-27", 14, rating=85, loaded="2024-11-01")]
    data_dir = add_rows(tmp_path, "price_ticks", rows)
    out_dir = str(tmp_path / "out")
    refreshed_rows = collect_rows(incremental_index_refresh(spark, data_dir, out_dir))
    assert refreshed_rows == [
        (at("2024-09-27"), 84, 100, 150, 100, 100),
        (at("2024-09-27"), 85, 100, 14, None, None),
        (at("2024-10-01"), 84, 200, 300, 300, 300),
        (at("2024-10-01"), 85, 50, 7, None, None),
    ]
    assert (
        collect_rows(incremental_index_refresh(spark, data_dir, out_dir))
        == refreshed_rows
    )


def test_incremental_refresh_ranks_only_days_with_new_ticks(spark, tmp_path):
    days = ["2024-09-27", "2024-10-01", "2024-10-02", "2024-10-03"]
    data_dir = add_rows(tmp_path, "price_ticks", [tick(day, 100) for day in days])
    incremental_index_refresh(spark, data_dir, data_dir)
    skipped_tick = tick(days[1], 200, loaded="2024-11-02")
    late_tick = tick(days[2], 300, loaded="2024-11-03")
    add_rows(tmp_path, "price_ticks", [skipped_tick, late_tick])
    refreshed_df = incremental_index_refresh(
        spark, data_dir, data_dir, at("2024-11-03")
    )
    prices = [
        row[1:]
        for row in collect_rows(
            refreshed_df.select("rounded_date", "avg_price", "old_avg_price")
        )
    ]
    assert prices == [(100, 100), (150, 150), (200, 100), (100, 100)]
    assert get_last_ranked_days(tmp_path / "tables/incremental_index") == days[1:3]


def test_incremental_refresh_includes_ticks_with_backdated_load_time(spark, tmp_path):
    rows = [tick("2024-09-27", 100), tick("2024-10-01", 100), tick("2024-10-30", 100)]
    data_dir = add_rows(tmp_path, "price_ticks", rows)
    out_dir = tmp_path / "out"
    incremental_index_refresh(spark, data_dir, str(out_dir))
    add_rows(tmp_path, "price_ticks", [tick("2024-09-27", 300), tick("2024-10-02", 50)])
    refreshed_rows = collect_rows(
        incremental_index_refresh(spark, data_dir, str(out_dir))
    )
    assert refreshed_rows == collect_rows(incremental_index_refresh(spark, data_dir))
    assert [row[2] for row in refreshed_rows] == [100, 50, 25, 50]
    assert get_last_ranked_days(out_dir / "tables/incremental_index") == [
        "2024-09-27",
        "2024-10-02",
    ]


def test_revise_reranks_only_requested_days(spark, ticks):
    stored_index = StoredIndex(Warehouse(spark), "index")
    stored_index.revise(ticks, None)
    modified_df = ticks.select(
        "rating", "dttm_price", lit(Decimal(12)).alias("price"), price_date()
    )
    modified_df = modified_df.withColumn("price", col("price").cast("decimal(18,2)"))
    stored_index.revise(modified_df, [date(2024, 10, 5)])
    expected = [*REGULAR_INDEX[:3], (at("2024-10-05 12:30"), 84, 1.0, 12.0)]
    assert_same_rows(collect_rows(stored_index.read()), expected)
