"""Test incremental loads across multiple runs and interruptions."""

import pyarrow.parquet as pq
import pytest

from cardtape.plans import loaders
from cardtape.plans.indexes import index_base_prices, price_index_regular
from cardtape.plans.refresh import refresh_market_reports
from cardtape.sources.landing import FolderLandingSource, read_landing
from cardtape.sources.layouts import PRICES
from cardtape.sources.warehouse import Warehouse
from tests.support import (
    CHALLENGE_HEADER,
    TYPE_HEADER,
    add_rows,
    at,
    get_last_ranked_days,
    make_landing_file,
    make_price_file,
    collect_rows,
    tick,
)


def test_files_of_other_datasets_are_not_opened(spark, tmp_path):
    for name in ("card_prices_1.csv", "card_types_1.csv"):
        (tmp_path / name).write_text("a")
    prices_df = read_landing(spark, str(tmp_path), str(tmp_path)).where(
        PRICES.owns_file()
    )
    (tmp_path / "card_types_1.csv").unlink()
    assert collect_rows(prices_df.select("file_name", "file_text")) == [
        ("card_prices_1.csv", "a")
    ]


def test_load_skips_processed_files_and_compacts_file_log(spark, tmp_path, configure):
    landing_dir = tmp_path / "landing"
    loader = loaders.build_price_loader(Warehouse(spark, str(tmp_path)))
    landing_dir.mkdir()
    for number in range(1, 7):
        # Each file is shorter than the last, so rereading an earlier one fails on maxLength.
        text = make_price_file("", "9" * (7 - number))["file_text"]
        configure({"spark.sql.sources.binaryFile.maxLength": str(len(text))})
        (landing_dir / f"card_prices_{number}.csv").write_text(text)
        loader.drain(FolderLandingSource(spark, str(landing_dir)))
        assert len(loader.processed_files().inputFiles()) == number.bit_count()
    assert loader.rows().count() == loader.processed_files().count() == 6


@pytest.mark.parametrize("out_name", ["", "out"])
def test_refresh_includes_backfilled_history(spark, tmp_path, out_name):
    data_dir = add_rows(tmp_path, "challenges", [])
    out_dir = tmp_path / out_name
    add_rows(tmp_path, "landing_files", [])
    add_rows(
        tmp_path, "price_ticks", [tick("2024-09-27", 100), tick("2024-11-04", 100)]
    )
    refresh_market_reports(spark, data_dir, str(out_dir))
    backfilled_ticks = [tick("2024-09-27", 300), tick("2024-11-01", 50)]
    add_rows(tmp_path, "price_ticks", backfilled_ticks)
    rebuilt_rows = collect_rows(refresh_market_reports(spark, data_dir))
    assert [row[2] for row in rebuilt_rows] == [25, 50]
    for _ in range(2):
        assert (
            collect_rows(refresh_market_reports(spark, data_dir, str(out_dir)))
            == rebuilt_rows
        )
    assert get_last_ranked_days(out_dir / "tables/refreshed_index") == [
        "2024-09-27",
        "2024-11-01",
    ]


def test_rewritten_history_is_diffed_and_rejected_if_ticks_are_missing(spark, tmp_path):
    data_dir = add_rows(
        tmp_path, "price_ticks", [tick("2024-10-01", 1), tick("2024-10-02", None)]
    )
    (parquet_file,), warehouse = (
        tmp_path / "price_ticks.parquet"
    ).iterdir(), Warehouse(spark)
    ticks = pq.read_table(parquet_file)
    loader = loaders.build_price_loader(warehouse)
    loaders.copy_history(spark, data_dir, loader)
    pq.write_table(ticks.take([0, 1, 1]), parquet_file)
    loaders.copy_history(spark, data_dir, loader)
    pq.write_table(ticks.take([1, 1, 1]), parquet_file)
    with pytest.raises(ValueError, match="1 copied ticks have left"):
        loaders.copy_history(spark, data_dir, loader)
    assert collect_rows(loader.rows().select("price")) == [(None,), (None,), (1,)]
