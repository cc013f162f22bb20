"""Test that extracts are refreshed using only stored reports."""

import pytest

from cardtape.functions.times import HOUR
from cardtape.plans.indexes import trailing_averages
from cardtape.plans.serving import (
    publish_stored_reports,
    serve_stored_reports,
    view_extracts,
)
from cardtape.sources.warehouse import Warehouse
from tests.support import add_rows, at, collect_rows, corrupt_files, tick

NOON = at("2024-11-04 12:00")


@pytest.fixture
def data_dir(tmp_path) -> str:
    ticks = [tick("2024-09-27", 100), tick("2024-10-21", 150), tick("2024-11-06", 50)]
    ticks += [tick("2024-09-27", 7, rating=85), tick("2024-10-21 23:45", 14, rating=85)]
    ticks += [tick("2024-09-27", price, rating=86) for price in (5, -5)]
    return add_rows(tmp_path, "price_ticks", [*ticks, tick("2024-11-01", 3, rating=86)])


def test_serving_runs_match_expected_rows_and_rerun_without_ticks(
    spark, data_dir, tmp_path
):
    first = at("2024-11-04 23:30")
    second = at("2024-11-05 00:15")
    third = at("2024-11-05 00:30")
    no_base_row = (1, at("2024-11-01"), None, 3)
    initial_rows = [
        (2, at("2024-10-21"), 50, 50),
        (1, at("2024-10-21 23:45"), 200, None),
        no_base_row,
    ]
    refreshed_rows = [(1, at("2024-11-06"), 50, 50), (0, None, None, None), no_base_row]
    runs = [
        (first, first, initial_rows),
        (second, first, initial_rows),
        (third, third, refreshed_rows),
    ]
    expected = [
        (run_at, rating, published_at, *row)
        for run_at, published_at, rows in runs
        for rating, row in enumerate(rows, 84)
    ]
    for input_dir in (data_dir, str(tmp_path / "nowhere")):
        assert (
            collect_rows(serve_stored_reports(spark, input_dir, str(tmp_path / "out")))
            == expected
        )


def test_publish_skips_fresh_extracts_and_isolates_failures(spark, data_dir, tmp_path):
    trailing_averages(spark, data_dir, data_dir)
    published_rows = collect_rows(publish_stored_reports(spark, data_dir, NOON))
    corrupt_files(tmp_path.glob("reporting/price_index_regular/rows/*/part-*"))
    assert (
        collect_rows(publish_stored_reports(spark, data_dir, NOON + HOUR / 2))
        == published_rows
    )
    with pytest.raises(ExceptionGroup):
        publish_stored_reports(spark, data_dir, NOON + HOUR)
    assert collect_rows(view_extracts(spark, data_dir)) == published_rows
    assert (
        Warehouse(spark, data_dir).extract("fodder_summary").published_at().hour == 13
    )


def test_missing_report_error_includes_report_name(spark, tmp_path):
    with pytest.raises(ExceptionGroup) as exc_info:
        publish_stored_reports(spark, str(tmp_path))
    assert exc_info.group_contains(
        FileNotFoundError, match="no report trailing_averages"
    )
