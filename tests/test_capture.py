"""Tests for capturing synthetic pages into landing files and reading them back."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cardtape.plans import capture
from cardtape.plans.refresh import pages_to_price_index
from cardtape.sources.landing import write_landing
from cardtape.sources.layouts import ATTRIBUTES, PRICES
from cardtape.sources.tallies import observe_metrics
from cardtape.sources.warehouse import Warehouse
from tests.pages import render_listed_card, page, summary, render_tile
from tests.support import add_rows, at, counting_jobs, collect_rows

CAPTURE_TIME = at("2024-09-27 00:00:12")
LINK = "https://challenges.example/sbc/1/"
SPECIAL_CHARS_TEXT = 'Pick "one", <two> & \\ three\r\nor\nfour'


def quarantined(spark, out_dir: Path, name: str):
    return spark.read.parquet(str(out_dir / "tables" / f"quarantined_{name}" / "rows"))


def test_invalid_tile_quarantines_only_its_page(spark, tmp_path):
    invalid_cases = [
        {"description": None},
        {"reward": " "},
        {"count": None},
        {"count": "3x"},
    ]
    invalid_cases += [{"count": "1" * 10}, {"expiry": None}, {"reward": None}]
    htmls = [
        None,
        "",
        "<p>Nothing</p>",
        render_tile(price=None) * 2 + render_tile() + render_tile(price=None) * 2,
    ]
    htmls += [
        render_tile(name=None),
        *(render_tile() + render_tile(**overrides) for overrides in invalid_cases),
    ]
    pages = [page(capture_id, html) for capture_id, html in enumerate(htmls)]
    data_dir = add_rows(tmp_path, "challenge_list_pages", pages)
    out_dir = tmp_path / "out"

    assert [
        row[1:] for row in collect_rows(capture.challenge_page_audit(spark, data_dir))
    ] == [
        *[("failed", None, None, None)] * 2,
        ("accepted", 0, 0, 0),
        ("accepted", 5, 0, 2),
        ("broken", 1, 1, 0),
        *[("broken", 2, 1, 0)] * len(invalid_cases),
    ]
    captured_df = capture.capture_challenge_list(spark, data_dir, str(out_dir))
    assert {row[0] for row in collect_rows(captured_df)} == {3}
    assert quarantined(spark, out_dir, "challenge_pages").count() == 1 + len(
        invalid_cases
    )


def test_parses_malformed_and_truncated_html(spark, tmp_path):
    text = "a<br>b</i><b>c<!-- d --><script>e</script>&eacute;&#233; 1 < 2"
    html = (
        render_tile(description="TEXT")
        .replace("TEXT", text)
        .replace("<h2 class=", "<H2 CLASS = ")
    )
    truncated_html = "<![bogus]></p>" + html[: html.index("6 days") + 4]
    data_dir = add_rows(
        tmp_path, "challenge_list_pages", [page(1, truncated_html.replace('"', "'"))]
    )
    captured_df = capture.capture_challenge_list(spark, data_dir)
    actual_df = captured_df.select("sbc_name", "description", "expires_in")
    assert collect_rows(actual_df) == [("Amber Forge", "abcéé 1 < 2", "6 da")]


def test_rejects_manifest_without_link_column(spark, tmp_path):
    manifest = tmp_path / "sbc_links.csv"
    manifest.write_text("Player Name,Link\nForge,a\n")
    with pytest.raises(ValueError, match="no link column"):
        capture.capture_challenge_details(spark, str(tmp_path), manifest=str(manifest))


def test_batch_deduplication_distinguishes_which_field_is_null(spark, tmp_path):
    base_row = dict.fromkeys((field.header for field in ATTRIBUTES.fields), "3") | {
        "capture_id": "1"
    }
    schema = ", ".join(f"{name} string" for name in base_row)
    for null_field in ("weak_foot", "skills", "skills"):
        batch_df = spark.createDataFrame(
            [base_row | {null_field: None}], schema
        ).coalesce(1)
        write_landing(batch_df, ATTRIBUTES, str(tmp_path), CAPTURE_TIME)
    landed_df = spark.read.csv(f"{tmp_path}/{ATTRIBUTES.prefix}*", header=True)
    star_ratings_df = landed_df.select("weak_foot", "skills").fillna("-")
    assert collect_rows(star_ratings_df) == [("-", "3"), ("3", "-")]


def test_capture_collects_counts_without_extra_spark_jobs(spark, tmp_path):
    pages = [
        page(1, render_listed_card() * 3),
        page(2, render_listed_card(price="-")),
        page(3, None),
    ]
    data_dir = add_rows(tmp_path, "listing_pages", pages)
    warehouse = Warehouse(spark, data_dir)
    parsed_pages = capture.parse_listing_pages(warehouse, data_dir, [PRICES])
    for _ in range(2):
        with counting_jobs(spark) as job_ids:
            assert capture.land_cards(warehouse, parsed_pages, PRICES, CAPTURE_TIME)[
                1:
            ] == (1, 3, 0)
        assert len(job_ids) == 2
    assert not list(tmp_path.glob("**/_staged/*"))


def test_all_listings_are_counted_per_dataset(spark, tmp_path):
    pages = [
        page(1, render_listed_card() + render_listed_card(price="1" * 10)),
        page(2, render_listed_card(price="-")),
    ]
    counts_df = capture.capture_all_listings(
        spark, add_rows(tmp_path, "listing_pages", pages)
    )
    assert collect_rows(counts_df) == [
        ("prices", 1, 2, 1),
        ("stats", 0, 3, 0),
        ("types", 0, 3, 0),
    ]


@pytest.mark.parametrize("clause", ["LIMIT 0", "WHERE id < 0 ORDER BY -id"])
def test_empty_write_reports_metrics(spark, tmp_path, clause):
    empty_df = spark.sql(f"SELECT id FROM range(9) {clause}")
    observed_df, get_metrics = observe_metrics(
        empty_df, rows_written=count("*"), last=F.max("id")
    )
    observed_df.write.parquet(str(tmp_path / "nothing"))
    assert get_metrics() == {"rows_written": 0, "last": None}
