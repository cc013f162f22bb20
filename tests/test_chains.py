"""End-to-end tests that build the card tables and challenge catalog from synthetic pages."""

from collections import defaultdict

import pytest

from cardtape.market import STATS
from cardtape.operators import challenge_pages
from cardtape.plans import capture
from cardtape.plans.chains import pages_to_card_tables, pages_to_challenge_catalog
from cardtape.sources.inputs import read_table
from cardtape.sources.warehouse import Warehouse
from tests.pages import render_listed_card, page, render_segment, summary, render_tile
from tests.support import (
    SimulatedCrash,
    add_rows,
    at,
    collect_rows,
    crash_before_commit,
)

CAPTURE_TIME = at("2024-09-27 00:00:12")
SITE = challenge_pages.SITE_ORIGIN


def make_existing_card(name: str, **overrides) -> dict:
    stats = dict(zip(STATS, (80, 71, 82, 83, 64, 75)))
    key = {"p_oid": f"{name}-80-71-82-83-64-75-84", "card_name": name, "rating": 84}
    return (
        key | stats | {"strong_foot": "left", "weak_foot": 4, "skills": 3} | overrides
    )


def test_upserts_latest_card_and_quarantines_invalid_page_per_dataset(spark, tmp_path):
    invalid_skills_html = render_listed_card("d", version="Relic").replace(
        'skills">3', f'skills">{"3" * 10}'
    )
    pages = [
        page(9, render_listed_card("a", version="Early"), "2024-09-27 00:00:12.1"),
        page(
            1,
            render_listed_card("a", version="Lower id") + render_listed_card("b"),
            "2024-09-27 00:00:12.2",
        ),
        page(
            2,
            render_listed_card("a") + render_listed_card("a", version=""),
            "2024-09-27 00:00:12.2",
        ),
        page(3, render_listed_card("e") + invalid_skills_html),
        page(4, None),
    ]
    data_dir = add_rows(tmp_path, "listing_pages", pages)
    out_dir = tmp_path / "out"
    add_rows(
        tmp_path,
        "card_types",
        [make_existing_card(name, card_type="Normal") for name in "ab"],
    )
    stats = [
        make_existing_card("a", card_position="CM"),
        make_existing_card("c"),
        make_existing_card("b"),
    ]
    add_rows(tmp_path, "card_stats", stats)

    with crash_before_commit("card_stats"), pytest.raises(SimulatedCrash):
        pages_to_card_tables(spark, data_dir, str(out_dir))
    for _ in range(2):
        cards = collect_rows(pages_to_card_tables(spark, data_dir, str(out_dir)))
        assert [(row[0][0], *row[1:3], *row[6:]) for row in cards] == [
            ("a", None, "CM", "changed", "same"),
            ("b", "Normal", "CM", "same", "changed"),
            ("c", None, None, None, "same"),
            ("d", "Relic", None, "added", None),
            ("e", "Normal", None, "added", None),
        ]
    assert len(list(out_dir.glob("landing/card_*"))) == 2
    quarantined_df = spark.read.parquet(
        str(out_dir / "tables/quarantined_stats_pages/rows")
    )
    assert collect_rows(quarantined_df.select("capture_id", "status")) == [
        (3, "bad_value")
    ]


def test_catalog_matches_expected_rows_and_is_unchanged_by_failed_run(spark, tmp_path):
    def make_detail_page(
        capture_id: int, path: str, *segments: str, summary_html: str = ""
    ) -> dict:
        html = f'{summary_html}<div id="challenges">{"".join(segments)}</div>'
        return page(capture_id, html, url=SITE + path, http_status=200)

    first_tile = render_tile("Forge", price="1")
    last_tile = render_tile("Forge", price="2", href="/full")
    list_pages = [
        page(9, render_tile("Forge", price="earlier"), "2024-09-27 00:00:12.4"),
        page(1, render_tile("Forge", price="lower id")),
        page(
            2,
            first_tile
            + last_tile
            + first_tile
            + render_tile("forge", price="N/A", href="/full"),
        ),
        page(
            3,
            render_tile("Forge", price="nameless page") + render_tile(" "),
            "2024-09-28",
        ),
        page(
            4,
            render_tile("Bare", price=None, href="/squads")
            + render_tile("Lost", href=None),
            url=SITE,
        ),
    ]
    bench_segment = render_segment("Bench", "Crate", ["b", " é ", "Z"])
    detail_pages = [
        make_detail_page(
            1,
            "/full",
            bench_segment,
            bench_segment,
            render_segment(None, lines=["b", "a"]),
            summary_html=summary(reward=""),
        ),
        make_detail_page(
            2, "/squads", render_segment("SBC Information", "Not a summary")
        ),
    ]
    add_rows(tmp_path, "challenge_detail_pages", detail_pages)
    data_dir = add_rows(tmp_path, "challenge_list_pages", list_pages)
    out_dir = str(tmp_path / "out")

    full_details = (
        f"{SITE}/full",
        CAPTURE_TIME,
        CAPTURE_TIME,
        None,
        "37,700",
        3,
        ["Z", "a", "b", "é"],
    )
    expected = [
        (
            "Bare",
            "86",
            None,
            3,
            None,
            f"{SITE}/squads",
            CAPTURE_TIME,
            CAPTURE_TIME,
            None,
            None,
            1,
            [],
        ),
        ("Forge", "86", "players", 3, "2", *full_details),
        (
            "Lost",
            "86",
            None,
            3,
            "12,500",
            None,
            CAPTURE_TIME,
            None,
            None,
            None,
            None,
            None,
        ),
        ("forge", "86", "players", 3, None, *full_details),
    ]
    assert (
        collect_rows(pages_to_challenge_catalog(spark, data_dir, out_dir)) == expected
    )
    add_rows(tmp_path, "challenge_list_pages", [page(5, render_tile("New"))])
    with crash_before_commit("challenge_segments"), pytest.raises(SimulatedCrash):
        pages_to_challenge_catalog(spark, data_dir, out_dir)
    assert (
        collect_rows(Warehouse(spark, out_dir).report("challenge_catalog")) == expected
    )
    assert collect_rows(spark.table("reporting.challenge_catalog")) == expected


def test_sample_catalog_matches_replay_of_captured_rows(spark, sample_market, tmp_path):
    captured_df = read_table(spark, sample_market, "challenge_list_pages")
    validated_df = challenge_pages.validate_list_pages(captured_df)
    entries = collect_rows(challenge_pages.extract_challenges(validated_df))
    missing_name_capture_ids = {entry[0] for entry in entries if not entry[1]}
    latest_by_key = {}
    for entry in sorted(entries, key=lambda entry: (entry[10], entry[0], entry[11])):
        (
            capture_id,
            name,
            rating,
            _,
            squad_count,
            _,
            price,
            link,
            scraped_at,
            category,
            *_,
        ) = entry
        if capture_id not in missing_name_capture_ids:
            price, link = (
                None if text in ("", "N/A") else text for text in (price, link)
            )
            latest_by_key[name, rating, category or None] = (
                squad_count,
                price,
                link,
                scraped_at,
            )

    links = [{"sbc_link": link} for link in {row[2] for row in latest_by_key.values()}]
    manifest = f"{add_rows(tmp_path, 'challenge_links', links)}/challenge_links.parquet"
    details_by_link = defaultdict(list)
    details_df = capture.capture_challenge_details(
        spark, sample_market, manifest=manifest
    )
    for link, *row in collect_rows(details_df):
        details_by_link[link].append(row)

    def aggregate_details(rows: list) -> tuple:
        if not rows:
            return (None,) * 5
        summary_row = next((row for row in rows if row[1] == 0), [None] * 6)
        requirements = sorted({line for row in rows for line in row[4]})
        return (
            rows[0][0],
            summary_row[3] or None,
            summary_row[5] or None,
            sum(row[1] > 0 for row in rows),
            requirements,
        )

    catalog = collect_rows(pages_to_challenge_catalog(spark, sample_market))
    expected = {
        key: (*row, *aggregate_details(details_by_link[row[2]]))
        for key, row in latest_by_key.items()
    }
    assert (
        len(catalog) == len(expected)
        and {row[:3]: row[3:] for row in catalog} == expected
    )
