"""Hand-computed examples from each job's specification, covering ties, nulls and boundaries."""

from datetime import date

import pytest

from cardtape.jobs import JOBS
from tests.pages import render_listed_card, page
from tests.support import (
    CHALLENGE_HEADER,
    TYPE_HEADER,
    add_rows,
    assert_same_rows,
    at,
    card,
    make_landing_file,
    collect_rows,
    tick,
)

# The index base date (a Friday) and four later dates.
BASE_DATE = "2024-09-27"
DAY_1, DAY_2, DAY_3, DAY_4 = (f"2024-10-0{day}" for day in range(1, 5))


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job_name: str, expected: list[tuple], columns: str = "*", **tables: list[dict]
    ) -> None:
        for table, rows in tables.items():
            add_rows(tmp_path / job_name, table, rows)
        result_df = JOBS[job_name](spark, str(tmp_path / job_name))
        assert_same_rows(collect_rows(result_df.select(*columns.split())), expected)

    return assert_job_output


def parse_date(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def make_snapshot(time: str, *prices, rating: int = 84) -> list[dict]:
    """Build one tick per price at the given time, for cards a, b, c and so on."""
    return [
        tick(time, price, card_id, rating) for card_id, price in zip("abcdefg", prices)
    ]


def make_card_types(**types_by_card: str | None) -> list[dict]:
    return [
        {"p_oid": card_id, "card_type": card_type}
        for card_id, card_type in types_by_card.items()
    ]


def make_squad(
    link: str, time: str, name: str | None, *requirements: str | None
) -> dict:
    scrape = {"sbc_link": link, "scrape_timestamp": at(time)}
    return {**scrape, "segment_name": name, "requirements": list(requirements)}


def test_listing_fields_are_extracted_and_validated_independently(check):
    misaligned_html = render_listed_card("a", "1.5k") + render_listed_card("a", "-")
    pages = [page(1, misaligned_html), page(2, "<p>None</p>"), page(3, None)]
    field_arrays = [(1, ["a", "a"], ["1.5k"]), (2, [], [])]
    check(
        "listing_field_arrays",
        field_arrays,
        "capture_id name price",
        listing_pages=pages,
    )
    statuses = [(1, "prices", "misaligned", 1, 2)]
    statuses += [(1, dataset, "accepted", 2, 2) for dataset in ("types", "stats")]
    for dataset in ("prices", "types", "stats"):
        statuses += [(2, dataset, "accepted", 0, 0), (3, dataset, "failed", None, None)]
    check("listing_alignment_check", statuses, listing_pages=pages)


def test_page_yields_ticks_only_if_all_prices_are_valid(check):
    valid_html = render_listed_card("a", "1.005") + render_listed_card("b", "0")
    pages = [
        page(1, valid_html),
        page(2, render_listed_card(price="5") + render_listed_card(price="1" * 10)),
    ]
    index = [(at(BASE_DATE), 84, 100, 1.01)]
    check("pages_to_price_index", index, listing_pages=pages)
    ticks = [(1, 1, "a-80-71-82-83-64-75-84"), (1, 2, "b-80-71-82-83-64-75-84")]
    check(
        "stream_pages_to_ticks", ticks, "capture_id card_no p_oid", listing_pages=pages
    )


def test_challenge_upsert_keeps_earliest_created_and_latest_updated_time(check):
    def make_challenge_file(file_number: int, landed_at: str, price: str) -> dict:
        lines = (
            f"{name},,,3,-,{price},N/A,{DAY_1} 00:00:00," for name in ("New", "Known")
        )
        return make_landing_file(
            f"sbc_{file_number}.csv", CHALLENGE_HEADER, *lines, when=landed_at
        )

    check(
        "stream_upsert_challenges",
        [
            ("Known", None, at(BASE_DATE), at(DAY_4)),
            ("New", None, at(DAY_2), at(DAY_3)),
        ],
        "sbc_name price dttm_created dttm_updated",
        landing_files=[
            make_challenge_file(1, DAY_3, "5K"),
            make_challenge_file(2, DAY_2, "N/A"),
        ],
        challenges=[
            {
                "sbc_name": "Known",
                "dttm_created": at(BASE_DATE),
                "dttm_updated": at(DAY_4),
            }
        ],
    )


def test_ranking_breaks_ties_by_card_and_excludes_unpriced_ticks(check):
    last_time_in_bucket = f"{BASE_DATE} 00:04:59.999999"
    ticks = [
        *make_snapshot(last_time_in_bucket, 5, 0, None, -1, 5, 5, 5),
        tick(f"{BASE_DATE} 00:05", 1),
    ]
    ranks = [(card_id, at(BASE_DATE), rank) for rank, card_id in enumerate("daefg", 1)]
    check("rank_in_snapshot", ranks, "p_oid rounded_date price_rank", price_ticks=ticks)
    check(
        "cheapest_with_card_type",
        [
            (1, "d", None, True),
            (2, "a", " X", True),
            (3, "e", None, False),
            (4, "f", None, False),
        ],
        "price_rank p_oid card_type has_type",
        price_ticks=ticks,
        card_types=make_card_types(a=" X", d=None, g="Cut", E="Other case"),
    )


def test_base_price_weights_retained_base_date_ticks_equally(check):
    ticks = [
        *make_snapshot(BASE_DATE, 10, 10, 10, 10, 99),
        tick(f"{BASE_DATE} 23:45", 60),
    ]
    ticks += [
        tick(f"{BASE_DATE} 00:05", 7),
        tick("2024-09-28", 30),
        tick(DAY_1, 1, rating=85),
    ]
    check(
        "index_base_prices",
        [("regular", 84, 20, 5), ("special", 84, 7, 1)],
        price_ticks=ticks,
    )
    index = [(at(BASE_DATE), 84, 50, 10), (at(f"{BASE_DATE} 23:45"), 84, 300, 60)]
    check(
        "stream_price_index",
        [*index, (at("2024-09-28"), 84, 150, 30)],
        price_ticks=ticks,
    )


def test_index_groups_by_normalized_card_type_including_idle_minutes(check):
    ticks = [
        *make_snapshot(f"{BASE_DATE} 00:12", 10, 30, 5, 15),
        tick(DAY_1, 50),
        tick(DAY_1, 1, "e"),
    ]
    idle_bucket = at(f"{BASE_DATE} 00:10")
    expected = [
        ("normal", idle_bucket, 84, 100, 20),
        ("normal", at(DAY_1), 84, 250, 50),
    ]
    expected.append(("unknown", idle_bucket, 84, 100, 10))
    types = make_card_types(a="Normal", b=" NORMAL ", c=" ", e="No base")
    check("price_index_by_card_type", expected, price_ticks=ticks, card_types=types)


def test_each_index_variant_applies_its_own_rule(check):
    later_date = "2024-10-21"
    ticks = [
        *make_snapshot(BASE_DATE, 10, 20, 20, 30, 120),
        tick(f"{BASE_DATE} 00:59", 170),
        tick(later_date, 100),
    ]
    expected_by_variant = {
        "cheapest": (100, 10, 1000),
        "five_cheapest": (100, 40, 250),
        "hourly_all": (100, 50, 200),
        "rebased": (20, 20, 100),
    }
    expected = []
    for variant, (first_index, first_price, later_index) in expected_by_variant.items():
        expected.append((variant, at(BASE_DATE), 84, first_index, first_price))
        expected.append((variant, at(later_date), 84, later_index, 100))
    check("price_index_variants", expected, price_ticks=ticks)


def test_missing_quarter_hours_are_forward_filled_into_weekend(check):
    start_time = f"{BASE_DATE} 23:30"
    gap_time = f"{BASE_DATE} 23:45"
    saturday = "2024-09-28"
    ticks = [tick(start_time, 10), tick(saturday, 20), tick(gap_time, 7, rating=85)]
    expected = [
        (84, at(start_time), at(start_time), 100, 10, False, False),
        (84, at(gap_time), at(start_time), 100, 10, True, False),
        (84, at(saturday), at(saturday), 200, 20, False, True),
        (85, at(gap_time), at(gap_time), 100, 7, False, False),
        (85, at(saturday), at(gap_time), 100, 7, True, True),
    ]
    check("index_on_calendar", expected, price_ticks=ticks)


def test_trailing_week_includes_bucket_exactly_one_week_old(check):
    ticks = [
        *make_snapshot(DAY_1, 5, 15),
        tick("2024-10-08", 30),
        tick("2024-10-08 00:15", 50),
    ]
    expected = [
        (84, at(DAY_1), 10, 10, 10, 10, None),
        (84, at("2024-10-08"), 30, 30, 30, 20, None),
        (84, at("2024-10-08 00:15"), 50, 40, 40, 40, 10),
    ]
    check("trailing_averages_history", expected, price_ticks=ticks)


def test_weekly_profile_weights_buckets_equally(check):
    ticks = [
        *make_snapshot(BASE_DATE, 5, 15),
        tick(f"{DAY_4} 00:45", 30),
        tick(f"{DAY_2} 23:00", 80),
    ]
    ticks += make_snapshot(BASE_DATE, -1, 1, rating=85)
    expected = [
        (84, "Friday   ", 0, 2, 20, 0.5),
        (84, "Wednesday", 23, 1, 80, 2),
        (85, "Friday   ", 0, 1, 0, None),
    ]
    check("weekday_hour_profile", expected, price_ticks=ticks)


def test_regular_reference_price_expires_after_one_day(check):
    ticks = [tick(DAY_1, 100), tick(f"{DAY_1} 23:50", 250), tick(f"{DAY_2} 00:05", 300)]
    expected = [
        (84, at(f"{DAY_1} 23:50"), 250, at(DAY_1), 100, 2.5),
        (84, at(f"{DAY_2} 00:05"), 300, None, None, None),
    ]
    check("special_premium", expected, price_ticks=ticks)


def test_bargain_is_strictly_below_75_percent_of_completed_bucket_price(check):
    ticks = [
        tick(DAY_1, 100),
        *make_snapshot(f"{DAY_1} 00:05", 74, 75, 0),
        tick(f"{DAY_1} 00:05", 74),
    ]
    ticks += [tick(DAY_2, 10), tick(f"{DAY_2} 00:00:01", 10)]
    expected = [
        ("a", 84, at(time), price, at(DAY_1), 100)
        for time, price in ((f"{DAY_1} 00:05", 74), (DAY_2, 10))
    ]
    check("bargain_ticks", expected, price_ticks=ticks)


def test_rating_correlation_requires_at_least_three_paired_changes(check):
    prices = {83: (8, 16, 8, 16), 84: (8, 4, 8, 4), 85: (1, 2, 4, 8), 86: (1, 3, 2)}
    days = (DAY_1, DAY_2, DAY_3, DAY_4)
    ticks = [
        tick(*observation, rating=rating)
        for rating in prices
        for observation in zip(days, prices[rating])
    ]
    expected = [(83, 84, 3, -1), (83, 85, 3, None), (84, 85, 3, None)]
    check("rating_correlations", expected, price_ticks=ticks)


def test_daily_constituent_weights_are_proportional_to_retained_ticks(check):
    ticks = [*make_snapshot(DAY_1, 10, 10), *[tick(f"{DAY_1} 01:00", 40, "b")] * 2]
    expected = [
        (parse_date(DAY_1), 84, "a", 1, 1, 10, 0.25),
        (parse_date(DAY_1), 84, "b", 3, 1, 30, 0.75),
    ]
    check("index_constituents", expected, price_ticks=ticks)


def test_last_price_is_lowest_offer_at_latest_timestamp(check):
    ticks = [
        tick(DAY_1, 1),
        tick(DAY_2, 9),
        tick(DAY_2, 7),
        *make_snapshot(DAY_3, 0, None),
    ]
    catalog = [
        ("a", False, True, 4, 7, at(DAY_2)),
        ("b", False, False, 1, None, None),
        ("c", True, False, 0, None, None),
    ]
    tables = {"card_types": make_card_types(c=None), "card_stats": [card("a", [1] * 6)]}
    columns = "p_oid has_type has_stats ticks last_price last_priced_at"
    check("card_catalog", catalog, columns, price_ticks=ticks, **tables)
    latest_prices = [("a", 7, at(DAY_2), 1, at(DAY_1)), ("d", 3, at(DAY_1), None, None)]
    check(
        "stream_latest_prices", latest_prices, price_ticks=[*ticks, tick(DAY_1, 3, "d")]
    )


def test_listings_are_paginated_at_thirty_cards(check):
    ticks = [tick(DAY_1, 5, f"{number:02d}", 83) for number in range(31)]
    ticks += [
        tick(DAY_1, 5, "low", 79),
        tick(DAY_1, 5, "plain", 79),
        tick(DAY_1, 5, "high", 92),
    ]
    expected = [("all", 83, 1, number + 1, f"{number:02d}", 5) for number in range(30)]
    expected += [("all", 83, 2, 1, "30", 5), ("special", 79, 1, 1, "low", 5)]
    types = make_card_types(low=" Form STAR", plain=None, high="Form Star")
    check("cheapest_listing_pages", expected, price_ticks=ticks, card_types=types)


def test_missing_attributes_are_unknown_and_rolled_up_dimensions_are_null(check):
    metrics_by_position = {
        "CM": (1, 10, 10, 10),
        "unknown": (1, 30, 30, 30),
        None: (2, 10, 30, 20),
    }
    check(
        "market_breakdown",
        [
            (rating, card_type, position, *metrics)
            for rating in (84, None)
            for card_type in ("unknown", None)
            for position, metrics in metrics_by_position.items()
        ],
        price_ticks=make_snapshot(DAY_1, 10, 30, 0),
        card_types=make_card_types(a=" "),
        card_stats=[card("a", [1] * 6)],
    )


def test_equal_cards_do_not_dominate_each_other(check):
    stats = [
        card(card_id, [stat_value] * 6)
        for card_id, stat_value in zip("abcde", (5, 5, 4, 6, 6))
    ]
    stats += [card("f", [9] * 5), card("g", [9] * 6, position=None)]
    expected = [("a", "CM", 30, 10), ("b", "CM", 30, 10), ("d", "CM", 36, 20)]
    ticks = make_snapshot(DAY_1, 10, 10, 10, 20, 21, 1, 1)
    check("best_value_cards", expected, price_ticks=ticks, card_stats=stats)


def test_top_movers_breaks_ties_by_card_and_excludes_unchanged_prices(check):
    ticks = make_snapshot("2024-10-21 18:00", 10, 30, 10, 10) + make_snapshot(
        "2024-10-21 17:59", 99
    )
    ticks += make_snapshot("2024-10-28 18:00", 20, 60, 10, 5, 77)
    expected = [
        (84, "up", 1, "a", 20, 10, 2),
        (84, "up", 2, "b", 60, 30, 2),
        (84, "down", 1, "d", 5, 10, 0.5),
    ]
    check("top_movers", expected, price_ticks=ticks)


def test_daily_open_and_close_use_lowest_price_on_timestamp_ties(check):
    offers = [("00:00", 20), ("00:00", 30), ("12:00", 10), ("23:00", 50), ("23:00", 40)]
    ticks = [tick(f"{DAY_1} {time}", price) for time, price in [*offers, ("23:59", -1)]]
    check(
        "card_daily_prices",
        [("a", parse_date(DAY_1), 20, 40, 10, 50, 30, 5)],
        price_ticks=ticks,
    )


def test_card_trailing_averages_weight_buckets_equally(check):
    ticks = [tick("2024-11-03 18:00", 10), tick("2024-11-03 18:04", 30)]
    ticks += [
        tick("2024-11-03 17:59", 50),
        tick("2024-10-28 17:59", 7),
        tick(DAY_1, 1, "b"),
    ]
    expected = [("a", 20, 35, 35, 7), ("b", None, None, None, None)]
    check("card_trailing_averages", expected, price_ticks=ticks)


def test_recurring_price_starts_new_period_and_best_trade_prefers_earliest_tie(check):
    hours = [f"{DAY_1} 0{hour}:00" for hour in range(6)]
    ticks = [*map(tick, hours, (5, 0, 5, 9, 5, 9)), tick(hours[3], 20)]
    ticks += [tick(hours[0], 4, "b"), tick(hours[0], 8, "b")]
    times = list(map(at, hours))
    periods = [
        ("a", times[0], times[3], 5, 2),
        ("a", times[3], times[4], 9, 1),
        ("a", times[4], times[5], 5, 1),
        ("a", times[5], None, 9, 1),
        ("b", times[0], None, 4, 1),
    ]
    check("card_price_periods", periods, price_ticks=ticks)
    check(
        "best_trade_per_card", [("a", times[0], 5, times[3], 9, 4)], price_ticks=ticks
    )


def test_price_at_threshold_is_not_an_outlier(check):
    ticks = [tick(DAY_1, price) for price in (0, 49, 49, 50, 90, 110, 150, 200, 201)]
    expected = [
        *[("a", at(DAY_1), 49, 100, "low")] * 2,
        ("a", at(DAY_1), 201, 100, "high"),
    ]
    check("price_outliers", expected, price_ticks=ticks)


def test_previous_challenge_price_skips_unpriced_days(check):
    observations = [
        (DAY_1, "2K"),
        (f"{DAY_1} 09:00", " 12,500"),
        (f"{DAY_1} 09:00", "3k"),
    ]
    observations += [(DAY_2, "N/A"), (DAY_3, "0"), (DAY_4, "1")]
    scrapes = [
        {"sbc_name": "x", "dttm_scraped": at(time), "price": price}
        for time, price in observations
    ]
    expected = [
        ("x", None, None, parse_date(DAY_1), 3000, 2000, 12500, None),
        ("x", None, None, parse_date(DAY_4), 1, 1, 1, 3000),
    ]
    check("challenge_price_history", expected, challenge_scrapes=scrapes)


def test_challenge_expiring_at_current_time_is_marked_ended(check):
    scraped_at = at("2024-11-04 17:00")
    deadlines = {
        " 1 HOUR": (at("2024-11-04 18:00"), "ended"),
        "61 minutes": (at("2024-11-04 18:01"), "open"),
        "1 month": (at("2024-12-04 17:00"), "open"),
        "Expired": (scraped_at, "ended"),
        "12345 days": (None, "no_deadline"),
        None: (None, "no_deadline"),
    }
    rows = [
        {"sbc_name": text, "expires_in": text, "dttm_scraped": scraped_at}
        for text in deadlines
    ]
    expected = [(text, *deadline) for text, deadline in deadlines.items()]
    check(
        "challenge_deadlines", expected, "sbc_name expires_at status", challenges=rows
    )


SQUADS = [
    make_squad("x", f"{DAY_2} 01:00", "Older", "Team rating: at least 90"),
    make_squad("x", f"{DAY_2} 06:00", "SBC Information"),
    make_squad(
        "x",
        f"{DAY_2} 06:00",
        None,
        "team rating: at least 83",
        "Team rating: at least 84 ",
    ),
    make_squad(
        "x",
        f"{DAY_2} 06:00",
        None,
        "team rating: at least 83",
        "Team rating: at least 84 ",
    ),
    make_squad(
        "x",
        f"{DAY_2} 06:00",
        "Small",
        "Team rating: at least 84",
        "Squad size: 2",
        " ",
        None,
    ),
    make_squad(
        "y",
        DAY_2,
        "Dear",
        "Team rating: at least 85",
        "Chemistry: at least 1000",
        " Free ",
    ),
]


def test_requirements_use_latest_scrape_and_max_of_repeated_rules(check):
    expected = [
        ("x", None, None, 84, None, None, []),
        ("x", "Small", None, 84, None, 2, []),
        ("y", "Dear", None, 85, None, None, ["Chemistry: at least 1000", "Free"]),
    ]
    check("challenge_requirements", expected, challenge_segments=SQUADS)


def test_squad_cost_uses_fodder_price_as_of_scrape_time(check):
    ticks = [
        tick(f"{DAY_2} 06:04", 100),
        tick(f"{DAY_2} 06:15", 300),
        tick(DAY_3, 1, rating=85),
    ]
    tables = {"challenge_segments": SQUADS, "price_ticks": ticks}
    costs = [("x", at(f"{DAY_2} 06:00"), 2, 2, 1300), ("y", at(DAY_2), 1, 0, None)]
    check("challenge_fodder_cost", costs, **tables)
    demand = [
        (parse_date(DAY_2), 84, 1, 2, 13, 200),
        (parse_date(DAY_2), 85, 1, 1, 11, None),
    ]
    check("fodder_demand_and_price", demand, **tables)


def test_tick_can_fail_multiple_quality_checks(check):
    ticks = [*[tick(DAY_1, None, loaded=DAY_2)] * 2, tick(f"{DAY_1} 00:09:59", 0)]
    ticks.append(tick(f"{DAY_1} 00:10", -1, "b", loaded=f"{DAY_2} 00:10:01"))
    expected = [(parse_date(DAY_1), 84, 4, 2, 1, 1, 1, 1, 1, 1)]
    check(
        "tick_quality_report",
        expected,
        price_ticks=ticks,
        card_types=make_card_types(a=None),
    )


def test_capture_coverage_includes_unpriced_ticks_and_excludes_idle_minutes(check):
    times = ("00:04", "00:15", "00:40", "00:50", "01:00")
    ticks = [tick(f"{DAY_1} {time}", None) for time in times]
    expected = [("regular", 84, at(f"{DAY_1} 00:30"), at(f"{DAY_1} 01:00"), 2)]
    check("capture_gaps", expected, price_ticks=ticks)


def test_sliding_window_includes_start_and_excludes_end(check):
    ticks = [*make_snapshot(DAY_2, 10, 0), tick(f"{DAY_2} 00:15", 30)]
    shared_window_starts = (f"{DAY_1} 23:30", f"{DAY_1} 23:45", DAY_2)
    expected = [(84, at(start), 2, 10, 30, 20) for start in shared_window_starts]
    expected += [
        (84, at(f"{DAY_1} 23:15"), 1, 10, 10, 10),
        (84, at(f"{DAY_2} 00:15"), 1, 30, 30, 30),
    ]
    check("stream_sliding_prices", expected, price_ticks=ticks)
