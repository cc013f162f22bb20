"""Test the dip-buying backtest and the price impact of new challenges."""

from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

from cardtape.plans.cards import backtest_dip_buying
from cardtape.plans.challenges import challenge_price_impact
from tests.support import (
    add_rows,
    assert_same_rows,
    at,
    get_executed_plan,
    collect_rows,
    tick,
)

WEEK = timedelta(days=7)


def reference_trades(ticks: list[dict], card_id: str) -> list[tuple]:
    lows, trades = {}, []
    for row in ticks:
        if row["p_oid"] == card_id and (row["price"] or 0) > 0:
            lows[row["dttm_price"]] = min(
                row["price"], lows.get(row["dttm_price"], row["price"])
            )
    for time, price in sorted(lows.items()):
        if trailing_lows := [
            Fraction(lows[ts]) for ts in lows if time - WEEK <= ts < time
        ]:
            average = sum(trailing_lows) / len(trailing_lows)
            has_position = trades and trades[-1][3] is None
            if has_position and Fraction(price) >= average:
                trades[-1] = (*trades[-1][:3], time, price, price - trades[-1][2])
            elif not has_position and Fraction(price) < average * 9 / 10:
                trades.append((card_id, time, price, None, None, None))
    return trades


def test_backtest_handles_price_and_window_boundaries(spark, tmp_path):
    prices = {
        "exact": [("10-01", 100), ("10-02", 90)],
        "old": [("10-01", 100), ("10-08 00:00:00.000001", 1)],
        "open": [("10-01", 100), ("10-08", "89.99"), ("10-20", 500), ("10-21", None)],
        "twice": [
            ("10-01", 100),
            ("10-02", 500),
            ("10-02", 50),
            ("10-02", 0),
            ("10-03", 30),
        ],
    }
    prices["twice"] += [
        ("10-04", 60),
        ("10-04", 60),
        ("10-05", 10),
        ("10-06", -1),
        ("10-07", 51),
    ]
    ticks = [
        tick(f"2024-{day}", price, card_id)
        for card_id in prices
        for day, price in prices[card_id]
    ]
    assert collect_rows(
        backtest_dip_buying(spark, add_rows(tmp_path, "price_ticks", ticks))
    ) == [
        ("open", at("2024-10-08"), Decimal("89.99"), None, None, None),
        ("twice", at("2024-10-02"), 50, at("2024-10-04"), 60, 10),
        ("twice", at("2024-10-05"), 10, at("2024-10-07"), 51, 41),
    ]


def test_backtest_splits_hot_key_and_matches_reference(
    spark, tmp_path, split_small_groups
):
    rng = Random(4)
    ticks = [
        tick(
            str(at("2024-01-01") + timedelta(hours=6 * rng.randrange(1200))),
            rng.choice([None, 0, 800, 900, 1000, 1000, 1100]),
            rng.choice("aaaaaaaabc"),
        )
        for _ in range(1000)
    ]
    trades = backtest_dip_buying(spark, add_rows(tmp_path, "price_ticks", ticks))
    assert "_slice" in get_executed_plan(trades)
    assert collect_rows(trades) == [
        trade for card_id in "abc" for trade in reference_trades(ticks, card_id)
    ]


def test_backtest_shuffles_once_without_skew(spark, sample_market):
    assert (
        get_executed_plan(backtest_dip_buying(spark, sample_market)).count("Exchange")
        == 1
    )


def test_price_impact_matches_expected_values(spark, tmp_path):
    def make_segment(
        link: str, time: str, rating: int, name: str | None = None
    ) -> dict:
        requirements = [f"Team rating: at least {rating}"]
        metadata = {"scrape_timestamp": at(f"2024-10-02 {time}")}
        return {
            "sbc_link": link,
            "segment_name": name,
            "requirements": requirements,
            **metadata,
        }

    segments = [make_segment("a", "12:00", 84)] * 2 + [
        make_segment("a", "12:00", 99),
        make_segment("a", "13:00", 85),
    ]
    segments += [
        make_segment("a", "12:00", 86, "SBC Information"),
        make_segment("b", "12:00:00.000001", 85),
    ]
    add_rows(tmp_path, "challenge_segments", segments)
    times = ("01 11:45", "01 12:00", "02 11:45", "02 12:00", "03 11:45", "03 12:00")
    prices = {84: (999, 100, 300, 200, 600, 400), 85: (1, 10, 10, 10, 10, 40)}
    prices |= {86: (1, 5, -5, 7, None, None), 87: (None, None, None, None, 3, 3)}
    ticks = [
        tick(f"2024-10-{time}", price, rating=rating)
        for rating in prices
        for time, price in zip(times, prices[rating])
    ]
    impact = challenge_price_impact(spark, add_rows(tmp_path, "price_ticks", ticks))
    assert_same_rows(
        collect_rows(impact.drop("first_seen_at")),
        [
            ("a", 84, 200, 400, 2, 1),
            ("a", 99, None, None, None, 1),
            ("b", 85, 10, 25, 2.5, 2),
        ],
    )
