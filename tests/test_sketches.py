"""Test that estimates stay within error bounds, even for groups that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random

import pytest

from cardtape.definitions import load_definition
from cardtape.operators.sketches import QUANTILES
from cardtape.plans import fodder
from tests.support import add_rows, at, query, collect_rows, tick

OFFERS_BY_DAY = """
    SELECT rating, dttm_price::DATE, list(price ORDER BY price), list(DISTINCT p_oid)
    FROM price_ticks WHERE price > 0 GROUP BY ALL
"""


@pytest.fixture(scope="module")
def crowded_market(tmp_path_factory):
    rng = Random(8)
    data_dir = tmp_path_factory.mktemp("crowded")
    for day in ("2024-10-01", "2024-10-01", "2024-10-07", "2024-10-08"):
        ticks = []
        for offset in range(20_000):
            time = at(day) + timedelta(microseconds=offset)
            key = rng.randrange(rng.choice([30, 100, 100_000]))
            ticks.append(tick(str(time), rng.randrange(1, 10**15), f"c{key}"))
        add_rows(data_dir, "price_ticks", ticks)
    return add_rows(
        data_dir, "price_ticks", [tick("2024-10-01", "9999999999999999.99", rating=1)]
    )


@pytest.fixture(params=["awkward_market", "crowded_market"])
def market(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, market):
    exact = collect_rows(query(market, OFFERS_BY_DAY))
    estimates = collect_rows(fodder.approx_price_quantiles(spark, market))
    for (rating, day, prices, _), row in zip(exact, estimates, strict=True):
        assert row[:3] == (rating, day, len(prices))
        for rank, estimate in zip(QUANTILES.values(), row[3:]):
            assert estimate in prices
            assert bisect_left(prices, estimate) / len(prices) <= rank + 0.01
            assert bisect_right(prices, estimate) / len(prices) >= rank - 0.01


def test_distinct_card_counts_are_within_five_percent(spark, market):
    exact = collect_rows(query(market, OFFERS_BY_DAY))
    estimates = collect_rows(fodder.approx_distinct_cards(spark, market))
    for (rating, day, prices, cards), row in zip(exact, estimates, strict=True):
        week_rows = [
            other
            for other in exact
            if other[0] == rating and 0 <= (day - other[1]).days < 7
        ]
        cards_in_week = set().union(*(other[3] for other in week_rows))
        assert row[:3] == (rating, day, len(prices))
        assert row[3:] == pytest.approx(
            (len(cards), len(cards_in_week)), rel=0.05, abs=2
        )


def test_heavy_hitters_include_all_frequent_cards_and_exclude_rare_cards(spark, market):
    counts_sql = f"""
        SELECT rating, p_oid, sum(count(*)) OVER (PARTITION BY rating)::BIGINT, count(*)
        FROM ({load_definition("kept_ticks")}) WHERE phase = 0 GROUP BY rating, p_oid
    """
    exact = {row[:2]: row[2:] for row in collect_rows(query(market, counts_sql))}
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(fodder.approx_frequent_fodder(spark, market))
    }
    assert {
        key for key, (total, count) in exact.items() if count * 100 >= total
    } <= estimates.keys()
    for key, (total, estimate) in estimates.items():
        assert total == exact[key][0] <= exact[key][1] * 200
        assert abs(estimate - exact[key][1]) * 200 <= total
