"""Tests comparing the card search algorithms with brute-force reference implementations."""

import math
import statistics
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest

from cardtape.market import STATS
from cardtape.operators.cards import comparable_cards
from cardtape.operators.components import connected_components
from cardtape.operators.families import find_families
from cardtape.operators.skew import HOT_ROWS_SETTING
from cardtape.operators.stat_blocks import BLOCK_SIZE
from cardtape.operators.substitutes import find_nearest_cheaper
from cardtape.plans.cards import cheapest_squads, clipped_card_prices
from cardtape.sources.inputs import read_table, read_ticks
from tests.support import (
    add_rows,
    assert_matches_definition,
    assert_same_rows,
    card,
    collect_rows,
    tick,
)

DAY = "2024-10-01"


@pytest.mark.parametrize("block_size", [8, BLOCK_SIZE])
def test_substitutes_are_the_nearest_cheaper_cards(spark, tmp_path, block_size):
    rng = Random(5)
    vectors = [[rng.randrange(40, 99) for _ in STATS] for _ in range(300)]
    vectors += [vectors[0]] * 100 + [[-5, 0, 70, 70, 70, 999_999_999]]
    positions = ["CM"] * 5 + ["ST", ""]
    cards = {f"c{n}": (stats, rng.choice(positions)) for n, stats in enumerate(vectors)}
    prices = {key: rng.choice([200, 200, rng.randrange(100, 900)]) for key in cards}
    rows = [
        card(key, stats, position=position) for key, (stats, position) in cards.items()
    ]
    rows += [card("unpriced", vectors[1]), card("nowhere", vectors[1], position=None)]
    add_rows(tmp_path, "card_stats", rows + [card("partial", [None, *vectors[1][1:]])])
    ticks = [tick(DAY, price, key) for key, price in prices.items()]
    ticks += [tick(DAY, 1, "nowhere"), tick(DAY, 1, "partial")]
    data_dir = add_rows(tmp_path, "price_ticks", ticks + [tick(DAY, 0, "unpriced")])

    card_stats_df = read_table(spark, data_dir, "card_stats")
    priced_df = comparable_cards(read_ticks(spark, data_dir), card_stats_df)
    actual = collect_rows(find_nearest_cheaper(priced_df, block_size))

    def get_candidate_distances(key: str) -> dict[str, float]:
        stats, position = cards[key]
        return {
            other: math.dist(stats, cards[other][0])
            for other in cards
            if cards[other][1] == position and prices[other] < prices[key]
        }

    assert [row[0] for row in actual] == sorted(filter(get_candidate_distances, cards))
    for key, price, substitute, substitute_price, distance in actual:
        distances = get_candidate_distances(key)
        assert (price, substitute_price) == (prices[key], prices[substitute])
        assert (
            distance == pytest.approx(distances[substitute]) == min(distances.values())
        )


def test_families_are_found_across_blocks(spark, tmp_path):
    rng = Random(6)
    chain = [[10 + 3 * step, 50, 50, 50, 50, 50] for step in range(45)]
    cluster = [[rng.randrange(60, 74) for _ in STATS] for _ in range(150)]
    vectors = chain + cluster + [cluster[0]] * 30 + [[None] * 6] * 2
    keys = rng.sample(range(1000), len(vectors))
    cards = [card(f"c{key}", stats) for key, stats in zip(keys, vectors)]
    cards += [
        card(f"{name}{n}", chain[n], name) for name in ("A", None) for n in (0, 1, 3)
    ]
    data_dir = add_rows(tmp_path, "card_stats", cards)
    families_df = find_families(read_table(spark, data_dir, "card_stats"), block_size=8)
    assert_matches_definition(families_df, "card_families", data_dir)


def test_components_ignore_self_loops_and_duplicate_edges(spark):
    edges_df = spark.sql("VALUES (5, 4), (4, 5), (3, 5), (3, 9), (7, 7), (8, 6)")
    assert collect_rows(connected_components(edges_df)) == [
        (4, 3),
        (5, 3),
        (8, 6),
        (9, 3),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_cheapest_squads_match_brute_force(spark, tmp_path, seed):
    rng = Random(seed)
    ratings = [84] * 12 + [0, 99, 99, *rng.choices(range(80, 99), k=3)]
    cards = {
        f"c{n}": (r, Decimal(rng.randrange(1, 900)) / 4) for n, r in enumerate(ratings)
    }
    ticks = [tick(DAY, price, key, rating) for key, (rating, price) in cards.items()]
    ticks += [tick(DAY, 1, "too high", 100), tick(DAY, 0, "unsold", 99)]
    ticks.append(tick("2024-09-01", 0.01, "c0"))
    squads = collect_rows(
        cheapest_squads(spark, add_rows(tmp_path, "price_ticks", ticks))
    )

    totals = [
        tuple(map(sum, zip(*squad))) for squad in combinations(cards.values(), 11)
    ]
    costs = {
        t: [cost for rating, cost in totals if rating >= 11 * t] for t in range(83, 92)
    }
    assert [row[:2] for row in squads] == [
        (t, min(costs[t])) for t in costs if costs[t]
    ]
    for target, cost, keys in squads:
        assert keys == sorted(set(keys)) and len(keys) == 11
        assert sum(cards[key][0] for key in keys) >= 11 * target
        assert sum(cards[key][1] for key in keys) == cost


def test_returns_no_squad_with_too_few_cards(spark, tmp_path):
    ticks = [tick(DAY, 5, f"c{n}", 99) for n in range(10)]
    assert (
        collect_rows(cheapest_squads(spark, add_rows(tmp_path, "price_ticks", ticks)))
        == []
    )


def reference_clipped_price(prices: list[float]) -> tuple:
    remaining, passes = prices, 0
    while len(remaining) > 1:
        mean, max_deviation = (
            statistics.fmean(remaining),
            3 * statistics.stdev(remaining) + 0.001,
        )
        inliers = [price for price in remaining if abs(price - mean) <= max_deviation]
        if len(inliers) == len(remaining):
            break
        remaining, passes = inliers, passes + 1
    return (
        statistics.fmean(remaining),
        len(remaining),
        len(prices) - len(remaining),
        passes,
    )


@pytest.mark.parametrize("most_prices_in_a_task", ["3", "1000"])
def test_clipped_prices_match_reference_sigma_clipping(
    spark, tmp_path, configure, most_prices_in_a_task
):
    configure({HOT_ROWS_SETTING: most_prices_in_a_task})
    rng = Random(7)
    prices = {
        "single": [5],
        "flat": [0.1] * 30,
        "pair": [1, 10**12],
        "spike": [7] * 30 + [9],
    }
    prices["ladder"] = [rng.randrange(990, 1010) for _ in range(60)] + [
        1,
        10**5,
        10**7,
        10**9,
    ]
    prices["calm"] = list(range(100, 120))
    ticks = [
        tick(DAY, price, key) for key in prices for price in (*prices[key], 0, -1, None)
    ]
    actual_df = clipped_card_prices(
        spark, add_rows(tmp_path, "price_ticks", ticks + [tick(DAY, 0)])
    )
    assert_same_rows(
        collect_rows(actual_df),
        [(key, *reference_clipped_price(prices[key])) for key in prices],
    )
