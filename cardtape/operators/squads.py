"""Find the cheapest squads that reach a target team rating."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from cardtape.functions.amounts import PRICE_TYPE, to_cents
from cardtape.market import FODDER_RATINGS, SQUAD_SIZE

MAX_RATING = 99
TARGET_RATINGS = range(FODDER_RATINGS[0], FODDER_RATINGS[1] + 1)

_UNREACHABLE_COST = 2**62


def find_cheapest_squads(
    cards: DataFrame, targets: Sequence[int] = TARGET_RATINGS
) -> DataFrame:
    """For each target, find the cheapest eleven cards whose mean rating meets or exceeds it.

    An optimal squad only needs the eleven cheapest cards of each rating. Spark filters the market
    to those candidates, at most 1,100 cards, and an exact knapsack solver selects among them.
    """
    by_price = Window.partitionBy("rating").orderBy("price", "p_oid")
    candidates = (
        cards.where(col("rating").between(0, MAX_RATING))
        .withColumn("place", row_number().over(by_price))
        .where(col("place") <= SQUAD_SIZE)
        .select("p_oid", "rating", "price", to_cents(col("price")).alias("cents"))
    )

    def select_squads(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("p_oid")
        squads = [
            (target, pdf["price"].iloc[indices].sum(), list(pdf["p_oid"].iloc[indices]))
            for target, indices in _solve(
                pdf["rating"].tolist(), pdf["cents"].tolist(), targets
            )
        ]
        return pd.DataFrame(squads, columns=["target_rating", "total_cost", "cards"])

    schema = f"target_rating int, total_cost {PRICE_TYPE}, cards array<string>"
    return candidates.groupBy().applyInPandas(select_squads, schema)


def _solve(
    ratings: Sequence[int], costs: Sequence[int], targets: Sequence[int]
) -> Iterator[tuple[int, list[int]]]:
    """Yield each reachable target with the card indices of its cheapest squad."""
    num_sums = SQUAD_SIZE * MAX_RATING + 1
    # min_cost[n, s] is the lowest cost of n cards whose ratings add up to s.
    min_cost = np.full((SQUAD_SIZE + 1, num_sums), _UNREACHABLE_COST)
    min_cost[0, 0] = 0
    is_used = np.zeros((len(ratings), *min_cost.shape), bool)
    for card_index, (rating, cost) in enumerate(zip(ratings, costs)):
        cost_with_card = min_cost[:-1, : num_sums - rating] + cost
        is_used[card_index, 1:, rating:] = cost_with_card < min_cost[1:, rating:]
        min_cost[1:, rating:] = np.minimum(min_cost[1:, rating:], cost_with_card)

    for target in targets:
        qualifying_costs = min_cost[SQUAD_SIZE, SQUAD_SIZE * target :]
        if qualifying_costs.min(initial=_UNREACHABLE_COST) == _UNREACHABLE_COST:
            continue
        indices = []
        rating_sum = SQUAD_SIZE * target + int(qualifying_costs.argmin())
        for card_index in reversed(range(len(ratings))):
            if is_used[card_index, SQUAD_SIZE - len(indices), rating_sum]:
                indices.append(card_index)
                rating_sum -= ratings[card_index]
        yield target, sorted(indices)
