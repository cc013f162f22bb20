"""Daily matched-model price index using the time-product dummy method.

For each rating, log prices are fitted by least squares with card and date fixed effects. Demeaning
by card eliminates the card effects and leaves one normal equation per date. Each task computes
partial sums of the equation terms for its cards, so the size of the linear system depends only on
the number of dates, not the number of cards.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    date_from_unix_date,
    exp,
    log,
    struct,
    to_date,
    unix_date,
)

from cardtape.functions.amounts import mean_price
from cardtape.market import BASE_DAY
from cardtape.operators.cards import filter_offers

_TERMS_SCHEMA = (
    "rating int, day int, other_day int, overlap double, cards bigint, offset double"
)
_TERM_KEYS = ["rating", "day", "other_day"]
_LEVELS_SCHEMA = "rating int, day int, cards bigint, level double"


def matched_index(ticks: DataFrame, base_day: date = BASE_DAY) -> DataFrame:
    """Compute each rating's index for dates connected to `base_day` by a chain of shared cards."""
    day = unix_date(to_date("dttm_price")).alias("day")
    histories = (
        filter_offers(ticks)
        .groupBy("rating", "p_oid", day)
        .agg(log(mean_price()).alias("log_price"))
        .groupBy("rating", "p_oid")
        .agg(collect_list(struct("day", "log_price")).alias("history"))
        .select("rating", "history.day", "history.log_price")
    )
    equations = (
        histories.mapInPandas(_compute_equation_terms, _TERMS_SCHEMA)
        .groupBy(*_TERM_KEYS)
        .agg(*(F.sum(name).alias(name) for name in ("overlap", "cards", "offset")))
    )
    base_epoch_day = (base_day - date(1970, 1, 1)).days

    def solve(terms: pd.DataFrame) -> pd.DataFrame:
        return _solve_daily_levels(terms, base_epoch_day)

    return (
        equations.groupBy("rating")
        .applyInPandas(solve, _LEVELS_SCHEMA)
        .select(
            "rating",
            date_from_unix_date("day").alias("price_date"),
            "cards",
            (exp("level") * 100).alias("index"),
        )
    )


def _compute_equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Aggregate one partition's normal equation terms by rating.

    `overlap` sums 1/n over cards observed on both days, where n is the card's observation count. On
    the diagonal, `cards` counts observations and `offset` sums their deviations from the card mean.
    """
    totals = None
    for batch in batches:
        batch_terms = [
            _compute_rating_terms(rating, cards)
            for rating, cards in batch.groupby("rating")
        ]
        totals = (
            pd.concat([totals, *batch_terms]).groupby(_TERM_KEYS, as_index=False).sum()
        )
    if totals is not None:
        yield totals


def _compute_rating_terms(rating: int, cards: pd.DataFrame) -> pd.DataFrame:
    lengths = cards["day"].map(len).to_numpy()
    card_idx = np.repeat(np.arange(len(cards)), lengths)
    days, day_idx = np.unique(
        np.concatenate(cards["day"].tolist()), return_inverse=True
    )
    log_price = np.concatenate(cards["log_price"].tolist())
    demeaned = log_price - (np.bincount(card_idx, log_price) / lengths)[card_idx]
    incidence = np.zeros((len(cards), len(days)))
    incidence[card_idx, day_idx] = 1
    overlap = incidence.T @ (incidence / lengths[:, None])
    row_idx, col_idx = np.nonzero(overlap)
    return pd.DataFrame(
        {
            "rating": rating,
            "day": days[row_idx],
            "other_day": days[col_idx],
            "overlap": overlap[row_idx, col_idx],
            "cards": np.bincount(day_idx)[row_idx] * (row_idx == col_idx),
            "offset": np.bincount(day_idx, demeaned)[row_idx] * (row_idx == col_idx),
        }
    )


def _solve_daily_levels(terms: pd.DataFrame, base_epoch_day: int) -> pd.DataFrame:
    """Solve one rating's equations for days connected to the base day, whose level is zero."""
    days = terms[terms["day"] == terms["other_day"]].sort_values("day")
    overlap = (
        terms.pivot(index="day", columns="other_day", values="overlap")
        .fillna(0)
        .to_numpy()
    )
    is_base = days["day"].to_numpy() == base_epoch_day
    is_connected = is_base
    while (reachable := overlap[is_connected].any(axis=0)).sum() > is_connected.sum():
        is_connected = reachable
    is_free = is_connected & ~is_base
    matrix = np.diag(days["cards"]) - overlap
    levels = np.zeros(len(days))
    levels[is_free] = np.linalg.solve(
        matrix[np.ix_(is_free, is_free)], days["offset"].to_numpy()[is_free]
    )
    return days.assign(level=levels).loc[
        is_connected, ["rating", "day", "cards", "level"]
    ]
