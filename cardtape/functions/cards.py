"""Column expressions for a card's key, version and stat vector."""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    lower,
    when,
)

from cardtape.functions.text import null_if_empty, strip
from cardtape.market import STATS


def card_key() -> Column:
    """Build `p_oid` by joining name, stats and rating with hyphens; null if any part is null.

    Because the stats are part of the key, an upgraded card counts as a new one.
    """
    key_columns = ("card_name", *STATS, "rating")
    return when(_all_present(key_columns), concat_ws("-", *key_columns)).alias("p_oid")


def card_version(card_type: Column | str = "card_type") -> Column:
    """Trim and lowercase the card type, returning null if it is null or blank."""
    return null_if_empty(lower(strip(card_type)))


def fill_unknown(label: Column | str) -> Column:
    return coalesce(null_if_empty(label), lit("unknown"))


def has_all_stats() -> Column:
    return _all_present(STATS)


def stat_total() -> Column:
    """Sum the six stats, treating nulls as zero."""
    return reduce(add, (coalesce(col(stat).cast("bigint"), lit(0)) for stat in STATS))


def is_holdout() -> Column:
    """Flag the deterministic 20% holdout of cards, used to test models but never to train them."""
    return stat_total() % 5 == 0


def stat_vector() -> Column:
    """Return the six stats as an array of doubles, aliased as `stats`."""
    return array(*STATS).cast("array<double>").alias("stats")


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two stat vectors."""
    return reduce(add, (F.pow(left[i] - right[i], 2) for i in range(len(STATS))))


def _all_present(columns: tuple[str, ...]) -> Column:
    return reduce(and_, (isnotnull(column) for column in columns))
