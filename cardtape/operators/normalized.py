"""Normalized price history: one row per card, and narrow price rows that reference it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when, zeroifnull

from cardtape.market import STATS
from cardtape.operators.ordered import with_row_number
from cardtape.sources.scratch import materialize

ATTRIBUTES = ("card_name", "rating", *STATS)

# Each attribute is stored with its capture time, so later loads can tell which value is newer.
CARD_SCHEMA = ", ".join(
    [
        "p_oid string, card_id bigint, load_no int, card_name string",
        *(f"{name} int" for name in ATTRIBUTES[1:]),
        *(f"{name}_seen_at timestamp" for name in ATTRIBUTES),
    ]
)


def extend_cards(cards: DataFrame, ticks: DataFrame, load_no: int) -> DataFrame:
    """Upsert a load's cards into the card table. New cards get sequential ids in key order.

    Each attribute takes its latest non-null value, with ties broken by the greatest value.
    """
    # A card has few distinct attribute combinations, so pre-aggregating cheaply shrinks the input.
    updates = ticks.groupBy("p_oid", *ATTRIBUTES).agg(
        F.max("dttm_price").alias("seen_at")
    )
    updates = updates.withColumns(
        {f"{name}_seen_at": col("seen_at") for name in ATTRIBUTES}
    )
    latest_values = (
        F.max(when(isnotnull(name), struct(f"{name}_seen_at", name))).alias(name)
        for name in ATTRIBUTES
    )
    by_card = cards.unionByName(updates, allowMissingColumns=True).groupBy("p_oid")
    merged = by_card.agg(
        *(F.max(name).alias(name) for name in ("card_id", "load_no")), *latest_values
    )
    merged = merged.select(
        "p_oid", "card_id", "load_no", *(f"{name}.*" for name in ATTRIBUTES)
    )
    merged = materialize(merged.select(*cards.columns))

    new_cards = merged.where(isnull("card_id")).withColumn("load_no", lit(load_no))
    numbered = with_row_number(materialize(new_cards), ["load_no"], ["p_oid"], "place")
    max_id = cards.select(zeroifnull(F.max("card_id"))).scalar()
    inserts = numbered.withColumn("card_id", max_id + col("place")).drop("place")
    return merged.where(isnotnull("card_id")).unionByName(inserts)


def find_invalid_references(prices: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the `card_id`s in `prices` that do not match exactly one card."""
    unique_ids = cards.groupBy("card_id").count().where(col("count") == 1)
    return prices.select("card_id").distinct().join(unique_ids, "card_id", "left_anti")
