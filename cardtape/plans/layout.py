"""Jobs that optimize the price history's storage layout, and the lookups that use it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from cardtape.functions.times import to_utc, timestamp_literal, is_on_days
from cardtape.operators import normalized
from cardtape.operators.calendars import collect_distinct_dates
from cardtape.operators.skew import join_lookup
from cardtape.operators.upkeep import daily_holdings
from cardtape.plans import loaders
from cardtape.sources.inputs import read_dated_ticks, read_table
from cardtape.sources.scratch import materialize, short_lived
from cardtape.sources.warehouse import Warehouse

_PRICE_SCHEMA = (
    "card_id bigint, price decimal(18,2), dttm_price timestamp, loaded_at timestamp, "
    "price_date date"
)


class NormalizedHistory:
    """A card dimension with stable surrogate keys, and price facts clustered by day, card and time.

    Each load appends its prices and stores the card dimension they reference in a single commit.
    """

    def __init__(self, warehouse: Warehouse):
        sort_cols = ["card_id", "dttm_price"]
        self.prices = warehouse.table(
            "card_prices", _PRICE_SCHEMA, ["price_date"], sort_cols
        )

    def cards(self) -> DataFrame:
        latest = self.prices.commits()[-1:]
        return self.prices.read_attachment("cards", normalized.CARD_SCHEMA, latest)

    def load(self, history: DataFrame, load_filter: Column, load_no: int) -> None:
        """Append ticks whose `loaded_at` matches `load_filter`, skipping those already stored.

        A rerun compares rows only for days whose row count has changed.
        """
        ticks, existing_df = history.where(load_filter), self.prices.read().where(
            load_filter
        )
        is_rerun = not existing_df.isEmpty()
        if is_rerun:
            daily_counts = [
                df.groupBy("price_date").count() for df in (ticks, existing_df)
            ]
            if not (
                changed_days := collect_distinct_dates(
                    daily_counts[0].subtract(daily_counts[1]), "price_date"
                )
            ):
                return
            ticks, existing_df = (
                df.where(is_on_days(changed_days)) for df in (ticks, existing_df)
            )
        with short_lived(history.sparkSession):
            cards = materialize(normalized.extend_cards(self.cards(), ticks, load_no))

            def validate_references(written_df: DataFrame) -> None:
                if invalid_count := normalized.find_invalid_references(
                    written_df, cards
                ).count():
                    raise RuntimeError(
                        f"{invalid_count} card ids of load {load_no} have no single card"
                    )

            card_ids = cards.select("p_oid", "card_id")
            new_prices = join_lookup(ticks, card_ids, ["p_oid"], "left").select(
                *existing_df.columns
            )
            new_prices = new_prices.exceptAll(existing_df) if is_rerun else new_prices
            self.prices.append(
                new_prices, attachments={"cards": cards}, check=validate_references
            )


def normalize_price_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_ends: Sequence[datetime] = (datetime(2024, 9, 28),),
) -> DataFrame:
    """Normalize the history into a card dimension and price facts, and return totals per card.

    Each of `load_ends` is the exclusive `loaded_at` cutoff for one load, and a final load covers
    the remaining ticks. Later runs append only new ticks.
    """
    normalized_history = NormalizedHistory(Warehouse(spark, out_dir))
    history = read_dated_ticks(spark, data_dir)
    is_remaining = lit(True)
    for load_no, cutoff in enumerate(sorted(load_ends), 1):
        is_before_cutoff = col("loaded_at") < timestamp_literal(cutoff)
        normalized_history.load(history, is_remaining & is_before_cutoff, load_no)
        is_remaining = ~is_before_cutoff | isnull("loaded_at")
    normalized_history.load(history, is_remaining, len(load_ends) + 1)

    cards = normalized_history.cards().select(
        "p_oid", *normalized.ATTRIBUTES, "card_id", "load_no"
    )
    for table, column in (("card_types", "card_type"), ("card_stats", "card_position")):
        lookup_df = read_table(spark, data_dir, table).select("p_oid", column)
        cards = cards.join(lookup_df, "p_oid", "left")
    by_card = normalized_history.prices.read().groupBy("card_id")
    totals = by_card.agg(count("*").alias("ticks"), F.sum("price").alias("price_sum"))
    return cards.join(totals, "card_id").select(*cards.columns, "ticks", "price_sum")


def cluster_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the history to `out_dir` in the loaders' clustered layout and summarize the copy.

    The copy is partitioned by day, with files sorted by rating and time. Later runs copy only
    new ticks.
    """
    warehouse = Warehouse(spark, out_dir)
    if warehouse.is_at(data_dir):
        raise ValueError(
            "a copy in the data folder itself would count every tick twice"
        )
    target = loaders.build_price_loader(warehouse)
    loaders.copy_history(spark, data_dir, target)
    return daily_holdings(target.table.read())


def fetch_rating_ticks(
    spark: SparkSession, out_dir: str, rating: int, since: datetime, until: datetime
) -> DataFrame:
    """Fetch a rating's ticks in a time range, using predicate pushdown to skip row groups."""
    ticks = _filter_time_range(read_dated_ticks(spark, out_dir), since, until)
    return ticks.where(col("rating") == rating)


def fetch_card_prices(
    spark: SparkSession, out_dir: str, card: str, since: datetime, until: datetime
) -> DataFrame:
    """Fetch prices from the normalized history by card key (`p_oid`) and time range."""
    normalized_history = NormalizedHistory(Warehouse(spark, out_dir))
    card_ids = [
        row["card_id"]
        for row in normalized_history.cards().where(col("p_oid") == card).take(1)
    ]
    return _filter_time_range(normalized_history.prices.read(), since, until).where(
        col("card_id").isin(card_ids)
    )


def _filter_time_range(ticks: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Filter ticks to [`since`, `until`), with a `price_date` predicate for partition pruning."""
    tick_time = col("dttm_price")
    date_range = (to_utc(since).date(), to_utc(until).date())
    is_in_range = (tick_time >= timestamp_literal(since)) & (
        tick_time < timestamp_literal(until)
    )
    return ticks.where(col("price_date").between(*date_range) & is_in_range).drop(
        "price_date"
    )
