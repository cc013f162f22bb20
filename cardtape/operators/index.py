"""Price index: the mean price of each snapshot's cheapest cards, relative to a base day.

A snapshot is all ticks of one rating at one exact capture time. Spark applies the top-N limit
on the map side, so even a huge snapshot shuffles only a few rows per task. After
`bucket_prices`, a series has one row per time bucket. Its size depends on the date range rather
than on tick volume, so downstream steps can safely use ordinary window functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from cardtape.functions.amounts import mean_price, safe_divide
from cardtape.functions.cards import card_version, fill_unknown
from cardtape.functions.times import FIVE_MINUTES, Phase, capture_phase, floor_time
from cardtape.market import BASE_DAY
from cardtape.operators.ordered import with_row_number
from cardtape.operators.skew import join_lookup

INDEX_COLUMNS = ("rounded_date", "rating", "index", "avg_price")


@dataclass(frozen=True)
class IndexSpec:
    """Configuration for a price index.

    The index uses the `depth` cheapest ticks per snapshot, from captures in `phase` (None for
    all). It has one series per combination of the `series` columns, with a point every `bucket`.
    """

    depth: int = 4
    bucket: timedelta = FIVE_MINUTES
    phase: Phase | None = Phase.REGULAR
    base_day: date = BASE_DAY
    series: tuple[str, ...] = ("rating",)

    def in_phase(self) -> Column:
        return lit(True) if self.phase is None else capture_phase() == self.phase.value

    def rounded_date(self) -> Column:
        return floor_time("dttm_price", self.bucket).alias("rounded_date")


REGULAR = IndexSpec()
SPECIAL = IndexSpec(phase=Phase.SPECIAL)


def eligible_ticks(ticks: DataFrame, spec: IndexSpec = REGULAR) -> DataFrame:
    """Filter to ticks in the spec's phase with a non-zero price.

    Zero means the card is not on offer. Negative prices are included.
    """
    return ticks.where((col("price") != 0) & spec.in_phase())


def cheapest_ticks(
    ticks: DataFrame, spec: IndexSpec = REGULAR, ties: Sequence[str] = ()
) -> DataFrame:
    """Return each snapshot's cheapest ticks with their `price_rank`; `ties` lists tiebreakers."""
    # The timestamp comes first because Spark's sort prefix only covers the first key.
    snapshot_window = Window.partitionBy("dttm_price", *spec.series).orderBy(
        "price", *ties
    )
    ranked = eligible_ticks(ticks, spec).withColumn(
        "price_rank", row_number().over(snapshot_window)
    )
    return ranked.where(col("price_rank") <= spec.depth)


def rank_snapshots(ticks: DataFrame, spec: IndexSpec = REGULAR) -> DataFrame:
    """Rank all eligible ticks within each snapshot by price and card, and add their time bucket."""
    columns = ("p_oid", *spec.series, "price", "dttm_price")
    eligible = eligible_ticks(ticks, spec).select(*columns)
    ranked = with_row_number(
        eligible, ["dttm_price", *spec.series], ["price", "p_oid"], "price_rank"
    )
    return ranked.select(*columns, spec.rounded_date(), col("price_rank").cast("int"))


def bucket_prices(ticks: DataFrame, spec: IndexSpec = REGULAR) -> DataFrame:
    """Return `avg_price`, `price_sum` and `ticks` of the cheapest ticks per series and bucket.

    Snapshots that fall in the same bucket are aggregated together.
    """
    return _aggregate_prices(
        cheapest_ticks(ticks, spec), [spec.rounded_date(), *spec.series]
    )


def base_prices(ticks: DataFrame, spec: IndexSpec = REGULAR) -> DataFrame:
    """Return each series' base price (index = 100), reading only the base day."""
    base_day_ticks = ticks.where(to_date("dttm_price") == spec.base_day)
    grouped = cheapest_ticks(base_day_ticks, spec).groupBy(*spec.series)
    return grouped.agg(mean_price().alias("base_price"), count("*").alias("ticks"))


def with_index(
    buckets: DataFrame, series: Sequence[str], base_day: Column | date
) -> DataFrame:
    """Add `base_price` (the mean of the series' cheapest ticks on the base day) and `index`."""
    series_window = Window.partitionBy(*series)
    is_base_day = to_date("rounded_date") == base_day
    base_price = safe_divide(
        F.sum(when(is_base_day, col("price_sum"))).over(series_window),
        F.sum(when(is_base_day, col("ticks"))).over(series_window),
    )
    with_base = buckets.withColumn("base_price", base_price)
    return with_base.withColumn(
        "index", safe_divide(col("avg_price"), col("base_price")) * 100
    )


def index_rows(indexed: DataFrame, series: Sequence[str]) -> DataFrame:
    """Select the published columns of `with_index`, dropping series without a base price."""
    extra_keys = (name for name in series if name not in INDEX_COLUMNS)
    return indexed.where(isnotnull("base_price")).select(*extra_keys, *INDEX_COLUMNS)


def price_index(ticks: DataFrame, spec: IndexSpec = REGULAR) -> DataFrame:
    """Compute the index and mean price per series and bucket."""
    indexed = with_index(bucket_prices(ticks, spec), spec.series, spec.base_day)
    return index_rows(indexed, spec.series)


def price_indexes(ticks: DataFrame, variants: Mapping[str, IndexSpec]) -> DataFrame:
    """Compute one index per `variant` over the same series, ranking the ticks only once."""
    series, *other_series = {spec.series for spec in variants.values()}
    if other_series:
        raise ValueError("all variants must have the same series")
    max_depth = max(spec.depth for spec in variants.values())
    cheapest = cheapest_ticks(
        ticks, IndexSpec(depth=max_depth, phase=None, series=series)
    )
    variant_structs = (
        struct(
            lit(name).alias("variant"),
            lit(spec.base_day).alias("base_day"),
            spec.rounded_date(),
            (spec.in_phase() & (col("price_rank") <= spec.depth)).alias("is_kept"),
        )
        for name, spec in variants.items()
    )
    variant_ticks = cheapest.select(
        *series, "price", inline(array(*variant_structs))
    ).where("is_kept")
    keys = ("variant", *series)
    buckets = _aggregate_prices(variant_ticks, [*keys, "base_day", "rounded_date"])
    return index_rows(with_index(buckets, keys, col("base_day")), keys)


def index_by_version(ticks: DataFrame, card_types: DataFrame) -> DataFrame:
    """Compute one index per card version and rating, across all capture phases."""
    versions = card_types.select("p_oid", card_version().alias("card_type"))
    joined = join_lookup(ticks, versions, ["p_oid"], "left")
    spec = IndexSpec(phase=None, series=("card_type", "rating"))
    return price_index(joined.withColumn("card_type", fill_unknown("card_type")), spec)


def cheapest_with_types(ticks: DataFrame, card_types: DataFrame) -> DataFrame:
    """Left-join the regular index's ticks to their card types; `has_type` flags a match."""
    cheapest = cheapest_ticks(ticks, ties=["p_oid"])
    types = card_types.select("p_oid", "card_type", lit(True).alias("has_type"))
    return join_lookup(cheapest, types, ["p_oid"], "left").select(
        "rating",
        "dttm_price",
        "price_rank",
        "p_oid",
        "price",
        "card_type",
        isnotnull("has_type").alias("has_type"),
    )


def _aggregate_prices(ticks: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    sums = ticks.groupBy(*keys).agg(
        F.sum("price").alias("price_sum"), count("*").alias("ticks")
    )
    return sums.withColumn("avg_price", safe_divide(col("price_sum"), col("ticks")))
