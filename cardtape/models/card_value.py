"""Predict a card's price from its rating, stats, position and version."""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    isnull,
    lit,
    log,
    sqrt,
    when,
)

from cardtape.functions.amounts import clamp
from cardtape.functions.cards import card_version, is_holdout, fill_unknown
from cardtape.market import STATS
from cardtape.models.training import fit_regression
from cardtape.operators.card_history import median_prices
from cardtape.operators.skew import join_lookup
from cardtape.sources.scratch import materialize

# Maximum of each numeric attribute. Out-of-range values are data entry errors and are clamped.
_SCALES = {"rating": 99, **dict.fromkeys(STATS, 99), "weak_foot": 5, "skills": 5}

_NUMERIC_FEATURES = [
    f"{name}_{part}" for name in _SCALES for part in ("value", "missing")
]

# Rating is also a categorical feature because its effect on price is nonlinear.
_CATEGORICAL_FEATURES = ("version", "position", "tier", "untyped_tier")


def build_examples(
    ticks: DataFrame, card_stats: DataFrame, card_types: DataFrame
) -> DataFrame:
    """Return each card's features, with its median offer as `actual_price` (null if no offers)."""
    prices = median_prices(ticks).select(
        "p_oid", col("median_price").cast("double").alias("actual_price")
    )
    return build_features(card_stats, card_types).join(prices, "p_oid", "left")


def build_features(card_stats: DataFrame, card_types: DataFrame) -> DataFrame:
    """Build features for each card in `card_stats`, including missing-value indicators."""
    numeric_cols = []
    for name, max_value in _SCALES.items():
        numeric_cols.append(clamp(col(name), 0, max_value).alias(f"{name}_value"))
        numeric_cols.append(isnull(name).cast("int").alias(f"{name}_missing"))
    types = card_types.select("p_oid", card_version().alias("version"), "rating")
    cards = card_stats.join(
        types.withColumnRenamed("rating", "typed_rating"), "p_oid", "left"
    )
    tier = fill_unknown(col("rating").cast("string"))
    return cards.withColumn("rating", coalesce("rating", "typed_rating")).select(
        "p_oid",
        is_holdout().alias("is_holdout"),
        *numeric_cols,
        fill_unknown("version").alias("version"),
        fill_unknown("card_position").alias("position"),
        tier.alias("tier"),
        # When the type is missing, rating is also a proxy for how likely the card is to be special.
        when(isnull("version"), tier).otherwise("typed").alias("untyped_tier"),
    )


def fit(cards: DataFrame) -> PipelineModel:
    """Fit a log-price regression on priced cards, excluding the holdout set."""
    train_df = _label_priced_cards(cards).where(~col("is_holdout"))
    return fit_regression(train_df, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES)


def predict(model: PipelineModel, cards: DataFrame) -> DataFrame:
    """Add `predicted_price`, clamped so that even outlier cards get a valid price."""
    price = exp(clamp(col("prediction"), math.log(0.01), math.log(1e16)))
    return model.transform(cards).select(*cards.columns, price.alias("predicted_price"))


def quality(predictions: DataFrame) -> DataFrame:
    """Compute holdout RMSLE for the model and for a per-rating mean baseline."""
    labelled = _label_priced_cards(predictions)
    train_df = labelled.where(~col("is_holdout"))
    tier_means = train_df.groupBy("tier").agg(avg("label").alias("tier_mean"))
    baseline = coalesce("tier_mean", train_df.select(avg("label")).scalar())

    def rmsle(log_price: Column) -> Column:
        return sqrt(avg((log_price - col("label")) ** 2))

    holdout_df = join_lookup(
        labelled.where("is_holdout"), materialize(tier_means), ["tier"], "left"
    )
    return holdout_df.withColumn("guess", baseline).agg(
        lit("root_mean_squared_log_error").alias("metric"),
        count("*").alias("held_out_rows"),
        rmsle(log("predicted_price")).alias("model"),
        rmsle(col("guess")).alias("baseline"),
    )


def _label_priced_cards(cards: DataFrame) -> DataFrame:
    return cards.dropna(subset="actual_price").withColumn("label", log("actual_price"))
