"""Classify cards as special or normal from their listing times and prices."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, log, try_divide

from cardtape.functions.cards import card_version, is_holdout
from cardtape.functions.times import Phase, capture_phase
from cardtape.market import NORMAL_VERSION
from cardtape.models.training import fit_classifier
from cardtape.operators.cards import filter_offers
from cardtape.operators.skew import join_lookup
from cardtape.sources.scratch import materialize

_NUMERIC_FEATURES = ("regular_share", "special_share", "log_ticks", "premium", "rating")


def build_features(ticks: DataFrame) -> DataFrame:
    """Build features for each card with offers, using only tick data."""
    phase = capture_phase()
    cards = materialize(
        filter_offers(ticks)
        .groupBy("p_oid")
        .agg(
            F.max("rating").alias("rating"),
            avg((phase == Phase.REGULAR.value).cast("int")).alias("regular_share"),
            avg((phase == Phase.SPECIAL.value).cast("int")).alias("special_share"),
            log(count("*")).alias("log_ticks"),
            avg(log("price")).alias("log_price"),
        )
    )
    # Weight each rating's baseline log price towards the regular pages, where most cards are normal.
    baseline = try_divide(
        F.sum(col("log_price") * col("regular_share")), F.sum("regular_share")
    )
    rating_baselines = cards.groupBy("rating").agg(
        coalesce(baseline, avg("log_price")).alias("usual")
    )
    premium = col("log_price") - col("usual")
    with_baseline = join_lookup(cards, materialize(rating_baselines), ["rating"])
    return with_baseline.withColumn("premium", premium).select(
        "p_oid", *_NUMERIC_FEATURES
    )


def examples(ticks: DataFrame, card_types: DataFrame) -> DataFrame:
    """Return features for each card with offers, labelled `is_special` where its type is known."""
    labels = card_types.select(
        "p_oid",
        (card_version() != NORMAL_VERSION).alias("is_special"),
        is_holdout().alias("is_holdout"),
    )
    cards = build_features(ticks).join(
        labels.dropna(subset="is_special"), "p_oid", "left"
    )
    return cards.fillna({"is_holdout": False})


def fit(cards: DataFrame) -> PipelineModel:
    """Fit the classifier on labelled cards, excluding the holdout set."""
    train_df = cards.where(isnotnull("is_special") & ~col("is_holdout"))
    return fit_classifier(
        train_df.withColumnRenamed("is_special", "label"), _NUMERIC_FEATURES
    )
