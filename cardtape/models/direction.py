"""Predict whether a card's daily low price will rise the next day.

Prices have weekly seasonality, and daily lows tend to revert to the card's recent mean.
To avoid leakage, each day's features use only data up to and including that day.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    isnotnull,
    lag,
    lead,
    log,
    when,
    zeroifnull,
)

from cardtape.functions.amounts import clamp
from cardtape.functions.times import DAY, price_date
from cardtape.models.training import fit_classifier
from cardtape.operators.cards import filter_offers

_WEEKDAYS = [f"weekday_{day}" for day in range(7)]
_NUMERIC_FEATURES = [
    "off_last",
    "off_recent",
    "off_usual",
    "off_mean",
    "off_ticks",
    "log_low",
    *_WEEKDAYS,
]

# Cap on log-price gaps. Larger gaps add no signal and would let data entry errors distort the fit.
_MAX_GAP = 0.3


def examples(ticks: DataFrame) -> DataFrame:
    """Build features per card and day, with the `rose` label where next-day data exists.

    Ticks are aggregated first, so windows hold one row per day regardless of tick volume.
    """
    daily_prices = (
        filter_offers(ticks)
        .groupBy("p_oid", price_date())
        .agg(
            F.min("price").alias("low_price"),
            log(F.min("price")).alias("log_low"),
            avg(log("price")).alias("log_mean"),
            log(count("*")).alias("log_ticks"),
        )
    )
    card_window = Window.partitionBy("p_oid").orderBy("price_date")
    history_window = card_window.rowsBetween(Window.unboundedPreceding, -1)

    def clamped_gap(log_price: Column) -> Column:
        return clamp(zeroifnull(col("log_low") - log_price), -_MAX_GAP, _MAX_GAP)

    has_next_day = datediff(lead("price_date").over(card_window), "price_date") == 1
    label = when(has_next_day, lead("low_price").over(card_window) > col("low_price"))
    weekday = F.weekday("price_date")
    return daily_prices.select(
        "p_oid",
        "price_date",
        "low_price",
        label.alias("rose"),
        clamped_gap(lag("log_low").over(card_window)).alias("off_last"),
        clamped_gap(avg("log_low").over(card_window.rowsBetween(-7, -1))).alias(
            "off_recent"
        ),
        clamped_gap(avg("log_low").over(history_window)).alias("off_usual"),
        clamped_gap(col("log_mean")).alias("off_mean"),
        zeroifnull(col("log_ticks") - avg("log_ticks").over(history_window)).alias(
            "off_ticks"
        ),
        "log_low",
        *(
            (weekday == day).cast("int").alias(name)
            for day, name in enumerate(_WEEKDAYS)
        ),
    )


def fit(daily_examples: DataFrame, first_prediction_date: date) -> PipelineModel:
    """Fit the classifier on examples whose label was known before `first_prediction_date`."""
    train_df = daily_examples.where(
        isnotnull("rose") & (col("price_date") < first_prediction_date - DAY)
    )
    return fit_classifier(
        train_df.withColumnRenamed("rose", "label"), _NUMERIC_FEATURES
    )
