"""Day-ahead forecasts of each rating's hourly fodder price.

Log price is modelled as a level plus weekly and daily seasonality shared by all ratings.
Seasonality is fitted by regression on Fourier terms. The level is the median of the latest
deseasonalized log prices available a day earlier, which makes it robust to single-hour outliers.
"""

import math
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    exp,
    floor,
    isnotnull,
    last,
    lit,
    log,
    median,
    percentile,
    sin,
    unix_seconds,
)

from cardtape.functions.amounts import clamp
from cardtape.functions.times import HOUR, timestamp_literal
from cardtape.models.training import fit_regression
from cardtape.operators.index import IndexSpec, bucket_prices

HORIZON_HOURS = 24

# Seasonal periods in hours: a week, half a week and a day.
_PERIODS = (168, 84, 24)
_FOURIER_FEATURES = [
    f"{func}_{period}" for period in _PERIODS for func in ("sin", "cos")
]

_LEVEL_HOURS = 9

# Larger deviations from the median log price are data entry errors or shocks, not seasonality.
_MAX_SWING = 0.5


def hourly_prices(ticks: DataFrame) -> DataFrame:
    """Return the positive `actual_price` per rating and hour, with Fourier features."""
    hourly_df = bucket_prices(ticks, IndexSpec(bucket=HOUR)).where(col("price_sum") > 0)
    epoch_hour = floor(unix_seconds("rounded_date") / HOUR.seconds)
    angles = (epoch_hour % period * (2 * math.pi / period) for period in _PERIODS)
    fourier_terms = (func(angle) for angle in angles for func in (sin, cos))
    return hourly_df.select(
        "rating",
        col("rounded_date").alias("hour_start"),
        col("avg_price").alias("actual_price"),
        epoch_hour.alias("hour_no"),
        *(term.alias(name) for name, term in zip(_FOURIER_FEATURES, fourier_terms)),
    )


def fit(hourly_df: DataFrame, forecast_start: datetime) -> PipelineModel:
    """Fit the seasonal component on data available a day before `forecast_start`."""
    train_df = hourly_df.where(
        col("hour_start") <= timestamp_literal(forecast_start - HORIZON_HOURS * HOUR)
    )
    log_price = log("actual_price")
    deviation = log_price - median(log_price).over(Window.partitionBy("rating"))
    return fit_regression(
        train_df.withColumn("label", clamp(deviation, -_MAX_SWING, _MAX_SWING)),
        _FOURIER_FEATURES,
    )


def predict(model: PipelineModel, hourly_df: DataFrame) -> DataFrame:
    """Forecast hours that have prices a day or more earlier; the latest is the naive baseline."""
    rating_window = Window.partitionBy("rating").orderBy("hour_no")
    seasonality = clamp(col("prediction"), -_MAX_SWING, _MAX_SWING)
    deseasonalized = log("actual_price") - seasonality
    level = percentile(deseasonalized, 0.5).over(
        rating_window.rowsBetween(1 - _LEVEL_HOURS, 0)
    )
    history_window = rating_window.rangeBetween(
        Window.unboundedPreceding, -HORIZON_HOURS
    )
    return (
        model.transform(hourly_df)
        .withColumn("level", level)
        .select(
            "rating",
            "hour_start",
            "actual_price",
            last("actual_price").over(history_window).alias("naive_price"),
            exp(last("level").over(history_window) + seasonality).alias(
                "forecast_price"
            ),
        )
        .where(isnotnull("naive_price"))
    )


def quality(forecasts: DataFrame) -> DataFrame:
    actual = col("actual_price")
    return forecasts.agg(
        lit("mean_absolute_log_error").alias("metric"),
        count("*").alias("held_out_rows"),
        avg(F.abs(log(col("forecast_price") / actual))).alias("model"),
        avg(F.abs(log(col("naive_price") / actual))).alias("baseline"),
    )
