"""Model training jobs. Each saves its model and holdout metrics under `<out_dir>/models`."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardtape.functions.times import timestamp_literal
from cardtape.market import BASE_DAY
from cardtape.models import card_value, direction, forecast, special_cards
from cardtape.models.archetypes import find_archetypes
from cardtape.models.matched_index import matched_index
from cardtape.models.training import ModelStore, compute_roc_auc, with_score
from cardtape.sources.inputs import read_table, read_ticks
from cardtape.sources.scratch import materialize
from cardtape.sources.warehouse import Warehouse


def forecast_fodder_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: datetime = datetime(2024, 10, 29),
) -> DataFrame:
    """Forecast each rating's hourly fodder price one day ahead, from `test_from` onward."""
    hourly_prices = materialize(forecast.hourly_prices(read_ticks(spark, data_dir)))
    model = forecast.fit(hourly_prices, test_from)
    forecasts = forecast.predict(model, hourly_prices).where(
        col("hour_start") >= timestamp_literal(test_from)
    )
    store = ModelStore(Warehouse(spark, out_dir), "fodder_forecast")
    store.save(model, forecast.quality(forecasts))
    return forecasts


def card_price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a card price model to value unpriced cards and detect mispriced ones."""
    table_names = ("price_ticks", "card_stats", "card_types")
    examples = materialize(
        card_value.build_examples(
            *(read_table(spark, data_dir, name) for name in table_names)
        )
    )
    model = card_value.fit(examples)
    predictions = card_value.predict(model, examples)
    ModelStore(Warehouse(spark, out_dir), "card_value").save(
        model, card_value.quality(predictions)
    )
    return predictions.select("p_oid", "is_holdout", "actual_price", "predicted_price")


def infer_special_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each card is special, to classify cards with no known type."""
    card_types = read_table(spark, data_dir, "card_types")
    examples = materialize(
        special_cards.examples(read_ticks(spark, data_dir), card_types)
    )
    model = special_cards.fit(examples)
    predictions = with_score(model, examples).select(
        "p_oid", "is_special", "is_holdout", "score"
    )
    store = ModelStore(Warehouse(spark, out_dir), "special_cards")
    store.save(model, compute_roc_auc(predictions.where("is_holdout"), "is_special"))
    return predictions


def predict_price_direction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = date(2024, 10, 28),
) -> DataFrame:
    """Predict the probability of a next-day rise in each card's low, from `test_from` onward."""
    examples = materialize(direction.examples(read_ticks(spark, data_dir)))
    model = direction.fit(examples, test_from)
    predictions = with_score(model, examples.where(col("price_date") >= test_from))
    store = ModelStore(Warehouse(spark, out_dir), "price_direction")
    store.save(model, compute_roc_auc(predictions, "rose"))
    return predictions.select("p_oid", "price_date", "low_price", "rose", "score")


def card_archetypes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, groups: int = 6
) -> DataFrame:
    """Cluster cards into playing styles by their stats and save the cluster means."""
    assignments, cluster_means = find_archetypes(
        read_table(spark, data_dir, "card_stats"), groups
    )
    Warehouse(spark, out_dir).replace_report("archetype_means", cluster_means)
    return assignments


def matched_card_index(
    spark: SparkSession, data_dir: str, base_day: date = BASE_DAY
) -> DataFrame:
    """Build a daily index over all cards that controls for changes in the mix of listed cards."""
    return matched_index(read_ticks(spark, data_dir), base_day)
