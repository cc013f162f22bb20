"""Test model accuracy on holdout data and check for data leakage."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count

from cardtape.market import BASE_DAY, STATS
from cardtape.models import archetypes, card_value, matched_index
from cardtape.models.archetypes import assign_archetypes
from cardtape.models.training import ModelStore, fit_classifier, fit_regression
from cardtape.plans import modelling
from cardtape.sources.inputs import read_table
from cardtape.sources.tallies import observe_metrics
from cardtape.sources.warehouse import Warehouse
from tests.support import (
    add_rows,
    assert_same_rows,
    at,
    card,
    query,
    collect_rows,
    read_table_rows,
    tick,
)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def read_model_metrics(spark, out_dir, name: str):
    return ModelStore(Warehouse(spark, str(out_dir)), name).quality().first()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def with_tripled_prices(source_dir: str, target_dir, predicate) -> str:
    ticks = read_table_rows(source_dir, "price_ticks")
    for row in filter(predicate, ticks):
        row["price"] = row["price"] and row["price"] * 3
    return add_rows(target_dir, "price_ticks", ticks)


def test_forecast_beats_naive_baseline_without_lookahead(
    spark, sample_market, tmp_path
):
    forecasts = to_pandas(
        modelling.forecast_fodder_prices(spark, sample_market, str(tmp_path))
    )
    mae = np.abs(np.log(forecasts.forecast_price / forecasts.actual_price)).mean()
    naive_mae = np.abs(np.log(forecasts.naive_price / forecasts.actual_price)).mean()
    assert mae <= 0.8 * naive_mae
    metrics = read_model_metrics(spark, tmp_path, "fodder_forecast")
    assert metrics[1:4] == pytest.approx((len(forecasts), mae, naive_mae))

    expected_sql = """
        WITH kept AS (
            SELECT * FROM price_ticks WHERE price <> 0 AND minute(dttm_price) % 15 < 5
            QUALIFY row_number() OVER (PARTITION BY rating, dttm_price ORDER BY price) <= 4
        ),
        hourly AS (
            SELECT rating, date_trunc('hour', dttm_price) AS start, avg(price) AS mean
            FROM kept GROUP BY ALL HAVING mean > 0
        )
        SELECT later.*, earlier.mean
        FROM hourly AS later ASOF JOIN hourly AS earlier
            ON earlier.rating = later.rating AND earlier.start <= later.start - INTERVAL 24 HOUR
        WHERE later.start >= DATE '2024-10-29'
    """
    actual_rows = list(forecasts.drop(columns="forecast_price").itertuples(index=False))
    assert_same_rows(actual_rows, collect_rows(query(sample_market, expected_sql)))

    cutoff = at("2024-10-28 03:00")
    perturbed_dir = with_tripled_prices(
        sample_market, tmp_path, lambda row: row["dttm_price"] >= cutoff
    )
    rerun = to_pandas(modelling.forecast_fodder_prices(spark, perturbed_dir))
    is_unaffected = forecasts.hour_start < at("2024-10-29 03:00")
    assert is_unaffected.any()
    assert np.allclose(
        rerun.forecast_price[is_unaffected], forecasts.forecast_price[is_unaffected]
    )


def test_card_value_model_beats_rating_mean_without_holdout_leakage(
    spark, sample_market, tmp_path
):
    cards = to_pandas(modelling.card_price_model(spark, sample_market, str(tmp_path)))
    stats = cards[["p_oid"]].merge(
        pd.DataFrame(read_table_rows(sample_market, "card_stats")), "outer"
    )
    assert list(cards.is_holdout) == list(stats[list(STATS)].sum(axis=1) % 5 == 0)
    priced = cards.assign(
        rating=stats.rating.fillna(-1).values, log=np.log(cards.actual_price)
    )
    priced = priced.dropna()
    train = priced[~priced.is_holdout]
    holdout = priced[priced.is_holdout]
    baseline = holdout.rating.map(train.groupby("rating").log.mean()).fillna(
        train.log.mean()
    )
    rmse = np.sqrt(np.mean((np.log(holdout.predicted_price) - holdout.log) ** 2))
    baseline_rmse = np.sqrt(np.mean((baseline - holdout.log) ** 2))
    assert rmse <= 0.8 * baseline_rmse
    metrics = read_model_metrics(spark, tmp_path, "card_value")
    assert metrics[1:4] == pytest.approx((len(holdout), rmse, baseline_rmse))

    tables = ("card_stats", "card_types")
    saved_model = ModelStore(Warehouse(spark, str(tmp_path)), "card_value").load()
    features = card_value.build_features(
        *(read_table(spark, sample_market, name) for name in tables)
    )
    rescored = to_pandas(
        card_value.predict(saved_model, features).select("p_oid", "predicted_price")
    )
    assert np.allclose(rescored.predicted_price, cards.predicted_price)

    holdout_ids = set(holdout.p_oid)
    perturbed_dir = with_tripled_prices(
        sample_market, tmp_path, lambda row: row["p_oid"] in holdout_ids
    )
    for name in tables:
        add_rows(tmp_path, name, read_table_rows(sample_market, name))
    rerun = to_pandas(modelling.card_price_model(spark, perturbed_dir))
    assert np.allclose(rerun.predicted_price, cards.predicted_price)


def test_classifies_special_cards_without_label_leakage(spark, sample_market, tmp_path):
    cards = to_pandas(
        modelling.infer_special_cards(spark, sample_market, str(tmp_path))
    )
    holdout = cards[cards.is_holdout]
    auc = area_under_roc(holdout.score, holdout.is_special)
    assert auc >= 0.85
    assert read_model_metrics(spark, tmp_path, "special_cards")[
        "model"
    ] == pytest.approx(auc)

    holdout_ids = set(holdout.p_oid)
    types = read_table_rows(sample_market, "card_types")
    relabelled = [
        row | {"card_type": "Normal"} if row["p_oid"] in holdout_ids else row
        for row in types
    ]
    add_rows(tmp_path, "card_types", relabelled)
    perturbed_dir = add_rows(
        tmp_path, "price_ticks", read_table_rows(sample_market, "price_ticks")
    )
    assert np.allclose(
        to_pandas(modelling.infer_special_cards(spark, perturbed_dir)).score,
        cards.score,
    )


def test_predicts_price_direction_without_lookahead(spark, sample_market, tmp_path):
    result = modelling.predict_price_direction(spark, sample_market, str(tmp_path))
    expected_sql = """
        WITH lows AS (
            SELECT p_oid, dttm_price::DATE AS day, min(price) AS low
            FROM price_ticks WHERE price > 0 GROUP BY ALL
        )
        SELECT today.*, after.low > today.low
        FROM lows AS today
        LEFT JOIN lows AS after ON after.p_oid = today.p_oid AND after.day = today.day + 1
        WHERE today.day >= DATE '2024-10-28'
    """
    assert collect_rows(result.drop("score")) == collect_rows(
        query(sample_market, expected_sql)
    )
    predictions = to_pandas(result)
    labelled = predictions.dropna()
    auc = area_under_roc(labelled.score, labelled.rose)
    assert auc >= 0.75
    assert read_model_metrics(spark, tmp_path, "price_direction")[
        "model"
    ] == pytest.approx(auc, abs=1e-3)

    cutoff = at("2024-10-29")
    perturbed_dir = with_tripled_prices(
        sample_market, tmp_path, lambda row: row["dttm_price"] >= cutoff
    )
    rerun = to_pandas(modelling.predict_price_direction(spark, perturbed_dir))
    is_unaffected = predictions.price_date < cutoff.date()
    assert np.allclose(rerun.score[is_unaffected], predictions.score[is_unaffected])


def test_models_score_all_edge_case_rows(spark, awkward_market):
    for job, column in [
        (modelling.forecast_fodder_prices, "forecast_price"),
        (modelling.card_price_model, "predicted_price"),
    ]:
        prices = to_pandas(job(spark, awkward_market))[column]
        assert len(prices) and prices.between(0, np.inf, inclusive="neither").all()
    for job in (modelling.infer_special_cards, modelling.predict_price_direction):
        scores = to_pandas(job(spark, awkward_market)).score
        assert len(scores) and scores.between(0, 1).all()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(25):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_archetype_clustering_is_near_optimal(spark, sample_market, tmp_path):
    result = to_pandas(modelling.card_archetypes(spark, sample_market, str(tmp_path)))
    cards = result.merge(
        pd.DataFrame(read_table_rows(sample_market, "card_stats")), validate="1:1"
    )
    assert list(cards.archetype.isna()) == list(cards[list(STATS)].isna().any(axis=1))
    cards = cards.dropna(subset="archetype")
    points = cards[list(STATS)].to_numpy()
    labels = cards.archetype.to_numpy(int)
    assert set(labels) == set(range(6))
    sq_distances = squared_distances(
        points, cards.groupby("archetype")[list(STATS)].mean().to_numpy()
    )
    assert np.allclose(cards.distance**2, sq_distances[np.arange(len(cards)), labels])
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (cards.distance**2).sum() <= 1.1 * reference_kmeans_cost(points, 6)

    new_cards_dir = add_rows(
        tmp_path, "card_stats", [card("new", points[0].astype(int).tolist())]
    )
    centroids = spark.table("reporting.archetype_means")
    assigned = assign_archetypes(
        read_table(spark, new_cards_dir, "card_stats"), centroids
    )
    assert_same_rows(
        collect_rows(assigned),
        [("new", sq_distances[0].argmin(), sq_distances[0].min() ** 0.5)],
    )


@pytest.mark.parametrize("vectors", [0, 2, 7])
def test_archetypes_handle_few_distinct_stat_vectors(spark, tmp_path, vectors):
    card_counts = {stat: 1 if stat else 900 for stat in range(vectors)}
    cards = [
        card(f"c{stat}-{n}", [stat] * 6)
        for stat in card_counts
        for n in range(card_counts[stat])
    ]
    data_dir = add_rows(tmp_path, "card_stats", cards + [card("unknown", [None] * 6)])
    result = to_pandas(modelling.card_archetypes(spark, data_dir))
    assert len(result) == len(cards) + 1
    assert set(result.archetype.dropna()) == set(range(min(vectors, 6)))


def test_matched_index_equals_least_squares_fit(spark, awkward_market):
    observations = query(
        awkward_market,
        """SELECT rating, p_oid, dttm_price::DATE AS day, ln(avg(price)) AS log
        FROM price_ticks WHERE price > 0 GROUP BY ALL""",
    ).to_pandas()
    expected = []
    for rating, group in observations.groupby("rating"):
        if BASE_DAY in set(group.day):
            day_dummies = pd.get_dummies(group.day)
            design_matrix = np.hstack(
                [day_dummies, pd.get_dummies(group.p_oid)]
            ).astype(float)
            day_effects = dict(
                zip(day_dummies.columns, np.linalg.lstsq(design_matrix, group.log)[0])
            )
            for day, effect in day_effects.items():
                index = 100 * np.exp(effect - day_effects[BASE_DAY])
                expected.append((rating, day, day_dummies[day].sum(), index))
    assert_same_rows(
        collect_rows(modelling.matched_card_index(spark, awkward_market)), expected
    )


def test_matched_index_links_days_transitively_and_skips_disconnected_days(
    spark, tmp_path
):
    ticks = [
        tick("2024-09-27", 10),
        tick("2024-09-28", 20),
        tick("2024-09-28", 500, "b"),
    ]
    ticks += [tick("2024-09-26", Decimal("250"), "b"), tick("2024-09-30", 7, "alone")]
    ticks += [tick("2024-09-28", 7, rating=85), tick("2024-09-27", 0, "alone")]
    result = modelling.matched_card_index(
        spark, add_rows(tmp_path, "price_ticks", ticks)
    )
    expected = [
        (date(2024, 9, 26), 1, 100.0),
        (BASE_DAY, 1, 100.0),
        (date(2024, 9, 28), 2, 200.0),
    ]
    assert_same_rows(collect_rows(result), [(84, *row) for row in expected])


def test_equation_terms_are_emitted_once_per_task():
    batch = pd.DataFrame(
        {"rating": [84], "day": [np.array([1, 2])], "log_price": [np.ones(2)]}
    )
    (terms,) = matched_index._compute_equation_terms(iter([batch] * 5))
    assert (list(terms["overlap"]), list(terms["cards"])) == ([2.5] * 4, [5, 0, 0, 5])


def test_archetypes_refine_unconverged_centroids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archetypes, "_best_centres", lambda *_: [[0] * 6, [1] * 6])
    add_rows(
        tmp_path, "card_stats", [card(f"{n:02d}", [n] * 6) for n in (0, 1, 2, 50, 51)]
    )
    assignments, _ = archetypes.find_archetypes(
        read_table(spark, str(tmp_path), "card_stats"), 2
    )
    assert [row[1] for row in collect_rows(assignments)] == [0, 0, 0, 1, 1]


def test_categorical_encoding_has_no_collisions(spark):
    train_df = spark.sql(
        "SELECT double(id % 7) AS label, string(id) AS version FROM range(600)"
    )
    predictions = fit_regression(train_df, [], ["version"]).transform(train_df)
    assert predictions.where("abs(prediction - label) > 0.75").isEmpty()


def test_models_fit_in_session_with_observed_metrics(spark):
    observe_metrics(spark.range(1), rows_seen=count("*"))[0].collect()
    train_df = spark.range(20).selectExpr("double(id) AS x", "double(id > 9) AS label")
    for fit in (fit_classifier, fit_regression):
        correct_df = (
            fit(train_df, ["x"]).transform(train_df).where("round(prediction) = label")
        )
        assert correct_df.count() == 20
