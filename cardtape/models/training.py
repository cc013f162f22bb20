"""Training, scoring and persistence for the supervised models."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, when, zeroifnull

from cardtape.sources.tables import Table
from cardtape.sources.warehouse import Warehouse

_RIDGE_PENALTY = 1e-3

# Convergence tolerance: stop when an iteration reduces the loss by less than this fraction.
_TOLERANCE = 1e-3

_METRICS_SCHEMA = "metric string, held_out_rows bigint, model double, baseline double, model_path string"


def fit_regression(
    examples: DataFrame, numbers: Sequence[str], categories: Sequence[str] = ()
) -> PipelineModel:
    """Fit a ridge regression on `label`. Categories are one-hot encoded; unseen ones get no weight."""
    stages, feature_cols = [], list(numbers)
    if categories:
        index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in categories] for suffix in ("code", "flags")
        )
        stages += [
            StringIndexer(
                inputCols=list(categories), outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        ]
        feature_cols += one_hot_cols
    stages.append(VectorAssembler(inputCols=feature_cols, outputCol="features"))
    stages.append(LinearRegression(regParam=_RIDGE_PENALTY))
    return _fit(stages, examples.select("label", *numbers, *categories))


def fit_classifier(examples: DataFrame, numbers: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression on the boolean `label`."""
    assembler = VectorAssembler(inputCols=list(numbers), outputCol="features")
    stages = [assembler, LogisticRegression(regParam=_RIDGE_PENALTY, tol=_TOLERANCE)]
    train_df = examples.select(col("label").cast("double"), *numbers)
    return _fit(stages, train_df)


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `score`, the classifier's predicted probability that `label` is true."""
    # A model trained only on false labels has no positive class, so default to zero.
    probability = zeroifnull(get(vector_to_array(col("probability")), 1))
    return model.transform(df).select(*df.columns, probability.alias("score"))


def compute_roc_auc(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Compute the area under the ROC curve for `score`, ignoring rows without a label."""
    labelled_df = scored_df.dropna(subset=label_col).select(
        "score", col(label_col).cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled_df
    )
    return labelled_df.agg(
        lit("area_under_roc").alias("metric"),
        count("*").alias("held_out_rows"),
        when(F.min("label") < F.max("label"), auc).alias("model"),
        lit(0.5).alias("baseline"),
    )


class ModelStore:
    """Versioned storage for one model. Each version is logged with its holdout metrics."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.folder = f"{warehouse.root}/models/{name}"
        self._log = Table(warehouse.spark, f"{self.folder}/quality", _METRICS_SCHEMA)

    def save(self, model: PipelineModel, metrics: DataFrame) -> None:
        """Save a model version. It becomes current when its single metrics row is committed."""
        path = f"{self.folder}/versions/{uuid4().hex}"
        model.save(path)
        self._log.replace(metrics.withColumn("model_path", lit(path)))

    def quality(self) -> DataFrame:
        """Return the holdout `metric` for the current model and a baseline."""
        return self._log.read()

    def load(self) -> PipelineModel:
        current = self.quality().first()
        if current is None:
            raise FileNotFoundError(f"no model is stored in {self.folder}")
        return PipelineModel.load(current["model_path"])


def _fit(stages: list, examples: DataFrame) -> PipelineModel:
    """Fit a pipeline and drop its training summary.

    The summary references the SparkSession, which Spark 4.1 cannot serialize for tasks once an
    `Observation` has been used in it. Every capture and load uses one.
    """
    model = Pipeline(stages=stages).fit(_with_placeholder_if_empty(examples))
    model.stages[-1]._java_obj.setSummary(
        examples.sparkSession._jvm.scala.Option.empty()
    )
    return model


def _with_placeholder_if_empty(examples: DataFrame) -> DataFrame:
    """Return the examples or, if empty, a single all-zero row that yields a constant model."""
    if not examples.isEmpty():
        return examples
    zeros = (lit(0).cast(field.dataType).alias(field.name) for field in examples.schema)
    return examples.sparkSession.range(1).select(*zeros)
