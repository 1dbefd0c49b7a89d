"""Stored linear models: load coefficients, build the scoring expression, save and load.

A model is a small table of (feature, position, weight, intercept); only the chosen
version's rows reach the driver, and scoring is a column expression evaluated on
the executors inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barwise.sources.tables import read_table


@dataclass(frozen=True)
class LinearModel:
    """Ordered features, their weights and the intercept of a linear model."""
    model_id: str
    version: int
    target: str
    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def prediction(self) -> Column:
        """intercept + sum of weight x feature, in feature order; NULL if a feature is NULL."""
        expr = F.lit(self.intercept)
        for name, w in zip(self.features, self.weights):
            expr = expr + F.lit(w) * F.col(name)
        return expr

    def sql(self) -> str:
        """The same prediction as Spark SQL text, with exact double literals."""
        text = f"CAST('{self.intercept!r}' AS DOUBLE)"
        for name, w in zip(self.features, self.weights):
            text = f"({text} + CAST('{w!r}' AS DOUBLE) * `{name}`)"
        return text


def load_linear_model(spark: SparkSession, data_dir: str, model_id: str = "ohlc_linear", version: int = 1) -> LinearModel:
    """Read one model version from the stored coefficient table."""
    rows = (read_table(spark, data_dir, "model_coefs")
            .where((F.col("model_id") == model_id) & (F.col("version") == version))
            .select("target", "feature", "position", "weight", "intercept").distinct()
            .orderBy("position").collect())
    if not rows:
        raise ValueError(f"no model {model_id} version {version}")
    return LinearModel(model_id, version, rows[0]["target"], tuple(r["feature"] for r in rows),
                       tuple(float(r["weight"]) for r in rows), float(rows[0]["intercept"]))


def load_linear_models(spark: SparkSession, data_dir: str) -> list[LinearModel]:
    """Every stored model version; the table of coefficients does not grow with the data."""
    versions = read_table(spark, data_dir, "model_coefs").select("model_id", "version").distinct()
    return [load_linear_model(spark, data_dir, r["model_id"], r["version"]) for r in versions.orderBy("model_id", "version").collect()]


def as_pipeline(model: LinearModel, output: str = "prediction") -> PipelineModel:
    """The model as a Spark ML pipeline whose SQL stage names each feature in order."""
    stage = SQLTransformer(statement=f"SELECT *, {model.sql()} AS `{output}` FROM __THIS__")
    return PipelineModel(stages=[stage])


def save_model(model: LinearModel, path: str) -> None:
    """Write the model in Spark ML's own format."""
    as_pipeline(model).write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a model saved by ``save_model`` (in any session of the application)."""
    return PipelineModel.load(path)


def score(model: LinearModel, df: DataFrame, output: str = "prediction") -> DataFrame:
    """Add the model's prediction column."""
    return df.withColumn(output, model.prediction())
