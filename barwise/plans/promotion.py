"""Retraining of the stored price model, and its promotion where it does better on bars it has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.models.linear import LinearModel
from barwise.models.moments import group_moments, merge_moments, solve_least_squares
from barwise.plans.common import positioned_bars
from barwise.plans.features import chronological_split
from barwise.schemas import SERIES
from barwise.session import run_dir
from barwise.sources.tables import has_data, read_table

FEATURES = ("open", "low", "high")
#: A challenger must do better by more than this share of the champion's error.
MARGIN = 1e-6


def stored_versions(spark: SparkSession, data_dir: str, models: str) -> DataFrame:
    """Coefficients of all supplied model versions and of those promoted to the table at ``models``."""
    supplied = read_table(spark, data_dir, "model_coefs")
    return supplied.unionByName(spark.read.parquet(models)) if has_data(spark, models) else supplied


def champion(versions: DataFrame, model_id: str) -> LinearModel:
    """The highest version of a model."""
    rows = versions.where(F.col("model_id") == model_id)
    last = rows.agg(F.max("version")).first()[0]
    if last is None:
        raise ValueError(f"no model {model_id}")
    found = rows.where(F.col("version") == last).select("target", "feature", "position", "weight", "intercept").distinct().orderBy("position").collect()
    return LinearModel(model_id, last, found[0]["target"], tuple(r["feature"] for r in found), tuple(r["weight"] for r in found), found[0]["intercept"])


def retrain_and_promote(spark: SparkSession, data_dir: str, model_id: str = "ohlc_linear", models: str | None = None) -> DataFrame:
    """Fit the model anew on all training bars and store it as the next version if it beats the current one.

    Both versions predict all validation bars. Only a promoted version is added to the table at ``models``, with its
    ordered features; earlier versions stay. Returns one row for each of the two.
    """
    target = models or f"{run_dir(spark, 'models')}/versions"
    bars = positioned_bars(spark, data_dir, with_length=True).withColumn("split", chronological_split())
    columns = [*FEATURES, "close"]
    statistics = merge_moments(group_moments(bars.where("split = 'train'"), SERIES, columns), columns)
    intercept, weights = solve_least_squares(statistics, list(FEATURES), "close", columns)
    current = champion(stored_versions(spark, data_dir, target), model_id)
    new = LinearModel(model_id, current.version + 1, current.target, FEATURES, tuple(weights), intercept)
    error = lambda model: F.avg(F.pow(model.prediction() - F.col("close"), 2))
    count, old_mse, new_mse = bars.where("split = 'validation'").agg(F.count("*"), error(current), error(new)).first()
    promoted = bool(count and new_mse < old_mse * (1 - MARGIN))
    if promoted:
        rows = [(model_id, new.version, new.target, f, k, w, intercept) for k, (f, w) in enumerate(zip(FEATURES, weights, strict=True))]
        stored = spark.createDataFrame(rows, "model_id string, version int, target string, feature string, position int, weight double, intercept double")
        stored.withColumn("trained_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(target)
    weight = lambda model: [dict(zip(model.features, model.weights, strict=True)).get(f, 0.0) for f in FEATURES]
    return spark.createDataFrame(
        [("champion", current.version, current.intercept, *weight(current), count, old_mse, not promoted),
         ("challenger", new.version, new.intercept, *weight(new), count, new_mse, promoted)],
        "role string, version int, intercept double, open_weight double, low_weight double, high_weight double, "
        "validation_bars long, mse double, active boolean")
