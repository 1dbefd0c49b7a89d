"""Comparing models on past bars: a leaderboard of stored versions, and monthly retraining."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barwise.models.linear import load_linear_models
from barwise.models.moments import group_moments, solve_least_squares
from barwise.operators.series import join_small
from barwise.plans.scoring import bar_features
from barwise.schemas import SERIES
from barwise.session import ship_with_tasks
from barwise.sources.history import load_all_clean_bars


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error and rank of every stored model version per series, over the bars that all of them can score."""
    models = load_linear_models(spark, data_dir)
    bars = bar_features(spark, data_dir, tuple({f for m in models for f in m.features}))
    names = [f"_p{k}" for k in range(len(models))]
    scored = bars.select(*SERIES, "close", *[m.prediction().alias(n) for m, n in zip(models, names)]).dropna(subset=names)
    errors = scored.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("bars"), *[
        F.avg(F.pow(F.col(n) - F.col("close"), 2)).alias(n) for n in names])
    rows = errors.select(*SERIES, "bars", F.explode(F.array(*[
        F.struct(F.lit(m.model_id).alias("model_id"), F.lit(m.version).alias("version"), F.col(n).alias("mse"))
        for m, n in zip(models, names)])).alias("m"))
    by_error = Window.partitionBy(*SERIES).orderBy("mse")  # one row per version
    return rows.select(*SERIES, "m.*", "bars").withColumn("rank", F.rank().over(by_error)).select(
        *SERIES, "model_id", "version", "bars", "mse", "rank")


FIT = ["open", "low", "high"]


def _monthly_fits(months: pd.DataFrame, least: int) -> pd.DataFrame:
    """For each month of one series, the least-squares fit of all months before it."""
    cols = [*FIT, "close"]
    n, mean, spread, out = 0, np.zeros(len(cols)), np.zeros((len(cols), len(cols))), []
    for m in months.sort_values("month").to_dict("records"):
        if n >= least:
            stats = {"n": n, "means": mean, "comoments": spread}
            intercept, weights = solve_least_squares(stats, FIT, "close", cols)
            out.append((m["symbol"], m["interval"], m["month"], n, intercept, *weights))
        own = np.array([m[f"m_{c}"] for c in cols])
        comoments = np.array([[m.get(f"c_{a}__{b}", m.get(f"c_{b}__{a}")) for b in cols] for a in cols])
        step = own - mean
        spread = spread + comoments + np.outer(step, step) * n * m["n"] / (n + m["n"])
        mean = mean + step * m["n"] / (n + m["n"])
        n += m["n"]
    return pd.DataFrame(out, columns=[*SERIES, "month", "train_bars", "intercept", *[f"w_{c}" for c in FIT]])


def walk_forward_backtest(spark: SparkSession, data_dir: str, least: int = 100) -> DataFrame:
    """Error of each month's closes under a linear model fitted on all earlier months of the series.

    The fits come from one row of statistics per series and month; bars are read once for these and once for scoring.
    A month counts once ``least`` earlier bars exist.
    """
    bars = load_all_clean_bars(spark, data_dir).withColumn("month", F.trunc("open_time", "month"))
    ship_with_tasks()
    fits = group_moments(bars, [*SERIES, "month"], [*FIT, "close"]).groupBy(*SERIES).applyInPandas(
        lambda months: _monthly_fits(months, least),
        "symbol string, interval string, month date, train_bars bigint, intercept double, "
        + ", ".join(f"w_{c} double" for c in FIT))
    scored = join_small(bars, fits, [*SERIES, "month"])
    error = F.col("close") - F.col("intercept") - sum(F.col(f"w_{c}") * F.col(c) for c in FIT)
    out = scored.groupBy(*SERIES, "month", "train_bars").agg(
        F.count(F.lit(1)).alias("test_bars"), F.avg(error * error).alias("mse"), F.var_pop("close").alias("_var"),
        (F.min("close") == F.max("close")).alias("_flat"))
    return out.select(*SERIES, "month", "train_bars", "test_bars", "mse",
                      F.when(~F.col("_flat"), 1 - F.col("mse") / F.col("_var")).alias("r2"))
