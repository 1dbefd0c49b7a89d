"""Scoring jobs: stored linear models applied to historical bars and live updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.functions.calendar import calendar_parts, quarter_end_flag
from barwise.functions.intervals import INTERVAL_MS, interval_ms_col
from barwise.models.linear import LinearModel, load_linear_model, load_model, save_model
from barwise.operators.series import CHUNK_ROWS
from barwise.plans.common import CLEAN_BARS_SQL, positioned_bars
from barwise.plans.indicators import model_indicators
from barwise.schemas import BAR_KEY
from barwise.session import run_dir
from barwise.sources.history import load_clean_bars
from barwise.plans.records import _UPDATES_SQL as LIVE_UPDATES_SQL
from barwise.sources.records import decoded_records, distinct_updates, read_records

RECURSIVE_FEATURES = {"ema_20", "ema_50", "rsi_14"}


def bar_features(spark: SparkSession, data_dir: str, features: tuple[str, ...],
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Clean bars with the named model features computed (calendar parts, flag, indicators)."""
    if RECURSIVE_FEATURES & set(features):
        bars = model_indicators(positioned_bars(spark, data_dir), chunk_rows)
    else:
        bars = load_clean_bars(spark, data_dir)
    t = F.col("open_time")
    derived = {"is_quarter_end": quarter_end_flag(t),
               **{f"open_time_{k}": v for k, v in calendar_parts(t).items()}}
    return bars.withColumns({k: v for k, v in derived.items() if k in features})


def score_bars(spark: SparkSession, data_dir: str, model_id: str = "ohlc_linear", version: int = 1,
               chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every clean bar scored with a stored linear model."""
    model = load_linear_model(spark, data_dir, model_id, version)
    bars = bar_features(spark, data_dir, model.features, chunk_rows)
    return bars.select(*BAR_KEY, model.prediction().alias("predicted_close"))


def model_roundtrip(spark: SparkSession, data_dir: str, model_id: str = "ohlc_linear", version: int = 1,
                    path: str | None = None) -> DataFrame:
    """Scores before and after saving the model in Spark ML format and loading it in a new session."""
    model = load_linear_model(spark, data_dir, model_id, version)
    target = path or run_dir(spark, "models") + f"/{model_id}_v{version}"
    save_model(model, target)
    other = spark.newSession()
    loaded = load_model(target)
    bars = bar_features(other, data_dir, model.features)
    both = loaded.transform(bars.withColumn("before", model.prediction()))
    return both.select(*BAR_KEY, "before", F.col("prediction").alias("after"))


def prediction_vs_actual(updates: DataFrame, model: LinearModel) -> DataFrame:
    """Per bar: mean close of closed updates and mean prediction of in-progress ones.

    One aggregate on the bar key with conditional means replaces a self-join; a bar
    appears only when it has both kinds of update (a NULL flag matches neither).
    """
    scored = updates.withColumn("_pred", model.prediction())
    closed, open_ = F.col("is_closed") == F.lit(True), F.col("is_closed") == F.lit(False)
    agg = scored.groupBy(*BAR_KEY).agg(
        F.max("close_time").alias("close_time"),
        F.avg(F.when(closed, F.col("close"))).alias("actual_close"),
        F.avg(F.when(open_, F.col("_pred"))).alias("predicted_close"),
        F.count_if(closed).alias("_n_closed"), F.count_if(open_).alias("_n_open"))
    return (agg.where((F.col("_n_closed") > 0) & (F.col("_n_open") > 0))
            .select(*BAR_KEY, "close_time", "actual_close", "predicted_close",
                    F.current_timestamp().alias("scored_at")))


def reconcile_history(spark: SparkSession, data_dir: str, model_id: str = "ohlc_linear", version: int = 1) -> DataFrame:
    """Batch form of the live scoring job over all stored records."""
    model = load_linear_model(spark, data_dir, model_id, version)
    updates = distinct_updates(decoded_records(read_records(spark, data_dir)))
    return prediction_vs_actual(updates, model)


def prediction_error_by_progress(spark: SparkSession, data_dir: str, model_id: str = "ohlc_linear", version: int = 1) -> DataFrame:
    """Error of live predictions, and of simply taking the current price, by the tenth of the bar in which they were made."""
    model = load_linear_model(spark, data_dir, model_id, version)
    updates = distinct_updates(decoded_records(read_records(spark, data_dir)))
    actual = updates.where("is_closed").groupBy(*BAR_KEY).agg(F.avg("close").alias("_actual"))
    passed = (F.unix_millis("event_time") - F.unix_millis("open_time")) * 10
    tenth = F.floor(passed / interval_ms_col(F.col("interval")))
    made = updates.where("NOT is_closed").withColumns({
        "progress": F.greatest(F.lit(0), F.least(F.lit(9), tenth)).cast("int"), "_prediction": model.prediction()})
    made = made.dropna(subset=["event_time", "open", "high", "low"])
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("_actual"), 2))
    return made.join(actual, BAR_KEY).groupBy("symbol", "interval", "progress").agg(
        F.count("*").alias("updates"), error("_prediction").alias("model_mse"), error("close").alias("price_mse"))


# DuckDB SQL (DuckDB) over ``bar_history``; the model is the stored ohlc_linear v1.
SCORE_BARS_SQL = CLEAN_BARS_SQL + """, m AS (
  SELECT any_value(intercept) AS b, any_value(weight) FILTER (feature = 'open') AS wo,
    any_value(weight) FILTER (feature = 'low') AS wl, any_value(weight) FILTER (feature = 'high') AS wh
  FROM model_coefs WHERE model_id = 'ohlc_linear' AND version = 1)
SELECT symbol, "interval", open_time, ((b + wo * open) + wl * low) + wh * high AS predicted_close FROM clean, m"""

# Distinct decoded live updates (CTE ``du``), lowest (partition, offset) per update key.
DISTINCT_UPDATES_SQL = LIVE_UPDATES_SQL + """, du AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time, event_time, is_closed
    ORDER BY "partition", "offset") AS urn FROM d WHERE decodable) WHERE urn = 1)
"""

RECONCILE_SQL = DISTINCT_UPDATES_SQL + """, m AS (
  SELECT any_value(intercept) AS b, any_value(weight) FILTER (feature = 'open') AS wo,
    any_value(weight) FILTER (feature = 'low') AS wl, any_value(weight) FILTER (feature = 'high') AS wh
  FROM model_coefs WHERE model_id = 'ohlc_linear' AND version = 1)
SELECT symbol, "interval", open_time, max(close_time) AS close_time,
  avg(close) FILTER (is_closed = true) AS actual_close,
  avg(((b + wo * open) + wl * low) + wh * high) FILTER (is_closed = false) AS predicted_close
FROM du, m GROUP BY symbol, "interval", open_time
HAVING count(*) FILTER (is_closed = true) > 0 AND count(*) FILTER (is_closed = false) > 0"""

_LENGTH_SQL = "CASE \"interval\" " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in INTERVAL_MS.items()) + " END"

PREDICTION_ERROR_BY_PROGRESS_SQL = DISTINCT_UPDATES_SQL + f""", m AS (
  SELECT any_value(intercept) AS b, any_value(weight) FILTER (feature = 'open') AS wo,
    any_value(weight) FILTER (feature = 'low') AS wl, any_value(weight) FILTER (feature = 'high') AS wh
  FROM model_coefs WHERE model_id = 'ohlc_linear' AND version = 1),
a AS (SELECT symbol, "interval", open_time, avg(close) AS actual FROM du WHERE is_closed GROUP BY ALL),
p AS (SELECT du.*, actual, b + wo * open + wl * low + wh * high AS prediction,
    CAST(greatest(0, least(9, floor(10.0 * (epoch_ms(event_time) - epoch_ms(open_time)) / ({_LENGTH_SQL})))) AS INTEGER) AS progress
  FROM du JOIN a USING (symbol, "interval", open_time), m
  WHERE NOT is_closed AND event_time IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL)
SELECT symbol, "interval", progress, count(*) AS updates, avg(pow(prediction - actual, 2)) AS model_mse,
  avg(pow(close - actual, 2)) AS price_mse FROM p GROUP BY ALL"""
