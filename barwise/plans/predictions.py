"""Queries over stored predictions: the keyed table, accuracy, residuals, serving and ensembles."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.functions.intervals import interval_ms
from barwise.operators.asof import asof_join
from barwise.operators.series import BUCKET_ROWS, CHUNK_ROWS, counts_below, rolling, with_position
from barwise.schemas import BAR_KEY, SERIES
from barwise.session import run_dir
from barwise.sinks.keyed import upsert
from barwise.sources.predictions import current_predictions, load_current_predictions, read_prediction_log
from barwise.sources.tables import read_written

PREDICTION_COLUMNS = ["symbol", "interval", "open_time", "close_time", "actual_close", "predicted_close", "scored_at"]
DEFAULT_SINCE = datetime(2023, 1, 1, tzinfo=timezone.utc)


def prediction_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the prediction log into a keyed table holding one current prediction per bar.

    The table is Parquet partitioned by symbol and interval; only touched partitions
    are rewritten, from staged output. Merging the same rows again changes nothing.
    """
    path = table or run_dir(spark, "predictions")
    rows = current_predictions(read_prediction_log(spark, data_dir)).select(*PREDICTION_COLUMNS)
    upsert(spark, rows, path, key=BAR_KEY, order=["scored_at", "predicted_close"], partition_by=SERIES)
    return read_written(spark, path).select(*PREDICTION_COLUMNS)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean squared error and R2 of current predictions per series."""
    p = load_current_predictions(spark, data_dir)
    err = F.pow(F.col("actual_close") - F.col("predicted_close"), 2)
    agg = p.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mse"),
                                 F.var_pop("actual_close").alias("_var"))
    return agg.select(*SERIES, "rows", "mse",
                      F.when(F.col("_var") != 0, F.lit(1.0) - F.col("mse") / F.col("_var")).alias("r2"))


def residual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current prediction with its realised close and residual."""
    p = load_current_predictions(spark, data_dir)
    return p.select(*BAR_KEY, "actual_close", "predicted_close",
                    (F.col("actual_close") - F.col("predicted_close")).alias("residual"))


def roc_auc(spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """AUC of predictions as an up/down signal against the realised move from the previous close.

    Ties count half (mid-ranks). Scores are first reduced to per-(series, score) class
    counts, so the ranking works on distinct scores only.
    """
    p = with_position(load_current_predictions(spark, data_dir))
    p = rolling(p, lambda w: {"_prev": F.lag("actual_close", 1).over(w)}, before=1, chunk_rows=chunk_rows)
    p = p.where(F.col("_prev").isNotNull()).select(
        *SERIES, (F.col("actual_close") > F.col("_prev")).cast("int").alias("label"),
        (F.col("predicted_close") - F.col("_prev")).alias("score"))
    per_score = p.groupBy(*SERIES, "score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                                F.count_if(F.col("label") == 0).alias("neg"))
    ranked = counts_below(per_score, SERIES, "score", "neg")
    agg = ranked.groupBy(*SERIES).agg(
        F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") * 0.5)).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return agg.select(*SERIES, "positives", "negatives", auc.alias("auc"))


def history_predictions(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Current predictions newest first, optionally only the ``limit`` latest."""
    p = load_current_predictions(spark, data_dir).select(*PREDICTION_COLUMNS[:-1])
    p = p.orderBy(F.col("open_time").desc(), "symbol", "interval")
    return p.limit(limit) if limit is not None else p


def predictions_since(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_SINCE) -> DataFrame:
    """Current predictions for bars that started strictly after ``t``, newest first."""
    p = load_current_predictions(spark, data_dir).select(*PREDICTION_COLUMNS[:-1])
    return p.where(F.col("open_time") > F.lit(t)).orderBy(F.col("open_time").desc(), "symbol", "interval")


def multi_interval_ensemble(spark: SparkSession, data_dir: str, fine: str = "1m", coarse: str = "15m",
                            bucket_bars: int = BUCKET_ROWS) -> DataFrame:
    """Each fine prediction paired with the latest coarse one closed by its close, and their mean."""
    p = load_current_predictions(spark, data_dir)
    f = p.where(F.col("interval") == fine).select(*BAR_KEY, "_close_ms", F.col("predicted_close").alias("predicted_fine"))
    c = p.where(F.col("interval") == coarse).select(
        "symbol", F.col("open_time").alias("coarse_open_time"), "_close_ms",
        F.col("predicted_close").alias("predicted_coarse"))
    j = asof_join(f, c, ["symbol"], F.col("_close_ms"), F.col("_close_ms"),
                  ["coarse_open_time", "predicted_coarse"], bucket_ms=interval_ms(fine) * bucket_bars)
    j = j.where(F.col("_match").isNotNull())
    return j.select(*BAR_KEY, "_match.coarse_open_time", "predicted_fine", "_match.predicted_coarse",
                    ((F.col("predicted_fine") + F.col("_match.predicted_coarse")) / 2).alias("predicted_ensemble"))


# DuckDB SQL (DuckDB) over the view ``prediction_log``.
CURRENT_PREDICTIONS_SQL = """WITH cur AS (
  SELECT symbol, "interval", opentimestamp, epoch_ms(opentimestamp) AS open_time,
    epoch_ms(closetimestamp) AS close_time, closetimestamp, closeprice AS actual_close,
    predictedcloseprice AS predicted_close,
    epoch_ms(CASE WHEN "timestamp" < 100000000000 THEN "timestamp" * 1000 ELSE "timestamp" END) AS scored_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "interval", opentimestamp ORDER BY
      CASE WHEN "timestamp" < 100000000000 THEN "timestamp" * 1000 ELSE "timestamp" END DESC,
      predictedcloseprice DESC, closeprice DESC, closetimestamp DESC) AS rn
    FROM prediction_log WHERE symbol IS NOT NULL AND "interval" IS NOT NULL) WHERE rn = 1)
"""

PREDICTION_UPSERT_SQL = CURRENT_PREDICTIONS_SQL + """SELECT symbol, "interval", open_time, close_time, actual_close,
  predicted_close, scored_at FROM cur"""

REGRESSION_METRICS_SQL = CURRENT_PREDICTIONS_SQL + """SELECT symbol, "interval", count(*) AS rows,
  avg(pow(actual_close - predicted_close, 2)) AS mse,
  CASE WHEN var_pop(actual_close) <> 0 THEN 1 - avg(pow(actual_close - predicted_close, 2)) / var_pop(actual_close) END AS r2
FROM cur GROUP BY symbol, "interval\""""

RESIDUAL_SERIES_SQL = CURRENT_PREDICTIONS_SQL + """SELECT symbol, "interval", open_time, actual_close, predicted_close,
  actual_close - predicted_close AS residual FROM cur"""

ROC_AUC_SQL = CURRENT_PREDICTIONS_SQL + """, l AS (
  SELECT symbol, "interval", actual_close, predicted_close,
    lag(actual_close) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS prev FROM cur),
s AS (SELECT symbol, "interval", CAST(actual_close > prev AS INTEGER) AS label, predicted_close - prev AS score
  FROM l WHERE prev IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY symbol, "interval" ORDER BY score)
   + (count(*) OVER (PARTITION BY symbol, "interval", score) - 1) / 2.0 AS mid FROM s)
SELECT symbol, "interval", count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
  CASE WHEN count(*) FILTER (label = 1) > 0 AND count(*) FILTER (label = 0) > 0 THEN
    (sum(mid) FILTER (label = 1) - count(*) FILTER (label = 1) * (count(*) FILTER (label = 1) + 1) / 2.0)
    / (count(*) FILTER (label = 1) * count(*) FILTER (label = 0)) END AS auc
FROM r GROUP BY symbol, "interval\""""

HISTORY_PREDICTIONS_SQL = CURRENT_PREDICTIONS_SQL + """SELECT symbol, "interval", open_time, close_time, actual_close,
  predicted_close FROM cur ORDER BY open_time DESC"""

PREDICTIONS_SINCE_SQL = CURRENT_PREDICTIONS_SQL + """SELECT symbol, "interval", open_time, close_time, actual_close,
  predicted_close FROM cur WHERE open_time > TIMESTAMP '2023-01-01 00:00:00' ORDER BY open_time DESC"""

MULTI_INTERVAL_ENSEMBLE_SQL = CURRENT_PREDICTIONS_SQL + """SELECT f.symbol, f."interval", f.open_time,
  c.open_time AS coarse_open_time, f.predicted_close AS predicted_fine, c.predicted_close AS predicted_coarse,
  (f.predicted_close + c.predicted_close) / 2 AS predicted_ensemble
FROM (SELECT * FROM cur WHERE "interval" = '1m') f
ASOF JOIN (SELECT * FROM cur WHERE "interval" = '15m') c
  ON c.symbol = f.symbol AND c.closetimestamp <= f.closetimestamp"""
