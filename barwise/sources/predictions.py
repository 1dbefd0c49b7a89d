"""The stored prediction log and its current prediction per bar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barwise.sources.tables import read_table

# Write times below this are epoch seconds from an older writer, not milliseconds.
SECONDS_LIMIT = 100_000_000_000


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored prediction log."""
    return read_table(spark, data_dir, "prediction_log")


def write_time_ms(ts: Column) -> Column:
    """Write time in ms, scaling the older writer's epoch seconds."""
    return F.when(ts < SECONDS_LIMIT, ts * 1000).otherwise(ts)


def current_predictions(log: DataFrame) -> DataFrame:
    """One row per bar key: the latest write, then the greatest predicted close.

    Rows without symbol or interval are set aside. The merge is a hash aggregate on
    the bar key, so exact duplicates and rewrites collapse map-side.
    """
    rows = log.where(F.col("symbol").isNotNull() & F.col("interval").isNotNull())
    best = rows.groupBy("symbol", "interval", "opentimestamp").agg(F.max(F.struct(
        write_time_ms(F.col("timestamp")).alias("w"), F.col("predictedcloseprice").alias("p"),
        F.col("closeprice").alias("c"), F.col("closetimestamp").alias("ct"))).alias("_b"))
    return best.select(
        "symbol", "interval", F.timestamp_millis("opentimestamp").alias("open_time"),
        F.timestamp_millis("_b.ct").alias("close_time"), F.col("_b.c").alias("actual_close"),
        F.col("_b.p").alias("predicted_close"), F.timestamp_millis("_b.w").alias("scored_at"),
        F.col("opentimestamp").alias("_open_ms"), F.col("_b.ct").alias("_close_ms"))


def load_current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current predictions straight from the stored log."""
    return current_predictions(read_prediction_log(spark, data_dir))
