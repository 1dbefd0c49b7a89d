"""Table lifecycle and retention over the stored tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.session import run_dir
from barwise.sinks.retention import cutoff_tag, rollover
from barwise.sources.predictions import load_current_predictions

UPDATES_DDL = """(symbol STRING, `interval` STRING, open_time TIMESTAMP, close_time TIMESTAMP, event_time TIMESTAMP,
  is_closed BOOLEAN, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, trades BIGINT,
  first_trade_id BIGINT, last_trade_id BIGINT, topic STRING, `partition` INT, `offset` BIGINT)"""
PREDICTIONS_DDL = """(open_time TIMESTAMP, close_time TIMESTAMP, actual_close DOUBLE, predicted_close DOUBLE,
  scored_at TIMESTAMP, symbol STRING, `interval` STRING)"""


def ensure_tables(spark: SparkSession, database: str, location: str, drop: bool = False,
                  truncate: bool = False) -> None:
    """Create the database and the update and prediction tables if missing.

    Tables are dropped (``drop``) or emptied (``truncate``) only when asked. The database manages their files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, ddl in (("kline_updates", UPDATES_DDL), ("predictions", PREDICTIONS_DDL)):
        full = f"{database}.{name}"
        if drop:
            spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} {ddl} USING parquet PARTITIONED BY (symbol, `interval`)")
        if truncate:
            spark.sql(f"TRUNCATE TABLE {full}")


def table_lifecycle(spark: SparkSession, data_dir: str, database: str = "app_data", location: str | None = None,
                    drop: bool = False, truncate: bool = False) -> DataFrame:
    """Ensure the tables exist, fill an empty prediction table from the log, and report each table's rows.

    Stored predictions stay as they are.
    """
    base = location or run_dir(spark, "catalog")
    ensure_tables(spark, database, base, drop, truncate)
    current = load_current_predictions(spark, data_dir).select(
        "open_time", "close_time", "actual_close", "predicted_close", "scored_at", "symbol", "interval")
    if spark.table(f"{database}.predictions").isEmpty():
        current.write.insertInto(f"{database}.predictions")
    return spark.createDataFrame(
        [(t, spark.table(f"{database}.{t}").count()) for t in ("kline_updates", "predictions")],
        "table_name string, rows bigint")


def retention_rollover(spark: SparkSession, predictions: str, records: str, archive: str,
                       cutoff: datetime) -> DataFrame:
    """Move predictions of bars opened before ``cutoff`` and records received before it to the archive.

    Both tables are partitioned by ``month``, that of the bar or of the broker's time. Months after the cutoff's own are
    left alone.
    """
    tag = cutoff_tag(cutoff)
    ms = int(cutoff.timestamp() * 1000)
    month = ("month", cutoff.astimezone(timezone.utc).strftime("%Y-%m"))
    p = rollover(spark, predictions, f"{archive}/prediction_log", F.col("opentimestamp") < F.lit(ms), tag, month)
    r = rollover(spark, records, f"{archive}/kline_records", F.col("timestamp") < F.lit(cutoff), tag, month)
    return spark.createDataFrame([("prediction_log", *p), ("kline_records", *r)],
                                 "table_name string, archived_rows bigint, kept_rows bigint")
