"""Queries over the raw history rows: the scan, the file inventory and series profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.functions.calendar import parse_mixed_date
from barwise.sources.history import file_number, history_rows, read_history


def history_scan(spark: SparkSession, data_dir: str, interval: str | None = None) -> DataFrame:
    """All history rows (or one interval's) with series and file tags; header lines dropped."""
    return history_rows(read_history(spark, data_dir), interval)


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and header lines per symbol and interval, plus one grand-total row."""
    raw = read_history(spark, data_dir).select(
        "symbol", "interval", "file_path", "timestamp", file_number(F.col("file_path")).alias("_n"))
    return (raw.groupingSets([["symbol", "interval"], []], "symbol", "interval")
            .agg(F.count_distinct("file_path").alias("files"),
                 F.count("timestamp").alias("rows"),
                 F.count_if(F.col("timestamp").isNull()).alias("header_rows"),
                 F.max("_n").alias("max_file_number"))
            .select("symbol", "interval", "files", "rows", "header_rows", "max_file_number"))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, non-null counts of the price columns and time extent of each raw series."""
    rows = read_history(spark, data_dir).where(F.col("timestamp").isNotNull())
    return rows.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(f"{c}_count") for c in ["open", "high", "low", "close", "volume"]],
        F.count("number_of_trades").alias("trades_count"),
        F.timestamp_millis(F.min("timestamp")).alias("first_open_time"),
        F.timestamp_millis(F.max("timestamp")).alias("last_open_time"))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month, year, hour and minute of the optional date text, and whether it agrees with the timestamp."""
    rows = read_history(spark, data_dir).where(F.col("date").isNotNull())
    parsed, bare = parse_mixed_date(F.col("date"))
    actual = F.timestamp_millis("timestamp")
    agrees = F.when(parsed.isNotNull(), F.when(
        bare, F.date_trunc("day", parsed) == F.date_trunc("day", actual))
        .otherwise(F.date_trunc("minute", parsed) == F.date_trunc("minute", actual)))
    return rows.select("file_path", "timestamp", "date", F.dayofmonth(parsed).alias("day"),
                       F.month(parsed).alias("month"), F.year(parsed).alias("year"),
                       F.hour(parsed).alias("hour"), F.minute(parsed).alias("minute"), agrees.alias("agrees"))


# DuckDB SQL (DuckDB) over the view ``bar_history``.
_FILE_NUMBER_SQL = r"""TRY_CAST(regexp_extract(file_path, '_(\d+)(\.[^/_]*)?$', 1) AS INTEGER)"""

HISTORY_SCAN_SQL = f"""SELECT symbol, "interval", file_path, {_FILE_NUMBER_SQL} AS file_number,
  epoch_ms("timestamp") AS open_time, epoch_ms(close_time) AS close_time, open, high, low, close, volume,
  quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, date
FROM bar_history WHERE "timestamp" IS NOT NULL"""

FILE_CATALOG_SQL = f"""SELECT symbol, "interval", count(DISTINCT file_path) AS files, count("timestamp") AS rows,
  count(*) FILTER ("timestamp" IS NULL) AS header_rows, max({_FILE_NUMBER_SQL}) AS max_file_number
FROM bar_history GROUP BY GROUPING SETS ((symbol, "interval"), ())"""

SERIES_PROFILE_SQL = """SELECT symbol, "interval", count(*) AS rows, count(open) AS open_count,
  count(high) AS high_count, count(low) AS low_count, count(close) AS close_count, count(volume) AS volume_count,
  count(number_of_trades) AS trades_count, epoch_ms(min("timestamp")) AS first_open_time,
  epoch_ms(max("timestamp")) AS last_open_time
FROM bar_history WHERE "timestamp" IS NOT NULL GROUP BY symbol, "interval\""""

PARSE_MIXED_DATES_SQL = """WITH p AS (
  SELECT file_path, "timestamp", date,
    coalesce(try_strptime(trim(date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(date), '%Y-%m-%d')) AS t,
    try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') IS NULL AND try_strptime(trim(date), '%Y-%m-%d') IS NOT NULL AS bare
  FROM bar_history WHERE date IS NOT NULL)
SELECT file_path, "timestamp", date, day(t) AS day, month(t) AS month, year(t) AS year, hour(t) AS hour,
  minute(t) AS minute,
  CASE WHEN t IS NULL THEN NULL WHEN bare THEN date_trunc('day', t) = date_trunc('day', epoch_ms("timestamp"))
       ELSE date_trunc('minute', t) = date_trunc('minute', epoch_ms("timestamp")) END AS agrees
FROM p"""
