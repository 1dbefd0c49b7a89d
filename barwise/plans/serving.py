"""Serving queries over live updates: closed bars and updates since a time, newest first."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.plans.scoring import DISTINCT_UPDATES_SQL
from barwise.sources.records import decoded_records, distinct_updates, read_records

DEFAULT_SINCE = datetime(2023, 1, 1, tzinfo=timezone.utc)


def live_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded live updates, one per update key (redeliveries removed)."""
    return distinct_updates(decoded_records(read_records(spark, data_dir)))


def history_data(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Closed updates newest first: event time, bar start and end, and close."""
    u = live_updates(spark, data_dir).where(F.col("is_closed"))
    u = u.select("symbol", "interval", "event_time", "open_time", "close_time", "close").orderBy(
        F.col("open_time").desc(), F.col("event_time").desc(), "symbol", "interval")
    return u.limit(limit) if limit is not None else u


def data_since(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_SINCE) -> DataFrame:
    """Updates, closed or in progress, whose bar started strictly after ``t``, newest first."""
    u = live_updates(spark, data_dir).where(F.col("open_time") > F.lit(t))
    return u.select("symbol", "interval", "open_time", "close_time", "event_time", "is_closed", "close").orderBy(
        F.col("open_time").desc(), F.col("event_time").desc(), "symbol", "interval")


# DuckDB SQL (DuckDB) over the view ``kline_records``.
HISTORY_DATA_SQL = DISTINCT_UPDATES_SQL + """SELECT symbol, "interval", event_time, open_time, close_time, close
FROM du WHERE is_closed ORDER BY open_time DESC, event_time DESC"""

DATA_SINCE_SQL = DISTINCT_UPDATES_SQL + """SELECT symbol, "interval", open_time, close_time, event_time, is_closed, close
FROM du WHERE open_time > TIMESTAMP '2023-01-01 00:00:00' ORDER BY open_time DESC, event_time DESC"""
