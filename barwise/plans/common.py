"""Shared inputs of the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators.series import BUCKET_ROWS, with_position
from barwise.sources.history import load_clean_bars


def positioned_bars(spark: SparkSession, data_dir: str, extra=(), interval: str | None = None,
                    symbol: str | None = None, with_length: bool = False,
                    bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Clean bars with their 0-based position ``i`` in the series (and length ``n``)."""
    bars = load_clean_bars(spark, data_dir, extra, interval, symbol)
    return with_position(bars, bucket_rows=bucket_rows, with_length=with_length)


# DuckDB SQL for the clean bars (CTE ``clean``) and their positions (CTE ``pos``), used
# as the opening of the DuckDB SQL of the bar queries.
CLEAN_BARS_SQL = """
WITH clean AS (
  SELECT symbol, "interval", "timestamp", epoch_ms("timestamp") AS open_time,
         open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades,
         taker_buy_base_asset_volume, taker_buy_quote_asset_volume, "ignore", date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "interval", "timestamp"
                                 ORDER BY close DESC, volume DESC) AS rn
    FROM bar_history
    WHERE "timestamp" IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
      AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL)
  WHERE rn = 1
), pos AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time) - 1 AS i,
         count(*) OVER (PARTITION BY symbol, "interval") AS n
  FROM clean
)
"""

# The same over the bars of every interval, daily and weekly ones included.
ALL_CLEAN_BARS_SQL = CLEAN_BARS_SQL.replace(
    "FROM bar_history", "FROM (SELECT * FROM bar_history UNION ALL BY NAME SELECT * FROM coarse_bar_history)")
