"""Market-wide tables: downloads still to make, one bar store for all sources, and the daily summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.functions.intervals import interval_ms_col
from barwise.operators.series import CHUNK_ROWS, rolling, with_position
from barwise.plans.common import ALL_CLEAN_BARS_SQL
from barwise.schemas import BAR_KEY, SERIES
from barwise.session import run_dir
from barwise.sinks.keyed import merge_into
from barwise.sources.book import book_levels, read_book
from barwise.sources.history import load_all_clean_bars, read_all_history
from barwise.sources.predictions import load_current_predictions
from barwise.sources.records import closed_bars, history_array_rows, read_records
from barwise.sources.tables import read_written


def backfill_plan(spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The gaps of every series, each as the first and last missing open time: one row per download to make."""
    bars = with_position(load_all_clean_bars(spark, data_dir).select(*BAR_KEY, "timestamp"))
    x = rolling(bars, lambda w: {"_next": F.lead("timestamp", 1).over(w)}, before=0, after=1, chunk_rows=chunk_rows)
    length = interval_ms_col(F.col("interval"))
    missing = F.floor((F.col("_next") - F.col("timestamp")) / length) - 1
    x = x.withColumn("missing_bars", missing.cast("bigint")).where(F.col("missing_bars") > 0)
    return x.select(*SERIES, F.timestamp_millis(F.col("timestamp") + length).alias("from_time"),
                    F.timestamp_millis(F.col("timestamp") + F.col("missing_bars") * length).alias("to_time"), "missing_bars")


#: Where bars come from, best source first.
BAR_SOURCES = ("history", "backfill", "live")
PRICES = ["open", "high", "low", "close", "volume"]
BAR_VALUES = ["close", "volume", "trades", "open", "high", "low"]


def _best_bars(bars: DataFrame) -> DataFrame:
    """One row per bar: the values of its best source, and a bit for each source that has it."""
    rest = F.struct((-F.col("place")).alias("order"), *BAR_VALUES)
    best = bars.groupBy(*BAR_KEY).agg(F.max(rest).alias("_b"), F.bit_or("found").alias("found"))
    return best.select(*BAR_KEY, *[F.col(f"_b.{c}").alias(c) for c in BAR_VALUES], (-F.col("_b.order")).alias("place"),
                       "found", F.date_format("open_time", "yyyy-MM").alias("month"))


def store_bars(spark: SparkSession, sources: dict[str, DataFrame], table: str) -> None:
    """Merge bars of the named sources into the bar store at ``table``; merging them again changes nothing.

    Bars lacking a key or price field are left out. Only the intervals and months that receive bars are rewritten.
    """
    tagged = []
    for name, bars in sources.items():
        place = BAR_SOURCES.index(name)
        tagged.append(bars.select(*BAR_KEY, *PRICES, F.col("trades").cast("bigint").alias("trades"),
                                  F.lit(place).alias("place"), F.lit(1 << place).alias("found"))
                      .dropna(subset=[*BAR_KEY, *PRICES]))
    merge_into(spark, _best_bars(reduce(DataFrame.unionByName, tagged)), table, _best_bars, ["interval", "month"])


def unified_bar_store(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One stored row per bar from history files, backfill records and closed live updates, in that order of trust."""
    target = table or run_dir(spark, "bar_store")
    records = read_records(spark, data_dir)
    history = read_all_history(spark, data_dir).withColumn("open_time", F.timestamp_millis("timestamp"))
    store_bars(spark, {"history": history.withColumnRenamed("number_of_trades", "trades"),
                       "backfill": history_array_rows(records), "live": closed_bars(records)}, target)
    names = F.array(*[F.lit(s) for s in BAR_SOURCES])
    return read_written(spark, target).select(
        *BAR_KEY, *PRICES, "trades", F.get(names, F.col("place")).alias("source"), F.bit_count("found").alias("sources"))


def daily_market_summary(spark: SparkSession, data_dir: str, interval: str = "1m", table: str | None = None) -> DataFrame:
    """Write one row per symbol and day: live prices and volume, mean prediction error and mean order-book spread."""
    key = ["symbol", "date"]
    live = closed_bars(read_records(spark, data_dir)).where(F.col("interval") == interval)
    live = live.groupBy("symbol", F.to_date("open_time").alias("date")).agg(
        F.count(F.lit(1)).alias("live_bars"), F.min_by("open", "open_time").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "open_time").alias("close"), F.sum("volume").alias("volume"))
    predicted = load_current_predictions(spark, data_dir).where(F.col("interval") == interval)
    predicted = predicted.groupBy("symbol", F.to_date("open_time").alias("date")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(F.abs(F.col("predicted_close") - F.col("actual_close"))).alias("mean_abs_error"))
    levels = book_levels(read_book(spark, data_dir)).where(F.col("quantity") > 0)
    spread = (F.min(F.when(F.col("side") == "ask", F.col("price"))) - F.max(F.when(F.col("side") == "bid", F.col("price"))))
    polls = levels.groupBy("snapshot_id", "symbol", "snapshot_time").agg(spread.alias("_spread")).where("_spread IS NOT NULL")
    polls = polls.groupBy("symbol", F.to_date("snapshot_time").alias("date")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.avg("_spread").alias("mean_spread"))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [live, predicted, polls])
    counts = ("live_bars", "predictions", "snapshots")
    columns = [c for c in parts.columns if c not in key]  # each part has at most one row per key
    summary = parts.groupBy(*key).agg(*[
        (F.coalesce(F.max(c), F.lit(0)) if c in counts else F.max(c)).alias(c) for c in columns])
    target = table or run_dir(spark, "daily_summary")
    summary.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# DuckDB SQL over ``bar_history`` and ``coarse_bar_history``.
BACKFILL_PLAN_SQL = ALL_CLEAN_BARS_SQL + """, g AS (
  SELECT symbol, "interval", "timestamp" AS a, lead("timestamp") OVER (PARTITION BY symbol, "interval" ORDER BY i) AS b,
    CASE right("interval", 1) WHEN 's' THEN 1000 WHEN 'm' THEN 60000 WHEN 'h' THEN 3600000 WHEN 'd' THEN 86400000
      ELSE 604800000 END * CAST(left("interval", -1) AS BIGINT) AS length FROM pos)
SELECT symbol, "interval", epoch_ms(a + length) AS from_time, epoch_ms(a + ((b - a) // length - 1) * length) AS to_time,
  (b - a) // length - 1 AS missing_bars FROM g WHERE (b - a) // length > 1"""
