"""Publishing and export jobs: backfill records, republished envelopes, chunked CSV and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barwise.functions.text import lower_simple
from barwise.operators import indicators as ind
from barwise.operators.series import CHUNK_ROWS, rolling
from barwise.plans.common import CLEAN_BARS_SQL, positioned_bars
from barwise.plans.features import STEP_HORIZONS
from barwise.schemas import BAR_KEY, FLAT_UPDATE_KEYS, HISTORY_FIELDS, SERIES
from barwise.session import run_dir
from barwise.sinks.files import write_csv_chunks, write_records
from barwise.sources.records import envelope_rows, read_records
from barwise.sources.tables import read_written

HISTORY_EXTRA = ("close_time", "quote_asset_volume", "number_of_trades", "taker_buy_base_asset_volume",
                 "taker_buy_quote_asset_volume", "ignore")


def backfill_key(sep: str = "|"):
    """'<open ms><sep><symbol>_<interval>_<idx>' with idx the bar's position in its series."""
    return F.concat(F.col("timestamp").cast("string"), F.lit(sep), F.col("symbol"), F.lit("_"),
                    F.col("interval"), F.lit("_"), F.col("i").cast("string"))


def route_key(spark: SparkSession, data_dir: str, sep: str = "|") -> DataFrame:
    """The timestamp-prefixed backfill message key of every clean bar."""
    bars = positioned_bars(spark, data_dir)
    return bars.select(*BAR_KEY, backfill_key(sep).alias("key"))


def backfill_records(bars: DataFrame, partitions: int = 1) -> DataFrame:
    """Exchange-style JSON array records for positioned clean bars, keyed and routed per series."""
    # Each field's text form is written unquoted, so numbers stay JSON numbers.
    value = F.concat(F.lit("["), F.array_join(F.array(*[
        F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in HISTORY_FIELDS]), ","), F.lit("]"))
    return bars.select(*BAR_KEY, F.concat(lower_simple("symbol"), F.lit("_"), F.col("interval")).alias("topic"),
                       backfill_key().alias("key"), value.alias("value"),
                       F.pmod(F.col("timestamp"), F.lit(partitions)).cast("int").alias("partition"))


def history_backfill_publish(spark: SparkSession, data_dir: str, partitions: int = 1,
                             out: str | None = None) -> DataFrame:
    """Publish every clean bar as a JSON array record to its series topic, via a record sink."""
    bars = positioned_bars(spark, data_dir, extra=HISTORY_EXTRA)
    recs = backfill_records(bars, partitions)
    target = out or run_dir(spark, "backfill")
    write_records(recs.select("topic", "key", "value", "partition", *BAR_KEY), target)
    return read_written(spark, target).select(*BAR_KEY, "topic", "key", "value", "partition")


def envelope_republish(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Raw exchange envelopes from the live topic, re-published as flat updates to series topics."""
    env = envelope_rows(read_records(spark, data_dir))
    flat = F.struct(
        F.col("event_type").alias("eventType"), F.unix_millis("event_time").alias("eventTime"),
        F.col("symbol").alias("symbol"), F.unix_millis("open_time").alias("klineStartTime"),
        F.unix_millis("close_time").alias("klineCloseTime"), F.col("interval").alias("interval"),
        F.col("first_trade_id").alias("firstTradeID"), F.col("last_trade_id").alias("lastTradeID"),
        F.col("open").alias("openPrice"), F.col("close").alias("closePrice"), F.col("high").alias("highPrice"),
        F.col("low").alias("lowPrice"), F.col("volume").alias("baseAssetVolume"),
        F.col("trades").alias("numOfTrades"), F.col("is_closed").alias("klineClosed"),
        F.col("quote_volume").alias("quoteAssetVolume"), F.col("taker_buy_volume").alias("takerBuyBaseAssetVolume"),
        F.col("taker_buy_quote_volume").alias("takerBuyQuoteAssetVolume"), F.col("ignore").alias("ignore"))
    recs = env.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                      F.concat(lower_simple("symbol"), F.lit("_"), F.col("interval")).alias("topic"),
                      F.to_json(flat, {"ignoreNullFields": "false"}).alias("value"))
    target = out or run_dir(spark, "envelopes")
    write_records(recs, target)
    return read_written(spark, target).select("src_partition", "src_offset", "topic", "value")


def history_csv_export(spark: SparkSession, data_dir: str, root: str | None = None, rows_per_file: int = 25_600,
                       overwrite: bool = False, prefix: str = "RAW") -> DataFrame:
    """Write each series as CSV chunks of exactly ``rows_per_file`` bars under symbol/interval folders.

    Returns one row per chunk. Existing chunk files are left alone unless ``overwrite``.
    """
    bars = positioned_bars(spark, data_dir, extra=HISTORY_EXTRA)
    chunks = bars.withColumn("file_number", F.floor(F.col("i") / rows_per_file).cast("int"))
    target = root or run_dir(spark, "history_csv")
    write_csv_chunks(chunks, target, HISTORY_FIELDS, prefix, overwrite)
    return chunks.groupBy(*SERIES, "file_number").agg(
        F.count(F.lit(1)).alias("bars"), F.min("open_time").alias("first_open_time"),
        F.max("open_time").alias("last_open_time"))


FEATURE_COLUMNS = ["close", "ma", "sma", "rsi", "ema", "bb_upper", "bb_lower", "vwma",
                   *[f"step_{k}_close" for k in STEP_HORIZONS]]


def feature_table_build(spark: SparkSession, data_dir: str, p: int = 10, out: str | None = None,
                        chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Write the processed feature table (period-``p`` indicators and step-ahead closes).

    Rows lacking any step-ahead close are dropped; warm-up NULLs stay. The table is
    Parquet partitioned by symbol and interval in its own folder, never over the input.
    """
    bars = positioned_bars(spark, data_dir)

    def build(w):
        steps = ind.notebook_bundle(w, p)
        steps[-1].update({f"step_{k}_close": F.lead("close", k).over(w) for k in STEP_HORIZONS})
        return steps

    table = rolling(bars, build, before=p - 1, after=max(STEP_HORIZONS), chunk_rows=chunk_rows)
    table = table.where(F.col(f"step_{max(STEP_HORIZONS)}_close").isNotNull()).select(*BAR_KEY, *FEATURE_COLUMNS)
    target = out or run_dir(spark, "features")
    table.write.mode("errorifexists").partitionBy(*SERIES).parquet(target)
    return read_written(spark, target).select(*BAR_KEY, *FEATURE_COLUMNS)


# DuckDB SQL (DuckDB) over the view ``bar_history``.
ROUTE_KEY_SQL = CLEAN_BARS_SQL + """SELECT symbol, "interval", open_time,
  CAST("timestamp" AS VARCHAR) || '|' || symbol || '_' || "interval" || '_' || CAST(i AS VARCHAR) AS key FROM pos"""

HISTORY_CSV_EXPORT_SQL = CLEAN_BARS_SQL + """SELECT symbol, "interval", CAST(i // 25600 AS INTEGER) AS file_number,
  count(*) AS bars, min(open_time) AS first_open_time, max(open_time) AS last_open_time
FROM pos GROUP BY symbol, "interval", i // 25600"""

_WF = 'OVER (PARTITION BY symbol, "interval" ORDER BY i ROWS BETWEEN {b} PRECEDING AND CURRENT ROW)'

FEATURE_TABLE_BUILD_SQL = CLEAN_BARS_SQL + f""", d AS (
  SELECT *, close - lag(close) OVER (PARTITION BY symbol, "interval" ORDER BY i) AS dc FROM pos),
f AS (SELECT *, avg(close) {_WF.format(b=9)} AS m, stddev_samp(close) {_WF.format(b=9)} AS s,
  sum(greatest(dc, 0)) {_WF.format(b=8)} AS gs, sum(greatest(-dc, 0)) {_WF.format(b=8)} AS ls,
  list(close) {_WF.format(b=9)} AS xs, sum(volume) {_WF.format(b=9)} AS sv,
  sum(close * volume) {_WF.format(b=9)} AS scv, """ + ", ".join(
    f'lead(close, {k}) OVER (PARTITION BY symbol, "interval" ORDER BY i) AS step_{k}_close' for k in STEP_HORIZONS) + """
  FROM d)
SELECT symbol, "interval", open_time, close, m AS ma, CASE WHEN i >= 10 THEN m END AS sma,
  CASE WHEN i < 10 THEN NULL WHEN ls = 0 THEN 0.0 ELSE 100.0 * gs / (gs + ls) END AS rsi,
  CASE WHEN i >= 10 THEN list_reduce(xs[2:], lambda e, x: (2.0/11) * x + (1 - 2.0/11) * e, xs[1]) END AS ema,
  CASE WHEN i >= 10 THEN m + 2 * s END AS bb_upper, CASE WHEN i >= 10 THEN m - 2 * s END AS bb_lower,
  CASE WHEN i >= 10 AND sv <> 0 THEN scv / sv END AS vwma, """ + ", ".join(f"step_{k}_close" for k in STEP_HORIZONS) + """
FROM f WHERE step_20_close IS NOT NULL"""
