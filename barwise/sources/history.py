"""Historical bars: the raw CSV rows as stored, and the cleaned series built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barwise.schemas import HISTORY_CSV_SCHEMA, HISTORY_FIELDS
from barwise.sources.tables import read_table

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw history rows, header lines and repeats included."""
    return read_table(spark, data_dir, "bar_history")


def read_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw history rows of all intervals: the table of bars within a day, and that of daily and weekly bars."""
    return read_history(spark, data_dir).unionByName(read_table(spark, data_dir, "coarse_bar_history"))


def series_folders(path: Column) -> dict[str, Column]:
    """Symbol and interval of a history file at <root>/<symbol>/<interval>/<name>, whose path is URL-encoded."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return {"symbol": F.regexp_extract(plain, r"/([^/]+)/[^/]+/[^/]+$", 1),
            "interval": F.regexp_extract(plain, r"/([^/]+)/[^/]+$", 1)}


def read_history_csv(spark: SparkSession, root: str, interval: str | None = None) -> DataFrame:
    """Bars of a folder tree of history CSV files, one row per data line, tagged with series and file number.

    An empty field is NULL. With ``interval``, only files in its folders are read.
    """
    files = f"{root.rstrip('/')}/*/{interval or '*'}/*.csv"
    rows = spark.read.schema(HISTORY_CSV_SCHEMA).option("header", True).csv(files)
    path = F.col("_metadata.file_path")
    rows = rows.select("*", *[c.alias(name) for name, c in series_folders(path).items()],
                       file_number(path).alias("file_number")).where(F.col("timestamp").isNotNull())
    return rows.select("symbol", "interval", "file_number", F.timestamp_millis("timestamp").alias("open_time"),
                       *HISTORY_FIELDS[1:6], F.timestamp_millis("close_time").alias("close_time"), *HISTORY_FIELDS[7:])


def file_number(path: Column) -> Column:
    """Chunk number of a history file: the integer after the last '_' of its name."""
    return F.regexp_extract(path, r"_(\d+)(\.[^/_]*)?$", 1).try_cast("int")


def history_rows(raw: DataFrame, interval: str | None = None) -> DataFrame:
    """History rows with the fixed schema, tagged with series and file; header lines dropped.

    Header lines carry no timestamp; repeated rows are kept.
    """
    rows = raw.where(F.col("timestamp").isNotNull())
    if interval is not None:
        rows = rows.where(F.col("interval") == interval)
    return rows.select(
        "symbol", "interval", "file_path",
        file_number(F.col("file_path")).alias("file_number"),
        F.timestamp_millis("timestamp").alias("open_time"),
        F.timestamp_millis("close_time").alias("close_time"),
        "open", "high", "low", "close", "volume", "quote_asset_volume", "number_of_trades",
        "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "date",
    )


def clean_bars(raw: DataFrame, extra: tuple[str, ...] | list[str] = (),
               interval: str | None = None, symbol: str | None = None) -> DataFrame:
    """One row per bar (symbol, interval, timestamp) with all of open..volume present.

    Repeats of a bar count once, keeping the greatest close, then volume (remaining
    columns break any further tie, so the choice is deterministic). The de-duplication
    is a hash aggregate on the bar key, so it combines map-side and no series has to
    fit in one task. ``extra`` names further raw columns to carry; only the columns
    asked for are read.
    """
    rows = raw
    if interval is not None:
        rows = rows.where(F.col("interval") == interval)
    if symbol is not None:
        rows = rows.where(F.col("symbol") == symbol)
    rows = rows.where(F.col("timestamp").isNotNull())
    for c in PRICE_COLUMNS:
        rows = rows.where(F.col(c).isNotNull())
    carried = ["close", "volume", "open", "high", "low"] + [c for c in extra if c not in PRICE_COLUMNS]
    best = (rows.groupBy("symbol", "interval", "timestamp")
            .agg(F.max(F.struct(*carried)).alias("_b")))
    return best.select(
        "symbol", "interval", "timestamp",
        F.timestamp_millis("timestamp").alias("open_time"),
        *[F.col("_b")[c].alias(c) for c in carried],
    )


def load_clean_bars(spark: SparkSession, data_dir: str, extra=(), interval: str | None = None,
                    symbol: str | None = None) -> DataFrame:
    """Clean bars straight from the stored history table."""
    return clean_bars(read_history(spark, data_dir), extra, interval, symbol)


def load_all_clean_bars(spark: SparkSession, data_dir: str, extra=(), interval: str | None = None) -> DataFrame:
    """Clean bars of every interval, daily and weekly ones included."""
    return clean_bars(read_all_history(spark, data_dir), extra, interval)
