"""Canonical schemas and names shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

SERIES = ["symbol", "interval"]
BAR_KEY = ["symbol", "interval", "open_time"]
UPDATE_KEY = ["symbol", "interval", "open_time", "event_time", "is_closed"]

# The 12 positional fields of a historical CSV row / exchange kline array, in file order.
HISTORY_FIELDS = [
    "timestamp", "open", "high", "low", "close", "volume", "close_time",
    "quote_asset_volume", "number_of_trades", "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume", "ignore",
]

HISTORY_CSV_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("close_time", T.LongType()),
    T.StructField("quote_asset_volume", T.DoubleType()),
    T.StructField("number_of_trades", T.IntegerType()),
    T.StructField("taker_buy_base_asset_volume", T.DoubleType()),
    T.StructField("taker_buy_quote_asset_volume", T.DoubleType()),
    T.StructField("ignore", T.LongType()),
])

KLINE_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

BAR_HISTORY_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    *HISTORY_CSV_SCHEMA.fields,
    T.StructField("date", T.StringType()),
])

# The 19 keys of a flat kline update, in the order the producer writes them.
FLAT_UPDATE_KEYS = [
    "eventType", "eventTime", "symbol", "klineStartTime", "klineCloseTime", "interval",
    "firstTradeID", "lastTradeID", "openPrice", "closePrice", "highPrice", "lowPrice",
    "baseAssetVolume", "numOfTrades", "klineClosed", "quoteAssetVolume",
    "takerBuyBaseAssetVolume", "takerBuyQuoteAssetVolume", "ignore",
]
