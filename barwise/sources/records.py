"""Broker records: decode live kline updates (flat or exchange envelope) and backfill arrays.

Values are parsed once into Spark's VARIANT type; field paths keep the case of their
keys, so envelope keys that differ only by case (t/T, l/L, v/V, q/Q) stay distinct, and
quoted and unquoted numbers convert alike. A field that does not convert is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barwise.schemas import UPDATE_KEY
from barwise.sources.tables import read_table

LIVE_TOPIC = "raw_data"

# Canonical update field -> (flat key, envelope path, type). Envelope paths are under
# data.k unless they start with "data.".
UPDATE_FIELDS = [
    ("symbol", "symbol", "s", "string"),
    ("interval", "interval", "i", "string"),
    ("open_time", "klineStartTime", "t", "ms"),
    ("close_time", "klineCloseTime", "T", "ms"),
    ("event_time", "eventTime", "data.E", "ms"),
    ("event_type", "eventType", "data.e", "string"),
    ("is_closed", "klineClosed", "x", "boolean"),
    ("open", "openPrice", "o", "double"),
    ("high", "highPrice", "h", "double"),
    ("low", "lowPrice", "l", "double"),
    ("close", "closePrice", "c", "double"),
    ("volume", "baseAssetVolume", "v", "double"),
    ("quote_volume", "quoteAssetVolume", "q", "double"),
    ("taker_buy_volume", "takerBuyBaseAssetVolume", "V", "double"),
    ("taker_buy_quote_volume", "takerBuyQuoteAssetVolume", "Q", "double"),
    ("trades", "numOfTrades", "n", "bigint"),
    ("first_trade_id", "firstTradeID", "f", "bigint"),
    ("last_trade_id", "lastTradeID", "L", "bigint"),
    ("ignore", "ignore", "B", "string"),
]
UPDATE_COLUMNS = [f[0] for f in UPDATE_FIELDS]


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored broker records."""
    return read_table(spark, data_dir, "kline_records")


def time_of(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; NULL outside the years 1 to 9999."""
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))


def is_object(v: Column) -> Column:
    """Whether a parsed value is a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _get(v: Column, path: str, kind: str) -> Column:
    target = "bigint" if kind == "ms" else kind
    got = F.try_variant_get(v, f"${path}" if path.startswith("[") else f"$.{path}", target)
    return time_of(got) if kind == "ms" else got


def parsed_values(records: DataFrame) -> DataFrame:
    """Add ``_text`` (the value as text), ``_v`` (its VARIANT) and ``_is_object``.

    The parsed value passes through an array of one element. Spark never copies an expression across that, so each
    value is parsed once, whatever fields and filters follow.
    """
    text = F.col("value").cast("string")
    return (records.withColumn("_text", text)
            .withColumn("_v", F.explode(F.array(F.try_parse_json(text))))
            .withColumn("_is_object", is_object(F.col("_v"))))


def update_fields(v: Column, is_envelope: Column) -> dict[str, Column]:
    """Canonical update columns from a flat update or an envelope (inner k.s wins over data.s)."""
    cols = {}
    for name, flat, env, kind in UPDATE_FIELDS:
        env_path = env if env.startswith("data.") else f"data.k.{env}"
        env_col = _get(v, env_path, kind)
        if name == "symbol":
            env_col = F.coalesce(env_col, _get(v, "data.s", kind))
        cols[name] = F.when(is_envelope, env_col).otherwise(_get(v, flat, kind))
    return cols


def _envelope_flag(v: Column) -> Column:
    return F.try_variant_get(v, "$.data.k", "map<string,variant>").isNotNull()


def decode_updates(records: DataFrame) -> DataFrame:
    """Every live record with its decoded update columns and ``_decodable`` / ``_reason``.

    A record is decodable when its value is a JSON object yielding symbol, interval,
    open time and close.
    """
    x = parsed_values(records.where(F.col("topic") == LIVE_TOPIC))
    x = x.withColumn("_env", F.col("_is_object") & _envelope_flag(F.col("_v")))
    x = x.withColumns(update_fields(F.col("_v"), F.col("_env")))
    complete = (F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("open_time").isNotNull()
                & F.col("close").isNotNull())
    return (x.withColumn("_decodable", F.col("_is_object") & complete)
            .withColumn("_reason", F.when(~F.col("_is_object"), "not_json")
                        .when(~complete, "missing_field")))


def decoded_records(records: DataFrame) -> DataFrame:
    """Decodable live records as typed updates with transport metadata (redeliveries kept)."""
    return decode_updates(records).where("_decodable").select(
        *UPDATE_COLUMNS, "topic", "partition", "offset", F.col("timestamp").alias("broker_time"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Live records that cannot become updates, with the reason."""
    return decode_updates(records).where(~F.col("_decodable")).select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), F.col("_reason").alias("reason"),
        F.col("_text").alias("value"))


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per update key, keeping the record with the lowest (partition, offset).

    Redelivered payloads share the key; a hash aggregate on the key removes them
    without sorting any series into one task.
    """
    rest = [c for c in updates.columns if c not in UPDATE_KEY]
    order = ["partition", "offset"] + [c for c in rest if c not in ("partition", "offset")]
    best = updates.groupBy(*UPDATE_KEY).agg(F.min(F.struct(*order)).alias("_u"))
    return best.select(*UPDATE_KEY, *[F.col("_u")[c].alias(c) for c in rest])


def envelope_rows(records: DataFrame) -> DataFrame:
    """Live records whose value is a JSON object with a data.k object, decoded field by field."""
    x = parsed_values(records.where(F.col("topic") == LIVE_TOPIC))
    x = x.where(F.col("_is_object") & _envelope_flag(F.col("_v")))
    cols = {}
    for name, _flat, env, kind in UPDATE_FIELDS:
        path = env if env.startswith("data.") else f"data.k.{env}"
        cols[name] = _get(F.col("_v"), path, kind)
    return x.withColumns(cols).withColumn("stream", F.try_variant_get(F.col("_v"), "$.stream", "string"))


HISTORY_ARRAY_FIELDS = [
    ("open_time", "ms"), ("open", "double"), ("high", "double"), ("low", "double"), ("close", "double"),
    ("volume", "double"), ("close_time", "ms"), ("quote_volume", "double"), ("trades", "bigint"),
    ("taker_buy_volume", "double"), ("taker_buy_quote_volume", "double"), ("ignore", "string"),
]


def history_array_rows(records: DataFrame) -> DataFrame:
    """Backfill records whose value is a 12- or 13-element JSON array, decoded by position.

    Symbol and interval come from the key text after '|' (<SYMBOL>_<interval>_<idx>).
    """
    x = parsed_values(records.where(F.col("topic") != LIVE_TOPIC))
    size = F.array_size(F.try_variant_get(F.col("_v"), "$", "array<variant>"))
    x = x.where(size.isin(12, 13))
    cols = {name: _get(F.col("_v"), f"[{k}]", kind) for k, (name, kind) in enumerate(HISTORY_ARRAY_FIELDS)}
    cols["date_text"] = F.try_variant_get(F.col("_v"), "$[12]", "string")
    tag = F.split(F.split_part(F.col("key").cast("string"), F.lit("|"), F.lit(2)), "_")
    cols["symbol"] = F.get(tag, 0)
    cols["interval"] = F.get(tag, 1)
    return x.withColumns(cols)


BAR_COLUMNS = ["symbol", "interval", "open_time", "close_time", "open", "high", "low", "close", "volume", "trades"]


def closed_bars(records: DataFrame) -> DataFrame:
    """Final bars of live records: per bar the closed update with the latest event time, then greatest close."""
    closed = decoded_records(records).where(F.col("is_closed"))
    key = ["symbol", "interval", "open_time"]
    rest = [c for c in BAR_COLUMNS if c not in key]
    best = closed.groupBy(*key).agg(F.max(F.struct("event_time", "close", *[c for c in rest if c != "close"])).alias("_b"))
    return best.select(*key, *[F.col(f"_b.{c}").alias(c) for c in rest]).select(*BAR_COLUMNS)
