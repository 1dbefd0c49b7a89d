"""Queries over the broker records: decoding, quarantine and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.functions.text import lower_simple
from barwise.session import run_dir
from barwise.sources import records as rec


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live records decoded into typed kline updates with their transport metadata."""
    return rec.decoded_records(rec.read_records(spark, data_dir))


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exchange envelopes lifted to typed kline fields, one row per envelope record."""
    x = rec.envelope_rows(rec.read_records(spark, data_dir))
    return x.select("partition", "offset", "stream", "symbol", "interval", "open_time", "close_time",
                    "event_time", "event_type", "is_closed", "open", "high", "low", "close", "volume",
                    "quote_volume", "taker_buy_volume", "taker_buy_quote_volume", "trades", "first_trade_id",
                    "last_trade_id", "ignore")


def decode_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill records decoded from exchange kline arrays into typed historical bars."""
    x = rec.history_array_rows(rec.read_records(spark, data_dir))
    return x.select("topic", "partition", "offset", "symbol", "interval", "open_time", "open", "high", "low",
                    "close", "volume", "close_time", "quote_volume", "trades", "taker_buy_volume",
                    "taker_buy_quote_volume", "ignore", "date_text")


def undecodable_records(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Put live records that cannot become updates into a quarantine table, with the reason, and return that table.

    The reason is 'not_json' or 'missing_field'.
    """
    target = table or run_dir(spark, "quarantine")
    rec.rejected_records(rec.read_records(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def route_topic(spark: SparkSession, data_dir: str, prefix: str = "", fixed_topic: str | None = None) -> DataFrame:
    """Destination topic of each decoded update: the fixed topic, else prefix + symbol_interval."""
    updates = rec.decoded_records(rec.read_records(spark, data_dir))
    derived = F.concat(F.lit(prefix), lower_simple("symbol"), F.lit("_"), lower_simple("interval"))
    topic = F.lit(fixed_topic) if fixed_topic is not None else derived
    return updates.select("partition", "offset", topic.alias("topic_out"))


def route_partition(spark: SparkSession, data_dir: str, n: int = 3, sep: str = "|", unit_ms: int = 1) -> DataFrame:
    """Partition of each keyed record: its key's leading timestamp / unit, modulo ``n``."""
    records = rec.read_records(spark, data_dir).where(F.col("key").isNotNull())
    t = F.split_part(F.col("key").cast("string"), F.lit(sep), F.lit(1)).try_cast("bigint")
    keyed = records.select("topic", "partition", "offset", (t - F.pmod(t, F.lit(unit_ms))).alias("start"))
    # Whole-number division: as doubles, times beyond 2^53 would be rounded.
    return keyed.selectExpr("topic", "partition", "offset", f"CAST(pmod(start DIV {unit_ms}, {n}) AS INT) AS partition_out")


# DuckDB SQL (DuckDB) over the view ``kline_records``.
_FLAT = {name: flat for name, flat, _env, _kind in rec.UPDATE_FIELDS}
_ENV = {name: env for name, _flat, env, _kind in rec.UPDATE_FIELDS}
_KIND = {name: kind for name, _flat, _env, kind in rec.UPDATE_FIELDS}
_DUCK_TYPE = {"string": "VARCHAR", "double": "DOUBLE", "bigint": "BIGINT", "boolean": "BOOLEAN", "ms": "BIGINT"}


def _duck_field(name: str, src: str) -> str:
    kind = _KIND[name]
    val = f"TRY_CAST(json_extract_string(j, '{src}') AS {_DUCK_TYPE[kind]})"
    return f"epoch_ms({val})" if kind == "ms" else val


def _env_path(name: str) -> str:
    env = _ENV[name]
    return "$." + env if env.startswith("data.") else "$.data.k." + env


_UPDATES_SQL = """WITH r AS (
  SELECT *, decode("value") AS txt, TRY_CAST(decode("value") AS JSON) AS j
  FROM kline_records WHERE topic = 'raw_data'),
o AS (SELECT *, j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_obj,
  j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.data.k') = 'OBJECT' AS is_env FROM r),
u AS (SELECT *, """ + ",\n  ".join(
    (f"CASE WHEN is_env THEN coalesce({_duck_field(n, _env_path(n))}, {_duck_field(n, '$.data.s')}) "
     f"ELSE {_duck_field(n, '$.' + _FLAT[n])} END AS {n}") if n == "symbol" else
    f"CASE WHEN is_env THEN {_duck_field(n, _env_path(n))} ELSE {_duck_field(n, '$.' + _FLAT[n])} END AS \"{n}\""
    for n in rec.UPDATE_COLUMNS) + """ FROM o),
d AS (SELECT *, is_obj AND symbol IS NOT NULL AND "interval" IS NOT NULL AND open_time IS NOT NULL
  AND close IS NOT NULL AS decodable FROM u)
"""

DECODE_RECORDS_SQL = _UPDATES_SQL + "SELECT " + ", ".join(f'"{c}"' for c in rec.UPDATE_COLUMNS) + \
    """, topic, "partition", "offset", "timestamp" AS broker_time FROM d WHERE decodable"""

UNDECODABLE_RECORDS_SQL = _UPDATES_SQL + """SELECT "partition", "offset", "timestamp" AS broker_time,
  CASE WHEN NOT is_obj THEN 'not_json' ELSE 'missing_field' END AS reason, txt AS "value"
FROM d WHERE NOT decodable"""

ROUTE_TOPIC_SQL = _UPDATES_SQL + """SELECT "partition", "offset", lower(symbol) || '_' || lower("interval") AS topic_out
FROM d WHERE decodable"""

DECODE_ENVELOPE_SQL = _UPDATES_SQL + "SELECT \"partition\", \"offset\", json_extract_string(j, '$.stream') AS stream, " + \
    ", ".join(f'{_duck_field(n, _env_path(n))} AS "{n}"' for n in [
        "symbol", "interval", "open_time", "close_time", "event_time", "event_type", "is_closed", "open", "high",
        "low", "close", "volume", "quote_volume", "taker_buy_volume", "taker_buy_quote_volume", "trades",
        "first_trade_id", "last_trade_id", "ignore"]) + " FROM d WHERE is_env"

_HIST_TYPES = [("open_time", "ms"), ("open", "DOUBLE"), ("high", "DOUBLE"), ("low", "DOUBLE"), ("close", "DOUBLE"),
               ("volume", "DOUBLE"), ("close_time", "ms"), ("quote_volume", "DOUBLE"), ("trades", "BIGINT"),
               ("taker_buy_volume", "DOUBLE"), ("taker_buy_quote_volume", "DOUBLE"), ("ignore", "VARCHAR")]

DECODE_HISTORY_ROWS_SQL = """WITH r AS (
  SELECT *, TRY_CAST(decode("value") AS JSON) AS j, split_part(decode("key"), '|', 2) AS tag
  FROM kline_records WHERE topic <> 'raw_data'),
a AS (SELECT * FROM r WHERE j IS NOT NULL AND json_type(j) = 'ARRAY' AND json_array_length(j) IN (12, 13))
SELECT topic, "partition", "offset", split_part(tag, '_', 1) AS symbol, nullif(split_part(tag, '_', 2), '') AS "interval", """ + \
    ", ".join((f"epoch_ms(TRY_CAST(json_extract_string(j, '$[{k}]') AS BIGINT)) AS {n}" if t == "ms" else
               f"TRY_CAST(json_extract_string(j, '$[{k}]') AS {t}) AS \"{n}\"") for k, (n, t) in enumerate(_HIST_TYPES)) + \
    ", json_extract_string(j, '$[12]') AS date_text FROM a"

ROUTE_PARTITION_SQL = """SELECT topic, "partition", "offset",
  CAST((TRY_CAST(split_part(decode("key"), '|', 1) AS BIGINT) % 3 + 3) % 3 AS INTEGER) AS partition_out
FROM kline_records WHERE "key" IS NOT NULL"""
