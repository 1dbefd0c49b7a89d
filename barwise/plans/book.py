"""Order-book queries: decoded levels, the best bids and depth aggregated into price steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barwise.operators.asof import asof_join
from barwise.session import run_dir
from barwise.sources.book import book_levels, raw_levels, read_book


def decode_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per snapshot, side and price, quantities at a repeated price summed."""
    lv = book_levels(read_book(spark, data_dir))
    return lv.select("snapshot_id", "symbol", "snapshot_time", "side", "level", "price", "quantity")


def top_bid_levels(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best bid levels of every snapshot, highest price first."""
    lv = book_levels(read_book(spark, data_dir))
    return (lv.where((F.col("side") == "bid") & (F.col("level") <= k))
            .select("snapshot_id", "symbol", "snapshot_time", "level", "price", "quantity"))


def aggregate_book_levels(spark: SparkSession, data_dir: str, step: float = 1.0) -> DataFrame:
    """Depth per price step: bids rounded down, asks up, prices read as exact decimals."""
    x = raw_levels(read_book(spark, data_dir))
    price = F.col("price_text").try_cast("decimal(38,18)")
    st = F.lit(str(step)).cast("decimal(38,18)")
    rest = F.pmod(price, st)  # a quotient would be rounded to a few decimals
    bucket = F.when((F.col("side") == "bid") | (rest == 0), price - rest).otherwise(price - rest + st)
    x = x.where(price.isNotNull()).withColumn("bucket", bucket.cast("double")).withColumn("_p", price)
    return x.groupBy("snapshot_id", "side", "bucket").agg(
        F.sum("quantity").alias("quantity"), F.count_distinct("_p").alias("levels"))


def book_feature_table(spark: SparkSession, data_dir: str, out: str | None = None, depth: int = 10, ahead_s: int = 60,
                       at_most_s: int = 300) -> DataFrame:
    """Spread, depth and imbalance of each book with the mid price a minute later, stored as a training table.

    The later price is that of the symbol's first snapshot ``ahead_s`` to ``at_most_s`` seconds on. Snapshots without a bid
    or an ask are left out, as are levels without a quantity.
    """
    levels = book_levels(read_book(spark, data_dir)).where(F.coalesce(F.col("quantity") > 0, F.lit(False)))
    best = Window.partitionBy("snapshot_id", "side").orderBy("level")
    near = levels.withColumn("place", F.row_number().over(best)).where(F.col("place") <= depth)
    bid, ask = F.col("side") == "bid", F.col("side") == "ask"
    books = near.groupBy("snapshot_id", "symbol", "snapshot_time").agg(
        F.max(F.when(bid, F.col("price"))).alias("bid"), F.min(F.when(ask, F.col("price"))).alias("ask"),
        F.sum(F.when(bid, F.col("quantity"))).alias("bid_depth"), F.sum(F.when(ask, F.col("quantity"))).alias("ask_depth"))
    books = books.where("bid IS NOT NULL AND ask IS NOT NULL").withColumns({
        "mid": (F.col("bid") + F.col("ask")) / 2, "spread": F.col("ask") - F.col("bid"), "micros": F.unix_micros("snapshot_time"),
        "imbalance": (F.col("bid_depth") - F.col("ask_depth")) / (F.col("bid_depth") + F.col("ask_depth"))})
    later = books.groupBy("symbol", F.col("micros").alias("later")).agg(F.min_by("mid", "snapshot_id").alias("later_mid"))
    # The first snapshot from a time on is the latest one when time runs backwards.
    found = asof_join(books, later, ["symbol"], -(F.col("micros") + ahead_s * 1_000_000), -F.col("later"), ["later", "later_mid"],
                      bucket_ms=6 * 3600 * 1_000_000)
    in_time = F.col("_match.later") - F.col("micros") <= at_most_s * 1_000_000
    target = out or run_dir(spark, "book_features")
    found.select("snapshot_id", "symbol", "snapshot_time", "mid", "spread", "bid_depth", "ask_depth", "imbalance",
                 F.when(in_time, F.col("_match.later_mid")).alias("future_mid")).write.parquet(target)
    return spark.read.parquet(target)


# DuckDB SQL (DuckDB) over the view ``book_snapshots``.
_LEVELS_SQL = """WITH s AS (
  SELECT snapshot_id, symbol, snapshot_time, 'bid' AS side, TRY_CAST(bids AS VARCHAR[][]) AS lv FROM book_snapshots
  UNION ALL
  SELECT snapshot_id, symbol, snapshot_time, 'ask' AS side, TRY_CAST(asks AS VARCHAR[][]) AS lv FROM book_snapshots),
e AS (SELECT snapshot_id, symbol, snapshot_time, side, unnest(lv) AS l FROM s WHERE lv IS NOT NULL),
r AS (SELECT snapshot_id, symbol, snapshot_time, side, l[1] AS price_text, TRY_CAST(l[2] AS DOUBLE) AS quantity FROM e),
g AS (SELECT snapshot_id, symbol, snapshot_time, side, TRY_CAST(price_text AS DOUBLE) AS price, sum(quantity) AS quantity
  FROM r WHERE TRY_CAST(price_text AS DOUBLE) IS NOT NULL GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_id, side
  ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) AS INTEGER) AS level FROM g)
"""

DECODE_ORDER_BOOK_SQL = _LEVELS_SQL + "SELECT snapshot_id, symbol, snapshot_time, side, level, price, quantity FROM k"

TOP_BID_LEVELS_SQL = _LEVELS_SQL + """SELECT snapshot_id, symbol, snapshot_time, level, price, quantity
FROM k WHERE side = 'bid' AND level <= 10"""

AGGREGATE_BOOK_LEVELS_SQL = _LEVELS_SQL + """, d AS (
  SELECT *, TRY_CAST(price_text AS DECIMAL(38, 18)) AS p FROM r WHERE TRY_CAST(price_text AS DECIMAL(38, 18)) IS NOT NULL)
SELECT snapshot_id, side, CAST(CASE WHEN side = 'bid' THEN floor(p / 1.0) ELSE ceil(p / 1.0) END * 1.0 AS DOUBLE) AS bucket,
  sum(quantity) AS quantity, count(DISTINCT p) AS levels FROM d GROUP BY ALL"""

BOOK_FEATURE_TABLE_SQL = _LEVELS_SQL + """, q AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, side ORDER BY level) AS place FROM k WHERE quantity > 0),
b AS (SELECT snapshot_id, symbol, snapshot_time, max(price) FILTER (side = 'bid') AS bid, min(price) FILTER (side = 'ask') AS ask,
    sum(quantity) FILTER (side = 'bid') AS bd, sum(quantity) FILTER (side = 'ask') AS ad
  FROM q WHERE place <= 10 GROUP BY ALL HAVING bid IS NOT NULL AND ask IS NOT NULL)
SELECT snapshot_id, symbol, snapshot_time, (bid + ask) / 2 AS mid, ask - bid AS spread, bd AS bid_depth, ad AS ask_depth,
  (bd - ad) / (bd + ad) AS imbalance,
  (SELECT arg_min((n.bid + n.ask) / 2, (n.snapshot_time, n.snapshot_id)) FROM b n WHERE n.symbol = b.symbol
     AND n.snapshot_time >= b.snapshot_time + INTERVAL 60 SECOND AND n.snapshot_time <= b.snapshot_time + INTERVAL 300 SECOND) AS future_mid
FROM b"""
