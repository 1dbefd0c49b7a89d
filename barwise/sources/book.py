"""Order-book snapshots: JSON [price, quantity] sides exploded into typed levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barwise.sources.tables import read_table

SIDES = ("bid", "ask")


def read_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored order-book snapshots."""
    return read_table(spark, data_dir, "book_snapshots")


def raw_levels(book: DataFrame) -> DataFrame:
    """One row per listed level and side, prices kept as text; invalid or empty sides give none."""
    sides = F.array(*[F.struct(F.lit(s).alias("side"),
                               F.from_json(F.col(f"{s}s"), "array<array<string>>").alias("levels"))
                      for s in SIDES])
    x = book.select("snapshot_id", "symbol", "snapshot_time", F.explode(sides).alias("_s"))
    x = x.select("snapshot_id", "symbol", "snapshot_time", "_s.side", F.explode("_s.levels").alias("_l"))
    return x.select("snapshot_id", "symbol", "snapshot_time", "side",
                    F.get("_l", 0).alias("price_text"), F.get("_l", 1).try_cast("double").alias("quantity"))


def book_levels(book: DataFrame) -> DataFrame:
    """Distinct price levels per snapshot and side with summed quantity and a 1-based rank.

    Bids rank highest first, asks lowest first. A snapshot holds a bounded number of
    levels, so the ranking window per snapshot stays small.
    """
    x = raw_levels(book).withColumn("price", F.col("price_text").try_cast("double")).where(F.col("price").isNotNull())
    agg = x.groupBy("snapshot_id", "symbol", "snapshot_time", "side", "price").agg(
        F.sum("quantity").alias("quantity"))
    rank_price = F.when(F.col("side") == "bid", -F.col("price")).otherwise(F.col("price"))
    w = Window.partitionBy("snapshot_id", "side").orderBy(rank_price)
    return agg.withColumn("level", F.row_number().over(w).cast("int"))
