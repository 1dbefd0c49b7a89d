"""Checks of downloaded history: good bars are stored, all other rows set aside with their reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barwise.schemas import SERIES
from barwise.session import run_dir
from barwise.sources.history import PRICE_COLUMNS, read_all_history
from barwise.sources.tables import read_written

STATUSES = ("header", "incomplete", "invalid", "repeated", "good")


def checked_rows(raw: DataFrame) -> DataFrame:
    """History rows with their ``status``, and for good bars whether other valid rows of the bar differ (``conflict``).

    A status is the first that fits: header (no value at all), incomplete (a value is missing or not a number), invalid
    (prices not above 0 or outside low and high, or a negative volume), good, or repeated. Of valid rows that share a bar,
    the one with the greatest close, then volume, is good.
    """
    rows = raw.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in PRICE_COLUMNS})
    values = ["timestamp", *PRICE_COLUMNS]
    missing = sum((F.col(c).isNull().cast("int") for c in values), F.lit(0))
    prices = PRICE_COLUMNS[:4]
    wrong = (F.least(*prices) <= 0) | (F.col("volume") < 0) | (F.col("high") < F.greatest(*prices)) | (F.col("low") > F.least(*prices))
    rows = rows.withColumn("status", F.when(missing == len(values), "header").when(missing > 0, "incomplete").when(wrong, "invalid"))
    bar = Window.partitionBy(*SERIES, "timestamp")
    first = bar.orderBy(*[F.desc(c) for c in ("close", "volume", "open", "high", "low", "file_path")])
    all_values = F.struct(*PRICE_COLUMNS)
    valid = rows.where("status IS NULL").withColumns({
        "status": F.when(F.row_number().over(first) == 1, "good").otherwise("repeated"),
        "conflict": F.min(all_values).over(bar) != F.max(all_values).over(bar)})
    return valid.unionByName(rows.where("status IS NOT NULL").withColumn("conflict", F.lit(False)))


def history_quarantine(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store all history rows by status, and count them per series.

    The folder ``status=good`` of the stored table holds the bars to use, the other folders are the quarantine.
    """
    target = table or run_dir(spark, "checked_history")
    checked_rows(read_all_history(spark, data_dir)).write.partitionBy("status").parquet(target)
    stored = read_written(spark, target)
    return stored.groupBy(*SERIES).agg(
        F.count("*").alias("total_rows"), *[F.count_if(F.col("status") == s).alias(f"{s}_rows") for s in STATUSES],
        F.count_if((F.col("status") == "good") & F.col("conflict")).alias("conflicting_bars"))


# DuckDB SQL over the views ``bar_history`` and ``coarse_bar_history``.
_VALUES = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in PRICE_COLUMNS)

HISTORY_QUARANTINE_SQL = f"""WITH r AS (
  SELECT symbol, "interval", "timestamp", {_VALUES} FROM bar_history
  UNION ALL SELECT symbol, "interval", "timestamp", {_VALUES} FROM coarse_bar_history),
s AS (SELECT *, CASE
    WHEN coalesce("timestamp", open, high, low, close, volume) IS NULL THEN 'header'
    WHEN "timestamp" IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'incomplete'
    WHEN least(open, high, low, close) <= 0 OR volume < 0 OR high < greatest(open, low, close) OR low > least(open, high, close) THEN 'invalid'
    ELSE 'valid' END AS status FROM r),
b AS (SELECT symbol, "interval", "timestamp", count(DISTINCT (open, high, low, close, volume)) > 1 AS conflict
  FROM s WHERE status = 'valid' GROUP BY ALL),
g AS (SELECT symbol, "interval", count(*) AS good, count_if(conflict) AS conflicting FROM b GROUP BY ALL)
SELECT s.symbol, s."interval", count(*) AS total_rows, count_if(status = 'header') AS header_rows,
  count_if(status = 'incomplete') AS incomplete_rows, count_if(status = 'invalid') AS invalid_rows,
  count_if(status = 'valid') - coalesce(any_value(good), 0) AS repeated_rows, coalesce(any_value(good), 0) AS good_rows,
  coalesce(any_value(conflicting), 0) AS conflicting_bars
FROM s LEFT JOIN g USING (symbol, "interval") GROUP BY s.symbol, s."interval\""""
