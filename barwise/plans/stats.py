"""Descriptive statistics of each series: means, label balance, correlation, histograms, box plots."""

from __future__ import annotations

from math import pi

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.functions.calendar import quarter_end_flag
from barwise.operators.series import CHUNK_ROWS, counts_below, join_small
from barwise.plans.common import ALL_CLEAN_BARS_SQL, CLEAN_BARS_SQL, positioned_bars
from barwise.plans.features import OHLCV, with_direction
from barwise.schemas import SERIES
from barwise.sources.history import clean_bars, load_all_clean_bars, load_clean_bars, read_history


def _means(df: DataFrame, by: list[str]) -> DataFrame:
    return df.groupBy(*by).agg(*[F.avg(c).alias(f"mean_{c}") for c in OHLCV])


def yearly_means(spark: SparkSession, data_dir: str, interval: str | None = None) -> DataFrame:
    """Mean open, high, low, close and volume per series and calendar year."""
    bars = load_all_clean_bars(spark, data_dir, interval=interval)
    return _means(bars.withColumn("year", F.year("open_time")), [*SERIES, "year"])


def quarter_end_means(spark: SparkSession, data_dir: str, interval: str | None = None) -> DataFrame:
    """Mean open, high, low, close and volume per series, split by quarter-end month."""
    bars = load_all_clean_bars(spark, data_dir, interval=interval)
    return _means(bars.withColumn("is_quarter_end", quarter_end_flag(F.col("open_time"))),
                  [*SERIES, "is_quarter_end"])


def class_balance(spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Counts and percentages of up (1) and not-up (0) direction labels per series."""
    labelled = with_direction(positioned_bars(spark, data_dir), chunk_rows).where(F.col("target").isNotNull())
    counts = labelled.groupBy(*SERIES, "target").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy(*SERIES).agg(F.sum("rows").alias("_total"))
    return (counts.join(totals, SERIES)
            .select(*SERIES, "target", "rows", (F.lit(100.0) * F.col("rows") / F.col("_total")).alias("percent")))


def correlation_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pearson correlation of each pair of price columns within each series, flagged above ``threshold``."""
    bars = load_clean_bars(spark, data_dir)
    pairs = [(a, b) for k, a in enumerate(OHLCV) for b in OHLCV[k + 1:]]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.stddev_pop(c).alias(f"_s_{c}") for c in OHLCV]
    aggs += [F.covar_pop(a, b).alias(f"_c_{a}_{b}") for a, b in pairs]
    stats = bars.groupBy(*SERIES).agg(*aggs)
    rows = []
    for a, b in pairs:
        corr = F.when((F.col("_n") >= 2) & (F.col(f"_s_{a}") != 0) & (F.col(f"_s_{b}") != 0),
                      F.col(f"_c_{a}_{b}") / (F.col(f"_s_{a}") * F.col(f"_s_{b}")))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
    out = stats.select(*SERIES, F.explode(F.array(*rows)).alias("_p")).select(*SERIES, "_p.*")
    return out.withColumn("high_corr", F.col("corr") > threshold)


def _long_values(bars: DataFrame) -> DataFrame:
    """One row per (series, column_name, value)."""
    return bars.select(*SERIES, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in OHLCV])).alias("_v")
    ).select(*SERIES, "_v.column_name", "_v.x")


def distribution(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of each price column per series between its min and max."""
    vals = _long_values(load_clean_bars(spark, data_dir))
    keys = [*SERIES, "column_name"]
    ranges = vals.groupBy(*keys).agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).when(F.col("x") == F.col("_hi"), F.lit(bins - 1)) \
        .otherwise(F.floor((F.col("x") - F.col("_lo")) / width).cast("int"))
    binned = join_small(vals, ranges, keys).withColumn("bin", b).withColumn("_w", width)
    return (binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"), F.first("_lo").alias("_lo"),
                                             F.first("_w").alias("_w"))
            .select(*keys, "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                    (F.col("_lo") + F.col("bin") * F.col("_w") + F.col("_w")).alias("upper"), "count"))


def distribution_density(spark: SparkSession, data_dir: str, bins: int = 20, cells: int = 16) -> DataFrame:
    """Gaussian kernel density of each price column per series, at the centres of the histogram's bins.

    The bandwidth is the sample deviation times n^(-1/5). Values are first counted in cells of a ``cells``-th of it, each
    of which then stands at its mean. That moves a density by less than 0.02 % of a kernel's peak, and each bin reads a
    small table of cells in place of all values. Columns with a single value have no density.
    """
    keys = [*SERIES, "column_name"]
    vals = _long_values(load_clean_bars(spark, data_dir))
    shape = vals.groupBy(*keys).agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n"), F.stddev_samp("x").alias("s"))
    shape = shape.where("hi > lo").withColumn("h", F.col("s") * F.pow("n", F.lit(-0.2)))
    cell = F.floor((F.col("x") - F.col("lo")) / F.col("h") * cells)
    held = join_small(vals, shape, keys).groupBy(*keys, "lo", "hi", "n", "h", cell.alias("cell")).agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"))
    centre = F.col("lo") + (F.col("bin") + 0.5) * (F.col("hi") - F.col("lo")) / bins
    at = held.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))).withColumn("x", centre)
    kernel = F.exp(-F.pow((F.col("x") - F.col("mean")) / F.col("h"), 2) / 2) / (F.col("h") * (2 * pi) ** 0.5)
    return at.groupBy(*keys, "bin", "x").agg((F.sum(F.col("count") * kernel) / F.max("n")).alias("density"))


def box_stats(spark: SparkSession, data_dir: str, task_values: int = 1 << 20) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts per series and column.

    Equal values are counted first. Each value's rank then comes from running counts over
    buckets of values, so no task has to hold all values of a series. Each step has one task for
    every ``task_values`` of them, as the compressed size of a shuffle says little about the memory that its rows need.
    """
    keys = [*SERIES, "column_name"]
    raw = read_history(spark, data_dir)
    parts = max(spark.sparkContext.defaultParallelism, raw.count() * len(OHLCV) // task_values)
    bars = clean_bars(raw.repartition(parts, *SERIES, "timestamp"))
    vals = _long_values(bars).repartition(parts, *keys, "x").groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("rows"))
    ranked = counts_below(vals, keys, "x", "rows", parts=parts)

    def at(rank):
        return F.max(F.when((F.col("below") <= rank) & (rank < F.col("below") + F.col("rows")), F.col("x")))

    shares = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    place = {name: (F.col("total") - 1) * share for name, share in shares.items()}
    q = ranked.groupBy(*keys, "total").agg(*[at(f(place[name])).alias(f"_{name}_{f.__name__}")
                                             for name in shares for f in (F.floor, F.ceil)])
    q = q.select(*keys, *[(F.col(f"_{name}_floor") + (F.col(f"_{name}_ceil") - F.col(f"_{name}_floor"))
                           * (place[name] - F.floor(place[name]))).alias(name) for name in shares])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    fenced = join_small(vals, q, keys)
    return fenced.groupBy(*keys, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("upper_whisker"),
        F.sum(F.when((F.col("x") < lo) | (F.col("x") > hi), F.col("rows")).otherwise(0)).alias("outliers"))


# DuckDB SQL (DuckDB) over the view ``bar_history``.
_MEANS = ", ".join(f"avg({c}) AS mean_{c}" for c in OHLCV)

YEARLY_MEANS_SQL = ALL_CLEAN_BARS_SQL + f"""SELECT symbol, "interval", year(open_time) AS year, {_MEANS}
FROM clean GROUP BY ALL"""

QUARTER_END_MEANS_SQL = ALL_CLEAN_BARS_SQL + f"""SELECT symbol, "interval",
  CASE WHEN month(open_time) % 3 = 0 THEN 1 ELSE 0 END AS is_quarter_end, {_MEANS}
FROM clean GROUP BY ALL"""

CLASS_BALANCE_SQL = CLEAN_BARS_SQL + """, l AS (
  SELECT symbol, "interval", CAST(lead(close) OVER (PARTITION BY symbol, "interval" ORDER BY i) > close AS INTEGER)
    AS target FROM pos)
SELECT symbol, "interval", target, count(*) AS rows,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY symbol, "interval") AS percent
FROM l WHERE target IS NOT NULL GROUP BY symbol, "interval", target"""

CORRELATION_MATRIX_SQL = CLEAN_BARS_SQL + " UNION ALL ".join(
    f"""SELECT symbol, "interval", '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN count(*) >= 2 AND stddev_pop({a}) <> 0 AND stddev_pop({b}) <> 0
       THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END AS corr,
  CASE WHEN count(*) >= 2 AND stddev_pop({a}) <> 0 AND stddev_pop({b}) <> 0
       THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) > 0.9 END AS high_corr
FROM clean GROUP BY symbol, "interval" """ for k, a in enumerate(OHLCV) for b in OHLCV[k + 1:])

_LONG_SQL = ", v AS (" + " UNION ALL ".join(
    f"""SELECT symbol, "interval", '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM clean""" for c in OHLCV) + ")"

DISTRIBUTION_SQL = CLEAN_BARS_SQL + _LONG_SQL + """, r AS (
  SELECT *, min(x) OVER g AS lo, max(x) OVER g AS hi FROM v WINDOW g AS (PARTITION BY symbol, "interval", column_name)),
b AS (SELECT *, (hi - lo) / 20 AS w, CASE WHEN hi = lo THEN 0 WHEN x = hi THEN 19
  ELSE CAST(floor((x - lo) / ((hi - lo) / 20)) AS INTEGER) END AS bin FROM r)
SELECT symbol, "interval", column_name, bin, any_value(lo) + bin * any_value(w) AS lower,
  any_value(lo) + bin * any_value(w) + any_value(w) AS upper, count(*) AS count
FROM b GROUP BY symbol, "interval", column_name, bin"""

DISTRIBUTION_DENSITY_SQL = CLEAN_BARS_SQL + _LONG_SQL + """, r AS (
  SELECT symbol, "interval", column_name, min(x) AS lo, max(x) AS hi, count(*) AS n,
    stddev_samp(x) * pow(count(*), -0.2) AS h FROM v GROUP BY ALL HAVING max(x) > min(x)),
b AS (SELECT r.*, CAST(bin AS INTEGER) AS bin, lo + (bin + 0.5) * (hi - lo) / 20 AS x FROM r, range(20) t(bin))
SELECT symbol, "interval", column_name, bin, b.x, sum(exp(-pow((b.x - v.x) / h, 2) / 2)) / (any_value(n * h) * sqrt(2 * pi())) AS density
FROM b JOIN v USING (symbol, "interval", column_name) GROUP BY symbol, "interval", column_name, bin, b.x"""

BOX_STATS_SQL = CLEAN_BARS_SQL + _LONG_SQL + """, q AS (
  SELECT symbol, "interval", column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT symbol, "interval", column_name, q1, median, q3, q3 - q1 AS iqr,
  min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (symbol, "interval", column_name) GROUP BY symbol, "interval", column_name, q1, median, q3"""
