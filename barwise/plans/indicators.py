"""Indicator queries: one row per clean bar with the indicator's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.operators import indicators as ind
from barwise.operators.recursive import Recursion, recursive_indicators
from barwise.operators.series import CHUNK_ROWS, rolling
from barwise.plans.common import CLEAN_BARS_SQL, positioned_bars
from barwise.schemas import BAR_KEY


def _windowed(spark, data_dir, build, before, cols, after=0, chunk_rows=CHUNK_ROWS) -> DataFrame:
    bars = positioned_bars(spark, data_dir)
    return rolling(bars, build, before=before, after=after, chunk_rows=chunk_rows).select(*BAR_KEY, *cols)


def moving_average(spark: SparkSession, data_dir: str, p: int = 14, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Trailing mean close over up to ``p`` rows (partial frames count)."""
    return _windowed(spark, data_dir, lambda w: ind.moving_average(w, p), p - 1, ["ma"], chunk_rows=chunk_rows)


def sma(spark: SparkSession, data_dir: str, p: int = 10, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Simple moving average of close, NULL until ``p`` earlier rows exist."""
    return _windowed(spark, data_dir, lambda w: ind.sma(w, p), p - 1, ["sma"], chunk_rows=chunk_rows)


def sma_standard(spark: SparkSession, data_dir: str, p: int = 3, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Simple moving average of close with the usual warm-up of ``p - 1`` rows."""
    return _windowed(spark, data_dir, lambda w: ind.sma(w, p, warmup=p - 1), p - 1, ["sma"],
                     chunk_rows=chunk_rows)


def rsi_simple(spark: SparkSession, data_dir: str, p: int = 14, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """RSI from summed gains and losses of the last ``p - 1`` close changes (0 with no losses)."""
    return _windowed(spark, data_dir, lambda w: ind.rsi_simple(w, p), p - 1, ["rsi"], chunk_rows=chunk_rows)


def ema_windowed(spark: SparkSession, data_dir: str, p: int = 10, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Exponential average restarted inside each ``p``-row frame."""
    return _windowed(spark, data_dir, lambda w: ind.ema_windowed(w, p), p - 1, ["ema"], chunk_rows=chunk_rows)


def bollinger_bands(spark: SparkSession, data_dir: str, p: int = 20, k: float = 2.0,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Mean of the last ``p`` closes plus and minus ``k`` sample standard deviations."""
    return _windowed(spark, data_dir, lambda w: ind.bollinger_bands(w, p, k), p - 1,
                     ["bb_mid", "bb_upper", "bb_lower"], chunk_rows=chunk_rows)


def volume_ma(spark: SparkSession, data_dir: str, p: int = 10, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Moving average of volume over ``p`` rows."""
    return _windowed(spark, data_dir, lambda w: ind.volume_ma(w, p), p - 1, ["vma"], chunk_rows=chunk_rows)


def vwma(spark: SparkSession, data_dir: str, p: int = 10, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Volume-weighted moving average of close over ``p`` rows."""
    return _windowed(spark, data_dir, lambda w: ind.vwma(w, p), p - 1, ["vwma"], chunk_rows=chunk_rows)


def volume_roc(spark: SparkSession, data_dir: str, p: int = 10, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rate of change of volume against ``p`` rows earlier, in percent."""
    return _windowed(spark, data_dir, lambda w: ind.volume_roc(w, p), p, ["vroc"], chunk_rows=chunk_rows)


def chaikin_money_flow(spark: SparkSession, data_dir: str, p: int = 20, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Chaikin money flow over ``p`` rows."""
    return _windowed(spark, data_dir, lambda w: ind.chaikin_money_flow(w, p), p - 1, ["cmf"],
                     chunk_rows=chunk_rows)


def on_balance_volume(spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """On-balance volume, a running total over each whole series."""
    bars = positioned_bars(spark, data_dir)
    return ind.on_balance_volume(bars, chunk_rows=chunk_rows).select(*BAR_KEY, "obv")


def volume_price_trend(spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Volume-price trend, a running sum over each whole series."""
    bars = positioned_bars(spark, data_dir)
    return ind.volume_price_trend(bars, chunk_rows=chunk_rows).select(*BAR_KEY, "vpt")


def indicator_bundle(spark: SparkSession, data_dir: str, p: int = 10, k: float = 2.0,
                     chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """All period-``p`` notebook indicators in one pass over one window."""
    return _windowed(spark, data_dir, lambda w: ind.notebook_bundle(w, p, k), p - 1,
                     ["ma", "sma", "rsi", "ema", "bb_upper", "bb_lower", "vwma"], chunk_rows=chunk_rows)


def ema_recursive(spark: SparkSession, data_dir: str, lengths=(3, 20, 50), chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Recursive EMAs of close over the whole history, seeded by the mean of the first p."""
    specs = [Recursion("ema", p, f"ema_{p}") for p in lengths]
    bars = positioned_bars(spark, data_dir).select(*BAR_KEY, "i", "close")
    return recursive_indicators(bars, specs, chunk_rows=chunk_rows).select(*BAR_KEY, *[s.name for s in specs])


def rsi_wilder(spark: SparkSession, data_dir: str, lengths=(3, 14), chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Wilder RSI with gains and losses smoothed over the whole history."""
    specs = [Recursion("rsi_wilder", p, f"rsi_{p}") for p in lengths]
    bars = positioned_bars(spark, data_dir).select(*BAR_KEY, "i", "close")
    return recursive_indicators(bars, specs, chunk_rows=chunk_rows).select(*BAR_KEY, *[s.name for s in specs])


def model_indicators(bars: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """ema_20, ema_50 and rsi_14 (the indicators the models use) added to positioned bars."""
    specs = [Recursion("ema", 20, "ema_20"), Recursion("ema", 50, "ema_50"),
             Recursion("rsi_wilder", 14, "rsi_14")]
    return recursive_indicators(bars, specs, chunk_rows=chunk_rows)


def lag_features(spark: SparkSession, data_dir: str, lags: int = 5, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Copies of ema_20, ema_50 and rsi_14 from one to ``lags`` rows back."""
    bars = positioned_bars(spark, data_dir).select(*BAR_KEY, "i", "close")
    feats = model_indicators(bars, chunk_rows)
    names = ["ema_20", "ema_50", "rsi_14"]
    out = rolling(feats, lambda w: {f"{f}_lag_{k}": F.lag(f, k).over(w) for f in names
                                    for k in range(1, lags + 1)}, before=lags, chunk_rows=chunk_rows)
    return out.select(*BAR_KEY, *[f"{f}_lag_{k}" for f in names for k in range(1, lags + 1)])


# DuckDB SQL (DuckDB) for the indicator queries, over the view ``bar_history``.
_W = 'OVER (PARTITION BY symbol, "interval" ORDER BY i ROWS BETWEEN {b} PRECEDING AND CURRENT ROW)'
_KEYS = 'symbol, "interval", open_time'

MOVING_AVERAGE_SQL = CLEAN_BARS_SQL + f"SELECT {_KEYS}, avg(close) {_W.format(b=13)} AS ma FROM pos"

SMA_SQL = CLEAN_BARS_SQL + f"""SELECT {_KEYS},
  CASE WHEN i >= 10 THEN avg(close) {_W.format(b=9)} END AS sma FROM pos"""

SMA_STANDARD_SQL = CLEAN_BARS_SQL + f"""SELECT {_KEYS},
  CASE WHEN i >= 2 THEN avg(close) {_W.format(b=2)} END AS sma FROM pos"""

RSI_SIMPLE_SQL = CLEAN_BARS_SQL + f""", d AS (
  SELECT *, close - lag(close) OVER (PARTITION BY symbol, "interval" ORDER BY i) AS dc FROM pos),
g AS (SELECT *, sum(greatest(dc, 0)) {_W.format(b=12)} AS gs, sum(greatest(-dc, 0)) {_W.format(b=12)} AS ls FROM d)
SELECT {_KEYS}, CASE WHEN i < 14 THEN NULL WHEN ls = 0 THEN 0.0 ELSE 100.0 * gs / (gs + ls) END AS rsi FROM g"""

EMA_WINDOWED_SQL = CLEAN_BARS_SQL + f""", f AS (SELECT *, list(close) {_W.format(b=9)} AS xs FROM pos)
SELECT {_KEYS}, CASE WHEN i >= 10 THEN
  list_reduce(xs[2:], lambda e, x: (2.0/11) * x + (1 - 2.0/11) * e, xs[1]) END AS ema FROM f"""

BOLLINGER_BANDS_SQL = CLEAN_BARS_SQL + f""", f AS (
  SELECT *, avg(close) {_W.format(b=19)} AS m, stddev_samp(close) {_W.format(b=19)} AS s FROM pos)
SELECT {_KEYS}, CASE WHEN i >= 20 THEN m END AS bb_mid, CASE WHEN i >= 20 THEN m + 2 * s END AS bb_upper,
  CASE WHEN i >= 20 THEN m - 2 * s END AS bb_lower FROM f"""

VOLUME_MA_SQL = CLEAN_BARS_SQL + f"""SELECT {_KEYS},
  CASE WHEN i >= 10 THEN avg(volume) {_W.format(b=9)} END AS vma FROM pos"""

VWMA_SQL = CLEAN_BARS_SQL + f""", f AS (
  SELECT *, sum(volume) {_W.format(b=9)} AS sv, sum(close * volume) {_W.format(b=9)} AS scv FROM pos)
SELECT {_KEYS}, CASE WHEN i >= 10 AND sv <> 0 THEN scv / sv END AS vwma FROM f"""

VOLUME_ROC_SQL = CLEAN_BARS_SQL + f""", f AS (
  SELECT *, lag(volume, 10) OVER (PARTITION BY symbol, "interval" ORDER BY i) AS pv FROM pos)
SELECT {_KEYS}, CASE WHEN i >= 10 AND pv <> 0 THEN 100.0 * (volume - pv) / pv END AS vroc FROM f"""

CHAIKIN_MONEY_FLOW_SQL = CLEAN_BARS_SQL + f""", m AS (
  SELECT *, CASE WHEN high = low THEN 0.0 ELSE ((close - low) - (high - close)) / (high - low) END AS mf FROM pos),
f AS (SELECT *, sum(mf * volume) {_W.format(b=19)} AS smv, sum(volume) {_W.format(b=19)} AS sv FROM m)
SELECT {_KEYS}, CASE WHEN i >= 19 AND sv <> 0 THEN smv / sv END AS cmf FROM f"""

ON_BALANCE_VOLUME_SQL = CLEAN_BARS_SQL + f""", d AS (
  SELECT *, CASE WHEN i = 0 THEN volume
    ELSE sign(close - lag(close) OVER (PARTITION BY symbol, "interval" ORDER BY i)) * volume END AS step FROM pos)
SELECT {_KEYS}, sum(step) OVER (PARTITION BY symbol, "interval" ORDER BY i
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv FROM d"""

VOLUME_PRICE_TREND_SQL = CLEAN_BARS_SQL + f""", d AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol, "interval" ORDER BY i) AS pc FROM pos),
s AS (SELECT *, CASE WHEN i = 0 OR pc = 0 THEN 0.0 ELSE volume * (close - pc) / pc END AS step FROM d)
SELECT {_KEYS}, sum(step) OVER (PARTITION BY symbol, "interval" ORDER BY i
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vpt FROM s"""

INDICATOR_BUNDLE_SQL = CLEAN_BARS_SQL + f""", d AS (
  SELECT *, close - lag(close) OVER (PARTITION BY symbol, "interval" ORDER BY i) AS dc FROM pos),
f AS (SELECT *, avg(close) {_W.format(b=9)} AS m, stddev_samp(close) {_W.format(b=9)} AS s,
  sum(greatest(dc, 0)) {_W.format(b=8)} AS gs, sum(greatest(-dc, 0)) {_W.format(b=8)} AS ls,
  list(close) {_W.format(b=9)} AS xs, sum(volume) {_W.format(b=9)} AS sv,
  sum(close * volume) {_W.format(b=9)} AS scv FROM d)
SELECT {_KEYS}, m AS ma, CASE WHEN i >= 10 THEN m END AS sma,
  CASE WHEN i < 10 THEN NULL WHEN ls = 0 THEN 0.0 ELSE 100.0 * gs / (gs + ls) END AS rsi,
  CASE WHEN i >= 10 THEN list_reduce(xs[2:], lambda e, x: (2.0/11) * x + (1 - 2.0/11) * e, xs[1]) END AS ema,
  CASE WHEN i >= 10 THEN m + 2 * s END AS bb_upper, CASE WHEN i >= 10 THEN m - 2 * s END AS bb_lower,
  CASE WHEN i >= 10 AND sv <> 0 THEN scv / sv END AS vwma FROM f"""

# Recursive EMAs and Wilder RSI written as a fold over each series' ordered closes.
EMA_RECURSIVE_SQL = CLEAN_BARS_SQL + """, l AS (
  SELECT symbol, "interval", list(close ORDER BY i) AS cs, list(open_time ORDER BY i) AS ts
  FROM pos GROUP BY ALL),
e AS (
  SELECT symbol, "interval", ts,
    [CASE WHEN len(cs) >= p THEN list_reduce(cs[p+1:], lambda acc, x: list_append(acc, (2.0/(p+1)) * x
        + (1 - 2.0/(p+1)) * acc[-1]), [list_sum(cs[1:p]) / p]) END for p in [3, 20, 50]] AS es, cs
  FROM l)
SELECT symbol, "interval", ts[k] AS open_time,
  CASE WHEN k >= 3 THEN es[1][k - 2] END AS ema_3,
  CASE WHEN k >= 20 THEN es[2][k - 19] END AS ema_20,
  CASE WHEN k >= 50 THEN es[3][k - 49] END AS ema_50
FROM e, range(1, len(ts) + 1) AS r(k)"""

_RECURSIVE_ROWS_SQL = """, l AS (
  SELECT symbol, "interval", list(close ORDER BY i) AS cs, list(open_time ORDER BY i) AS ts
  FROM pos GROUP BY ALL),
gl AS (
  SELECT *, [greatest(cs[j + 1] - cs[j], 0) FOR j IN range(1, len(cs))] AS gains,
            [greatest(cs[j] - cs[j + 1], 0) FOR j IN range(1, len(cs))] AS losses FROM l),
f AS (
  SELECT *,
    CASE WHEN len(cs) >= 20 THEN list_reduce(cs[21:], lambda acc, x: list_append(acc, (2.0/21) * x
        + (1 - 2.0/21) * acc[-1]), [list_sum(cs[1:20]) / 20]) END AS e20,
    CASE WHEN len(cs) >= 50 THEN list_reduce(cs[51:], lambda acc, x: list_append(acc, (2.0/51) * x
        + (1 - 2.0/51) * acc[-1]), [list_sum(cs[1:50]) / 50]) END AS e50,
    [list_reduce(gains[p+1:], lambda acc, x: list_append(acc, ((p - 1) * acc[-1] + x) / p),
        [list_sum(gains[1:p]) / p]) FOR p IN [3, 14]] AS gs,
    [list_reduce(losses[p+1:], lambda acc, x: list_append(acc, ((p - 1) * acc[-1] + x) / p),
        [list_sum(losses[1:p]) / p]) FOR p IN [3, 14]] AS ls
  FROM gl),
rows AS (
  SELECT symbol, "interval", ts[k] AS open_time, k - 1 AS i,
    CASE WHEN k >= 20 THEN e20[k - 19] END AS ema_20,
    CASE WHEN k >= 50 THEN e50[k - 49] END AS ema_50,
    CASE WHEN k >= 4 AND gs[1][k - 3] + ls[1][k - 3] <> 0
         THEN 100.0 * gs[1][k - 3] / (gs[1][k - 3] + ls[1][k - 3]) END AS rsi_3,
    CASE WHEN k >= 15 AND gs[2][k - 14] + ls[2][k - 14] <> 0
         THEN 100.0 * gs[2][k - 14] / (gs[2][k - 14] + ls[2][k - 14]) END AS rsi_14
  FROM f, range(1, len(ts) + 1) AS r(k))
"""

RSI_WILDER_SQL = CLEAN_BARS_SQL + _RECURSIVE_ROWS_SQL + f"SELECT {_KEYS}, rsi_3, rsi_14 FROM rows"

LAG_FEATURES_SQL = CLEAN_BARS_SQL + _RECURSIVE_ROWS_SQL + f"SELECT {_KEYS}, " + ", ".join(
    f'lag({f}, {k}) OVER (PARTITION BY symbol, "interval" ORDER BY i) AS {f}_lag_{k}'
    for f in ("ema_20", "ema_50", "rsi_14") for k in range(1, 6)) + " FROM rows"
