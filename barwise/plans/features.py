"""Per-bar features, labels, sequences, scaling, splits and interval alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barwise.functions.calendar import calendar_parts, quarter_end_flag
from barwise.functions.intervals import INTERVAL_MS, bucket_start_ms, interval_ms
from barwise.operators.asof import asof_join
from barwise.operators.series import BUCKET_ROWS, CHUNK_ROWS, rolling
from barwise.plans.common import CLEAN_BARS_SQL, positioned_bars
from barwise.schemas import BAR_KEY, SERIES
from barwise.sources.history import load_clean_bars

STEP_HORIZONS = (1, 2, 3, 4, 5, 10, 15, 20)
OHLC = ["open", "high", "low", "close"]
OHLCV = ["open", "high", "low", "close", "volume"]


def step_ahead_labels(spark: SparkSession, data_dir: str, horizons=STEP_HORIZONS,
                      chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Close ``k`` rows ahead in the same series for each horizon ``k``."""
    bars = positioned_bars(spark, data_dir)
    names = [f"step_{k}_close" for k in horizons]
    out = rolling(bars, lambda w: {f"step_{k}_close": F.lead("close", k).over(w) for k in horizons},
                  before=0, after=max(horizons), chunk_rows=chunk_rows)
    return out.select(*BAR_KEY, *names)


def direction_label(spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """1 if the next bar of the series closes strictly higher, else 0; NULL for the last bar."""
    bars = positioned_bars(spark, data_dir)
    return with_direction(bars, chunk_rows).select(*BAR_KEY, "target")


def with_direction(bars: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``target`` (next close strictly higher) to positioned bars."""
    def build(w):
        nxt = F.lead("close", 1).over(w)
        return {"target": F.when(nxt.isNotNull(), (nxt > F.col("close")).cast("int"))}
    return rolling(bars, build, before=0, after=1, chunk_rows=chunk_rows)


def sliding_sequences(spark: SparkSession, data_dir: str, length: int = 100,
                      chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """For each bar with ``length`` predecessors, their [open, high, low, close], oldest first."""
    bars = positioned_bars(spark, data_dir)
    frame = lambda w: {"window": F.collect_list(F.array(*OHLC)).over(w.rowsBetween(-length, -1))}
    out = rolling(bars.where(F.lit(True)), frame, before=length, chunk_rows=chunk_rows)
    return out.where(F.col("i") >= length).select(*BAR_KEY, "window")


def labelled_sequences(spark: SparkSession, data_dir: str, length: int = 100, train_share: float = 0.8,
                       chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Min-max scaled windows labelled with the bar's unscaled close.

    Scalers use each series' training rows only (the first ``train_share`` of it).
    """
    bars = positioned_bars(spark, data_dir, with_length=True)
    bars = bars.withColumn("is_train", F.col("i") < F.floor(F.col("n") * train_share))
    stats = bars.groupBy(*SERIES).agg(
        *[F.min(F.when(F.col("is_train"), F.col(c))).alias(f"_min_{c}") for c in OHLC],
        *[F.max(F.when(F.col("is_train"), F.col(c))).alias(f"_max_{c}") for c in OHLC])
    scaled = bars.join(stats, SERIES).withColumns({
        f"_s_{c}": F.when(F.col(f"_max_{c}") == F.col(f"_min_{c}"), F.lit(0.0))
        .otherwise((F.col(c) - F.col(f"_min_{c}")) / (F.col(f"_max_{c}") - F.col(f"_min_{c}")))
        for c in OHLC})
    frame = lambda w: {"window": F.collect_list(F.array(*[f"_s_{c}" for c in OHLC]))
                       .over(w.rowsBetween(-length, -1))}
    out = rolling(scaled, frame, before=length, chunk_rows=chunk_rows)
    return (out.where(F.col("i") >= length)
            .select(*BAR_KEY, "window", F.col("close").alias("label"), "is_train"))


def split_chronological(spark: SparkSession, data_dir: str, train_share: float = 0.8) -> DataFrame:
    """'train' for the first ``train_share`` of each series' bars, 'validation' for the rest."""
    bars = positioned_bars(spark, data_dir, with_length=True)
    return bars.select(*BAR_KEY, chronological_split(train_share).alias("split"))


def chronological_split(train_share: float = 0.8):
    """'train' if ``i < floor(train_share * n)``, else 'validation'."""
    return F.when(F.col("i") < F.floor(F.col("n") * train_share), "train").otherwise("validation")


def random_draw(seed: int):
    """A uniform number in [0, 1) fixed by the seed and the bar key alone."""
    h = F.xxhash64(F.lit(seed), F.col("symbol"), F.col("interval"), F.unix_millis(F.col("open_time")))
    return F.pmod(h, F.lit(1 << 52)) / float(1 << 52)


def split_random(spark: SparkSession, data_dir: str, seed: int = 42, share: float = 0.2) -> DataFrame:
    """Hold out about ``share`` of the bars, reproducibly from the seed and bar key."""
    bars = load_clean_bars(spark, data_dir)
    return bars.select(*BAR_KEY, F.when(random_draw(seed) < share, "test").otherwise("train").alias("split"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of the open time, the quarter-end-month flag and two price spreads."""
    bars = load_clean_bars(spark, data_dir)
    t = F.col("open_time")
    return bars.select(
        *BAR_KEY, *calendar_parts(t).values(),
        F.to_date(t).alias("date"), F.dayofweek(t).alias("week_day"), F.dayofmonth(t).alias("month_day"),
        F.dayofyear(t).alias("year_day"), quarter_end_flag(t).alias("is_quarter_end"),
        (F.col("open") - F.col("close")).alias("open_close"), (F.col("low") - F.col("high")).alias("low_high"))


def date_string_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open time as 'DD/MM/YYYY/HH/MM/SS' and its six fields as integers."""
    bars = load_clean_bars(spark, data_dir)
    s = F.date_format("open_time", "dd/MM/yyyy/HH/mm/ss")
    parts = F.split(s, "/")
    names = ["day", "month", "year", "hour", "minute", "second"]
    return bars.select(*BAR_KEY, s.alias("date_string"),
                       *[F.get(parts, k).try_cast("int").alias(n) for k, n in enumerate(names)])


def prepare_history(spark: SparkSession, data_dir: str, interval: str = "1h") -> DataFrame:
    """One interval's bars with columns prefixed by the interval, ready to join to another."""
    bars = load_clean_bars(spark, data_dir, extra=("close_time", "quote_asset_volume", "number_of_trades",
                                                    "taker_buy_base_asset_volume",
                                                    "taker_buy_quote_asset_volume"), interval=interval)
    pre = f"{interval}_"
    close_ts = F.timestamp_millis("close_time")
    cols = [F.col("symbol"), F.col("open_time").alias(pre + "open_time"),
            F.date_format(close_ts, "yyyy-MM-dd HH:mm:ss").alias(pre + "close_time")]
    cols += [F.col(c).alias(pre + c) for c in ["open", "high", "low", "close", "volume", "quote_asset_volume",
                                                "number_of_trades", "taker_buy_base_asset_volume",
                                                "taker_buy_quote_asset_volume"]]
    for name, t in (("open_time", F.col("open_time")), ("close_time", close_ts)):
        cols += [F.dayofmonth(t).alias(f"{pre}{name}_day"), F.month(t).alias(f"{pre}{name}_month"),
                 F.year(t).alias(f"{pre}{name}_year"), F.hour(t).alias(f"{pre}{name}_hour"),
                 F.minute(t).alias(f"{pre}{name}_minute")]
    return bars.select(*cols)


def series_slice(spark: SparkSession, data_dir: str, start: int = 20, end: int = 100) -> DataFrame:
    """Rows ``start`` to ``end - 1`` of each series by open time."""
    bars = positioned_bars(spark, data_dir)
    return (bars.where((F.col("i") >= start) & (F.col("i") < end))
            .select(*BAR_KEY, F.col("i").cast("bigint").alias("position"), "close", "volume"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last bar, bars present, bars expected at the interval length, and bars missing."""
    bars = load_clean_bars(spark, data_dir)
    from barwise.functions.intervals import interval_ms_col
    agg = bars.groupBy(*SERIES).agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
                                    F.count(F.lit(1)).alias("bars"))
    length = interval_ms_col(F.col("interval"))
    expected = (F.floor((F.col("_last") - F.col("_first")) / length) + 1).cast("bigint")
    return agg.select(*SERIES, F.timestamp_millis("_first").alias("first_open_time"),
                      F.timestamp_millis("_last").alias("last_open_time"), "bars",
                      expected.alias("expected_bars"), (expected - F.col("bars")).alias("missing_bars"))


def resample_bars(spark: SparkSession, data_dir: str, source: str = "1s", target: str = "1m") -> DataFrame:
    """Coarser bars from finer ones: first open, max high, min low, last close, summed volumes."""
    bars = load_clean_bars(spark, data_dir, extra=("quote_asset_volume", "number_of_trades"), interval=source)
    length = interval_ms(target)
    b = bars.withColumn("_start", bucket_start_ms(F.col("timestamp"), length))
    return (b.groupBy("symbol", "_start").agg(
        F.min_by("open", "timestamp").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"), F.sum("volume").alias("volume"),
        F.sum("quote_asset_volume").alias("quote_volume"),
        F.sum(F.coalesce(F.col("number_of_trades"), F.lit(0))).cast("bigint").alias("trades"),
        F.count(F.lit(1)).alias("source_bars"))
        .select("symbol", F.lit(target).alias("interval"), F.timestamp_millis("_start").alias("open_time"),
                "open", "high", "low", "close", "volume", "quote_volume", "trades", "source_bars"))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close and volume scaled to [0, 1] by each series' min and max."""
    bars = load_clean_bars(spark, data_dir)
    stats = bars.groupBy(*SERIES).agg(*[F.min(c).alias(f"_min_{c}") for c in OHLCV],
                                      *[F.max(c).alias(f"_max_{c}") for c in OHLCV])
    return bars.join(stats, SERIES).select(*BAR_KEY, *[
        F.when(F.col(f"_max_{c}") == F.col(f"_min_{c}"), F.lit(0.0))
        .otherwise((F.col(c) - F.col(f"_min_{c}")) / (F.col(f"_max_{c}") - F.col(f"_min_{c}")))
        .alias(f"{c}_scaled") for c in OHLCV])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close and volume as z-scores with each series' population deviation."""
    bars = load_clean_bars(spark, data_dir)
    stats = bars.groupBy(*SERIES).agg(*[F.avg(c).alias(f"_m_{c}") for c in OHLCV],
                                      *[F.stddev_pop(c).alias(f"_s_{c}") for c in OHLCV])
    return bars.join(stats, SERIES).select(*BAR_KEY, *[
        F.when(F.col(f"_s_{c}") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        .alias(f"{c}_z") for c in OHLCV])


COARSE_COLUMNS = ["open", "high", "low", "close", "volume"]


def combine_intervals(spark: SparkSession, data_dir: str, fine: str = "1m", coarse: str = "1h") -> DataFrame:
    """Each fine bar with the coarse bar of the same symbol that contains it."""
    raw = load_clean_bars(spark, data_dir)
    fine_bars = raw.where(F.col("interval") == fine)
    length = interval_ms(coarse)
    coarse_bars = raw.where(F.col("interval") == coarse).select(
        "symbol", F.col("timestamp").alias("_cstart"), *[F.col(c).alias(f"coarse_{c}") for c in COARSE_COLUMNS])
    f = fine_bars.withColumn("_cstart", bucket_start_ms(F.col("timestamp"), length))
    return (f.join(coarse_bars, ["symbol", "_cstart"], "left")
            .select(*BAR_KEY, F.timestamp_millis("_cstart").alias("coarse_open_time"),
                    *[f"coarse_{c}" for c in COARSE_COLUMNS]))


def asof_interval_join(spark: SparkSession, data_dir: str, fine: str = "1m", coarse: str = "1h",
                       bucket_bars: int = BUCKET_ROWS) -> DataFrame:
    """Each fine bar with the latest coarse bar of its symbol closed by the fine bar's close.

    A task takes a time range of ``bucket_bars`` fine intervals, and so at most as many fine bars of a symbol.
    """
    raw = load_clean_bars(spark, data_dir)
    fine_bars = raw.where(F.col("interval") == fine).select(*BAR_KEY, "timestamp")
    coarse_bars = raw.where(F.col("interval") == coarse).select(
        "symbol", F.col("open_time").alias("coarse_open_time"), "timestamp",
        *[F.col(c).alias(f"coarse_{c}") for c in COARSE_COLUMNS])
    fine_close = F.col("timestamp") + F.lit(interval_ms(fine) - 1)
    coarse_close = F.col("timestamp") + F.lit(interval_ms(coarse) - 1)
    joined = asof_join(fine_bars, coarse_bars, ["symbol"], fine_close, coarse_close,
                       ["coarse_open_time", *[f"coarse_{c}" for c in COARSE_COLUMNS]],
                       bucket_ms=interval_ms(fine) * bucket_bars)
    return joined.select(*BAR_KEY, "_match.coarse_open_time",
                         *[F.col(f"_match.coarse_{c}").alias(f"coarse_{c}") for c in COARSE_COLUMNS])


# DuckDB SQL (DuckDB) over the view ``bar_history``.
_K = 'symbol, "interval", open_time'

STEP_AHEAD_LABELS_SQL = CLEAN_BARS_SQL + f"SELECT {_K}, " + ", ".join(
    f'lead(close, {k}) OVER (PARTITION BY symbol, "interval" ORDER BY i) AS step_{k}_close'
    for k in STEP_HORIZONS) + " FROM pos"

DIRECTION_LABEL_SQL = CLEAN_BARS_SQL + f"""SELECT {_K},
  CAST(lead(close) OVER (PARTITION BY symbol, "interval" ORDER BY i) > close AS INTEGER) AS target FROM pos"""

SLIDING_SEQUENCES_SQL = CLEAN_BARS_SQL + f"""SELECT {_K}, "window" FROM (SELECT {_K}, i,
  list([open, high, low, close]) OVER (PARTITION BY symbol, "interval" ORDER BY i
    ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS "window" FROM pos) WHERE i >= 100"""

LABELLED_SEQUENCES_SQL = CLEAN_BARS_SQL + f""", t AS (SELECT *, i < floor(0.8 * n) AS is_train FROM pos),
m AS (SELECT symbol, "interval",
  min(open) FILTER (is_train) AS mio, max(open) FILTER (is_train) AS mao,
  min(high) FILTER (is_train) AS mih, max(high) FILTER (is_train) AS mah,
  min(low) FILTER (is_train) AS mil, max(low) FILTER (is_train) AS mal,
  min(close) FILTER (is_train) AS mic, max(close) FILTER (is_train) AS mac FROM t GROUP BY ALL),
s AS (SELECT t.*,
  CASE WHEN mao = mio THEN 0.0 ELSE (open - mio) / (mao - mio) END AS so,
  CASE WHEN mah = mih THEN 0.0 ELSE (high - mih) / (mah - mih) END AS sh,
  CASE WHEN mal = mil THEN 0.0 ELSE (low - mil) / (mal - mil) END AS sl,
  CASE WHEN mac = mic THEN 0.0 ELSE (close - mic) / (mac - mic) END AS sc
  FROM t JOIN m USING (symbol, "interval"))
SELECT {_K}, "window", label, is_train FROM (SELECT {_K}, i, close AS label, is_train,
  list([so, sh, sl, sc]) OVER (PARTITION BY symbol, "interval" ORDER BY i
    ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS "window" FROM s) WHERE i >= 100"""

SPLIT_CHRONOLOGICAL_SQL = CLEAN_BARS_SQL + f"""SELECT {_K},
  CASE WHEN i < floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split FROM pos"""

CALENDAR_FEATURES_SQL = CLEAN_BARS_SQL + f"""SELECT {_K}, month(open_time) AS month, year(open_time) AS year,
  hour(open_time) AS hour, minute(open_time) AS minute, second(open_time) AS second,
  CAST(open_time AS DATE) AS date, dayofweek(open_time) + 1 AS week_day, dayofmonth(open_time) AS month_day,
  dayofyear(open_time) AS year_day, CASE WHEN month(open_time) % 3 = 0 THEN 1 ELSE 0 END AS is_quarter_end,
  open - close AS open_close, low - high AS low_high FROM clean"""

DATE_STRING_PARTS_SQL = CLEAN_BARS_SQL + f"""SELECT {_K}, strftime(open_time, '%d/%m/%Y/%H/%M/%S') AS date_string,
  day(open_time) AS day, month(open_time) AS month, year(open_time) AS year, hour(open_time) AS hour,
  minute(open_time) AS minute, second(open_time) AS second FROM clean"""

PREPARE_HISTORY_SQL = CLEAN_BARS_SQL + """SELECT symbol, open_time AS "1h_open_time",
  strftime(epoch_ms(close_time), '%Y-%m-%d %H:%M:%S') AS "1h_close_time",
  open AS "1h_open", high AS "1h_high", low AS "1h_low", close AS "1h_close", volume AS "1h_volume",
  quote_asset_volume AS "1h_quote_asset_volume", number_of_trades AS "1h_number_of_trades",
  taker_buy_base_asset_volume AS "1h_taker_buy_base_asset_volume",
  taker_buy_quote_asset_volume AS "1h_taker_buy_quote_asset_volume",
  day(open_time) AS "1h_open_time_day", month(open_time) AS "1h_open_time_month",
  year(open_time) AS "1h_open_time_year", hour(open_time) AS "1h_open_time_hour",
  minute(open_time) AS "1h_open_time_minute",
  day(epoch_ms(close_time)) AS "1h_close_time_day", month(epoch_ms(close_time)) AS "1h_close_time_month",
  year(epoch_ms(close_time)) AS "1h_close_time_year", hour(epoch_ms(close_time)) AS "1h_close_time_hour",
  minute(epoch_ms(close_time)) AS "1h_close_time_minute"
FROM clean WHERE "interval" = '1h'"""

SERIES_SLICE_SQL = CLEAN_BARS_SQL + f"""SELECT {_K}, CAST(i AS BIGINT) AS position, close, volume
FROM pos WHERE i >= 20 AND i < 100"""

_LEN_SQL = ("CASE \"interval\" " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in INTERVAL_MS.items()) + " END")

SERIES_COVERAGE_SQL = CLEAN_BARS_SQL + f"""SELECT symbol, "interval", epoch_ms(min("timestamp")) AS first_open_time,
  epoch_ms(max("timestamp")) AS last_open_time, count(*) AS bars,
  CAST(floor((max("timestamp") - min("timestamp")) / ({_LEN_SQL})) + 1 AS BIGINT) AS expected_bars,
  CAST(floor((max("timestamp") - min("timestamp")) / ({_LEN_SQL})) + 1 AS BIGINT) - count(*) AS missing_bars
FROM clean GROUP BY symbol, \"interval\" """

RESAMPLE_BARS_SQL = CLEAN_BARS_SQL + """SELECT symbol, '1m' AS "interval", epoch_ms(b) AS open_time,
  arg_min(open, "timestamp") AS open, max(high) AS high, min(low) AS low, arg_max(close, "timestamp") AS close,
  sum(volume) AS volume, sum(quote_asset_volume) AS quote_volume,
  CAST(sum(coalesce(number_of_trades, 0)) AS BIGINT) AS trades, count(*) AS source_bars
FROM (SELECT *, ("timestamp" // 60000) * 60000 AS b FROM clean WHERE "interval" = '1s') GROUP BY symbol, b"""

MINMAX_SCALE_SQL = CLEAN_BARS_SQL + f"""SELECT {_K}, """ + ", ".join(
    f"CASE WHEN max({c}) OVER s = min({c}) OVER s THEN 0.0 ELSE ({c} - min({c}) OVER s) / "
    f"(max({c}) OVER s - min({c}) OVER s) END AS {c}_scaled" for c in OHLCV) + \
    """ FROM clean WINDOW s AS (PARTITION BY symbol, "interval")"""

STANDARD_SCALE_SQL = CLEAN_BARS_SQL + f"""SELECT {_K}, """ + ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER s = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER s) / stddev_pop({c}) OVER s "
    f"END AS {c}_z" for c in OHLCV) + """ FROM clean WINDOW s AS (PARTITION BY symbol, "interval")"""

COMBINE_INTERVALS_SQL = CLEAN_BARS_SQL + """SELECT f.symbol, f."interval", f.open_time,
  epoch_ms((f."timestamp" // 3600000) * 3600000) AS coarse_open_time,
  c.open AS coarse_open, c.high AS coarse_high, c.low AS coarse_low, c.close AS coarse_close,
  c.volume AS coarse_volume
FROM (SELECT * FROM clean WHERE "interval" = '1m') f
LEFT JOIN (SELECT * FROM clean WHERE "interval" = '1h') c
  ON c.symbol = f.symbol AND c."timestamp" = (f."timestamp" // 3600000) * 3600000"""

ASOF_INTERVAL_JOIN_SQL = CLEAN_BARS_SQL + """SELECT f.symbol, f."interval", f.open_time,
  c.open_time AS coarse_open_time, c.open AS coarse_open, c.high AS coarse_high, c.low AS coarse_low,
  c.close AS coarse_close, c.volume AS coarse_volume
FROM (SELECT *, "timestamp" + 59999 AS ct FROM clean WHERE "interval" = '1m') f
ASOF LEFT JOIN (SELECT *, "timestamp" + 3599999 AS ct FROM clean WHERE "interval" = '1h') c
  ON c.symbol = f.symbol AND c.ct <= f.ct"""
