"""Market-wide tables, backtests and file round trips on small made-up inputs."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Row, functions as F

from barwise.functions.text import lower_simple
from barwise.operators.recursive import Recursion, recursive_indicators
from barwise.operators.series import counts_below, with_position
from barwise.plans import backtests, market, publish
from barwise.session import run_dir
from barwise.sources.history import load_clean_bars, read_history_csv
from row_compare import assert_same_rows

T0 = 1_700_000_000_000


def _bar(minute, close, volume=1.0, trades=1):
    return Row(symbol="A", interval="1m", open_time=datetime.fromtimestamp(T0 / 1000 + 60 * minute), open=close, high=close,
               low=close, close=close, volume=volume, trades=trades)


def test_bar_store_prefers_history_and_merges_twice_without_change(spark):
    history = spark.createDataFrame([_bar(0, 1.0), _bar(0, 2.0)])
    live = spark.createDataFrame([_bar(0, 9.0), _bar(1, 5.0), Row(**{**_bar(2, 1.0).asDict(), "symbol": None})])
    table = run_dir(spark, "test_bar_store")
    found = []
    for _ in range(2):
        market.store_bars(spark, {"history": history, "live": live}, table)
        found.append(sorted((r["close"], r["place"], r["found"]) for r in spark.read.parquet(table).collect()))
    market.store_bars(spark, {"backfill": spark.createDataFrame([_bar(1, 7.0)])}, table)  # a better source comes later
    found.append(sorted((r["close"], r["place"], r["found"]) for r in spark.read.parquet(table).collect()))
    assert found == [[(2.0, 0, 5), (5.0, 2, 4)]] * 2 + [[(2.0, 0, 5), (7.0, 1, 6)]]


def test_exported_files_read_back_and_stay_untouched(spark, small):
    root = run_dir(spark, "test_csv")
    publish.history_csv_export(spark, small, root, rows_per_file=50)
    names = ["open_time", "open", "high", "low", "close", "volume"]
    back, bars = (df.select("symbol", "interval", *names) for df in (read_history_csv(spark, root), load_clean_bars(spark, small)))
    assert back.count() == bars.count() and back.exceptAll(bars).isEmpty()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path", "modificationTime")
    before = sorted(files.collect())
    publish.history_csv_export(spark, small, root, rows_per_file=50)
    assert sorted(files.collect()) == before
    assert {r[0] for r in read_history_csv(spark, root, "1d").select("interval").distinct().collect()} <= {"1d"}


def test_walk_forward_fits_only_earlier_months(spark, small):
    found = backtests.walk_forward_backtest(spark, small).orderBy(F.desc("train_bars"), "symbol").first()
    rows = backtests.load_all_clean_bars(spark, small).where(
        (F.col("symbol") == found["symbol"]) & (F.col("interval") == found["interval"])).toPandas()
    month = rows["open_time"].dt.strftime("%Y-%m-01")
    train, test = rows[month < str(found["month"])], rows[month == str(found["month"])]
    x = lambda d: np.column_stack([np.ones(len(d)), d[["open", "low", "high"]]])
    weights, *_ = np.linalg.lstsq(x(train), train["close"], rcond=None)
    error = ((test["close"] - x(test) @ weights) ** 2).mean()
    assert (found["train_bars"], found["test_bars"]) == (len(train), len(test))
    assert abs(found["mse"] / error - 1) < 1e-5


def test_leaderboard_ranks_each_series_from_one(spark, small):
    rows = backtests.model_leaderboard(spark, small).collect()
    for r in rows:
        better = [o for o in rows if (o["symbol"], o["interval"]) == (r["symbol"], r["interval"]) and o["mse"] < r["mse"]]
        assert r["rank"] == 1 + len(better)


def test_daily_summary_has_one_row_per_symbol_and_day(spark, small):
    out = market.daily_market_summary(spark, small)
    assert out.count() == out.select("symbol", "date").distinct().count() > 0
    assert out.where("live_bars IS NULL OR (live_bars = 0 AND open IS NOT NULL)").isEmpty()


def test_long_flat_run_gives_the_same_rsi_for_any_chunk_size(spark):
    close = [10.0, 11.0, 10.5, 12.0] + [12.0] * 300 + [11.0]
    rows = [Row(symbol="A", interval="1m", open_time=datetime.fromtimestamp(T0 / 1000 + 60 * k), close=c) for k, c in enumerate(close)]
    bars = with_position(spark.createDataFrame(rows))
    specs = [Recursion("rsi_wilder", 3, "r"), Recursion("ema", 5, "e")]
    whole = recursive_indicators(bars, specs)
    assert_same_rows(recursive_indicators(bars, specs, chunk_rows=7), whole.columns, [tuple(r) for r in whole.collect()], tol=1e-9)
    assert whole.where("i = 200").first()["r"] is not None


def test_counts_below_do_not_depend_on_buckets(spark):
    rows = spark.createDataFrame([("a", float(v), v % 3) for v in (5, 1, 9, 100, 7)] + [("b", 2.0, 4)], "k string, v double, n int")
    got = {(r["k"], r["v"]): (r["below"], r["total"]) for r in counts_below(rows, ["k"], "v", "n", buckets=3).collect()}
    assert got == {("a", 1.0): (0, 5), ("a", 5.0): (1, 5), ("a", 7.0): (3, 5), ("a", 9.0): (4, 5), ("a", 100.0): (4, 5), ("b", 2.0): (0, 4)}


def test_lower_case_keeps_the_length(spark):
    assert spark.range(1).select(lower_simple(F.lit("İΑΣ"))).first()[0] == "iασ"
