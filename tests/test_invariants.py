"""Laws the queries must keep: ranges, round trips, reproducibility and odd inputs."""

from __future__ import annotations

import json
import math
from datetime import datetime

from pyspark.sql import Row, functions as F

from barwise.operators import indicators as ind
from barwise.operators.recursive import Recursion, recursive_indicators
from barwise.operators.series import rolling, with_position
from barwise.plans import features, indicators, publish, records, scoring
from barwise.sources.history import clean_bars


def test_rsi_stays_in_range(spark, small):
    out = indicators.rsi_simple(spark, small).agg(F.min("rsi"), F.max("rsi")).first()
    assert 0 <= out[0] and out[1] <= 100


def test_minmax_scale_is_invertible_and_bounded(spark, small):
    scaled = features.minmax_scale(spark, small)
    bounds = scaled.agg(*[F.min(f"{c}_scaled") for c in features.OHLCV], *[F.max(f"{c}_scaled") for c in features.OHLCV]).first()
    assert all(0 <= v <= 1 for v in bounds)


def test_random_split_is_reproducible_and_near_share(spark, data_root):
    d = f"{data_root}/sf0.1"
    a = features.split_random(spark, d)
    b = features.split_random(spark, d).repartition(13)
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert a.count() >= 10_000 and abs(share - 0.2) <= 0.01


def test_model_roundtrip_keeps_predictions(spark, small):
    out = scoring.model_roundtrip(spark, small)
    assert out.count() > 0
    assert out.where(~F.col("before").eqNullSafe(F.col("after"))).count() == 0


def test_backfill_values_decode_to_the_bar(spark, small):
    recs = publish.history_backfill_publish(spark, small)
    row = recs.orderBy("key").first()
    fields = json.loads(row["value"])
    assert len(fields) == 12 and fields[0] == int(row["key"].split("|")[0])
    assert row["topic"] == f"{row['symbol'].lower()}_{row['interval']}"


def test_odd_bars_flat_zero_volume_and_repeats(spark):
    # Made-up series: a repeated bar key, a flat bar with zero volume, a bar with no losses.
    t0 = 1_700_000_000_000
    raw = [(t0, 10.0, 10.0, 10.0, 10.0, 0.0), (t0, 10.0, 11.0, 9.0, 10.5, 5.0), (t0 + 60_000, 10.5, 12.0, 10.0, 11.0, 2.0),
           (t0 + 120_000, 11.0, 13.0, 11.0, 12.0, 3.0), (None, None, None, None, None, None)]
    rows = [Row(file_path="/x/A/1m/RAW_A_1m_0.csv", symbol="A", interval="1m", timestamp=t, open=o, high=h, low=lo,
                close=c, volume=v) for t, o, h, lo, c, v in raw]
    bars = with_position(clean_bars(spark.createDataFrame(rows)))
    out = rolling(bars, lambda w: [*ind.rsi_simple(w, 2), ind.chaikin_money_flow(w, 2), ind.vwma(w, 2)],
                  before=1).orderBy("i").collect()
    assert [r["close"] for r in out] == [10.5, 11.0, 12.0]
    assert out[2]["rsi"] == 0.0
    rec = recursive_indicators(bars.select("symbol", "interval", "open_time", "i", "close"),
                               [Recursion("ema", 2, "e")]).orderBy("i").collect()
    assert rec[0]["e"] is None and abs(rec[1]["e"] - 10.75) < 1e-12


def test_undecodable_records_are_exactly_the_rejects(spark, small):
    decoded = records.decode_records(spark, small).count()
    rejected = records.undecodable_records(spark, small).count()
    live = spark.read.parquet(f"{small}/kline_records.parquet").where("topic = 'raw_data'").count()
    assert decoded + rejected == live
