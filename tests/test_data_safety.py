"""Writers and streams keep stored rows whatever a run or a micro-batch holds. All records here are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from barwise.session import run_dir
from barwise.sinks.retention import rollover
from barwise.sources.records import decode_updates
from barwise.sources.tables import read_written

RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _records(spark, values, first=0):
    rows = [(None, bytearray(v.encode()), "raw_data", 0, first + k) for k, v in enumerate(values)]
    plain = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    return plain.withColumns({"timestamp": F.timestamp_seconds(F.lit(1_700_000_000)), "timestampType": F.lit(0)})


def _update(start=1_700_000_000_000, closed=False, close=10.0):
    return json.dumps({"eventType": "kline", "eventTime": start + 5, "symbol": "AAA", "interval": "1m", "klineStartTime": start,
                       "klineCloseTime": start + 59_999, "openPrice": 9.0, "highPrice": 11.0, "lowPrice": 8.0, "closePrice": close,
                       "klineClosed": closed})


def test_second_rollover_keeps_the_archive(spark):
    base = run_dir(spark, "test_rollover")
    live, archive = f"{base}/live", f"{base}/archive"
    spark.range(10).write.parquet(live)
    assert rollover(spark, live, archive, F.col("id") < 4, "t") == (4, 6)
    assert rollover(spark, live, archive, F.col("id") < 4, "t") == (0, 6)
    spark.range(2).write.mode("append").parquet(live)  # late old rows
    assert rollover(spark, live, archive, F.col("id") < 4, "t") == (2, 6)
    assert sorted(r.id for r in spark.read.parquet(archive).select("id").collect()) == [0, 0, 1, 1, 2, 3]


def test_rollover_leaves_later_partitions_alone(spark):
    base = run_dir(spark, "test_months")
    live, archive = f"{base}/live", f"{base}/archive"
    rows = spark.range(40).withColumn("month", F.concat(F.lit("2024-0"), (F.col("id") / 10 + 1).cast("int").cast("string")))
    rows.repartition("month").write.partitionBy("month").parquet(live)
    files = lambda: {f for f in read_written(spark, live).inputFiles() if "month=2024-03" in f or "month=2024-04" in f}
    before = files()
    for expected in ((13, 27), (0, 27)):
        assert rollover(spark, live, archive, F.col("id") < 13, "t", ("month", "2024-02")) == expected
    assert before and files() == before
    assert sorted(r.id for r in read_written(spark, live).collect()) == list(range(13, 40))
    assert sorted(r.id for r in read_written(spark, archive).collect()) == list(range(13))


def test_times_out_of_range_and_leading_newlines_decode(spark):
    found = decode_updates(_records(spark, [_update(10**17), "\n" + _update(), "[1]"])).orderBy("offset").collect()
    assert [r["_reason"] for r in found] == ["missing_field", None, "not_json"]
