"""Buckets of values and times stay small for any spread, and do not show in results. All rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from barwise.operators.series import counts_below, with_even_bucket
from barwise.plans import features, records, stats
from row_compare import assert_same_rows, duck_rows

BARS = ("bar_history",)


def _values():
    pick = random.Random(3)
    spread = {pick.lognormvariate(0, 3) for _ in range(20_000)} | {-1e12, 1e15}
    return [("a", x) for x in spread] + [("b", 1.0)] + [("c", float(k)) for k in range(5)]


def test_no_bucket_holds_many_values(spark):
    values = spark.createDataFrame(_values(), "k string, x double")
    counts = with_even_bucket(values, ["k"], "x").groupBy("k", "_bucket").count()
    assert counts.where("k = 'a'").agg(F.max("count")).first()[0] <= 200


def test_counts_below(spark):
    rows = _values()
    values = spark.createDataFrame([(*r, k % 3) for k, r in enumerate(rows)], "k string, x double, n long")
    expected = []
    for key in "abc":
        own, below = sorted((x, k % 3) for k, (name, x) in enumerate(rows) if name == key), 0
        total = sum(n for _, n in own)
        for x, n in own:
            expected.append((key, x, n, below, total))
            below += n
    found = counts_below(values, ["k"], "x", "n").select("k", "x", "n", "below", "total")
    assert sorted(map(tuple, found.collect())) == expected


def test_box_stats_has_more_tasks_for_more_values(spark, small, monkeypatch):
    held = []

    def recorded(values, *args, **options):
        held.extend(values.groupBy(F.spark_partition_id()).agg(F.sum("rows")).collect())
        return counts_below(values, *args, **options)

    monkeypatch.setattr(stats, "counts_below", recorded)
    cols, rows = duck_rows(small, stats.BOX_STATS_SQL, BARS)
    assert_same_rows(stats.box_stats(spark, small, task_values=200), cols, rows)
    assert max(n for _, n in held) <= 600


def test_asof_join_in_short_time_ranges(spark, small):
    cols, rows = duck_rows(small, features.ASOF_INTERVAL_JOIN_SQL, BARS)
    assert_same_rows(features.asof_interval_join(spark, small, bucket_bars=7), cols, rows)


def test_density_equals_a_direct_sum(spark, small):
    cols, rows = duck_rows(small, stats.DISTRIBUTION_DENSITY_SQL, BARS)
    found = stats.distribution_density(spark, small)
    assert found.columns == cols and found.count() == len(rows)
    got, highest = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}, {}
    for *key, density in rows:
        highest[tuple(key[:3])] = max(density, highest.get(tuple(key[:3]), 0))
    for r in rows:
        x, density = got[r[:4]]
        assert abs(x - r[4]) <= 1e-9 * max(1, abs(x))
        assert abs(density - r[5]) <= 0.0005 * highest[r[:3]]


def test_partitions_of_long_times(spark, tmp_path):
    keys = [b"9007199254740993|A", b"-1|A", b"7", b"x|A", None]
    table = [(None if k is None else bytearray(k), i, "t", 0) for i, k in enumerate(keys)]
    spark.createDataFrame(table, "key binary, offset long, topic string, partition int").write.parquet(f"{tmp_path}/kline_records.parquet")
    for n, unit in ((3, 1), (5, 10)):
        found = {r["offset"]: r["partition_out"] for r in records.route_partition(spark, str(tmp_path), n=n, unit_ms=unit).collect()}
        assert found == {0: 9007199254740993 // unit % n, 1: -1 // unit % n, 2: 7 // unit % n, 3: None}
