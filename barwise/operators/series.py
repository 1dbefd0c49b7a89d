"""Ordered-series machinery that scales when one series holds a large share of all rows.

A window partitioned only by series puts a whole series in one task. Here positions
are computed in two phases (row counts per time bucket, then a running offset over
the small bucket table), and row-frame windows run on fixed-size chunks of positions
that carry copies of the few neighbouring rows their frames reach. Every task then
holds at most one chunk, whatever the skew between series.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from barwise.functions.intervals import interval_ms_col
from barwise.schemas import SERIES

# Rows per positional chunk: a task's share of a series in window jobs.
CHUNK_ROWS = 1 << 20
# Target rows per time bucket when numbering rows (bars of one interval per bucket).
BUCKET_ROWS = 1 << 16
# Copies of a key's statistics over which its rows are dealt out when they are joined.
STATS_COPIES = 8


def with_position(bars: DataFrame, keys: list[str] = SERIES, order: str = "open_time",
                  bucket_rows: int = BUCKET_ROWS, with_length: bool = False) -> DataFrame:
    """Add ``i``, the 0-based position of each row in its series ordered by ``order``.

    Rows fall into time buckets of ``bucket_rows`` interval lengths; each bucket's
    offset is the running count of earlier buckets, computed over the small bucket
    table; ``i`` is that offset plus the row number inside the bucket. With
    ``with_length`` the series length ``n`` is added too. ``order`` must be unique
    within a series.
    """
    width = F.coalesce(interval_ms_col(F.col("interval")), F.lit(1000).cast("long")) * F.lit(bucket_rows).cast("long") \
        if "interval" in keys else F.lit(1000 * bucket_rows).cast("long")
    b = bars.withColumn("_bucket", F.floor(F.unix_millis(F.col(order)) / width))
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_base", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if with_length:
        offsets = offsets.withColumn("n", F.sum("_cnt").over(Window.partitionBy(*keys)))
    offsets = offsets.drop("_cnt")
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    return (b.join(offsets, [*keys, "_bucket"])
            .withColumn("i", F.col("_base") + F.row_number().over(in_bucket) - 1)
            .drop("_bucket", "_base"))


def join_small(df: DataFrame, stats: DataFrame, keys: list[str], parts: int | None = None) -> DataFrame:
    """Join per-key statistics to the rows they describe, without gathering a key's rows in one task.

    Rows are dealt out over several copies of their key's statistics. The copy's number is one more join key, so an
    aggregate or window that follows on finer keys shuffles again. ``parts`` is the number of tasks, if given.
    """
    df = df.withColumn("_copy", F.pmod(F.xxhash64(*df.columns), F.lit(STATS_COPIES)).cast("int"))
    if parts:
        df = df.repartition(parts, *keys, "_copy")
    copies = F.explode(F.sequence(F.lit(0), F.lit(STATS_COPIES - 1))).alias("_copy")
    return df.join(stats.select("*", copies), [*keys, "_copy"]).drop("_copy")


def with_even_bucket(df: DataFrame, keys: list[str], value: str, buckets: int = 256, parts: int | None = None) -> DataFrame:
    """Add ``_bucket``, which splits each key's values into ``buckets`` ranges of about as many rows.

    The edges are quantiles of one mergeable sketch for each key, whatever the spread of its values. A bucket's share is
    off by at most some 0.3 % of the key's rows.
    """
    sketch = F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(1024))
    ranks = F.array(*[F.lit(k / buckets) for k in range(1, buckets)])
    edges = df.groupBy(*keys).agg(sketch.alias("_sketch")).select(
        *keys, F.kll_sketch_get_quantile_double("_sketch", ranks).alias("_edges"))
    x = join_small(df, edges, keys, parts).withColumn("_bucket", F.lit(0))
    for k in reversed(range((buckets - 1).bit_length())):  # binary search for the number of edges below the value
        above = F.col(value) > F.get("_edges", F.col("_bucket") + ((1 << k) - 1))
        x = x.withColumn("_bucket", F.col("_bucket") + F.when(above, 1 << k).otherwise(0))
    return x.drop("_edges")


def counts_below(df: DataFrame, keys: list[str], value: str, count: str, buckets: int = 256,
                 parts: int | None = None) -> DataFrame:
    """Add ``below``, the sum of ``count`` over smaller values of the same key, and ``total``, the key's whole sum.

    ``value`` must be unique within a key. Values fall into buckets of about equal size; a bucket's start is the
    running sum over the small table of buckets. ``parts`` is the number of tasks that sort the values. By default it
    follows the compressed size of the shuffle, which says little about the memory that its rows need.
    """
    x = with_even_bucket(df, keys, value, buckets, parts)
    sums = x.groupBy(*keys, "_bucket").agg(F.sum(count).alias("_sum"))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
                         F.sum("_sum").over(whole).alias("total"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    x = x.repartition(parts, *keys, "_bucket") if parts else x
    # The window comes before the join, which then finds its rows in order and sorts no second copy of them.
    return (x.withColumn("_inside", F.coalesce(F.sum(count).over(inside), F.lit(0))).join(starts, [*keys, "_bucket"])
            .withColumn("below", F.col("_start") + F.col("_inside"))
            .drop("_bucket", "_start", "_inside"))


def rolling(df: DataFrame, columns: Callable[[WindowSpec], dict[str, Column] | list[dict[str, Column]]],
            before: int, after: int = 0, keys: list[str] = SERIES,
            chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add window columns whose frames reach at most ``before`` rows back and ``after`` ahead.

    ``columns(w)`` builds the new columns from ``w``, a window over one chunk of a
    series ordered by ``i``; a list of dicts is applied in order, so later columns
    may window over earlier ones. Each chunk also receives copies of the ``before`` rows
    preceding it and the ``after`` rows following it, so frames that cross a chunk
    edge see the same rows as an unchunked window; the copies are dropped after.
    Warm-up conditions should test the global position ``i``.
    """
    size = max(chunk_rows, 1)
    # One combined key: rows that an earlier join gathered by series are spread by chunk again.
    x = with_chunk_copies(df, before, after, size).withColumn("_part", F.struct(*keys, "_chunk"))
    w = Window.partitionBy("_part").orderBy("i")
    steps = columns(w)
    for step in steps if isinstance(steps, list) else [steps]:
        x = x.withColumns(step)
    return x.where(F.col("_chunk") == F.col("_home")).drop("_part", "_chunk", "_home")


def with_chunk_copies(df: DataFrame, before: int, after: int, size: int) -> DataFrame:
    """Explode each row into its own chunk ``_home`` and every chunk whose frames reach it.

    Chunk c owns positions [c*size, (c+1)*size) and also needs positions down to
    c*size - before and up to (c+1)*size + after - 1.
    """
    i = F.col("i")
    first = F.greatest(F.lit(0), F.floor((i - after) / size))
    last = F.floor((i + before) / size)
    return (df.withColumn("_home", F.floor(i / size))
            .withColumn("_chunk", F.explode(F.sequence(first, last))))


def running_sums(df: DataFrame, values: dict[str, Column], keys: list[str] = SERIES,
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add inclusive running sums over ``i`` of the given per-row values.

    Chunk totals are summed over the small chunk table to give each chunk's start,
    then added to the running sum inside the chunk.
    """
    size = max(chunk_rows, 1)
    x = df.withColumn("_chunk", F.floor(F.col("i") / size)).withColumns(
        {f"_v_{name}": col for name, col in values.items()})
    totals = x.groupBy(*keys, "_chunk").agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values])
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "_chunk", *[
        F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0.0)).alias(f"_s_{name}") for name in values])
    inside = Window.partitionBy(*keys, "_chunk").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    out = x.join(starts, [*keys, "_chunk"])
    out = out.withColumns({name: F.col(f"_s_{name}") + F.sum(f"_v_{name}").over(inside) for name in values})
    return out.drop("_chunk", *[f"_v_{n}" for n in values], *[f"_s_{n}" for n in values])
