"""As-of join: attach to each left row the latest right row at or before its time.

Both sides are cut into time buckets. Inside a bucket a window carries the latest
right row forward; a bucket with no earlier right row takes the last right row of the
nearest earlier bucket, found over the small table of per-bucket last rows. No key
ever needs all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_time: Column, right_time: Column,
              payload: list[str], bucket_ms: int) -> DataFrame:
    """Left rows with a struct ``_match`` of the right row whose time is the latest <= the left time.

    ``left_time`` and ``right_time`` are epoch-ms columns; ``payload`` names the right
    columns to carry. Right rows with equal times are ordered by their payload.
    """
    l_cols = left.columns
    rt = right.select(*[F.col(c) for c in by], right_time.alias("_t"), F.lit(0).alias("_side"),
                      F.struct(right_time.alias("_rt"), *payload).alias("_r"))
    lt = left.select(*[F.col(c) for c in l_cols], left_time.alias("_t"), F.lit(1).alias("_side"),
                     F.lit(None).cast(rt.schema["_r"].dataType).alias("_r"))
    for c in l_cols:
        if c not in by:
            rt = rt.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    rt = rt.select(*lt.columns)
    both = lt.unionByName(rt).withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_ms)))
    last_in_bucket = (both.where(F.col("_side") == 0).groupBy(*by, "_bucket")
                      .agg(F.max("_r").alias("_last")))
    left_buckets = both.where(F.col("_side") == 1).select(*by, "_bucket").distinct()
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (left_buckets.join(last_in_bucket, [*by, "_bucket"], "full")
               .withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier))
               .select(*by, "_bucket", "_carry"))
    inside = (Window.partitionBy(*by, "_bucket").orderBy("_t", "_side")
              .rowsBetween(Window.unboundedPreceding, 0))
    matched = (both.withColumn("_in", F.last("_r", ignorenulls=True).over(inside))
               .where(F.col("_side") == 1)
               .join(carried, [*by, "_bucket"], "left")
               .withColumn("_match", F.coalesce("_in", "_carry")))
    return matched.select(*l_cols, "_match")
