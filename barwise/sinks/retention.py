"""Retention: move rows older than a cutoff from a live Parquet table to its archive."""

from __future__ import annotations

import uuid
from datetime import datetime
from hashlib import sha256

from pyspark.sql import Column, SparkSession, functions as F
from barwise.sources.tables import read_written, remove_staging


def rollover(spark: SparkSession, live: str, archive: str, is_old: Column, tag: str,
             up_to: tuple[str, str] | None = None) -> tuple[int, int]:
    """Archive the rows matching ``is_old``, verify the counts, then drop them from ``live``.

    ``up_to`` names the column by which ``live`` is partitioned and the last of its values that can hold old rows. Later
    partitions are then neither read nor written, and those with nothing but old rows are left empty. Without it the
    whole table is rewritten.

    Earlier archive batches are never touched. A batch is named after the live table's files, so retrying a failed
    rollover replaces its own batch, while late rows go to a batch of their own. Without old rows nothing is written.
    Live rows are replaced from a staged copy only after archived + kept equals the original row count. Returns
    (archived_rows, kept_rows).
    """
    table = read_written(spark, live)
    reached = table if up_to is None else table.where(F.col(up_to[0]) <= up_to[1])
    later = 0 if up_to is None else table.where(F.coalesce(F.col(up_to[0]) > up_to[1], F.lit(True))).count()
    original = reached.count()
    old = reached.where(is_old)
    if old.isEmpty():
        return 0, original + later
    version = sha256("\n".join(sorted(table.inputFiles())).encode()).hexdigest()[:16]
    batch = f"{archive.rstrip('/')}/cutoff={tag}/batch={version}"
    old.write.mode("overwrite").parquet(batch)
    archived = read_written(spark, batch).count()
    staging = f"{live.rstrip('/')}_staging/{uuid.uuid4().hex}"
    reached.where(~is_old | is_old.isNull()).write.parquet(staging)
    staged = read_written(spark, staging)
    kept = staged.count()
    if archived + kept != original:
        raise RuntimeError(f"rollover of {live}: archived {archived} + kept {kept} != {original}")
    if up_to is None:
        staged.write.mode("overwrite").parquet(live)
    else:
        name = up_to[0]
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(name).parquet(live)
        partial = {r[0] for r in staged.select(name).distinct().collect()}
        for (value,) in read_written(spark, batch).select(name).distinct().collect():
            if value not in partial:
                staged.drop(name).limit(0).write.mode("overwrite").parquet(f"{live.rstrip('/')}/{name}={value}")
    remove_staging(spark, staging)
    return archived, kept + later


def cutoff_tag(cutoff: datetime) -> str:
    """Folder-safe label of a cutoff time."""
    return cutoff.strftime("%Y%m%dT%H%M%S")
