"""Helpers shared by the corpus operators: skew-safe joins, durable intermediate tables and table readers."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space, as a character class that Java's and Python's regular expressions both read.
SPACE = r"[\x20\x09-\x0D]"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `doc_id` and `text` columns of the documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all documents that training leaves out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def skew_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on `keys` so that adaptive execution can split a hot key of `left`.

    When `right` comes out of an aggregate on the same keys, its partitioning would be reused for the join, and
    Spark cannot split a partition that an aggregate also reads. A digest of the keys, as one more join key, gives
    both sides a shuffle of their own, whose large partitions are split at run time.
    """
    digest = F.xxhash64(*keys).alias("_digest")
    return left.select("*", digest).join(right.select("*", digest), [*keys, "_digest"], how).drop("_digest")


def shared_folder(spark: SparkSession) -> str:
    """This session's folder under `spark.checkpoint.dir`, which all executors share.

    A session without that setting gets a new temporary folder, which suits a single machine only.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """`df` stored in the shared folder, so that a lost executor costs no recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """`df` as a Parquet table in the shared folder, which takes less room than a checkpoint."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
