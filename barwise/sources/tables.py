"""Readers for the stored tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession


_INFERENCE = Lock()


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a single file or a folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned table written by these jobs, keeping partition values as text.

    Without this, a folder such as ``interval=1d`` would be read back as the number 1.0. Streams that run side by side
    take turns here, as the setting belongs to their common session.
    """
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    with _INFERENCE:
        before = spark.conf.get(key, "true")
        spark.conf.set(key, "false")
        try:
            df = spark.read.parquet(path)
            df.schema
            return df
        finally:
            spark.conf.set(key, before)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and its path object."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``. Storage errors are raised, not taken for a missing table."""
    files, target = _file_system(spark, path)
    return files.exists(target) and any(s.getPath().getName()[0] not in "_." for s in files.listStatus(target))


def names_below(spark: SparkSession, pattern: str) -> list[str]:
    """The distinct names of the files and folders whose path matches ``pattern``, sorted."""
    files, target = _file_system(spark, pattern)
    return sorted({s.getPath().getName() for s in files.globStatus(target) or ()})


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` unless it is there, so that a stream can wait for its first file."""
    files, target = _file_system(spark, path)
    files.mkdirs(target)


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling write has just made."""
    files, target = _file_system(spark, path)
    files.delete(target, True)
