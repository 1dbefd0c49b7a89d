"""File sinks: broker-shaped record folders and chunked CSV series files."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from uuid import uuid4

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, Row, functions as F

from barwise.session import ship_with_tasks


def write_records(records: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write broker-shaped records (topic, key, value, partition, ...).

    With ``fmt="kafka"`` and the broker options this publishes to the topics named
    in the ``topic`` column; by default it lands a folder with the same columns.
    """
    writer = records.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("errorifexists").save(path)


def _write_files(root: str, header: str, overwrite: bool, rows: Iterator[Row]) -> None:
    """Write sorted (symbol, interval, name, line) rows as one CSV file for each name, in any storage."""
    files, base = FileSystem.from_uri(root)
    for (symbol, interval, name), lines in groupby(rows, key=lambda r: (r["symbol"], r["interval"], r["name"])):
        folder = f"{base}/{symbol}/{interval}"
        if not overwrite and files.get_file_info(f"{folder}/{name}").type != FileType.NotFound:
            continue
        files.create_dir(folder, recursive=True)
        unfinished = f"{folder}/.part-{uuid4().hex}"
        with files.open_output_stream(unfinished) as out:
            out.write(f"{header}\n".encode())
            for r in lines:
                out.write(f"{r['line']}\n".encode())
        files.move(unfinished, f"{folder}/{name}")


def write_csv_chunks(chunks: DataFrame, root: str, fields: list[str], prefix: str, overwrite: bool) -> None:
    """Write chunk n of each series to <root>/<symbol>/<interval>/<prefix>_<symbol>_<interval>_<n>.csv.

    Each chunk is one CSV file with a header. Chunks whose file exists are skipped unless ``overwrite``. Rows are
    spread by chunk and sorted by Spark, so each task streams whole files, and a file appears once it is complete.
    """
    name = F.concat_ws("_", F.lit(prefix), "symbol", "interval", F.concat(F.col("file_number").cast("string"), F.lit(".csv")))
    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields])
    rows = chunks.select("symbol", "interval", name.alias("name"), "i", line.alias("line"))
    target = "file:///" + root.removeprefix("file:").lstrip("/") if root.startswith("file:") else root.rstrip("/")
    ship_with_tasks()
    (rows.repartition("symbol", "interval", "name").sortWithinPartitions("symbol", "interval", "name", "i")
     .foreachPartition(partial(_write_files, target, ",".join(fields), overwrite)))
