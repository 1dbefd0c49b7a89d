"""Turn raw documents into packed training sequences, one stored stage after the other.

Each stage takes (spark, docs, data_dir), works on all documents that the stage before it kept, and returns them with
the columns of `documents`; the last one returns the packed pieces: a sequence is its pieces' `ids` in order of `offset`. Nulls, empty texts, repeated rows and empty tables
pass through as the operators' docstrings define.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import line_dedup, near_dedup, packing, secrets, toxicity
from barwise.llm.common import shared_folder


def _wrapped(docs: DataFrame) -> DataFrame:
    """doc_id, text, and `row` with all other columns, whose names then cannot clash with those that operators add."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _unwrapped(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The `columns` that `_wrapped` put away, with the text of now and n_chars counted anew."""
    now = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return docs.select(*[now[c].alias(c) if c in now else F.col("row")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on all labels, does not score 0.5 or more."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.score(_wrapped(docs), toxicity.train(docs.select("doc_id", "text"), labels))
    return _unwrapped(scored.filter("score < 0.5"), docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats in many of its documents.

    Copies of a document count as one here, as the next stage removes them: else a document copied often would lose all lines.
    """
    return _unwrapped(line_dedup.drop_boilerplate(_wrapped(docs), "text", F.col("row.source"), copies_once=True), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 % or more; repeated rows count once."""
    groups = near_dedup.near_groups(docs.select("doc_id", "text"), percent=80)
    dropped = groups.filter(~F.col("kept")).select("doc_id").distinct()
    kept = _wrapped(docs).join(dropped, "doc_id", "left_anti").withColumn("digest", F.xxhash64("doc_id", "text"))
    return _unwrapped(kept.dropDuplicates(["doc_id", "digest"]), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked."""
    return _unwrapped(secrets.redact_secrets(_wrapped(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces with their token ids, packed into sequences of 2,048 tokens."""
    return packing.cut_and_pack(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near dedup", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`. Each stage's result is written and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
