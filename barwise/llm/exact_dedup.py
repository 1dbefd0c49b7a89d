"""Exact deduplication by content-defined chunk recipes."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import SPACE, documents, skew_safe_join

#: A chunk ends after a word whose last letters match this, once it is long enough.
BOUNDARY = "[a-z][dnrst] "
MIN_CHARS, MAX_CHARS = 500, 4000


def normalised(text: Column) -> Column:
    """`text` with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", " ")


def chunks(text: Column) -> Column:
    """Cut `text` where its own content matches BOUNDARY, so that equal passages give equal chunks.

    The chunks concatenate to `text`; an empty text has none.
    """
    pattern = rf"(?s).{{{MIN_CHARS},{MAX_CHARS}}}?(?:(?<={BOUNDARY})|\z)|.{{1,{MAX_CHARS}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_id(chunk: Column, seed: int) -> Column:
    """A 128-bit identifier of a chunk's content."""
    return F.struct(F.xxhash64(F.lit(seed), chunk).alias("a"), F.xxhash64(chunk, F.lit(seed)).alias("b"))


def distinct_chunks(texts: DataFrame, seed: int = 0) -> DataFrame:
    """The chunk store of normalised `text`s: each different chunk once, as (id, chunk)."""
    found = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    return found.select(chunk_id(F.col("chunk"), seed).alias("id"), "chunk").distinct()


def verified_seed(texts: DataFrame) -> int:
    """The first seed under which no two different chunks of `texts` share an identifier."""
    for seed in count():
        shared = distinct_chunks(texts, seed).groupBy("id").count().filter("count > 1")
        if not shared.limit(1).count():
            return seed


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal up to runs of white space.

    Takes `doc_id` and `text`; other columns are ignored. Returns doc_id, keep_id (the group's smallest doc_id),
    group_size, kept and text_sha256. Texts are cut into content-defined chunks, each different chunk is compared
    once to verify the identifiers, and documents are then compared by their ordered identifier lists: no whole text
    is shuffled. Null and empty texts form one group. Rows that repeat a doc_id count as rows of their own and share
    its `kept`. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    seed = verified_seed(texts)
    recipes = texts.select("doc_id", F.transform(chunks(F.col("text")), lambda c: chunk_id(c, seed)).alias("recipe"),
                           F.sha2(F.col("text"), 256).alias("text_sha256"))
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (skew_safe_join(recipes, groups.filter("group_size > 1"), ["recipe"])
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_groups(documents(spark, data_dir))


#: The same result stated directly on whole texts.
EXACT_DEDUP_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS s FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(s) AS text_sha256
FROM t WINDOW w AS (PARTITION BY s)
"""
