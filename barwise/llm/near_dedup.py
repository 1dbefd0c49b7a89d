"""Near-duplicate groups by an inverted join over the coordinates of MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import documents, durable, skew_safe_join
from barwise.llm.components import connected_components
from barwise.llm.words import mix, shingle_sets, slices

#: Signature length, and how likely a pair at the threshold may agree in too few coordinates to be compared.
COORDINATES, MISSED = 64, 3e-6
#: Posting lists up to this length are paired out in full; longer ones are linked through their most typical member.
SHORT_LIST = 16
#: Documents in each of the two blocks that one task compares.
BLOCK = 256

_RANDOM = np.random.default_rng(64).integers(0, 2**63, (2, COORDINATES), dtype=np.uint64)


def matches_needed(percent: int) -> int:
    """Coordinates in which a pair must agree: with a similarity of `percent` %, fewer are as rare as MISSED."""
    p, missed, n = percent / 100, 0.0, 0
    while (missed := missed + comb(COORDINATES, n) * p**n * (1 - p) ** (COORDINATES - n)) <= MISSED:
        n += 1
    return n


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of non-empty shingle sets, one row of 32-bit coordinates for each set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), COORDINATES), np.int32)
    for k, (flip, factor) in enumerate(_RANDOM.T):
        lowest = np.minimum.reduceat((joined ^ flip) * (factor | np.uint64(1)), starts)
        out[:, k] = (mix(lowest) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, n_shingles, a 128-bit key of the whole set, and the signature (null for an empty set)."""
    for batch in batches:
        for part in slices(batch["text"]):
            rows = batch.slice(part.start, part.stop - part.start)
            sets = shingle_sets(rows["text"])
            full = [s for s in sets if len(s)]
            signs = iter(signatures(full).tolist() if full else [])
            keys = np.array([[mix(s + np.uint64(k)).sum(dtype=np.uint64) for k in (1, 2)] for s in sets], np.uint64).view(np.int64)
            yield pa.record_batch({
                "doc_id": rows["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "key_a": keys[:, 0], "key_b": keys[:, 1],
                "signature": pa.array([next(signs) if len(s) else None for s in sets], pa.list_(pa.int32()))})


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            rows = batch.slice(part.start, part.stop - part.start)
            sets = [s.view(np.int64) for s in shingle_sets(rows["text"])]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)], dtype=np.int32), np.concatenate(sets))
            yield pa.record_batch({"doc_id": rows["doc_id"], "shingles": lists})


def _postings(sketches: DataFrame, matches: int) -> DataFrame:
    """The rarest coordinate values of each document, as (token, n, doc_id, typical).

    Two documents that agree in `matches` coordinates share one of these: a document with m values that occur elsewhere
    needs only its m - matches + 1 rarest, in an order that is the same for all. Documents with fewer than `matches`
    such values have no partner. `typical` is higher the more frequent a document's values are.
    """
    tokens = sketches.select("doc_id", F.posexplode("signature").alias("k", "value")).select(
        "doc_id", F.shiftleft(F.col("k").cast("long"), 32).bitwiseOR(F.col("value").cast("long").bitwiseAND(0xFFFFFFFF)).alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1")
    found = (skew_safe_join(tokens, shared, ["token"], "inner").groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("all"), F.sum(F.log("n")).alias("typical"))
             .filter(F.size("all") >= matches))
    return found.select("doc_id", "typical", F.explode(F.slice("all", 1, F.size("all") - matches + 1)).alias("t")).select(
        "t.token", "t.n", "doc_id", F.round("typical", 6).alias("typical"))


def _similar(pairs: DataFrame, active: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (u, v) whose signatures agree often enough and whose whole shingle sets are similar."""
    def side(name: str, column: str) -> DataFrame:
        return active.select(F.col("doc_id").alias(name), F.col(column).alias(f"{column}_{name}"))

    signed = skew_safe_join(skew_safe_join(pairs, side("u", "signature"), ["u"], "inner"), side("v", "signature"), ["v"], "inner")
    same = F.aggregate(F.zip_with("signature_u", "signature_v", lambda a, b: (a == b).cast("int")), F.lit(0), lambda a, b: a + b)
    near = signed.filter(same >= matches_needed(percent)).select("u", "v")
    whole = skew_safe_join(skew_safe_join(near, side("u", "shingles"), ["u"], "inner"), side("v", "shingles"), ["v"], "inner")
    both = F.size(F.array_intersect("shingles_u", "shingles_v"))
    return (whole.select("u", "v", both.alias("both"), (F.size("shingles_u") + F.size("shingles_v")).alias("total"))
            .filter(100 * F.col("both") >= percent * (F.col("total") - F.col("both"))).select("u", "v"))


def _link_blocks(percent: int):
    """A function that links the documents of two blocks across components, comparing whole shingle sets."""
    matches = matches_needed(percent)

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, side = group["doc_id"].to_pylist(), group["side"].to_numpy()
        signs = np.array(group["signature"].to_pylist(), np.int32)
        sets = [np.asarray(x.values) for x in group["shingles"]]
        parent = {}

        def root(x):
            while x in parent:
                x = parent[x]
            return x

        components, found = group["component"].to_pylist(), []
        left = np.flatnonzero(side == 0)
        right = np.flatnonzero(side == 1) if side.any() else left
        for i in left:
            same = (signs[right] == signs[i]).sum(1)
            for j in right[same >= matches]:
                a, b = root(components[i]), root(components[j])
                if a != b:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                        parent[a] = b
                        found.append((ids[i], ids[j]))
        return pa.table({"u": pa.array([x for x, _ in found], pa.int64()), "v": pa.array([x for _, x in found], pa.int64())})
    return link


def _links_across(typical: DataFrame, edges: DataFrame, active: DataFrame, percent: int) -> DataFrame:
    """Links that `edges` lack between documents of one long posting list, compared in blocks.

    `typical` has the members u of the lists around each typical document v. Lists that `edges` already connect are
    done; in the others, documents of different components are compared with each other.
    """
    members = typical.select("v", "u").union(typical.select("v", F.col("v").alias("u"))).distinct()
    known = connected_components(edges).withColumnRenamed("node", "u")
    members = members.join(known, "u", "left").withColumn("component", F.coalesce("component", "u"))
    split = (members.groupBy("v").agg(F.count("*").alias("n"), F.min("component").alias("a"), F.max("component").alias("b"))
             .filter("a < b").select("v", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    placed = skew_safe_join(members, split, ["v"], "inner").select(
        "v", "component", F.col("u").alias("doc_id"), F.pmod(F.xxhash64("u"), "blocks").cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("v", "component", "doc_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                           (F.col("own") > F.col("other")).cast("int").alias("side"))
    return (skew_safe_join(placed, active, ["doc_id"], "inner").groupBy("v", "i", "j")
            .applyInArrow(_link_blocks(percent), "u long, v long"))


def near_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by at least `percent` % of their union.

    Takes `doc_id` (an integer) and `text`; other columns are ignored. Returns doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to) and kept. Words are split at ASCII white space and take A-Z as a-z. A text of
    fewer than five words has its whole sequence as one shingle. Null texts and texts without words are linked with
    nothing. Rows that repeat a doc_id share its group; a row without a doc_id stays unless it copies another row.

    Equal sets are grouped first. One document of each set is then posted under the rarest values of its signature.
    Documents of a short list are paired with each other, those of a long list with its most typical document, and
    what remains apart in a long list is compared in blocks. Every link is confirmed on the whole sets.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = durable(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, key_a long, key_b long, signature array<int>"))
    sets = sketches.filter("n_shingles > 0").groupBy("key_a", "key_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    members = durable(skew_safe_join(sketches, sets, ["key_a", "key_b", "n_shingles"]).select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"), F.when(F.col("doc_id") == F.col("first_id"), F.col("signature")).alias("signature")))
    postings = durable(_postings(members.filter("signature IS NOT NULL").select("doc_id", "signature").dropDuplicates(["doc_id"]), matches_needed(percent)))

    short = postings.filter(F.col("n") <= SHORT_LIST).select("token", "doc_id")
    pairs = short.withColumnRenamed("doc_id", "u").join(short.withColumnRenamed("doc_id", "v"), "token").filter("u < v").select("u", "v")
    long = postings.filter(F.col("n") > SHORT_LIST)
    centre = long.groupBy("token").agg(F.max(F.struct("typical", "doc_id")).alias("top")).select("token", F.col("top.doc_id").alias("v"))
    typical = durable(skew_safe_join(long, centre, ["token"], "inner").select(F.col("doc_id").alias("u"), "v").filter("u <> v").distinct())

    texts = docs.join(postings.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"])
    active = durable(texts.mapInArrow(_shingles, "doc_id long, shingles array<long>")
                     .join(members.filter("signature IS NOT NULL").select("doc_id", "signature").dropDuplicates(["doc_id"]), "doc_id"))
    edges = durable(_similar(pairs.union(typical).distinct(), active, percent))
    edges = edges.union(_links_across(typical, edges, active, percent))
    return _with_groups(members, connected_components(edges))


def _with_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    found = components.select(F.col("node").alias("first_id"), "component")
    component: Column = F.coalesce("component", "first_id")
    return skew_safe_join(members, found, ["first_id"]).select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_groups(documents(spark, data_dir))
