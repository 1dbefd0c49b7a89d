"""The trie of conversation openings: how many conversations share each sequence of first turns."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.common import skew_safe_join, stored
from barwise.operators.series import running_sums

#: Turns of a conversation, and conversation ids of a node, that one group may hold: 2 to this power.
BLOCK_BITS = 12
#: Cells in each of the sketch's two rows: eight for each prefix, within these bounds (at most 64 MB in all).
FEWEST_CELLS, MOST_CELLS = 1 << 16, 1 << 25
#: Cells that are merged at a time.
PART_CELLS = 1 << 16

EMPTY_SHA256 = sha256(b"").hexdigest()
KEY = ["a", "b"]


def number_turns(turns: DataFrame, columns: list[Column]) -> DataFrame:
    """Each turn's conv_id, its place `at` in the conversation (from 1), whether it is the `last` one, and `columns`.

    Turns go by `turn`, nulls first, and then by role and text. Rows are numbered in blocks of turn numbers, and only
    conversations of several blocks take the small table of block sizes, so a very long one is never in one task.
    """
    block = F.coalesce(F.shiftright(F.col("turn").cast("long"), BLOCK_BITS), F.lit(-(2**62)))
    turns = turns.filter("conv_id IS NOT NULL").withColumn("block", block)
    conversation = Window.partitionBy("conv_id")
    sizes = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n")).select(
        "conv_id", "block", (F.sum("n").over(conversation.orderBy("block")) - F.col("n")).alias("before"),
        F.sum("n").over(conversation).alias("total"), F.count("*").over(conversation).alias("blocks"))
    inside = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text")
    numbered = turns.select("conv_id", "block", F.row_number().over(inside).alias("i"),
                            F.lead(F.lit(1)).over(inside).isNull().alias("ends"), *columns)
    named = [c for c in numbered.columns if c not in ("conv_id", "block", "i", "ends")]
    at = F.coalesce("before", F.lit(0)) + F.col("i")
    return skew_safe_join(numbered, sizes.filter("blocks > 1").drop("blocks"), ["conv_id", "block"]).select(
        "conv_id", at.alias("at"), F.coalesce(at == F.col("total"), "ends").alias("last"), *named)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: its depth, a 128-bit digest of all turns so far, and the digest without this turn.

    A digest joins, by exclusive or, hashes of each turn with its place. Digests of long conversations are joined from
    those of their blocks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    hashes = [F.xxhash64(F.lit(k), "role", "text").alias(name) for k, name in enumerate(("x", "y"))]
    numbered = number_turns(turns, [*hashes, words.alias("words")])
    placed = stored(numbered.select("conv_id", F.col("at").alias("depth"), "last", "words", F.shiftright("at", BLOCK_BITS).alias("block"),
                                    F.xxhash64("at", "x").alias("x"), F.xxhash64("at", "y").alias("y")))
    totals = placed.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("before_a"), F.bit_xor("y").alias("before_b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("conv_id", "block", *[F.bit_xor(c).over(earlier).alias(c) for c in ("before_a", "before_b")]).filter("before_a IS NOT NULL")
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.select("*", F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"))
    joined = skew_safe_join(joined, starts, ["conv_id", "block"]).withColumns(
        {c: F.col(c).bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in KEY})
    return joined.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
                         F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"), "words", "last")


def _cells(batch: pa.RecordBatch, names: tuple[str, str], cells: int) -> list[np.ndarray]:
    """The place of each digest in both rows of the sketch; its two halves serve as the hash functions."""
    return [batch[name].to_numpy() % cells + k * cells for k, name in enumerate(names)]


def _count(cells: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One task's sketch, in parts of PART_CELLS cells. A count of two stands for any higher one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(2 * cells, np.uint8)
        for batch in batches:
            for places in _cells(batch, ("a", "b"), cells):
                found, counts = np.unique(places, return_counts=True)
                sketch[found] = np.minimum(sketch[found] + np.minimum(counts, 2), 2)
        for part, values in enumerate(sketch.reshape(-1, min(cells, PART_CELLS))):
            if values.any():
                yield pa.record_batch({"part": [part], "counts": [zlib.compress(values.tobytes(), 1)]})
    return count


def _merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, part = np.zeros(1, np.uint8), 0
    for batch in parts:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            total = np.minimum(total + np.frombuffer(zlib.decompress(counts), np.uint8), 2)
    yield pa.record_batch({"part": [part], "counts": [zlib.compress(total.tobytes(), 1)]})


def _read(sketch: Broadcast, cells: int) -> np.ndarray:
    whole = np.zeros(2 * cells, np.uint8).reshape(-1, min(cells, PART_CELLS))
    for part, counts in sketch.value:
        whole[part] = np.frombuffer(zlib.decompress(counts), np.uint8)
    return whole.ravel()


def _screened(prefixes: DataFrame) -> DataFrame:
    """Add whether a count-min sketch proves a prefix, and the one before it, to belong to a single conversation.

    A count-min estimate is never too low, so an estimate of one is a proof. The sketch has a fixed bound. Beyond it,
    fewer single prefixes are recognised, which costs shuffling but no exactness.
    """
    cells = min(max(FEWEST_CELLS, 1 << (8 * prefixes.count()).bit_length()), MOST_CELLS)
    counts = prefixes.select("a", "b").mapInArrow(_count(cells), "part long, counts binary")
    merged = counts.groupBy("part").applyInArrow(_merge, "part long, counts binary").collect()
    sketch = prefixes.sparkSession.sparkContext.broadcast([(x["part"], bytes(x["counts"])) for x in merged])

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _read(sketch, cells)
        for batch in batches:
            for name, digests in (("single", ("a", "b")), ("parent_single", ("parent_a", "parent_b"))):
                first, second = _cells(batch, digests, cells)
                single = np.minimum(seen[first], seen[second]) == 1
                if name == "parent_single":
                    single &= batch["depth"].to_numpy() > 1  # what comes before a first turn is the root
                batch = batch.append_column(name, pa.array(single))
            yield batch

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return prefixes.mapInArrow(screen, f"{kinds}, single boolean, parent_single boolean")


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, which arrive in sorted pieces, one node after the other."""
    now, digest, found = None, None, []
    for batch in batches:
        for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) == now:
                digest.update(b",")
            else:
                found += [(*now, digest.hexdigest())] if now else []
                now, digest = (a, b), sha256()
            digest.update(ids.encode())
        yield pa.record_batch({c: pa.array([x[k] for x in found], kind) for k, (c, kind) in enumerate(
            (("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())))})
        found = []
    if now:
        yield pa.record_batch({"a": [now[0]], "b": [now[1]], "ends_sha256": [digest.hexdigest()]})


def _ends(shared: DataFrame) -> DataFrame:
    """A digest of the ids of the conversations that end at each node, joined in blocks of neighbouring ids."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    pieces = shared.filter("last").groupBy("a", "b", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(ids.alias("ids"))
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "block").mapInArrow(_digest_ids, "a long, b long, ends_sha256 string")


def _shared_nodes(shared: DataFrame, tails: DataFrame) -> DataFrame:
    """Every node of the prefixes that may be shared, counted exactly. `tails` has those known to be single."""
    nodes = stored(shared.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"), F.max("parent_single").alias("parent_single")))
    parents = [F.col(f"parent_{c}").alias(c) for c in KEY]
    children = (nodes.filter("depth > 0").select(*parents).unionByName(tails.filter("NOT parent_single").select(*parents))
                .groupBy(*KEY).agg(F.count("*").alias("n_children")))
    nodes = stored(nodes.join(children, KEY, "left").fillna(0, "n_children").withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))

    # Each node belongs to its smallest conversation, whose own nodes are the lowest ones of its path. So a subtree's sum
    # is that over its conversations, less what the node's own conversation has above it.
    owned = (nodes.select("conv_id", (F.col("n_children") == 0).cast("long").alias("leaves"), "saved")
             .unionByName(tails.filter("last").select("conv_id", F.lit(1).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))
             .groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).filter("leaves + saved > 0"))
    sums = skew_safe_join(shared.select("conv_id", *KEY), owned, ["conv_id"], "inner").groupBy(*KEY).agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("below"))
    nodes = running_sums(nodes.withColumn("i", F.col("depth")), {"down_to": F.col("saved")}, ["conv_id"], 1 << BLOCK_BITS)
    return nodes.join(sums, KEY, "left").join(_ends(shared), KEY, "left").select(
        *KEY, "conv_id", "depth", "parent_a", "parent_b", "parent_single", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
        (F.coalesce("below", F.lit(0)) - F.col("down_to").cast("long") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations' first turns, with one row for each node.

    Takes `conv_id`, `turn`, `role` and `text`; other columns are ignored. `conversations` may list further conv_id that
    have no turn. A node of depth d is a distinct sequence of d first turns; the root has none. Turns equal each other
    when role and text do, with null as an empty text; rows that repeat a turn are turns of their own. Rows without a
    conv_id take no part, and without any conversation there is no root.

    Returns conv_id and n_convs (the smallest and the number of conversations that start with the node), depth,
    parent_conv_id, n_children, n_leaves (below and at the node), saved_tokens (words of the subtree's last turns that
    need no second computation when shared prefixes are cached) and ends_sha256 (a digest of the ids that end there).

    A sketch first finds the prefixes that one conversation alone has. Those are returned as they are; only prefixes
    that may be shared are grouped.
    """
    turns = turns.withColumn("conv_id", F.col("conv_id").cast("long"))
    prefixes = stored(_screened(stored(_prefixes(turns))))
    ids = prefixes.filter("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
        ids = ids.union(listed.join(ids.select("conv_id"), "conv_id", "left_anti").select("conv_id", F.lit(True)))
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    roots = ids.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), none.alias("parent_a"), none.alias("parent_b"),
                       zero.alias("words"), "last", F.lit(False).alias("single"), F.lit(False).alias("parent_single"))
    tails, shared = prefixes.filter("single"), prefixes.filter("NOT single").unionByName(roots)
    nodes = stored(_shared_nodes(shared, tails))
    one, own = F.lit(1).cast("long"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)
    alone = tails.select("conv_id", "depth", "parent_a", "parent_b", "parent_single", one.alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
                         one.alias("n_leaves"), zero.alias("saved_tokens"), F.when(F.col("last"), own).otherwise(EMPTY_SHA256).alias("ends_sha256"))
    every = alone.unionByName(nodes.drop(*KEY))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("above"))
    below_shared = skew_safe_join(every.filter("NOT parent_single"), parents, ["parent_a", "parent_b"])
    return below_shared.unionByName(every.filter("parent_single").withColumn("above", F.col("conv_id"))).select(
        "conv_id", "depth", F.col("above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
