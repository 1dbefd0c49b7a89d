"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and anchors that one task compares, and those of one tile of scores inside it.
ROWS, ANCHORS = 8192, 4096
TILE_ROWS, TILE_ANCHORS = 4096, 256
#: Matrices up to this size in any direction are multiplied directly.
LEAF = 32

#: Marks a free place of a heap, and scores that take no part.
NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, from seven products of their quarters.

    Odd sides are padded with a zero row or column. All sums are exact integers.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    n, k, m = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:n, :k], a[:n, k:], a[n:, :k], a[n:, k:]
    b11, b12, b21, b22 = b[:k, :m], b[:k, m:], b[k:, :m], b[k:, m:]
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6, p7 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * n, 2 * m), np.int64)
    out[:n, :m], out[:n, m:] = p1 + p4 - p5 + p7, p3 + p5
    out[n:, :m], out[n:, m:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:rows, :columns]


class Heaps:
    """The best (score, id) pairs of many queries: higher scores first, then smaller ids. Heaps of parts can be merged."""

    def __init__(self, queries: int, size: int):
        self.scores = np.full((queries, size), NONE)
        self.ids = np.full((queries, size), np.iinfo(np.int64).max)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge the best of a tile into the heaps of the queries `at`. `ids` are ascending; `scores` is overwritten."""
        size, every = self.scores.shape[1], np.arange(len(at))
        found, places = [self.scores[at]], [self.ids[at]]
        for _ in range(min(size, scores.shape[1])):
            best = scores.argmax(1)  # the first one, which has the smallest id
            found.append(scores[every, best][:, None])
            places.append(np.where(found[-1] == NONE, np.iinfo(np.int64).max, ids[best][:, None]))
            scores[every, best] = NONE
        joined, named = np.hstack(found), np.hstack(places)
        order = np.lexsort((named, ~joined), axis=1)[:, :size]  # ~x falls as x grows, without overflow
        self.scores[at], self.ids[at] = np.take_along_axis(joined, order, 1), np.take_along_axis(named, order, 1)


def _unpacked(table: pa.Table, scale: int) -> tuple[pa.Table, np.ndarray]:
    """The rows in order of vec_id, one for each, and floor(scale * x) of their vectors, padded with zeros."""
    table = table.sort_by([(c, "ascending") for c in ("vec_id", "label", "digest")]).combine_chunks()
    ids = table["vec_id"].to_numpy()
    table = table.filter(pa.array(np.append(True, ids[1:] != ids[:-1])[: len(ids)])).combine_chunks()
    lengths = table["embedding"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, column] = np.clip(np.floor(values * scale), -(2.0**62), 2.0**62)
    return table, out


def _sides(anchors: pa.Table, rows: pa.Table, scale: int):
    anchors, a = _unpacked(anchors, scale)
    rows, b = _unpacked(rows, scale)
    width = max(a.shape[1], b.shape[1])
    return anchors, np.pad(a, [(0, 0), (0, width - a.shape[1])]), rows, np.pad(b, [(0, 0), (0, width - b.shape[1])])


def _positives(most: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows with an anchor's own label in one block of rows."""
    def mine(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, a, rows, b = _sides(anchors, rows, scale)
        a_ids, ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        a_labels, labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
        heaps = Heaps(len(a_ids), most)
        for label in np.unique(a_labels):
            own, same = np.flatnonzero(a_labels == label), np.flatnonzero(labels == label)
            for i in range(0, len(own), TILE_ANCHORS):
                for j in range(0, len(same), TILE_ROWS):
                    at, to = own[i : i + TILE_ANCHORS], same[j : j + TILE_ROWS]
                    scores = strassen(a[at], b[to].T)
                    scores[a_ids[at][:, None] == ids[to]] = NONE
                    heaps.add(at, scores, ids[to])
        full = heaps.scores != NONE
        return pa.table({"anchor_id": np.repeat(a_ids, full.sum(1)), "positive_id": heaps.ids[full], "positive_score": heaps.scores[full]})
    return mine


def _negatives(most: int, low: int, high: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of other labels in the window below each positive's score, in one block of rows."""
    def mine(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, a, rows, b = _sides(anchors, rows, scale)
        labels, ids = rows["label"].to_numpy(), rows["vec_id"].to_numpy()
        positives = anchors["positives"].combine_chunks()
        counts = positives.value_lengths().to_numpy()
        first = np.cumsum(counts) - counts
        positive_ids, scores_of = (positives.flatten().field(k).to_numpy() for k in (0, 1))
        heaps = Heaps(len(scores_of), most)
        bottom, top = -(-low * scores_of // 100), high * scores_of // 100
        for i in range(0, len(a), TILE_ANCHORS):
            at = np.arange(i, min(i + TILE_ANCHORS, len(a)))
            for j in range(0, len(b), TILE_ROWS):
                scores = strassen(a[at], b[j : j + TILE_ROWS].T)
                scores[anchors["label"].to_numpy()[at][:, None] == labels[j : j + TILE_ROWS]] = NONE
                for k in range(counts[at].max(initial=0)):
                    has = np.flatnonzero(counts[at] > k)
                    window = first[at[has]] + k
                    inside = np.where(scores[has] <= top[window][:, None], scores[has], NONE)
                    heaps.add(window, inside, ids[j : j + TILE_ROWS])
        full = (heaps.scores != NONE) & (heaps.scores >= bottom[:, None])
        per = full.sum(1)
        return pa.table({
            "anchor_id": np.repeat(np.repeat(anchors["vec_id"].to_numpy(), counts), per), "positive_id": np.repeat(positive_ids, per),
            "positive_score": np.repeat(scores_of, per), "negative_id": heaps.ids[full], "negative_score": heaps.scores[full]})
    return mine


def _best(found: DataFrame, keys: list[str], name: str, most: int) -> DataFrame:
    """Merge the blocks' heaps: the `most` best rows for each key, which Spark already cuts down before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score `low` to `high` % of the positive.

    Takes `vec_id`, `label` and `embedding`; other columns are ignored. A score is the inner product of two vectors whose
    components became floor(scale * x), as a 64-bit integer; ties go to the smaller vec_id. Positives have the anchor's
    label, negatives another one. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows without an id, label or vector take no part, nor do vectors with a null or non-finite
    component. Rows that repeat a vec_id count as one, the smallest label going first. Shorter vectors end in zeros.

    Anchors and rows are dealt into blocks by their ids, and each task compares one block of each, so neither a frequent
    label nor a vector with many copies can fill a task.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.xxhash64("embedding").alias("digest"))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole)
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    row_blocks, anchor_blocks = -(-size["rows"] // ROWS) or 1, -(-size["anchors"] // ANCHORS) or 1

    def placed(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        columns = [F.col(c).alias(c) for c in side.columns if c != "is_anchor"]  # new names keep both sides apart
        return side.select(*columns, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def compared(anchors: DataFrame, task: Callable, schema: str) -> DataFrame:
        left = placed(anchors, "j", anchor_blocks, "i", row_blocks).groupBy("i", "j")
        return left.cogroup(placed(rows, "i", row_blocks, "j", anchor_blocks).groupBy("i", "j")).applyInArrow(task, schema)

    anchors = rows.filter("is_anchor")
    near = _best(compared(anchors, _positives(positives, scale), "anchor_id long, positive_id long, positive_score long"),
                 ["anchor_id"], "positive", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = compared(anchors.join(near, "vec_id"), _negatives(negatives, low, high, scale),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
