"""Quality scores from document statistics by random Fourier features and calibrated ridge regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import documents, durable, held_out
from barwise.llm.words import slices, text_bytes, word_hashes, word_spans

#: Random features, width of the Gaussian kernel in standard deviations, ridge penalty a row, and bins of scores.
FEATURES, WIDTH, PENALTY, BINS = 192, 3.0, 1e-4, 500
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"\n"]
N_STATS = len(CLASSES) + 6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of N_STATS statistics for each text: logarithms of its length and words, and shares that do not grow."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    hashes, n = word_hashes(data, starts, ends), np.diff(first)
    size, some = np.diff(offsets), np.maximum(n, 1)

    def total(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[bounds])

    columns = [np.log1p(size), np.log1p(n)]
    for letters in CLASSES:
        member = np.zeros(256, bool)
        member[list(letters)] = True
        columns.append(np.sqrt(total(member[data], offsets) / np.maximum(size, 1)))
    length = (ends - starts).astype(float)
    mean = total(length, first) / some
    columns += [np.log1p(mean), np.log1p(np.sqrt(np.maximum(total(length**2, first) / some - mean**2, 0)))]
    columns.append(np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)]) / some)
    pairs = np.append(hashes[1:], 0) + hashes * np.uint64(3) if len(hashes) else hashes
    columns.append(np.array([len(np.unique(pairs[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)]) / some)
    return np.column_stack(columns)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            rows = batch.slice(part.start, part.stop - part.start)
            yield pa.record_batch({"doc_id": rows["doc_id"], "stats": pa.array(list(text_statistics(rows["text"])), pa.list_(pa.float64()))})


class Scorer:
    """A ridge regression on random Fourier features, which approximate a Gaussian kernel over scaled statistics."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, seed: int = 8):
        random = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.maximum(deviation, 1e-6)
        self.directions = random.normal(0, 1 / WIDTH, (len(mean), FEATURES))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps, self.levels = np.array([0.0]), np.array([0.5])

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.deviation, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -1, 2)

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores. A thousandth of the raw score keeps the order within a level."""
        raw = self.raw(stats)
        return 0.999 * np.interp(raw, self.steps, self.levels) + 0.001 * (raw + 1) / 3


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence to `values`: neighbours in the wrong order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] > pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            pools.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield np.array(batch["stats"].to_pylist()), batch


def fit(labelled: DataFrame) -> Scorer:
    """Fit a Scorer on all rows of `labelled` (stats, label).

    Each partition adds up its own normal equations and histogram of scores, and Spark sums them over partitions: the
    driver receives as many numbers as the equations have, whatever the number of rows.
    """
    moments = labelled.select(F.posexplode("stats").alias("k", "x")).groupBy("k").agg(F.avg("x"), F.stddev_pop("x")).orderBy("k").collect()
    scorer = Scorer(np.array([r[1] for r in moments] or [0.0] * N_STATS), np.array([r[2] for r in moments] or [1.0] * N_STATS))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for stats, batch in _matrix(batches):
            z = scorer.features(stats)
            total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pa.record_batch({"k": np.arange(total.size), "x": total.ravel()})

    sums = labelled.mapInArrow(equations, "k long, x double").groupBy("k").agg(F.sum("x").alias("x")).orderBy("k").toPandas()["x"].to_numpy()
    sums = sums.reshape(FEATURES + 1, FEATURES + 2) if len(sums) else np.zeros((FEATURES + 1, FEATURES + 2))
    gram, target = sums[:, :-1], sums[:, -1]
    scorer.weights = np.linalg.solve(gram + (PENALTY * gram[-1, -1] + 1e-9) * np.eye(FEATURES + 1), target)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BINS, 2))
        for stats, batch in _matrix(batches):
            place = np.minimum(((scorer.raw(stats) + 1) / 3 * BINS).astype(int), BINS - 1)
            total[:, 0] += np.bincount(place, minlength=BINS)
            total[:, 1] += np.bincount(place, batch["label"].to_numpy(), BINS)
        yield pa.record_batch({"k": np.arange(BINS), "n": total[:, 0], "y": total[:, 1]})

    bins = labelled.mapInArrow(histogram, "k long, n double, y double").groupBy("k").agg(F.sum("n").alias("n"), F.sum("y").alias("y")).filter("n > 0").orderBy("k").toPandas()
    if len(bins):
        scorer.steps = (bins["k"].to_numpy() + 0.5) / BINS * 3 - 1
        scorer.levels = isotonic((bins["y"] / bins["n"]).to_numpy(), bins["n"].to_numpy())
    return scorer


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on four fifths of `labels` (doc_id, quality) and score every text of `docs` (doc_id, text).

    Returns doc_id, held_out (whether training left the document out), score in 0 to 1 and predicted (1 from a score of
    0.3). Null texts count as empty, and an empty text is scored by its statistics like any other. Repeated rows are
    scored each. Without labels every score is near 0.5.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    stats = durable(texts.mapInArrow(_statistics, f"doc_id {kind}, stats array<double>"))
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("label"))
    scorer = fit(durable(stats.join(known, "doc_id").select("stats", "label")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, batch in _matrix(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": np.clip(scorer.score(rows), 0, 1)})

    scores = stats.mapInArrow(run, f"doc_id {kind}, score double")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document."""
    return score_quality(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
