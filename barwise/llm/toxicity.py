"""Toxicity scores from positive and unlabelled texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barwise.llm.common import documents, held_out
from barwise.llm.words import slices, text_bytes, word_hashes, word_spans

#: Bounds of the training sample, and of the words that the classifier weighs.
MOST_POSITIVE, MOST_UNLABELLED, MOST_WORDS = 4000, 12000, 3000

#: Words are runs of letters, digits and non-ASCII characters here.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's words, and the index of the text that each belongs to."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, GAPS)
    return word_hashes(data, starts, ends), np.repeat(np.arange(len(texts)), np.diff(first))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            rows = batch.slice(part.start, part.stop - part.start)
            hashes, owner = distinct_words(rows["text"])
            cuts = np.searchsorted(owner, np.arange(1, len(rows["text"])))
            words = [np.unique(x).view(np.int64) for x in np.split(hashes, cuts)]
            yield pa.record_batch({"positive": rows["positive"], "words": pa.array(words, pa.list_(pa.int64()))})


def fit_pu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 500, rate: float = 0.3,
           decay: float = 1e-6) -> tuple[np.ndarray, np.ndarray, float]:
    """A linear classifier of word sets by non-negative positive-unlabelled learning, as (words, weights, bias).

    The risk of taking unlabelled texts as negative is corrected by the share `prior` of positives among them. When
    the corrected part falls below zero, the model has begun to learn the unlabelled positives by heart, and the step
    goes against that part alone. Without texts of either kind, every score is low.
    """
    if not positive or not unlabelled:
        return np.zeros(0, np.int64), np.zeros(0), -10.0

    def frequencies(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([*sets, np.zeros(0, np.int64)]), return_counts=True)

    words, n_positive = frequencies(positive)
    other, n_other = frequencies(unlabelled)
    place = np.minimum(np.searchsorted(other, words), max(len(other) - 1, 0))
    among = np.where(other[place] == words, n_other[place], 0) if len(other) else np.zeros(len(words))
    p, u = n_positive / len(positive), among / len(unlabelled)
    contrast = (p - u) / np.sqrt((p + u + 1e-9) / min(len(positive), len(unlabelled)))
    best = np.argsort(-np.abs(contrast), kind="stable")[:MOST_WORDS]
    telling = (contrast > 1.5) & (n_positive >= 4) & (prior * p > u / 3)  # at least a third of its texts are positive
    words = np.sort(words[best[telling[best]]])

    sets = [*positive, *unlabelled]
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    column = np.concatenate([*sets, np.zeros(0, np.int64)])
    place = np.minimum(np.searchsorted(words, column), max(len(words) - 1, 0))
    known = words[place] == column if len(words) else np.zeros(len(column), bool)
    owner, place = owner[known], place[known]
    is_positive = np.arange(len(sets)) < len(positive)

    weights, bias = np.zeros(len(words)), 0.0
    moment, squares = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-(np.bincount(owner, weights[place], len(sets)) + bias)))
        slope = score * (1 - score)  # of the sigmoid loss of being called positive
        negative = score[~is_positive].mean() - prior * score[is_positive].mean()
        towards = np.where(is_positive, -prior / len(positive), 1 / len(unlabelled)) * slope
        if negative >= 0:
            towards += np.where(is_positive, -prior / len(positive), 0) * slope
        else:
            towards = -towards
        gradient = np.append(np.bincount(place, towards[owner], len(words)) + decay * weights, towards.sum())
        moment = 0.9 * moment + 0.1 * gradient
        squares = 0.999 * squares + 0.001 * gradient**2
        change = rate * (moment / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return words, weights, float(bias)


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the classifier on texts known as toxic and on texts of unknown kind.

    `labels` has doc_id and toxic. At most MOST_POSITIVE toxic documents and MOST_UNLABELLED others, chosen by a hash
    of their doc_id, reach the driver, as sets of word hashes; the share of toxic labels serves as class prior.
    """
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    positive = labels.filter("toxic = 1").select("doc_id", F.lit(True).alias("positive")).orderBy(order).limit(MOST_POSITIVE)
    others = docs.select("doc_id", F.lit(False).alias("positive")).orderBy(order).limit(MOST_UNLABELLED)
    sample = docs.join(F.broadcast(positive.union(others)), "doc_id").select("positive", "text")
    rows = sample.mapInArrow(_words, "positive boolean, words array<long>").toArrow()
    found: dict[bool, dict[bytes, np.ndarray]] = {True: {}, False: {}}
    for positive, words in zip(rows["positive"].to_pylist(), (x for chunk in rows["words"].chunks for x in chunk), strict=True):
        words = np.asarray(words.values)
        found[positive][words.tobytes()] = words  # copies of a text count once
    return fit_pu([*found[True].values()], [*found[False].values()], share)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """`docs` with a column `score` in 0 to 1, the higher the likelier toxic; null texts count as empty."""
    words, weights, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                hashes, owner = distinct_words(rows["text"])
                place = np.minimum(np.searchsorted(words, hashes.view(np.int64)), max(len(words) - 1, 0))
                known = words[place] == hashes.view(np.int64) if len(words) else np.zeros(len(hashes), bool)
                pairs = np.unique(owner[known] * max(len(words), 1) + place[known])
                total = np.bincount(pairs // max(len(words), 1), weights[pairs % max(len(words), 1)], rows.num_rows) if len(pairs) else np.zeros(rows.num_rows)
                scores = 1 / (1 + np.exp(-np.clip(total + bias, -50, 50)))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)], [*rows.schema.names, "score"])

    plain = docs.select([c for c in docs.columns if c != "score"])
    return plain.mapInArrow(run, StructType([*plain.schema, StructField("score", DoubleType())]))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on four fifths of the labels and score every text of `docs` (doc_id, text).

    Returns doc_id, held_out (whether training left the document out), score and predicted (1 from a score of 0.5).
    Null and empty texts get the score of a text without known words. Repeated rows are scored each; without toxic
    labels all scores are low.
    """
    known = labels.select("doc_id", "toxic").filter(~held_out(F.col("doc_id")))
    docs = docs.select("doc_id", "text")
    model = train(docs.filter(~held_out(F.col("doc_id"))), known)
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document."""
    return score_toxicity(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
