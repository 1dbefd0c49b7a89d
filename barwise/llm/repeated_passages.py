"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import documents, skew_safe_join, stored
from barwise.llm.words import BASE, BYTE_VALUES, mix, powers, slices, text_bytes

#: Length of a repeated string in bytes.
LENGTH = 200
#: Lengths of the strings that stand for their surroundings, one for each comparison; the last one compares exactly.
GRAMS = (60, 184, LENGTH)

Batches = Iterator[pa.RecordBatch]


def stretches(data: np.ndarray, offsets: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the windows of LENGTH bytes of all texts into runs that share their anchor.

    A window's anchor is the leftmost of its strings of `gram` bytes with the smallest hash, so equal windows have
    equal anchors. Returns each run's first window, its number of windows, and the hashes of its anchor and of all bytes
    that it covers. Two equal windows never lie in one run.
    """
    m = len(data) - LENGTH + 1
    long = np.diff(offsets) >= LENGTH
    if not long.any():
        return (np.zeros(0, np.int64),) * 4
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    inverse = powers(pow(BASE, -1, 2**64), len(data) + 1)
    grams = mix((sums[gram:] - sums[:-gram]) * inverse[: len(data) - gram + 1])
    smallest, width, needed = grams, 1, LENGTH - gram + 1
    while width < needed:
        step = min(width, needed - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    cuts = np.ones(m + 1, bool)
    cuts[1:m] = (smallest[1:] != smallest[:-1]) | (grams[: m - 1] == smallest[:-1])  # the anchor changes or is left behind
    begins, ends = offsets[:-1][long], offsets[1:][long] - LENGTH + 1
    cuts[begins] = cuts[ends] = True
    starts = np.flatnonzero(cuts)
    starts, stops = starts[:-1], starts[1:]
    inside = starts < ends[np.searchsorted(begins, starts, "right") - 1]
    inside &= starts >= begins[0]
    starts, stops = starts[inside], stops[inside]
    whole = mix((sums[stops + LENGTH - 1] - sums[starts]) * inverse[starts])
    return starts, stops - starts, smallest[starts].view(np.int64), whole.view(np.int64)


def _runs(gram: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part in slices(batch["text"], 500_000):
                own = batch.slice(part.start, part.stop - part.start)
                data, offsets = text_bytes(own["text"])
                starts, windows, anchor, whole = stretches(data, offsets, gram)
                text = np.searchsorted(offsets, starts, "right") - 1
                first = own["start"].to_numpy()[text]
                yield pa.record_batch({"key": own["key"].to_numpy()[text], "start": first, "at": starts - offsets[text] + first,
                                       "windows": windows, "anchor": anchor, "whole": whole})
    return run


def _cut(batches: Batches) -> Batches:
    """The bytes that each of a text's `runs` covers, as texts of their own."""
    for batch in batches:
        for part in slices(batch["text"], 500_000):
            own = batch.slice(part.start, part.stop - part.start)
            data, offsets = text_bytes(own["text"])
            text = np.repeat(np.arange(len(own)), own["runs"].value_lengths().to_numpy())
            at, windows = (own["runs"].flatten().field(k).to_numpy() for k in (0, 1))
            begins = (offsets[text] + at - own["start"].to_numpy()[text]).tolist()
            whole = data.tobytes()
            pieces = [whole[a : a + n + LENGTH - 1] for a, n in zip(begins, windows.tolist(), strict=True)]
            yield pa.record_batch({"key": own["key"].to_numpy()[text], "start": at, "text": pa.array(pieces, pa.binary())})


def _remove(batches: Batches) -> Batches:
    for batch in batches:
        out = []
        for text, runs in zip(batch["text"], batch["runs"], strict=True):
            data = np.frombuffer(text.as_py(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            if runs.is_valid:
                at, windows = (runs.values.field(k).to_numpy() for k in (0, 1))
                np.add.at(change, at, 1)
                np.add.at(change, at + windows + LENGTH - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = np.count_nonzero(gone[1:] > gone[:-1]) + int(gone[:1].sum())
            kept = data[~gone].tobytes()
            out.append((len(data), len(data) - len(kept), spans, sha256(kept).hexdigest(), kept))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(), "kept": pa.binary()}
        yield pa.record_batch({"doc_id": batch["doc_id"]} | {c: pa.array(x, kind) for (c, kind), x in zip(kinds.items(), columns, strict=True)})


def _run_lists(runs: DataFrame, keys: list[str]) -> DataFrame:
    """The different runs of each text; copies of a text add nothing, so a list is never longer than its text."""
    return runs.groupBy(*keys).agg(F.collect_set(F.struct("at", "windows")).alias("runs"))


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Runs of windows that all start elsewhere too, as (key, at, windows), for texts given as (key, start, text).

    Texts are cut into runs around an anchor. An anchor that occurs once rules its run out, and runs that equal another
    one are repeated as a whole. Where runs around an anchor differ, mostly at the ends of repeated passages, one of
    each kind is compared again with longer anchors, and at last window by window.
    """
    found = []
    for gram in GRAMS:
        runs = texts.mapInArrow(_runs(gram), "key long, start long, at long, windows long, anchor long, whole long")
        anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("whole") == F.max("whole")).alias("equal"))
        # Complemented anchors give the join a shuffle of its own, in which adaptive execution can split a hot anchor.
        flip = F.expr("~anchor").alias("anchor")
        shared = runs.select("key", "start", "at", "windows", "whole", flip).join(anchors.filter("n > 1").select(flip, "equal"), "anchor")
        if gram == LENGTH:
            found.append(shared.select("key", "at", "windows"))
            break
        shared = stored(shared)
        unequal = shared.filter("NOT equal")
        kinds = stored(unequal.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "at", "windows")).alias("one")))
        again = skew_safe_join(unequal, kinds.filter("n > 1").select("anchor", "whole"), ["anchor", "whole"], "inner")
        found += [shared.filter("equal").select("key", "at", "windows"), again.select("key", "at", "windows")]
        lists = _run_lists(kinds.select("one.*"), ["key", "start"])
        texts = stored(texts.dropDuplicates(["key", "start"]).join(lists, ["key", "start"]).mapInArrow(_cut, "key long, start long, text binary"))
    return reduce(DataFrame.union, found)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a string of LENGTH bytes covers which also starts elsewhere in the corpus.

    Takes `doc_id` and `text`, as UTF-8 bytes; other columns are ignored. Returns doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs), kept_sha256 and kept (the remaining bytes). Strings do not cross documents, may overlap
    and may repeat within a document. Null texts count as empty. Repeated rows are copies of each other.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).withColumn("key", F.xxhash64("text"))
    lists = _run_lists(repeated_runs(texts.select("key", F.lit(0).cast("long").alias("start"), "text")), ["key"])
    kind = texts.schema["doc_id"].dataType.simpleString()
    return skew_safe_join(texts, lists, ["key"]).mapInArrow(
        _remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's length, removed bytes and runs, and a digest of what is left."""
    return remove_repeats(documents(spark, data_dir)).drop("kept")
