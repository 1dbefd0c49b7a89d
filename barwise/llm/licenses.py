"""License scanning: word groups shared with known license texts vote for the diagonals on which they lie."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.common import documents, skew_safe_join, stored
from barwise.llm.license_texts import MORE_PHRASES, NOTICES, PHRASES
from barwise.llm.words import mix, slices, text_bytes, word_hashes, word_spans

#: Words in a group.
GRAM = 3
#: A notice counts if this many of 100 of its word groups are there. Inserted or missing words move its later words to
#: another diagonal, at most MOST_MOVED away.
PERCENT, MOST_MOVED = 80, 8
#: Groups that one row carries, bytes of text that are hashed at once, and spans up to which these are broadcast (8 MB).
ROW_GRAMS, PIECE, FEW_SPANS = 8192, 1_000_000, 100_000

#: Marks the bytes that separate words: all of ASCII but digits and letters. A-Z count as a-z.
GAPS = np.zeros(256, bool)
GAPS[:128] = True
GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, in lower case."""
    return WORD.findall(text.lower())


#: Words, label, and whether the words must match in full, for each known text. The PHRASES come first.
TEMPLATES = [(words_of(text.encode()), label, texts is not NOTICES)
             for texts in (PHRASES, MORE_PHRASES, NOTICES) for text, label in texts.items()]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, and each text's first word. Long texts are read in pieces that end at a gap."""
    found, a = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    while a < len(data):
        b = a + PIECE
        while b < len(data) and not (gaps := np.flatnonzero(GAPS[data[b : b + PIECE]])).size:
            b += PIECE
        b = b + gaps[0] if b < len(data) else len(data)
        starts, ends, _ = word_spans(data[a:b], offsets[(offsets >= a) & (offsets <= b)] - a, GAPS)
        found.append((starts + a, ends + a, word_hashes(data[a:b], starts, ends)))
        a = b
    starts, ends, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def _grams(hashes: np.ndarray) -> np.ndarray:
    """A hash of each GRAM words in a row."""
    rolled = np.zeros(max(len(hashes) - GRAM + 1, 0), np.uint64)
    for k in range(GRAM if len(rolled) else 0):
        rolled = mix(rolled + hashes[k : len(rolled) + k])
    return rolled.view(np.int64)


def _all_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All word groups of each text, ROW_GRAMS to a row, with the place of the first one."""
    for batch in batches:
        for part in slices(batch["text"], PIECE):
            own = batch.slice(part.start, part.stop - part.start)
            _, _, hashes, first = _words(*text_bytes(own["text"]))
            grams = _grams(hashes)
            counts = np.maximum(np.diff(first) - GRAM + 1, 0)
            rows = -(-counts // ROW_GRAMS)
            text = np.repeat(np.arange(len(own)), rows)
            place = (np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)) * ROW_GRAMS
            sizes = np.minimum(counts[text] - place, ROW_GRAMS)
            ends = np.cumsum(np.append(0, sizes))
            inside = np.repeat(first[text] + place - ends[:-1], sizes) + np.arange(ends[-1])
            yield pa.record_batch({"a": own["a"].to_numpy()[text], "b": own["b"].to_numpy()[text], "place": place,
                                   "grams": pa.ListArray.from_arrays(ends.astype(np.int32), grams[inside])})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's number of words in place of its text."""
    for batch in batches:
        for part in slices(batch["text"], PIECE):
            own = batch.slice(part.start, part.stop - part.start)
            _, _, first = word_spans(*text_bytes(own["text"]), GAPS)
            yield own.drop_columns(["text"]).append_column("n_words", pa.array(np.diff(first), pa.int64()))


def _template_grams(spark: SparkSession) -> DataFrame:
    """The word groups of all known texts, with the votes that each text needs and how far its words may be moved."""
    rows = []
    for k, (words, _, whole) in enumerate(TEMPLATES):
        data, offsets = text_bytes(pa.array([b" ".join(words)], pa.binary()))
        grams = _grams(_words(data, offsets)[2]).tolist()
        needed = len(grams) if whole else -(-PERCENT * len(grams) // 100)
        rows += [(gram, k, place, needed, 0 if whole else MOST_MOVED) for place, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, at int, needed int, moved int")


def _spans(texts: DataFrame) -> DataFrame:
    """Where a known text probably stands, as (a, b, template, start, stop) in words."""
    grams = texts.select("a", "b", "text").mapInArrow(_all_grams, "a long, b long, place long, grams array<long>")
    grams = grams.select("a", "b", "place", F.posexplode("grams").alias("i", "gram"))
    known = F.broadcast(_template_grams(texts.sparkSession))  # a few hundred rows
    hits = grams.join(known, "gram").select("a", "b", "template", "needed", "moved", "at", (F.col("place") + F.col("i") - F.col("at")).alias("diagonal"))
    text = ["a", "b", "template", "needed", "moved"]
    diagonals = hits.distinct().groupBy(*text, "diagonal").agg(  # copies of a text vote once
        F.count("*").alias("votes"), F.min("at").alias("low"), F.max("at").alias("high"))
    order = Window.partitionBy(*text).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.col("moved"), F.lit(True))
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(order))
    return merged.groupBy(*text, "group").agg(
        F.sum("votes").alias("votes"), F.min(F.col("diagonal") + F.col("low")).alias("start"),
        F.max(F.col("diagonal") + F.col("high") + GRAM).alias("stop")).filter("votes >= needed").select("a", "b", "template", "start", "stop")


def _share(found: list[bytes], template: int) -> float:
    """How much of a known text the words `found` hold, by its word groups; all or nothing for a phrase."""
    words, _, whole = TEMPLATES[template]
    if whole:
        return float(found == words)
    groups = [{tuple(x[i : i + GRAM]) for i in range(len(x) - GRAM + 1)} for x in (found, words)]
    return len(groups[0] & groups[1]) / len(groups[1])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each span with the known text, and sum up what each text holds."""
    for batch in batches:
        out = []
        for a, b, text, spans in zip(*(batch[c] for c in ("a", "b", "text", "spans")), strict=True):
            data, offsets = text_bytes(pa.array([text.as_py()], pa.string()))
            starts, ends, _, _ = _words(data, offsets)
            whole, places, labels, base, score = data.tobytes(), [], set(), set(), 0.0
            for template, start, stop in zip(*(spans.values.field(k).to_pylist() for k in range(3)), strict=True):
                share = _share(words_of(whole[starts[start] : ends[stop - 1]]), template)
                if 100 * share >= PERCENT:
                    score = max(score, share)
                    labels.add(TEMPLATES[template][1])
                    if template < len(PHRASES):
                        places.append(start)
                        base.add(TEMPLATES[template][1])
            out.append((a.as_py(), b.as_py(), len(places), min(places, default=None), max(places, default=None),
                        ",".join(sorted(base)), ",".join(sorted(labels)), score))
        kinds = {"a": pa.int64(), "b": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
                 "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
        yield pa.record_batch({c: pa.array([x[k] for x in out], kind) for k, (c, kind) in enumerate(kinds.items())})


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses that each text names or quotes.

    Takes `doc_id` and `text`; other columns are ignored. Words are runs of digits, letters and all characters beyond
    ASCII, with A-Z as a-z. Returns doc_id, n_words, n_base (places of PHRASES), first_word and last_word (the words,
    from 0, at which the first and the last of these start), base_labels (their licenses), labels (also those of further
    phrases and notices) and score (the largest share of a known text that was found). Null texts count as empty, and
    have no label and a score of 0. Repeated rows get a result each.

    The groups of GRAM words of all texts are joined with those of the known texts. Hits on one diagonal, the
    difference of both places, are counted together, and so are neighbouring diagonals. Only texts with enough hits are
    read again, to compare their words.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text")).select(
        "*", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    spans = stored(_spans(texts))
    lists = spans.groupBy("a", "b").agg(F.collect_list(F.struct("template", "start", "stop")).alias("spans"))
    if spans.count() <= FEW_SPANS:
        found = texts.join(F.broadcast(lists), ["a", "b"])
    else:
        found = skew_safe_join(texts, lists, ["a", "b"], "inner")
    verified = found.select("a", "b", "text", "spans").mapInArrow(
        _verify, "a long, b long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.select("doc_id", "a", "b", "text").mapInArrow(_count_words, f"doc_id {kind}, a long, b long, n_words long")
    return skew_safe_join(rows, verified.dropDuplicates(["a", "b"]), ["a", "b"]).drop("a", "b").fillna(0, ["n_base", "score"]).fillna("", ["base_labels", "labels"])


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses in every document."""
    return scan_licenses(documents(spark, data_dir))
