"""Best-fit packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from array import array
from base64 import b64decode
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from barwise.llm.common import documents, durable
from barwise.llm.words import distinct_units, known_units, slices, spread, text_bytes

CAPACITY = 2048
#: The search for fewer sequences than best fit ends after this much work, where a step counts as STEP_WORK and one for
#: each length left, and looks at this many partial fillings around one largest piece. Small sets are searched in full.
SEARCH_WORK, STEP_WORK, FILLING_STEPS = 1_000_000, 50, 2000
#: Pieces of one length that a task numbers, on average at most.
PART_ROWS = 250_000

#: A sequence's pieces as (length, number of pieces), and equal sequences as (how many, their pieces).
Filling = tuple[tuple[int, int], ...]
Plan = list[tuple[int, Filling]]

_CACHE: dict[bytes, bytes] = {}
#: First bytes of the characters that may follow a blank and belong to the same run of white space.
_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]


#: How the vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def _word_encoder(folder: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function that tokenizes words with the byte-level vocabulary in `folder`.

    Words of Latin letters take the quicker of two libraries that read the same vocabulary. Other characters, whose
    classes depend on a library's Unicode version, and special tokens are left to the one that defines the ids.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    quick = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(words: list[bytes]) -> list[bytes]:
        texts = [w.decode() for w in words]
        found = [array("I", quick(t)).tobytes() if max(t) < "\u0180" and "<|" not in t else None for t in texts]
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, e in zip(others, exact.encode_batch_fast([texts[k] for k in others], add_special_tokens=False), strict=True):
            found[k] = array("I", e.ids).tobytes()
        return found
    return encode


def token_ids(texts: pa.Array, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's ids start (one more for the end).

    A byte-level vocabulary never joins a blank and the word after it to what stands before, so texts are cut there
    and each different word is tokenized once.
    """
    data, offsets = text_bytes(texts)
    after = np.append(data[1:], 0) if len(data) else data
    cuts = np.flatnonzero((data == 32) & (after > 32) & ~np.isin(after, _SPACE_LEADS))
    codes, units, first = distinct_units(data, offsets, cuts)
    values, begins = spread(known_units(units, _CACHE, _word_encoder(folder)), codes)
    return values, begins[first]


def _pieces(folder: str, capacity: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], 4_000_000):
                rows = batch.slice(part.start, part.stop - part.start)
                values, begins = token_ids(rows["text"], folder)
                which, starts, lengths, sums, texts = [], [], [], [], []
                for k, (a, b) in enumerate(zip(begins[:-1], begins[1:], strict=True)):
                    ids = np.append(values[a:b], np.uint32(0)).astype("<u4")
                    texts.append(ids)
                    edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for start, stop in zip(edges[:-1], edges[1:], strict=True):
                        which.append(k)
                        starts.append(start)
                        lengths.append(stop - start)
                        sums.append(zlib.crc32(ids[start:stop].tobytes()))
                piece = np.arange(len(which)) - np.searchsorted(which, which)
                found = {"doc_id": rows["doc_id"].take(pa.array(which, pa.int64())), "piece": piece.astype(np.int32),
                         "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
                if with_ids:
                    found["ids"] = pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), np.concatenate(texts).astype(np.int32))
                yield pa.record_batch(found)
    return cut


def best_fit(left: np.ndarray, capacity: int) -> Plan:
    """Put left[length] pieces of each length, longest first, into the fullest sequence that has room for them.

    Sequences that are equal are handled together, so the work depends on the number of different lengths only.
    """
    rooms, groups, plan = [], {}, []

    def keep(room: int, times: int, filling: Filling) -> None:
        if not times:
            return
        if room not in groups:
            insort(rooms, room)
            groups[room] = []
        groups[room].append((times, filling))

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                times, filling = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[k]
            else:
                room, times, filling = capacity, n, ()
            copies = min(room // length, n)
            full = min(times, n // copies)
            keep(room - copies * length, full, (*filling, (length, copies)))
            if filling:
                keep(room, times - full, filling)
            n -= full * copies
    for group in groups.values():
        plan += group
    return plan


def fewest_possible(left: np.ndarray, capacity: int) -> int:
    """A number of sequences that no plan can stay below.

    Pieces over half the capacity need a sequence each. For each k, those of k tokens to half the capacity must go into
    the room that these leave, except where less than k is left, or into more sequences.
    """
    half, k = capacity // 2, np.arange(capacity // 2 + 1)
    number, tokens = np.cumsum(left), np.cumsum(left * np.arange(capacity + 1))
    shared = number[capacity - k] - number[half]
    over = tokens[capacity - k] - tokens[k] + k * left[k] - shared * capacity
    return int(number[capacity] - number[half] + max(0, (-(-over // capacity)).max()))


def fillings(left: np.ndarray, room: int, most_waste: int) -> list[tuple[int, Filling]]:
    """Undominated ways to fill `room` from the pieces `left`, as (tokens wasted, pieces), least waste first.

    A filling is dominated if a piece that is left could be added, or could replace a shorter one. A branch ends when
    its pieces cannot bring the waste down to `most_waste`, and the search ends after FILLING_STEPS branches.
    """
    sizes = np.flatnonzero(left[: room + 1])[::-1]
    after = np.append(np.cumsum((sizes * left[sizes])[::-1])[::-1], 0).tolist()  # tokens in this and all shorter lengths
    fits = np.searchsorted(-sizes, -np.arange(room + 1)).tolist()
    ascending = sizes[::-1]
    longer = np.append(ascending, 2 * room + 1)[np.searchsorted(ascending, np.arange(room + 1), "right")].tolist()
    sizes, free = sizes.tolist(), left[sizes].tolist()
    number = dict(zip(sizes, free, strict=True))
    found, stack, steps = [], [(room, 0, (), None)], FILLING_STEPS

    def dominated(waste: int, chosen: Filling) -> bool:
        uses = dict(chosen)
        for length in (0, *uses):
            size = longer[length]
            while size <= min(length + waste, room):
                if number[size] > uses.get(size, 0):
                    return True
                size = longer[size]
        return False

    while stack and steps:
        steps -= 1
        space, k, chosen, copies = stack.pop()
        if copies is None:
            k = max(k, fits[space])
            if k == len(sizes):
                if space <= most_waste and not dominated(space, chosen):
                    found.append((space, chosen))
                continue
            if space - after[k] > most_waste:
                continue
            copies = min(free[k], space // sizes[k])
        if copies:
            stack.append((space, k, chosen, copies - 1))
            chosen = (*chosen, (sizes[k], copies))
        stack.append((space - copies * sizes[k], k + 1, chosen, None))
    return sorted(found, key=lambda x: x[0])


def _completions(left: np.ndarray, capacity: int, most_waste: int) -> Iterator[tuple[int, Filling]]:
    """Sequences around the largest piece left: each filling as often as its pieces last, then once."""
    largest = int(np.flatnonzero(left)[-1])
    left = left.copy()
    left[largest] -= 1
    for waste, chosen in fillings(left, capacity - largest, most_waste):
        uses = dict(chosen)
        uses[largest] = uses.get(largest, 0) + 1
        times = min((int(left[n]) + (n == largest)) // k for n, k in uses.items())
        if times > 1 and times * waste <= most_waste:
            yield times, tuple(uses.items())
        yield 1, tuple(uses.items())


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY, work: int = SEARCH_WORK) -> list[tuple[int, list[int]]]:
    """Sequences that hold counts[length] pieces of each length, as (number of equal sequences, their lengths).

    Bin completion: the best-fit plan is the first incumbent. A depth-first search completes the largest piece left in
    each undominated way, packs the rest by best fit, and keeps the result if it needs fewer sequences. It returns to
    earlier sequences when the waste so far, or the fewest sequences that the rest can take, rule out a better plan, or
    when it has met the same rest before. It ends when no plan can be better or its `work` is done, so the result never has more sequences than best fit.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    tokens = int((left * np.arange(capacity + 1)).sum())
    best = best_fit(left, capacity)
    fewest, least = sum(times for times, _ in best), fewest_possible(left, capacity)
    path, used, seen = [], 0, {}
    branches = [_completions(left, capacity, (fewest - 1) * capacity - tokens)] if fewest > least else []
    while branches and fewest > least and work > 0:
        step = next(branches[-1], None)
        if step is None:
            branches.pop()
            if path:
                times, filling = path.pop()
                used -= times
                for length, n in filling:
                    left[length] += times * n
            continue
        path.append(step)
        used += step[0]
        for length, n in step[1]:
            left[length] -= step[0] * n
        work -= STEP_WORK + np.count_nonzero(left)
        rest = best_fit(left, capacity)
        total = used + sum(times for times, _ in rest)
        if total < fewest:
            best, fewest = [*path, *rest], total
        waste = (fewest - 1 - used) * capacity - int((left * np.arange(capacity + 1)).sum())
        state = blake2b(left.tobytes(), digest_size=16).digest()
        open_ended = left.any() and waste >= 0 and used < seen.get(state, fewest) and used + fewest_possible(left, capacity) < fewest
        seen[state] = min(used, seen.get(state, used))
        branches.append(_completions(left, capacity, waste) if open_ended else iter(()))
    return [(times, [length for length, n in filling for _ in range(n)]) for times, filling in best]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to `pieces`, which have doc_id, piece and length.

    Only numbers of pieces reach the driver: one for each length, and one for every PART_ROWS pieces. Pieces of one length
    are interchangeable: they are numbered in parallel, and number r takes the r-th place that the plan has for the length.
    """
    sizes = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    parts = F.get(F.lit([-(-sizes.get(length, 1) // PART_ROWS) for length in range(capacity + 1)]), F.col("length").cast("int"))
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), parts))
    counts = {(r["length"], r["deal"]): r["n"] for r in dealt.groupBy("length", "deal").agg(F.count("*").alias("n")).collect()}
    totals: dict[int, int] = {}
    before = []
    for (length, deal), n in sorted(counts.items()):
        before.append((length, deal, totals.get(length, 0)))
        totals[length] = totals.get(length, 0) + n
    slots, sequence = {}, 0
    for times, lengths in packing_plan(totals, capacity):
        place = 0
        for length in sorted(lengths, reverse=True):
            slots.setdefault(length, []).append((times, sequence, place))
            place += length
        sequence += times
    tables = {length: tuple(np.array(x, np.int64) for x in zip(*found, strict=True)) for length, found in slots.items()}
    tables = {length: (np.cumsum(n) - n, first, place) for length, (n, first, place) in tables.items()}
    shift = {(length, deal): n for length, deal, n in before}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, number = None, 0
        for batch in batches:
            sequences, offsets = [], []
            for key in zip(batch["length"].to_pylist(), batch["deal"].to_pylist(), strict=True):
                last, number = key, number + 1 if key == last else shift[key]
                starts, first, place = tables[key[0]]
                k = np.searchsorted(starts, number, "right") - 1
                sequences.append(first[k] + number - starts[k])
                offsets.append(place[k])
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["deal"]).columns, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                                             [*[c for c in batch.schema.names if c != "deal"], "sequence_id", "offset"])

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.repartition("length", "deal").sortWithinPartitions("length", "deal", "doc_id", "piece").mapInArrow(assign, schema)


def cut_and_pack(docs: DataFrame, tokenizers: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize `docs` (doc_id, text), end each document with id 0 and pack all of them into sequences.

    Only documents longer than `capacity` are cut: into full pieces, the first of which may be shorter. Returns one
    row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset, and with `with_ids` also ids, its
    token ids. Null texts count as empty and consist of the closing id. `tokenizers` is the vocabulary's folder, by
    default TOKENIZER_DIR. Repeated rows are packed as often as they occur; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    cut = _pieces(tokenizers or os.environ["TOKENIZER_DIR"], capacity, with_ids)
    return pack(durable(texts.mapInArrow(cut, schema + ", ids array<int>" * with_ids)), capacity)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return cut_and_pack(documents(spark, data_dir))
