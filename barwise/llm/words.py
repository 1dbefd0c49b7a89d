"""Words and word shingles of whole Arrow batches as numpy arrays, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Marks the bytes of ASCII white space, which separates words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Odd multiplier of the rolling hash, and a fixed random 64-bit value for each byte; A-Z share those of a-z.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each text starts and the last one ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, as hash functions finish."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64."""
    return _powers(base, 1 << max(20, n.bit_length()))[:n]


def slices(texts: pa.Array, max_bytes: int = 500_000) -> Iterator[slice]:
    """Runs of texts of about `max_bytes` together, which bound the memory that the arrays over them take."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of the first word of each text (one more for the end).

    `gaps` marks the byte values that separate words.
    """
    inside = ~gaps[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]  # words end with their text
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = LOWER_VALUES) -> np.ndarray:
    """A 64-bit hash of each word, which takes A-Z as a-z unless other byte `values` are given."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 2**64), len(data) + 1)[starts])


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles of `size` words, as sorted 64-bit hashes.

    A shorter text has its whole word sequence as one shingle; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    if len(words) >= size:
        rolled = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            rolled = mix(rolled + words[k : len(words) - size + 1 + k])
    else:
        rolled = np.zeros(0, np.uint64)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            short = np.zeros(1, np.uint64)
            for k in range(a, b):
                short = mix(short + words[k])
            sets.append(mix(short + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def distinct_units(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Cut texts at the byte positions `cuts` and number the different units.

    Returns the number of each unit in order, the different units, and the index of each text's first unit (one more
    for the end). Work that depends on a unit alone is then done once for each different unit.
    """
    marks = np.zeros(len(data) + 1, bool)
    marks[cuts] = marks[offsets] = True
    starts = np.flatnonzero(marks[:-1])
    bounds = np.append(starts, len(data)).astype(np.int64)
    units = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    units = units.dictionary_encode()
    return units.indices.to_numpy(), units.dictionary.to_pylist(), np.searchsorted(starts, offsets)


def known_units(units: list[bytes], cache: dict[bytes, bytes], encode: Callable[[list[bytes]], Iterable[bytes]],
                most: int = 300_000, longest: int = 64) -> list[bytes]:
    """What `encode` gives for each unit, asking it only for those not in `cache`.

    The cache is emptied at `most` entries and takes no unit of more than `longest` bytes, which bounds its memory.
    """
    if len(cache) > most:
        cache.clear()
    new = [u for u in units if u not in cache]
    found = dict(zip(new, encode(new), strict=True))
    cache.update((u, codes) for u, codes in found.items() if len(u) <= longest)
    return [found[u] if u in found else cache[u] for u in units]


def spread(lists: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate lists[code], each the bytes of 32-bit ids, for all codes; also where each starts (and the end)."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists)) // 4
    values = np.frombuffer(b"".join(lists), np.uint32)
    lengths = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    begins = (np.cumsum(sizes) - sizes)[codes]
    return values[np.repeat(begins - ends[:-1], lengths) + np.arange(ends[-1])], ends
