"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from barwise.llm.common import documents
from barwise.llm.words import distinct_units, known_units, slices, spread, text_bytes

BLANK = "▁"
#: Words up to this many characters are merged in a plain list, and what stands in it for a pair that is no piece.
SHORT, LAST = 40, float("inf")


class Encoder:
    """Encodes words as the vocabulary at `path` does, and compares each new word with the sentencepiece library."""

    def __init__(self, path: str):
        self.library = library = SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in ids if library.is_byte(i)}
        self.ids = {library.id_to_piece(i): i for i in ids
                    if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        self.ranks = {piece: -library.get_score(i) for piece, i in self.ids.items()}  # the lowest is joined first
        self.cache: dict[bytes, bytes] = {}

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a text without a blank prefix of its own, whose blanks are written as BLANK.

        An agenda holds the adjacent symbols that form a piece together. The pair of the highest score, the leftmost
        of equals, is joined next and makes up to two new pairs; pairs whose symbols have changed are passed over.
        """
        if len(word) <= SHORT:
            return self._ids(self._merge_short(list(word)))
        symbols, ranks = list(word), self.ranks
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        agenda: list[tuple[float, int, int, str]] = []

        def add(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols) and (joined := symbols[left] + symbols[right]) in ranks:
                heappush(agenda, (ranks[joined], left, right, joined))

        for k in range(len(word) - 1):
            add(k, k + 1)
        while agenda:
            _, left, right, joined = heappop(agenda)
            if symbols[left] and symbols[right] and symbols[left] + symbols[right] == joined and after[left] == right:
                symbols[left], symbols[right] = joined, ""
                after[left] = after[right]
                if after[left] < len(symbols):
                    before[after[left]] = left
                add(before[left], left)
                add(left, after[left])
        return self._ids(filter(None, symbols))

    def _merge_short(self, symbols: list[str]) -> list[str]:
        """The same agenda for few symbols: a plain list, with the score of each symbol and the next one in its place."""
        find = self.ranks.get
        agenda = [find(a + b, LAST) for a, b in pairwise(symbols)]
        while agenda and (best := min(agenda)) < LAST:
            k = agenda.index(best)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            del agenda[k]
            if k:
                agenda[k - 1] = find(symbols[k - 1] + symbols[k], LAST)
            if k < len(agenda):
                agenda[k] = find(symbols[k] + symbols[k + 1], LAST)
        return symbols

    def _ids(self, symbols: Iterable[str]) -> list[int]:
        """Ids of merged symbols; one that is no piece is written as its bytes."""
        ids: list[int] = []
        for symbol in symbols:
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids += [self.bytes[b] for b in symbol.encode()]
        return ids

    def encode_new(self, units: list[bytes]) -> list[bytes]:
        """Ids of words that start with their blanks, as 32-bit numbers; raises if the library has others."""
        words = [u.decode() for u in units]
        found = [self.encode_word(w.replace(" ", BLANK)) for w in words]
        # The library puts a blank before each text, which stands for the first one here.
        for word, ids, expected in zip(words, found, self.library.encode([w[1:] for w in words], num_threads=1), strict=True):
            if ids != expected and word != " ":
                raise ValueError(f"the sentencepiece library encodes {word!r} as {expected}, not {ids}")
        return [array("I", ids).tobytes() for ids in found]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (one more for the end).

        No piece has a blank after another character, so texts are cut before each run of blanks and every different
        word is encoded once.
        """
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_bytes(texts)
        earlier = np.append(0, data[:-1]) if len(data) else data
        # 0x81 ends BLANK itself, which a text may contain and which joins the blanks after it.
        cuts = np.flatnonzero((data == 32) & (earlier != 32) & (earlier != 0x81))
        codes, units, first = distinct_units(data, offsets, cuts)
        values, begins = spread(known_units(units, self.cache, self.encode_new), codes)
        return values, begins[first]


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _round_trip(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for part in slices(batch["text"], 16_000_000):
                rows = batch.slice(part.start, part.stop - part.start)
                values, begins = encoder.encode(rows["text"])
                ids_sha, text_sha = [], []
                for a, b in zip(begins[:-1], begins[1:], strict=True):
                    ids = values[a:b].tolist()
                    ids_sha.append(sha256(",".join(map(str, ids)).encode()).hexdigest())
                    text_sha.append(sha256(encoder.library.decode(ids).encode()).hexdigest())
                yield pa.record_batch({"doc_id": rows["doc_id"], "n_tokens": np.diff(begins), "ids_sha256": ids_sha, "decoded_sha256": text_sha})
    return run


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """Encode each text of `docs` (doc_id, text) with the SentencePiece file `model` and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by commas) and decoded_sha256. Null texts count
    as empty and have no tokens. Repeated rows are encoded each; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_round_trip(model), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded; `tokenizers` defaults to the folder in TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return encode_and_decode(documents(spark, data_dir), os.path.join(folder, "piece_bpe_32k.model"))
