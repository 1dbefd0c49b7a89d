"""Secret scanning: keywords first, regular expressions only where one was found, checksums last."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import documents

#: Kinds in the order in which spans that start together are listed. The last two end in a checksum.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE = 3
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "github": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    "npm": ["npm_"],
}
PATTERNS = {
    "assign": re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(rb"(AKIA[A-Z0-9]+)"),
    "github": re.compile(rb"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(rb"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
SHORTEST = {"assign": 6, "access": 20}
HEX = re.compile(rb"[0-9a-f]{24,}")
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: bytes) -> bytes:
    """CRC-32 of `body` as six base-62 digits, the ending of GitHub's and npm's tokens."""
    value, digits = zlib.crc32(body), []
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(BASE62[digit])
    return bytes(reversed(digits))


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans of secrets in `text` as (start, index in KINDS, end), in code points and in order."""
    raw = text.encode("utf-8", "surrogatepass")
    spans = [(m.start(), 2, m.end()) for m in HEX.finditer(raw)]
    hits: dict[str, list[int]] = {}
    for end, (kind, length) in _automaton().iter(raw.lower().decode("latin-1")):
        hits.setdefault(kind, []).append(end - length + 1)
    for kind, starts in hits.items():
        after = 0
        for start in sorted(starts):
            if start >= after and (m := PATTERNS[kind].match(raw, start)):
                after, body = m.end(), m[1]
                if len(body) >= SHORTEST[kind] if kind in SHORTEST else checksum(body[:-6]) == body[-6:]:
                    spans.append((start, KINDS.index(kind), after))
    spans.sort()
    if spans and len(raw) > len(text):
        places, at, count = {}, 0, 0
        for place in sorted({x for a, _, b in spans for x in (a, b)}):
            count += len(raw[at:place].decode("utf-8", "surrogatepass"))
            places[place], at = count, place
        spans = [(places[a], kind, places[b]) for a, kind, b in spans]
    return spans


def redact(text: str, mark: str = "[SECRET]") -> str:
    """`text` with every secret replaced by `mark`; secrets that overlap are replaced together."""
    out, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(x.as_py()) for x in batch["text"]]
        base = [[s for s in spans if s[1] < BASE] for spans in found]
        yield pa.record_batch({"doc_id": batch["doc_id"], **{
            f"n_{KINDS[k]}": pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64()) for k in range(BASE)},
            "base_sha256": [sha256(_listed(spans).encode()).hexdigest() for spans in base],
            "spans": [_listed(spans) for spans in found]})


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in each text of `docs` (doc_id, text).

    Returns doc_id, the number of assigned passwords and keys, cloud access keys and long hexadecimal strings,
    base_sha256 (digest of their spans) and spans: all of them and service tokens with a valid checksum, as
    kind:start:end. Null texts count as empty and have none. Repeated rows are scanned each; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with every secret in the column `text` masked; nulls and all other columns stay as they are."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = pa.array([None if x is None else redact(x) for x in batch[text].to_pylist()], pa.string())
            k = batch.schema.get_field_index(text)
            yield batch.set_column(k, pa.field(text, pa.string()), masked)
    return docs.mapInArrow(mask, docs.schema)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(documents(spark, data_dir))
