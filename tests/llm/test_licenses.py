"""License scanning against a plain search. All texts are made up."""

from __future__ import annotations

import re

from barwise.llm import licenses
from barwise.llm.license_texts import NOTICES, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIT = next(text for text, label in NOTICES.items() if label == "mit")
SCHEMA = "doc_id long, text string, a string, labels string"


def _texts():
    changed = MIT.replace("furnished", "given, lent or sold").replace("charge", "cost")
    return [None, "", "mit", "Released UNDER the (MIT) License, and cc-by-nc CC BY NC.", "cc by nc " * 3000, "under the mit", "mit license under the",
            "é under the mit license日 under the mit license", "Apache License, Version 2.0", "x" * 3000 + " apache license version 2", changed,
            MIT[: len(MIT) // 2], "GNU General Public License, version 3", "Apache License, Version 2.0"]


def _plain(text):
    words, places, labels = WORD.findall((text or "").lower()), [], set()
    for phrase, label in PHRASES.items():
        phrase = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        places += found
        labels |= {label} if found else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_and_notices(spark):
    texts = dict(enumerate(_texts()))
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in texts.items()], SCHEMA)
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert {k: tuple(r)[1:6] for k, r in found.items()} == {k: _plain(t) for k, t in texts.items()}
    assert found[10]["labels"] == "mit" and 0.8 <= found[10]["score"] < 1
    assert found[11]["labels"] == "" and found[11]["score"] == 0
    assert found[12]["labels"] == "gpl-3" and found[12]["base_labels"] == ""


def test_spans_of_many_texts_need_no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(licenses, "FEW_SPANS", 0)
    docs = spark.createDataFrame([(k, "under the mit license", None, None) for k in (1, 1, None)], SCHEMA)
    assert [r["n_base"] for r in licenses.scan_licenses(docs).collect()] == [1, 1, 1]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_words_of_long_texts_are_read_in_pieces(monkeypatch):
    import pyarrow as pa

    from barwise.llm.words import text_bytes
    data, offsets = text_bytes(pa.array(["one two", "", "three" * 30 + " four", "five,six", None]))
    whole = licenses._words(data, offsets)
    for piece in (1, 3, 10, 50):
        monkeypatch.setattr(licenses, "PIECE", piece)
        for a, b in zip(whole, licenses._words(data, offsets), strict=True):
            assert a.tolist() == b.tolist()
