"""Each corpus operator against a plain version of itself, on small rows. All texts, labels and secrets are made up."""

from __future__ import annotations

import os
import random
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import (exact_dedup, line_dedup, near_dedup, packing, quality, quality_rules, repeated_passages, secrets,
                         sentencepieces, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, score string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def _prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeinorst", k=pick.randint(2, 7))) for _ in range(n))


def _texts():
    long, near = _prose(1, 3000), _prose(2, 120).split()
    return [None, "", "  \n", "a", "A  b", "a b", "日本語 テキスト　x", "é  x\t\ty", "\x00 z", long, long, long.replace(" ", "  "), " ".join(near),
            " ".join([*near[:60], "changed", *near[61:]]), " ".join(near[:40]), "no blanks" * 300, _prose(3, 400) + " " + long[:900], "x" * 700]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k + 1, t, None, "x") for k, t in enumerate(_texts())], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return {k + 1: t or "" for k, t in enumerate(_texts())}


def test_empty_tables_and_rows_without_an_id(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    operators = [exact_dedup.exact_groups, near_dedup.near_groups, secrets.scan_secrets, repeated_passages.remove_repeats,
                 lambda d: toxicity.score_toxicity(d, labels), lambda d: quality.score_quality(d, labels),
                 lambda d: quality_rules.apply_quality_rules(d, labels), packing.cut_and_pack,
                 lambda d: sentencepieces.encode_and_decode(d, f"{TOKENIZERS}/piece_bpe_32k.model")]
    odd = spark.createDataFrame([(None, None, None, None), (None, "a b", None, None), (7, "a b", None, None), (7, "a b", None, None)], SCHEMA)
    for operator in operators:
        assert operator(docs.limit(0)).count() == 0
        assert operator(odd).count() == 4


def test_exact_groups(docs, texts):
    same = {}
    for k, t in sorted(texts.items()):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t), []).append(k)
    expected = {(k, ids[0], len(ids), k == ids[0], sha256(t.encode()).hexdigest()) for t, ids in same.items() for k in ids}
    assert {tuple(r) for r in exact_dedup.exact_groups(docs).collect()} == expected


def test_near_groups(docs, texts):
    sets = {}
    for k, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[k] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_groups(docs).collect()}
    assert found == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_long_lists_of_near_copies_are_linked_across_blocks(spark, monkeypatch):
    """Texts that lose more and more of their end are similar to their neighbours, not to a common centre."""
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    words = _prose(4, 400).split()
    rows = spark.createDataFrame([(k, " ".join(words[: 400 - 8 * k])) for k in range(40)], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_groups(rows).collect()} == {0}


def test_site_lines(spark):
    rows = [(k, "s", f"menu\n{_prose(k, 5)}\n\nend {k % 2}") for k in range(30)] + [(99, None, None), (100, "t", "menu")]
    pages = spark.createDataFrame(rows, "id long, site string, text string")
    found = {r.id: (r.text, r.n_dropped) for r in line_dedup.drop_boilerplate(pages, "text", F.col("site"), max_share=0.6).collect()}
    assert found[3] == (f"{_prose(3, 5)}\n\nend 1", 1)
    assert found[99] == (None, 0) and found[100] == ("menu", 0)


def test_site_lines_of_a_small_site(spark):
    rows = [(k, "s", f"menu\n{_prose(k, 5)}\npair {k // 2}") for k in range(5)]
    pages = spark.createDataFrame(rows, "id long, site string, text string")
    found = {r.id: (r.text, r.n_dropped) for r in line_dedup.drop_boilerplate(pages, "text", F.col("site")).collect()}
    assert found == {k: (f"{_prose(k, 5)}\npair {k // 2}", 1) for k in range(5)}


@pytest.mark.parametrize("n", [5, 50, 500])
def test_site_lines_against_a_plain_count(spark, n):
    pick = random.Random(n)
    lines = ["", "\t", "menu\r", " menu", "a", "b", *(f"line {k}" for k in range(60))]
    rows = [(k, "s", "home\n" + "\n".join(pick.choices(lines, [1 / (1 + i) for i in range(len(lines))], k=8))) for k in range(n)]
    rows += rows[:1] * (n // 10)  # copies count as pages
    seen = Counter(x for _, _, text in rows for x in {line.strip() for line in text.split("\n")})
    often = {x for x, pages in seen.items() if x and pages >= 3 and pages > 0.05 * len(rows)}
    pages = spark.createDataFrame(rows, "id long, site string, text string")
    found = {(r.id, r.text) for r in line_dedup.drop_boilerplate(pages, "text", F.col("site")).collect()}
    assert often and found == {(k, "\n".join(x for x in text.split("\n") if x.strip() not in often)) for k, _, text in rows}


def test_packing(docs, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    pieces = packing.cut_and_pack(docs).toPandas().sort_values(["doc_id", "piece"])
    for k, own in pieces.groupby("doc_id"):
        ids = np.array([*library.encode(texts[k], add_special_tokens=False).ids, 0], "<u4")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 2048).all()
        assert [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own.itertuples()] == own.ids_crc32.tolist()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 2048


def test_packing_plan_wastes_little_and_places_everything():
    pick = random.Random(5)
    counts = Counter(pick.randint(1, 2048) for _ in range(3000))
    plan, placed = packing.packing_plan(counts), Counter()
    for times, lengths in plan:
        assert sum(lengths) <= 2048
        placed.update({n: times * k for n, k in Counter(lengths).items()})
    assert placed == counts
    assert sum(t for t, _ in plan) <= 1.02 * sum(n * k for n, k in counts.items()) / 2048 + 1


def _fewest_sequences(items, capacity):
    best = len(items)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(items):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= items[k]}:
            rest = list(rooms)
            rest.remove(room)
            place(k + 1, [*rest, room - items[k]])
        place(k + 1, [*rooms, capacity - items[k]])
    place(0, [])
    return best


def test_packing_plan_is_optimal_on_small_sets():
    pick = random.Random(1)
    for _ in range(400):
        capacity = pick.choice([10, 20, 50, 100])
        items = sorted((pick.randint(1, capacity if pick.random() < 0.5 else capacity // 2) for _ in range(pick.randint(1, 10))), reverse=True)
        plan = packing.packing_plan(Counter(items), capacity)
        assert sorted((n for times, lengths in plan for n in lengths * times), reverse=True) == items
        assert all(sum(lengths) <= capacity for _, lengths in plan)
        assert sum(t for t, _ in plan) == _fewest_sequences(items, capacity)


@pytest.mark.parametrize(("low", "high"), [(500, 900), (400, 1000), (1, 2048)])
def test_packing_plan_never_needs_more_sequences_than_best_fit(low, high):
    items = random.Random(low).choices(range(low, high + 1), k=5000)
    rooms = []
    for length in sorted(items, reverse=True):
        k = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(k) if k < len(rooms) else 2048) - length)
    assert sum(t for t, _ in packing.packing_plan(Counter(items))) <= len(rooms)


def test_packing_numbers_a_frequent_length_in_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "PART_ROWS", 7)
    pieces = spark.createDataFrame([(k, 0, 2048 if k % 3 else 1000) for k in range(300)], "doc_id long, piece int, length long")
    placed = packing.pack(pieces).toPandas()
    assert placed.sequence_id.nunique() == 250 and not placed.duplicated(["sequence_id", "offset"]).any()


def test_packing_plan_fills_sequences_with_thousands_of_tiny_pieces():
    assert sum(t for t, _ in packing.packing_plan({1: 10_000})) == 5
    assert sum(t for t, _ in packing.packing_plan({1: 10_000, 3: 5, 40: 1})) == 5


def test_sentencepieces(docs, texts):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    for r in sentencepieces.encode_and_decode(docs, f"{TOKENIZERS}/piece_bpe_32k.model").collect():
        ids = library.encode(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()


def test_secrets():
    body = "Z" * 30
    token = f"ghp_{body}{secrets.checksum(body.encode()).decode()}"
    text = f"é Password = 'hunter22' token: x, AKIA{'Q' * 16} {'0f' * 12} {token} ghp_{'Y' * 36}"
    found = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.find_secrets(text)]
    assert found == [("assign", "Password = 'hunter22"), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12), ("github", token)]
    assert secrets.redact("a secret=abcdef z") == "a [SECRET] z"


def test_repeated_passages(docs, texts):
    raw = {k: t.encode() for k, t in texts.items()}
    starts = Counter(b[i : i + 200] for b in raw.values() for i in range(len(b) - 199))
    for r in repeated_passages.remove_repeats(docs).collect():
        b = raw[r.doc_id]
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if starts[b[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept) == (len(b), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), kept)


@pytest.fixture(scope="module")
def labelled(spark):
    """Prose, a quarter of it rude and another quarter full of symbols."""
    rows = [(k, _prose(k, 80) + (" you vilebag" if k % 4 == 1 else "") + (" ### $$$" * 20 if k % 4 == 2 else ""), int(k % 4 != 2), int(k % 4 == 1)) for k in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_classifiers_on_held_out_rows(labelled):
    for found, label in ((toxicity.score_toxicity(labelled, labelled), "toxic"), (quality.score_quality(labelled, labelled), "quality")):
        rows = found.filter("held_out").join(labelled, "doc_id").select("predicted", label).collect()
        assert len(rows) > 60 and sum(r[0] == r[1] for r in rows) >= 0.97 * len(rows)


def test_quality_rules(labelled, docs, texts):
    rows = quality_rules.apply_quality_rules(labelled, labelled).join(labelled, "doc_id").collect()
    assert all(r.kept == (r.quality == 1) for r in rows)
    for r in quality_rules.text_statistics(docs).collect():
        words = WORD.findall(texts[r.doc_id])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
