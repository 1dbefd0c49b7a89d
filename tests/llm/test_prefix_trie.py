"""The trie of openings against a plain version. All turns are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from barwise.llm import prefix_trie as tries

SCHEMA = "conv_id long, turn long, role string, text string, a string, depth string"


def _rows():
    pick = random.Random(4)
    rows = [(c, k, pick.choice(["user", "assistant", None]), pick.choice(["yes", "no", "a b  c", None, ""])) for c in range(60) for k in range(pick.randint(1, 6))]
    long = [(c, 3 * k, "user", f"turn {k % 7}") for c in (101, 102, -5) for k in range(40)]
    odd = [(7, None, "user", "before all others"), (7, 2, "user", "twice"), (7, 2, "user", "twice"), (None, 0, "user", "of no conversation"), (103, 10**12, "user", "yes")]
    return rows + long + odd


def _plain(rows, others=()):
    turns = defaultdict(list, {c: [] for c in others})
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(t)) for c, t in sorted(turns.items())}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += children[path] == 0
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1].split()) if path else 0
    return sorted((own[0], len(p), str(members[p[:-1]][0] if p else None), len(own), children[p], leaves[p], saved[p],
                   sha256(",".join(str(c) for c in own if paths[c] == p).encode()).hexdigest()) for p, own in members.items())


@pytest.mark.parametrize(("bits", "cells"), [(12, 1 << 16), (3, 16)])
def test_trie(spark, monkeypatch, bits, cells):
    """The second case splits conversations into blocks of eight turns and fills the sketch, so that it proves little."""
    monkeypatch.setattr(tries, "BLOCK_BITS", bits)
    monkeypatch.setattr(tries, "FEWEST_CELLS", cells)
    monkeypatch.setattr(tries, "MOST_CELLS", cells)
    turns = spark.createDataFrame([(*r, "x", "y") for r in _rows()], SCHEMA)
    ids = spark.createDataFrame([(5,), (1000,), (None,)], "conv_id long")
    found = sorted((*r[:2], str(r[2]), *r[3:]) for r in tries.prefix_trie(turns, ids).collect())
    assert found == _plain(_rows(), others=[1000])


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert tries.prefix_trie(empty).count() == 0
    assert tries.prefix_trie(empty, spark.createDataFrame([(4,)], "conv_id long")).count() == 1
