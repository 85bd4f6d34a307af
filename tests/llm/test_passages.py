"""Removal of repeated passages against brute force.  All texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from fareflow.llm import passages

DOCS = "doc_id long, text string"


def brute(rows: list[tuple], span: int) -> Counter:
    raw = [(i, (t or "").encode()) for i, t in rows]
    counts = Counter(t[p : p + span] for _, t in raw for p in range(len(t) - span + 1))
    out = []
    for i, t in raw:
        gone = bytearray(len(t))
        for p in range(len(t) - span + 1):
            if counts[t[p : p + span]] > 1:
                gone[p : p + span] = b"\1" * span
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((i, t, sum(gone), runs, bytes(c for c, g in zip(t, gone) if not g)))
    return Counter(out)


def texts(seed: int) -> list[tuple]:
    """Made-up texts that share passages of all lengths, with periods, copies and odd rows."""
    pick = random.Random(seed)

    def some(n: int) -> str:
        return "".join(pick.choice("abcdé ") for _ in range(n))

    shared = [some(n) for n in (20, 39, 40, 41, 60, 150)]
    rows = ["".join(some(pick.randrange(60)) + pick.choice(shared) for _ in range(pick.randrange(8))) for _ in range(80)]
    rows += [rows[0], rows[1], "x" * 500, "y" * 39, "z" * 40, "z" * 41, "ab" * 30, "ab" * 200, "abc" * 14, "", None]
    line = some(38)  # shorter than a window, in many different surroundings
    rows += [some(9) + line + some(9) for _ in range(40)]
    return list(enumerate(rows)) + [(3, rows[3]), (5, rows[2]), (None, some(70)), (7, "\0" * 100)]


@pytest.mark.parametrize("shard", [passages.SHARD, 60])
def test_repeats_equal_brute_force(spark, shard):
    """Also with shards so small that files are cut again."""
    rows = texts(shard)
    got = passages.without_repeats(spark.createDataFrame(rows, DOCS), span=40, keys=(12, 25, 40), shard=shard).collect()
    found = [(r["doc_id"], bytes(r["text"]), sum(s["end"] - s["start"] for s in r["spans"]), len(r["spans"]), bytes(r["kept"])) for r in got]
    assert Counter(found) == brute(rows, 40)


def test_suffix_arrays_that_merge_find_the_same(monkeypatch):
    monkeypatch.setattr(passages, "BATCH", 50)
    pieces = [t.encode() for _, t in texts(9) if t and len(t.encode()) >= 40]
    counts = Counter(p[i : i + 40] for p in pieces for i in range(len(p) - 39))
    runs = list(passages._repeated_windows(pieces, np.zeros(len(pieces), dtype=bool), 40))
    found = {(i, w) for i, a, b in runs for w in range(a, b)}
    assert found == {(i, w) for i, p in enumerate(pieces) for w in range(len(p) - 39) if counts[p[w : w + 40]] > 1}


def test_long_texts_are_cut_in_overlapping_parts(monkeypatch):
    monkeypatch.setattr(passages, "CHUNK", 100)
    text = bytes(random.Random(1).choices(b"abcd", k=1000))
    parts = [(i, lo, t) for index, offset, raw in passages._segments([text, b"", text[:30]], 40) for i, lo, t in zip(index, offset, raw)]
    windows = {lo + p for i, lo, t in parts if i == 0 for p in range(len(t) - 39)}
    assert windows == set(range(961)) and all(text[lo : lo + len(t)] == t for i, lo, t in parts if i == 0)


def test_no_rows(spark):
    assert passages.without_repeats(spark.createDataFrame([], DOCS)).count() == 0
