"""Spelling variants against brute force.  All texts are made up."""

import random
import re
import zlib
from collections import Counter

import pytest

from fareflow.llm import spelling

DOCS = "doc_id long, text string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j - 1] + (x != y), old[j] + 1, row[j - 1] + 1))
    return row[-1]


def brute(rows: list[tuple]) -> dict[str, tuple]:
    counts: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    out = {}
    for w, n in words.items():
        near = [v for v in words if abs(len(v) - len(w)) <= 1 and edits(v, w) == 1]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        form = best if best and words[best] >= 2 * n else None
        out[w] = (form, n, len(near), words.get(form))

    def root(w):
        return root(out[w][0]) if out[w][0] else w

    return {w: (form, root(w), *rest) for w, (form, *rest) in out.items()}


def texts(seed: int) -> list[tuple]:
    """Made-up texts over few letters, so that many words are one edit apart, and odd rows."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abé") for _ in range(pick.choice([4, 5, 5, 6, 7, 9]))) for _ in range(250)]
    words += ["É" + w for w in words[:20]] + [w.upper() for w in words[:20]] + ["aaaaaaaaaa", "aaaaaaaaaaa", "z" * 3000]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, pick.choice([" ", "-", "\n"]).join(pick.choices(words, weights, k=60))) for i in range(60)]
    return rows + [(100, None), (101, ""), (102, "  1 2 "), (103, "z" * 3000 + " " + "z" * 3001), rows[0], rows[0]]


@pytest.mark.parametrize("most", [spelling.MOST, 3])
def test_variants_equal_brute_force(spark, most):
    """Also with groups so small that they are split until one character is left."""
    rows = texts(most)
    docs = spark.createDataFrame(rows, DOCS)
    got = spelling.variants(spelling.with_slips(spelling.runs(docs)), most=most).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got} == brute(rows)
    assert len(got) == len(brute(rows))


def test_no_words(spark):
    assert spelling.variants(spelling.runs(spark.createDataFrame([], DOCS)).select(spelling.F.col("run").alias("word"))).count() == 0
