"""The Merkle manifest against a plain recursive version.  All rows are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from fareflow.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    doc_id, _, lang, source, n_chars = row
    parts = []
    for v in (doc_id, source, lang, n_chars, text):
        parts.append("-" if v is None else f"{len(str(v).encode())}:{v}")
    return h(*parts)


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for each node, what stands before and behind it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            lo = i - i % 8
            path.append(("".join(nodes[lo:i]), "".join(nodes[i + 1 : lo + 8])))
        nodes, at = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


def brute(rows: list[tuple]) -> dict:
    langs = defaultdict(list)
    for row in rows:
        langs[row[2]].append(row)
    names = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in names:
        langs[lang].sort(key=lambda r: (r[0], leaf(r, r[1])))
        trees[lang] = tree([leaf(r, r[1]) for r in langs[lang]])
    root, upper = tree([trees[x][0] for x in names])
    out = {}
    for lang, rest in zip(names, upper):
        for row, path in zip(langs[lang], trees[lang][1]):
            text = row[1]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            d = leaf(row, text)
            for before, behind in path + rest:
                d = h(before, d, behind)
            proof = h(*[a + b for a, b in path + rest])
            out[row[0]] = (leaf(row, row[1]), trees[lang][0], root, proof, d, d == root)
    return out


@pytest.mark.parametrize("n", [1, 9, 700])
def test_manifest_equals_recursion(spark, tmp_path, n):
    """One tree with most rows, trees of one row, a null group, nulls in every column and a very long text."""
    pick = random.Random(n)
    langs = ["en"] * 8 + [None, "", "é", "zz"] + [f"x{i}" for i in range(10)] * (n > 100)
    rows = [
        (i * 7 - 50, pick.choice(["Some Text", "small text", "", None, "É1:a"]), pick.choice(langs), pick.choice(["s", None]), pick.choice([3, None]))
        for i in range(n)
    ]
    rows[0] = (*rows[0][:1], "Long " * 50_000, *rows[0][2:])
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_manifest(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == brute(rows)
    assert len(got) == n


def test_repeated_rows_and_no_rows(spark, tmp_path):
    rows = [(1, "A", "en", "s", 1), (1, "A", "en", "s", 1), (1, "B", "en", "s", 1), (None, "A", "en", "s", 1)]
    for name, some in (("some", rows), ("none", [])):
        spark.createDataFrame(some, DOCS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    got = manifest.document_manifest(spark, f"{tmp_path}/some").collect()
    assert len(got) == 4 and len({r["root"] for r in got}) == 1 and len({r["leaf"] for r in got}) == 3
    assert manifest.document_manifest(spark, f"{tmp_path}/none").count() == 0
