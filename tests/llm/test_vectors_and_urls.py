"""Near-duplicate vectors against brute force, and dated URL lists.  All rows are made up."""

from datetime import datetime

import numpy as np
import pytest

from fareflow.llm import url_filters, vector_join


@pytest.mark.parametrize("block", [vector_join.BLOCK, 40])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    """Also with cells cut into small blocks."""
    monkeypatch.setattr(vector_join, "BLOCK", block)
    pick = np.random.default_rng(3)
    base = pick.standard_normal((150, 16))
    x = np.concatenate([base, *(base[: 150 // k] + 0.12 * k**0.5 * pick.standard_normal((150 // k, 16)) for k in (1, 2, 3)), base[:20], 7 * base[:20]])
    x = x.astype(np.float32)
    rows = [(int(i) * 2 + 1, [float(v) for v in row], 0) for i, row in zip(pick.permutation(len(x)), x, strict=True)]
    bad = [None, [], [0.0] * 16, [None] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(bad)]
    got = {r.vec_id: r for r in vector_join.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int")).collect()}
    ids = [r[0] for r in rows[: len(x)]]
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.array(ids)
    for _ in range(len(ids)):
        label = np.where(near, label[None, :], label[:, None]).min(axis=1)
    assert [got[i].n_links for i in ids] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in ids] == label.tolist()
    assert [(got[1000 + i].n_links, got[1000 + i].component_id, got[1000 + i].kept) for i in range(7)] == [(0, 1000 + i, True) for i in range(7)]
    assert (got[1008].n_links, got[1008].component_id, got[1008].kept) == (1, 1007, False)


def test_near_vectors_of_odd_tables(spark):
    odd = spark.createDataFrame([(None, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.1])], "vec_id long, embedding array<float>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in vector_join.near_vectors(odd).collect())
    assert got == [(0, 0, 0), (3, 2, 3), (3, 2, 3), (4, 2, 3)]
    assert vector_join.near_vectors(odd.limit(0)).count() == 0


def day(n: int) -> datetime:
    return datetime(2025, 1, n)


CHANGES = [
    ("b.org", "block", "add", day(5)), ("b.org", "block", "remove", day(10)), ("b.org", "block", "add", day(20)),
    ("a.b.org/x/", "allow", "add", day(1)), ("c.net", "block", "add", day(3)), ("c.net", "block", "remove", day(3)),
    ("d.net", "block", "add", day(1)), ("d.net", "block", "add", day(2)), ("d.net", "allow", "add", day(4)), (None, "block", "add", day(1)), ("e.net", "block", "remove", day(1)),
]


@pytest.mark.parametrize(
    ("url", "at", "blocked", "entry"),
    [
        ("http://a.b.org/y", day(4), False, None),
        ("http://a.b.org/y", day(5), True, "b.org"),
        ("http://a.b.org/y", day(10), False, None),
        ("HTTPS://user@A.B.ORG:80/y?q=http://c.net/", day(25), True, "b.org"),
        ("http://a.b.org/x/1.html#top", day(6), False, "a.b.org/x/"),
        ("http://notb.org/", day(6), False, None),
        ("http://c.net", day(3), False, None),
        ("http://d.net/", day(3), True, "d.net"),
        ("http://d.net/", day(4), False, "d.net"),
        ("http://e.net/", day(4), False, None),
        ("no url", day(6), False, None),
        (None, day(6), False, None),
        ("http://b.org/", None, False, None),
    ],
)
def test_entries_apply_as_they_stood_at_the_fetch(spark, url, at, blocked, entry):
    changes = spark.createDataFrame(CHANGES, "key string, action string, change string, changed_at timestamp")
    captures = spark.createDataFrame([(1, url, at, "x")] * 2, "page_id long, url string, fetched_at timestamp, entry string")
    got = url_filters.filter_captures(captures, changes).collect()
    assert [(r.blocked, r.entry) for r in got] == [(blocked, entry)] * 2
    assert url_filters.filter_captures(captures, changes.limit(0)).where("blocked").count() == 0
