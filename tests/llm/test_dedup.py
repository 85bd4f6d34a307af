"""Exact and near de-duplication against brute force, and packing against its rules.  All texts are made up."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from fareflow.llm import exact_dedup, ngram_join, packing

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(seed: int, n: int = 60) -> list[tuple]:
    """Made-up texts: families of edited copies, texts that share a passage, and odd rows."""
    pick = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    passage = [pick.choice(words) for _ in range(30)]
    rows = []
    for _ in range(n):
        base = [pick.choice(words) for _ in range(pick.choice([3, 8, 40, 90]))] + passage * pick.choice([0, 0, 1])
        for _ in range(pick.choice([1, 1, 2, 6])):
            own = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 4])):
                own[pick.randrange(len(own))] = pick.choice(words)
            rows.append(pick.choice([" ", "  ", "\n"]).join(own))
    rows += ["", None, "  \t", "ONE two Three", "one TWO three", "É a b c d e", "é a b c d e", "\x0b", "lonely " * 3000]
    pick.shuffle(rows)
    return [(i * 3 + 1, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(rows)]


def shingles(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)] if len(words) >= 5 else [tuple(words)] * bool(words)
    return frozenset(runs)


def brute_components(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {r[0]: shingles(r[1]) for r in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize("shard", [ngram_join.SHARD, 400])
def test_near_duplicates_equal_brute_force(spark, shard):
    """Also with shards so small that families are cut into parts."""
    rows = corpus(1 if shard == 400 else 2)
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS), shard=shard).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows)


def test_exact_duplicates_equal_brute_force(spark):
    rows = corpus(3)
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {
        i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(bare.encode()).hexdigest()) for bare, g in groups.items() for _, i in g
    }
    docs = spark.createDataFrame(rows, DOCS)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if w[2]}


def test_exact_duplicates_of_odd_tables(spark):
    odd = spark.createDataFrame([(None, "a b", "", "", 1), (None, "ab", "", "", 1), (4, "ab ", "", "", 2), (4, "ab ", "", "", 2)], DOCS)
    odd = odd.withColumnRenamed("n_chars", "digest")
    assert sorted(tuple(r)[:4] for r in exact_dedup.exact_duplicates(odd).where("doc_id is not null").collect()) == [(4, 4, 4, True)] * 2
    assert [r.doc_id for r in exact_dedup.without_exact_duplicates(odd).collect()] == [4]
    assert exact_dedup.exact_duplicates(odd.limit(0)).count() == 0


def test_packing_keeps_its_rules(spark):
    rows = corpus(4, n=150) + [(9001, "ü" * 700, "en", None, 700), (9002, "x" * 512, "en", "s1", 512), (9003, "x" * 512, "en", "s2", 512)]
    size = {i: len((t or "").encode()) for i, t, *_ in rows}
    source = {r[0]: r[3] for r in rows}
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t, *_ in rows}
    got = packing.packed_sequences(spark.createDataFrame(rows, DOCS), capacity=512, shard_docs=60).collect()
    bytes_of, bins = defaultdict(int), defaultdict(list)
    for r in got:
        bytes_of[r.doc_id] += r.n_bytes
        bins[r.sequence_id].append(r)
    assert dict(bytes_of) == size
    for own in bins.values():
        assert sum(r.n_bytes for r in own) <= 512
        assert sorted(r.position for r in own) == list(range(len(own)))
        known = [source[r.doc_id] for r in own if source[r.doc_id]]
        assert len(known) == len(set(known))
        texts = [bare[r.doc_id] for r in own if bare[r.doc_id]]
        assert len(texts) == len(set(texts))


def test_packing_takes_the_tightest_compatible_bin():
    # Free space after three openers: 10, 20 and 30.  The tightest bin with room for 9 clashes by source.
    assert packing.pack([90, 80, 70, 9], [1, 2, 4, 1], [0, 0, 0, 0], 100)[:3] == [0, 1, 2]
    assert packing.pack([90, 80, 70, 9], [1, 2, 4, 1], [0, 0, 0, 0], 100)[3] == 1
    assert packing.pack([90, 80, 70, 9], [1, 2, 4, 1], [0, 8, 0, 8], 100)[3] == 2


def test_a_large_source_fills_sequences_if_it_may_have_several_documents(spark):
    rows = [(i, f"{i:04} " * 40, "en", "s0" if i % 2 else f"s{i}", 200) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    source = {r[0]: r[3] for r in rows}
    fills = []
    for most in (1, 3):
        packed = packing.packed_sequences(docs, capacity=1_000, per_source=most)
        fills.append(packing.fill(packed, 1_000))
        for row in packed.groupBy("sequence_id").agg({"doc_id": "collect_list"}).collect():
            assert sum(source[i] == "s0" for i in row[1]) <= most
    assert fills[0] < 0.5 < 0.95 < fills[1]


def test_packing_of_empty_table(spark):
    assert packing.packed_sequences(spark.createDataFrame([], DOCS)).count() == 0
