"""Near-duplicate documents: a Jaccard join on five-word shingles by T-occurrence search.

A document is the set of its distinct five-word runs.  Two documents link when
their sets' intersection is at least 80 % of their union.  The result names, for
every document, the smallest id that links reach.

1. One pass over the texts gives each set's size, a 128-bit signature and 32
   band keys of five min-hashes.  Equal sets are one class from here on.
2. Classes that share a band key belong to one family.  Two sets at the
   threshold share none with a probability of 3 in a million, more similar ones
   far less; families only decide which texts meet.
3. Within a shard of families an inverted index of the shingles answers one
   T-occurrence query for each document: a partner must occur in at least T of
   its lists.  Following DivideSkip, the T - 1 longest lists are set aside, the
   short ones are merged, and what they hold is probed in the long ones by
   binary search.  Overlaps are exact, so no false link remains.
4. A family that is too large for a shard is cut into parts.  Each part is
   joined in itself; then one document of every class found so far is searched
   in all parts, then every document outside the family's largest class.  After
   that, of any two documents in different classes one has been searched, so no
   link is missed, and copies never form all their pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.pieces import ranges
from fareflow.llm.tables import boxed, connected, slices, with_small_batches, written
from fareflow.llm.wordhash import WHITESPACE, byte_values, mix, runs_of, words_of
from fareflow.sources.tables import read_table

WORDS = 5
#: Links need PERCENT * union <= 100 * intersection.
PERCENT = 80
BANDS, ROWS = 32, 5
#: Shingles that one task indexes.
SHARD = 750_000
_VALUES = byte_values(WHITESPACE)
_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingles of every text; fewer than five words are one shingle, no word is none."""
    hashes, bounds, _, _ = words_of(texts, _VALUES)
    runs = runs_of(hashes, WORDS)
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        if hi - lo >= WORDS:
            out.append(np.unique(runs[lo : hi - WORDS + 1]))
        else:
            out.append(mix(runs_of(hashes[lo:hi], int(hi - lo)) + np.uint64(hi - lo)) if hi > lo else np.empty(0, np.uint64))
    return out


def _bands(shingles: np.ndarray) -> np.ndarray:
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for lo in range(0, len(shingles), 2048):
        low = np.minimum(low, (shingles[lo : lo + 2048, None] * _FACTORS).min(axis=0))
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, the set's signature (two longs) and its band keys."""

    def scan(batches):
        for batch in batches:
            texts = ["" if t is None else t for t in batch["text"]]
            for lo, hi in slices([len(t) for t in texts], 1_000_000):
                sets = shingle_sets(texts[lo:hi])
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[lo:hi].astype("Int64").to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "one": [int(mix(s).sum().view(np.int64)) for s in sets],
                        "two": [int(mix(s * np.uint64(3)).sum().view(np.int64)) for s in sets],
                        "bands": [_bands(s) if len(s) else [] for s in sets],
                    }
                ).astype({"doc_id": "Int64"})

    return with_small_batches(docs).select("doc_id", "text").mapInPandas(scan, "doc_id long, n_shingles long, one long, two long, bands array<long>")


class Index:
    """Inverted lists from shingles to the documents of one task."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        values = np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
        order = np.argsort(values, kind="stable")  # owners ascend within a list
        self.owner = owner[order]
        self.shingles, self.first, self.length = np.unique(values[order], return_index=True, return_counts=True)
        self.place = np.repeat(np.arange(len(self.shingles)), self.length) * len(sets) + self.owner

    def lists_of(self, shingles: np.ndarray) -> np.ndarray:
        """The lists of those of ``shingles`` that occur here."""
        at = np.minimum(np.searchsorted(self.shingles, shingles), max(0, len(self.shingles) - 1))
        return at[self.shingles[at] == shingles] if len(self.shingles) else at[:0]

    def search(self, shingles: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """Documents that link with the set ``shingles``, without those marked in ``skip``."""
        size = len(shingles)
        least = -(-PERCENT * size // 100)
        lists = self.lists_of(shingles)
        if len(lists) < least or not size:
            return lists[:0]
        lists = lists[np.argsort(self.length[lists], kind="stable")]
        short, long = lists[: len(lists) - least + 1], lists[len(lists) - least + 1 :]
        merged = np.sort(self.owner[ranges(self.first[short], self.length[short])])
        begin = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]]))
        found, count = merged[begin], np.diff([*begin, len(merged)])
        need = -(-PERCENT * (size + self.sizes[found]) // (100 + PERCENT))
        open_ = ~skip[found] & (count + len(long) >= need) & (100 * self.sizes[found] >= PERCENT * size)
        found, count, need = found[open_], count[open_], need[open_]
        for lo in range(0, len(long), 64):  # probe, and drop what can no longer reach its count
            part = long[lo : lo + 64]
            keys = part[:, None] * len(self.sizes) + found[None, :]
            at = np.minimum(np.searchsorted(self.place, keys), len(self.place) - 1)
            count = count + (self.place[at] == keys).sum(axis=0)
            alive = count + max(0, len(long) - lo - 64) >= need
            found, count, need = found[alive], count[alive], need[alive]
        return found[count >= need]


def _root(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def join_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect what the part's documents link; those between one class's documents appear once."""
    ids = rows["rep"].to_numpy()
    sets = shingle_sets(rows["text"].tolist())
    index = Index(sets)
    label = np.arange(len(ids))
    members = {i: [i] for i in range(len(ids))}
    links = []
    # Only lists with another document can count towards the threshold.
    for q in range(len(ids)):
        lists = index.lists_of(sets[q])
        if (index.length[lists] > 1).sum() * 100 < PERCENT * len(sets[q]):
            continue
        for x in index.search(sets[q], label == label[q]):
            a, b = int(label[q]), int(label[x])
            if a != b:
                links.append((ids[q], ids[x]))
                a, b = (a, b) if len(members[a]) >= len(members[b]) else (b, a)
                label[members[b]] = a
                members[a] += members.pop(b)
    return pd.DataFrame(links, columns=["src", "dst"]).astype("int64")


def search_part(rows: pd.DataFrame) -> pd.DataFrame:
    """For every query the documents of the part that it links with, one for each of their classes."""
    asks = rows["is_query"].to_numpy(dtype=bool)
    own = rows[~asks].reset_index(drop=True)
    if own.empty:
        return pd.DataFrame({"src": [], "dst": []}).astype("int64")
    index, classes = Index(shingle_sets(own["text"].tolist())), own["component"].to_numpy()
    links = []
    queries = rows[asks]
    for rep, mine, shingles in zip(queries["rep"], queries["component"], shingle_sets(queries["text"].tolist()), strict=True):
        found = index.search(shingles, classes == mine)
        links += [(rep, x) for x in np.unique(classes[found])]
    return pd.DataFrame(links, columns=["src", "dst"]).astype("int64")


def near_duplicates(docs: DataFrame, shard: int = SHARD) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Defined cases: null and empty texts have no shingles and link with nothing;
    rows without an id get no component; rows that repeat an id are one document
    of the links, so all their texts' links count for it.
    """
    marks = written(signatures(docs), "signatures")
    named = marks.where("doc_id is not null and n_shingles > 0")
    copies = named.select("doc_id", "n_shingles", F.struct("one", "two").alias("set"))
    classes = copies.groupBy("set").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"))
    classes = written(classes, "classes")
    same = copies.join(classes.select("set", "rep"), "set").select(F.col("doc_id").alias("src"), F.col("rep").alias("dst"))
    same = written(same.where("src != dst"), "copies")
    # One row for each set carries its bands on: that of the representative.
    bands = named.select(F.col("doc_id").alias("rep"), F.struct("one", "two").alias("set"), F.explode("bands").alias("band"))
    bands = bands.join(classes.select("set", "rep"), ["set", "rep"], "left_semi").select("band", "rep")
    hubs = bands.groupBy("band").agg(F.min("rep").alias("dst"), F.max("rep").alias("most")).where("dst != most").drop("most")
    families = written(connected(bands.join(hubs, "band").select(F.col("rep").alias("src"), "dst")), "families")
    links = _linked(docs, families.withColumnsRenamed({"node": "rep", "component": "family"}), classes, shard)
    reached = connected(same.union(links))
    return marks.join(reached, marks["doc_id"] == reached["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _linked(docs: DataFrame, families: DataFrame, classes: DataFrame, shard: int) -> DataFrame:
    """Links between the representatives in ``families``: enough of them to connect what links connect."""
    spark = docs.sparkSession
    sizes = families.join(classes.groupBy("rep").agg(F.sum("n_shingles").alias("n")), "rep")
    weights = sizes.groupBy("family").agg(F.sum("n").alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0]
    if not total:
        return spark.createDataFrame([], "src long, dst long")
    shards = -(-total // shard)
    parts = F.ceil(F.col("weight") / shard)
    placed = families.join(weights, "family").select(
        "rep",
        F.when(parts > 1, F.col("family")).alias("large"),
        parts.alias("parts"),
        F.when(parts > 1, F.pmod(F.xxhash64("rep"), parts)).otherwise(F.pmod(F.xxhash64("family"), F.lit(shards))).alias("part"),
    )
    placed = written(placed, "parts")
    texts = docs.select(F.col("doc_id").alias("rep"), F.coalesce("text", F.lit("")).alias("text"))
    links = written(
        texts.join(placed, "rep").groupBy("large", "part").applyInPandas(lambda rows: join_part(rows), "src long, dst long"), "links"
    )
    large = placed.where("large is not null")
    if large.isEmpty():
        return links
    for everyone in (False, True):
        reached = connected(links)
        now = large.join(reached, large["rep"] == reached["node"], "left").select(
            "rep", "large", "parts", "part", F.coalesce("component", "rep").alias("component")
        )
        now = written(now, "large-families")
        if everyone:
            counts = now.groupBy("large", "component").agg(F.count("*").alias("n"))
            largest = counts.groupBy("large").agg(F.max(F.struct("n", "component")).alias("top")).select("large", F.col("top.component").alias("top"))
            asked = now.join(largest, "large").where("component != top").drop("top")
        else:
            asked = now.where("rep = component")
        # Queries go to every part of their family; many of them form blocks of their own.
        blocks = asked.groupBy("large").agg(F.ceil(F.count("*") / 2_000).alias("blocks"))
        asked = asked.join(blocks, "large").select(
            "rep", "large", "component", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
            F.pmod(F.xxhash64("rep"), "blocks").alias("block"), F.lit(True).alias("is_query"),
        )
        held = now.join(blocks, "large").select(
            "rep", "large", "component", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(False).alias("is_query")
        )
        found = texts.join(held.unionByName(asked), "rep").groupBy("large", "part", "block").applyInPandas(lambda rows: search_part(rows), "src long, dst long")
        links = written(links.union(found), "links")
    return links


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest id that near-duplicate links reach."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they were.

    The one with the smallest id stays.  Rows without an id stay, and rows that
    repeat both id and text become one.  Of different texts under one id each
    counts as a document of its own; all but the first rank behind other ids.
    """
    mark = F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark")
    texts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(mark).alias("first"), F.max(mark).alias("last"))
    # Ids with different texts are rare, so this table is usually small enough for Spark to broadcast.
    shared = written(texts.where("first != last").select("doc_id", "first"), "shared-ids")
    other = F.shiftrightunsigned(F.xxhash64("doc_id", "mark"), 1)
    own = F.when(F.col("first") != F.col("mark"), other).otherwise(F.col("doc_id"))
    named = boxed(docs, "doc_id", "text", mark).join(shared, "doc_id", "left").select("row", own.alias("doc_id"), "text")
    stay = near_duplicates(named.where("doc_id IS NOT NULL")).where("doc_id = component_id").select("doc_id").distinct()
    kept = named.where("doc_id IS NOT NULL").join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select("row.*").union(docs.where("doc_id IS NULL"))
