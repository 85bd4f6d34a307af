"""Spelling variants: frequent words, the words one edit away, and the form each word most likely stands for.

1. Spark counts the words of all texts.
2. Two words one edit apart agree in all characters before the edit and all
   behind it, so they share at least half of the shorter word, at its front or
   at its back.  Words that share such a half form a group.  A group with more
   than ``most`` words is split by the same rule applied to the part that is
   not yet shared; groups that share all but one character are bounded by the
   alphabet, so no group stays large.
3. Within a group the words are sorted, and each word scans the sorted list
   with the edit-distance matrix, of which only the three diagonals around the
   main one matter.  A row depends on a prefix alone, so the next word of the
   list starts from the row at which it departs from the one before it.  When
   a whole row exceeds one edit, all words with that prefix are skipped.

Defined cases: null and empty texts have no words.  Repeated rows count each
time.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import written
from fareflow.sources.tables import read_table

LETTERS = "A-Za-zÀ-ÿ"
#: Words in a group before it is split, and group members handed to one task.
MOST, SHARD = 20_000, 150_000


def runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``run`` for every run of letters in ``docs`` (doc_id, text), A-Z in lower case."""
    run = F.col("run")
    ascii_only = F.length(run) == F.octet_length(run)
    found = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]+"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("run")).select(
        "doc_id",
        F.when(ascii_only, F.lower(run)).otherwise(F.translate(run, ascii_uppercase, ascii_lowercase)).alias("run"),
    )


def vocabulary(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word``, ``n`` for the words of ``words`` (word) that are long and frequent enough."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _halves(members: DataFrame) -> DataFrame:
    """Each row once for the words that also share the next half at the front, and once for the back.

    A pair that qualifies for both belongs to the first: in the second, ``bar``
    excludes pairs that agree in so many characters or more at the front.
    """
    step = F.floor((F.col("m") - F.col("front") - F.col("back")) / 2).cast("int")
    front, back, bar = F.col("front"), F.col("back"), F.col("bar")
    ways = F.array(
        F.struct((front + step).alias("front"), back.alias("back"), bar.alias("bar")),
        F.struct(front.alias("front"), (back + step).alias("back"), F.least(bar, front + step).alias("bar")),
    )
    split = members.select("word", "n", "m", F.explode(ways).alias("way")).select("word", "n", "m", "way.*")
    return split.withColumn("shared", _shared())


def _shared() -> Column:
    length = F.length("word")
    return F.concat(
        F.substring("word", F.lit(1), F.col("front")), F.lit(" "), F.substring("word", length - F.col("back") + 1, F.col("back"))
    )


def groups(words: DataFrame, min_length: int, most: int = MOST) -> DataFrame:
    """Members of groups in which all pairs one edit apart meet once.

    ``m`` is the length of the shorter word of the pairs that a group is for,
    so every word is a member for its own length and for one less.
    """
    key = ["m", "front", "back", "bar", "shared"]
    members = words.select(
        "word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("m")
    ).where(F.col("m") >= min_length)
    zero = F.lit(0)
    members = _halves(members.select("*", zero.alias("front"), zero.alias("back"), (F.col("m") + 1).alias("bar")))
    done = None
    while True:
        members = written(members, "word-groups")
        large = members.groupBy(*key).count().where((F.col("count") > most) & (F.col("m") - F.col("front") - F.col("back") > 1))
        large = written(large.select(*key), "large-groups")
        if large.isEmpty():
            return members if done is None else done.union(members)
        small = members.join(large, key, "left_anti").select(members.columns)
        done = small if done is None else done.union(small)
        members = _halves(members.join(large, key, "left_semi")).select(members.columns)


def _rows(words: list[bytes], width: int) -> np.ndarray:
    return np.array(words, dtype=f"S{width}").view(np.uint8).reshape(len(words), width)


def scan(table: np.ndarray, size: np.ndarray, group: np.ndarray, start: np.ndarray, m: int) -> Iterator[tuple]:
    """Pairs (i, j) of rows one edit apart, i of length ``m``, as arrays.

    ``table`` holds the words of all groups as bytes, sorted within each group;
    ``start`` is the length of the prefix that a word's group shares.
    """
    n, width = table.shape
    # How many characters each word shares with the one before it; -1 where a group begins.
    lcp = np.full(n + 1, -1)
    if n > 1:
        differ = table[1:] != table[:-1]
        lcp[1:n] = np.where(group[1:] == group[:-1], np.where(differ.any(axis=1), differ.argmax(axis=1), width), -1)
    # after[d, j]: the first word behind j that does not share its first d characters.
    after = np.empty((width + 1, n), dtype=np.int64)
    place = np.arange(1, n + 1)
    for d in range(width + 1):
        after[d] = np.minimum.accumulate(np.where(lcp[1:] < d, place, n)[::-1])[::-1]
    query = np.flatnonzero(size == m)
    first = np.flatnonzero(lcp[:n] == -1)
    word = first[np.searchsorted(first, query, side="right") - 1]
    depth = start[query].astype(np.int64)
    # rows[q, d]: edits between the first d characters of the list's word and d - 1, d and d + 1 of the query's.
    rows = np.full((len(query), width + 2, 3), 2, dtype=np.uint8)
    rows[np.arange(len(query)), depth] = (1, 0, 1)
    rows[depth == 0, 0, 0] = 2
    padded = np.zeros((n, width + 3), dtype=np.uint8)
    padded[:, 1 : width + 1] = table
    at = np.arange(len(query))
    while len(at):
        old = rows[at, depth]
        char = table[word, depth]
        own = padded[query[at][:, None], depth[:, None] + np.arange(3)]
        step = old + (own != char[:, None])
        left = np.minimum(step[:, 0], old[:, 1] + 1)
        main = np.minimum(np.minimum(step[:, 1], old[:, 2] + 1), left + 1)
        right = np.minimum(step[:, 2], main + 1)
        new = np.minimum(np.stack([left, main, right], axis=1), 2)
        depth = depth + 1
        rows[at, depth] = new
        dead = new.min(axis=1) > 1
        whole = ~dead & (depth == size[word])
        hit = whole & (new[np.arange(len(at)), np.clip(m - size[word] + 1, 0, 2)] == 1)
        yield query[at[hit]], word[hit]
        move = dead | whole
        word = np.where(dead, after[depth, word], np.where(whole, word + 1, word))
        depth = np.where(move, lcp[word], depth)
        alive = depth >= 0
        at, word, depth = at[alive], word[alive], depth[alive]


def near_pairs(members: DataFrame, shard: int = SHARD) -> DataFrame:
    """``word``, ``near``, ``near_n`` for both directions of every pair one edit apart."""
    shards = max(1, -(-members.count() // shard))
    key = ["m", "front", "back", "bar", "shared"]

    def scanned(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for m, part in rows.groupby("m"):
            # Groups that share more at the back are read backwards.
            turned = (part["back"] > part["front"]).to_numpy()
            raw = [w.encode("latin-1") for w in part["word"]]
            part = part.assign(
                read=[w[::-1] if t else w for w, t in zip(raw, turned)], start=part[["front", "back"]].max(axis=1)
            )
            part = part.sort_values(["front", "back", "bar", "shared", "read"]).reset_index(drop=True)
            group = part.groupby(["front", "back", "bar", "shared"], sort=False).ngroup().to_numpy()
            size = part["read"].str.len().to_numpy()
            table = _rows(part["read"].tolist(), int(m) + 1)
            pairs = list(scan(table, size, group, part["start"].to_numpy(), int(m)))
            i, j = (np.concatenate([p[k] for p in pairs]) for k in (0, 1)) if pairs else (np.empty(0, int),) * 2
            words, n = part["word"].to_numpy(), part["n"].to_numpy()
            forward = _rows([w.encode("latin-1") for w in words], int(m) + 1)
            same = np.logical_and.accumulate(forward[i] == forward[j], axis=1).sum(axis=1)
            keep = same < part["bar"].to_numpy()[i]
            i, j = i[keep], j[keep]
            found.append(pd.DataFrame({"word": words[i], "near": words[j], "near_n": n[j]}))
            longer = size[j] > m
            found.append(pd.DataFrame({"word": words[j[longer]], "near": words[i[longer]], "near_n": n[i[longer]]}))
        return pd.concat(found)

    return (
        members.withColumn("shard", F.pmod(F.xxhash64(*key), F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(scanned, "word string, near string, near_n long")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root`` for ``forms`` (word, form): where following the forms ends.

    Every round doubles the distance covered.  A form is at least twice as
    frequent as its word, so chains are short and never circular.
    """
    links = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        links = step.select("word", "root")
        if step.where("next IS NOT NULL").isEmpty():
            return links


def variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2, most: int = MOST) -> DataFrame:
    """For each frequent word of ``words`` (word): its form, root and counts.

    The form is the most frequent word one edit away, if it is at least
    ``ratio`` times as frequent; the smallest wins ties.
    """
    known = written(vocabulary(words, min_length, min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near")))
    near = near_pairs(groups(known, min_length, most)).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    rated = written(
        known.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(rated.where("form IS NOT NULL"))
    return rated.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def with_slips(words: DataFrame, every: int = 97) -> DataFrame:
    """``word`` for ``words`` (doc_id, run), one in ``every`` with a character missing.

    A hash of document and word decides which, so a rerun makes the same slips.
    They stand for typing errors whose true spelling is known.
    """
    h = F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "run"))
    at = (h % F.length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return words.select(F.when(h % every == 0, cut).otherwise(F.col("run")).alias("word"))


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The frequent words of all documents, slips included, with the form and root of each."""
    return variants(with_slips(runs(read_table(spark, sf_dir, "documents"))))
