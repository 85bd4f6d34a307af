"""Removal of passages that occur more than once, by a family of suffix arrays.

A byte goes if it lies in a string of ``SPAN`` bytes that also starts anywhere
else, in the same document or another one.

1. Every window of ``SPAN`` bytes is filed under one short string that it
   contains: the one with the smallest hash.  The choice depends on the
   window's bytes alone, so equal windows are always filed together.
   Neighbouring windows mostly agree in it and stay one piece, so there is
   about one row for sixty bytes, and none holds text.
2. Spark counts the pieces of each file.  A piece alone in its file repeats
   nothing.  If all pieces of a file are equal, all of them are repeated.
   Only files with different pieces need a look at the text.
3. The different pieces of such files are dealt to shards.  There, batches of
   windows are sorted into suffix arrays.  A new array is scanned against those
   that exist, and arrays of about equal size merge, so a window is merged
   only a few times however large the shard is.
4. A file too large for a shard goes through the same steps with longer short
   strings.  At the full length a file holds only equal windows, so even a line
   that occurs in a third of all documents ends in small groups.

Defined cases: null texts are empty, and texts shorter than ``SPAN`` bytes stay
whole.  Repeated rows repeat each other.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import slices, with_small_batches, written
from fareflow.llm.wordhash import mix, power_tables
from fareflow.sources.tables import read_table

SPAN = 200
#: Lengths of the string that windows are filed under, one for each turn of step 4.
KEYS = (48, 120, SPAN)
#: Windows in a shard, and windows sorted at a time.
SHARD, BATCH = 200_000, 32_768
#: Bytes cut at a time.
CHUNK = 1 << 21

_values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def cut(raw: list[bytes], key: int, span: int = SPAN) -> pd.DataFrame:
    """The pieces of ``raw``: text, first window, number of windows, hash of the key string and of the piece."""
    size = np.array([len(r) for r in raw], dtype=np.int64)
    first = np.cumsum(size) - size
    buffer = np.frombuffer(b"".join(raw), dtype=np.uint8)
    n = len(buffer) - span + 1
    if n <= 0:
        return pd.DataFrame({c: np.empty(0, np.int64) for c in ("text", "start", "windows", "file", "piece")})
    up, down = power_tables(len(buffer) + 1)
    sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
    np.cumsum(_values[buffer] * up[: len(buffer)], out=sums[1:])
    hashes = mix((sums[key:] - sums[:-key]) * down[: len(sums) - key])
    # The smallest hash of each window and, of equal ones, the leftmost: half of the bits hold the position.
    low = np.uint64(0xFFFFFFFF)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, step = span - key + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:n], least[width - step :][:n])
    at = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(raw)), size)[:n]
    inside = np.arange(n) + span <= (first + size)[text]
    turn = np.ones(n + 1, dtype=bool)
    turn[1:n] = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    turns = np.flatnonzero(turn)
    keep = inside[turns[:-1]]
    start, end = turns[:-1][keep], turns[1:][keep]
    return pd.DataFrame(
        {
            "text": text[start],
            "start": start - first[text[start]],
            "windows": end - start,
            "file": hashes[at[start]].view(np.int64),
            "piece": mix((sums[end + span - 1] - sums[start]) * down[start]).view(np.int64),
        }
    )


def _segments(texts: list[bytes], span: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in groups of about ``CHUNK`` bytes; longer ones in parts that overlap, so that no window is lost."""
    parts = [(i, lo) for i, t in enumerate(texts) for lo in range(0, max(1, len(t) - span + 1), CHUNK)]
    sizes = [min(CHUNK + span - 1, len(texts[i]) - lo) for i, lo in parts]
    for a, b in slices(sizes, CHUNK):
        chosen = parts[a:b]
        yield [i for i, _ in chosen], [lo for _, lo in chosen], [texts[i][lo : lo + CHUNK + span - 1] for i, lo in chosen]


def _pieces(texts: DataFrame, key: int, span: int) -> DataFrame:
    """The pieces of ``texts`` (id, check, n, text as bytes); ``n`` says how often each text occurs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for index, offset, raw in _segments(batch["text"].tolist(), span):
                found = cut(raw, key, span)
                row = np.array(index)[found["text"]] if len(found) else np.empty(0, np.int64)
                found["start"] += np.array(offset, dtype=np.int64)[found["text"]] if len(found) else 0
                yield pd.concat([batch[["id", "check", "n"]].iloc[row].reset_index(drop=True), found.drop(columns="text")], axis=1)

    schema = "id long, check long, n long, start int, windows int, file long, piece long"
    return with_small_batches(texts.select("id", "check", "n", "text")).mapInPandas(run, schema)


class SuffixFamily:
    """Suffix arrays of geometrically growing size over the windows added so far."""

    def __init__(self, windows: int):
        self.repeated = np.zeros(windows, dtype=bool)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, index: np.ndarray) -> None:
        """Sort a batch, mark what repeats in it or in earlier ones, and keep what is new."""
        order = np.argsort(suffixes, kind="stable")
        suffixes, index = suffixes[order], index[order]
        same = suffixes[1:] == suffixes[:-1]
        self.repeated[index[1:][same]] = self.repeated[index[:-1][same]] = True
        fresh = np.append(True, ~same)
        run = np.cumsum(fresh) - 1
        firsts = np.flatnonzero(fresh)
        own, found = suffixes[firsts], np.zeros(len(firsts), dtype=bool)
        for level, owner in self.levels:
            at = np.minimum(np.searchsorted(level, own), len(level) - 1)
            hit = level[at] == own
            self.repeated[owner[at[hit]]] = True
            found |= hit
        self.repeated[index[found[run]]] = True
        array = own[~found], index[firsts[~found]]
        while self.levels and len(self.levels[-1][0]) < 2 * len(array[0]):
            array = self._merged(self.levels.pop(), array)
        if len(array[0]):
            self.levels.append(array)

    @staticmethod
    def _merged(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(a[0], b[0])
        return np.insert(a[0], at, b[0]), np.insert(a[1], at, b[1])


def _repeated_windows(pieces: list[bytes], known: np.ndarray, span: int) -> Iterator[tuple[int, int, int]]:
    """Piece, first and last + 1 window of every run of windows that occur elsewhere in ``pieces``."""
    sizes = np.array([len(p) for p in pieces]) - span + 1
    ends = np.cumsum(sizes)
    family = SuffixFamily(int(ends[-1]))
    for lo, hi in slices(sizes.tolist(), BATCH):
        buffer = np.frombuffer(b"".join(pieces[lo:hi]), dtype=np.uint8)
        first = np.cumsum(sizes[lo:hi] + span - 1) - (sizes[lo:hi] + span - 1)
        index = np.arange(ends[lo] - sizes[lo], ends[hi - 1])
        place = np.repeat(first - (ends[lo:hi] - sizes[lo:hi]), sizes[lo:hi]) + index
        windows = np.lib.stride_tricks.sliding_window_view(buffer, span)[place]
        family.add(windows.reshape(-1).view(f"S{span}"), index)
    flags = family.repeated | np.repeat(known, sizes)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    turn = np.ones(len(flags) + 1, dtype=bool)
    turn[1:-1] = (flags[1:] != flags[:-1]) | (piece[1:] != piece[:-1])
    turns = np.flatnonzero(turn)
    for a, b in zip(turns[:-1], turns[1:]):
        if flags[a]:
            lo = ends[piece[a]] - sizes[piece[a]]
            yield piece[a], a - lo, b - lo


def _scanned(pieces: DataFrame, span: int, shard: int) -> DataFrame:
    """``file``, ``piece``, ``a``, ``b`` for the runs of repeated windows in ``pieces``."""
    total = pieces.agg(F.sum(F.octet_length("text") - span + 1)).first()[0] or 0

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(_repeated_windows(rows["text"].tolist(), rows["n"].to_numpy() > 1, span), columns=["row", "a", "b"])
        return pd.concat([rows[["file", "piece"]].iloc[found["row"]].reset_index(drop=True), found[["a", "b"]]], axis=1)

    shards = F.pmod(F.xxhash64("file"), F.lit(-(-total // shard) or 1))
    return pieces.groupBy(shards.alias("shard")).applyInPandas(run, "file long, piece long, a int, b int")


def repeats(texts: DataFrame, span: int = SPAN, keys: tuple[int, ...] = KEYS, shard: int = SHARD) -> DataFrame:
    """``id``, ``check``, ``a``, ``b``: the runs of windows of ``texts`` (id, check, n, text) that occur elsewhere."""
    pieces = written(_pieces(texts, keys[0], span), "pieces")
    files = pieces.groupBy("file").agg(
        F.sum("n").alias("of"), F.min("piece").alias("low"), F.max("piece").alias("high"), F.sum("windows").alias("size")
    )
    mixed = (F.col("low") != F.col("high")).alias("mixed")
    # Written first, so that the join below shuffles both sides itself and can split a file with very many pieces.
    files = written(files.where(F.col("of") > 1).select("file", mixed, (F.col("size") > shard).alias("large")), "files")
    shared = written(pieces.join(files, "file"), "shared-pieces")
    whole = shared.where("NOT mixed").select("id", "check", F.col("start").alias("a"), (F.col("start") + F.col("windows")).alias("b"))
    if keys[0] == span:  # A file is one string.
        return whole
    shared = shared.where("mixed")
    place = F.struct("id", "check", "start", "windows")
    distinct = shared.groupBy("file", "piece", "large").agg(F.sum("n").alias("n"), F.min(place).alias("at"))
    wanted = distinct.groupBy("at.id", "at.check").agg(
        F.collect_list(F.struct("at.start", "at.windows", "file", "piece", "n", "large")).alias("wanted")
    )
    cuts = texts.select("id", "check", "text").join(wanted, ["id", "check"]).select("text", F.explode("wanted").alias("w"))
    cuts = cuts.select(
        "w.file", "w.piece", "w.n", "w.large", F.substring("text", F.col("w.start") + 1, F.col("w.windows") + span - 1).alias("text")
    )
    cuts = written(cuts, "piece-texts")
    found = _scanned(cuts.where("NOT large"), span, shard)
    large = cuts.where("large").select(F.col("file").alias("id"), F.col("piece").alias("check"), "n", "text")
    if not large.isEmpty():
        found = found.union(repeats(large, span, keys[1:], shard))
    found = written(found, "repeated-windows")
    return whole.union(
        shared.join(found, ["file", "piece"]).select("id", "check", F.col("start") + F.col("a"), F.col("start") + F.col("b"))
    )


def without_repeats(docs: DataFrame, span: int = SPAN, keys: tuple[int, ...] = KEYS, shard: int = SHARD) -> DataFrame:
    """``doc_id``, ``text``, ``spans``, ``kept`` for ``docs`` (doc_id, text).

    ``spans`` are the removed runs of bytes, and ``kept`` is the rest of the
    text as bytes: a cut may fall inside a character.
    """
    raw = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(
        F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("check"), F.lit(1).alias("n"), raw.alias("text"), "doc_id"
    )
    runs = repeats(texts, span, keys, shard).groupBy("id", "check").agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("runs"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch["text"], batch["runs"]):
                own: list[list[int]] = []
                for r in found if found is not None else ():
                    a, b = r["a"], r["b"] + span - 1
                    if own and a <= own[-1][1]:
                        own[-1][1] = max(own[-1][1], b)
                    else:
                        own.append([a, b])
                edges = [0, *(x for s in own for x in s), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in own])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": batch["text"], "spans": spans, "kept": kept})

    joined = texts.join(runs, ["id", "check"], "left").select(F.col("doc_id").cast("long"), "text", "runs")
    schema = "doc_id long, text binary, spans array<struct<start: int, end: int>>, kept binary"
    return with_small_batches(joined).mapInPandas(run, schema)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document occurs elsewhere, and the digest of what is left without it."""
    rows = without_repeats(read_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return rows.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
