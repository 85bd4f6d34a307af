"""Near-duplicate vectors by collision counting on sorted projections.

1. Equal vectors become one representative with a weight.
2. Random hyperplanes cut the space into cells, several times over.  The number
   of cuts grows with the table, so a cell stays small, and the number of
   repeats follows from it: a pair at the threshold misses all common cells with
   a probability of 1 in 10,000.
3. In a cell every vector is projected on ``PROJECTIONS`` random lines and each
   line is sorted.  Around every vector a window is laid on each line, and the
   windows in which another vector falls are counted.  Pairs with enough
   collisions are verified by their cosine in double precision.  Window and count
   are calibrated so that a pair at the threshold fails with a probability below
   1 in 10,000.
4. A cell returns sums and spanning links, never pairs: for each vector how many
   it links with there, and one vector that leads to the others.  A pair that
   meets in several cells counts in the first.

A cell with many vectors is cut into blocks, and each pair of blocks is a task of
its own.  Vectors without a direction (null, zero, or with null or non-finite
components) link with nothing; vectors only compare with those of equal length.
"""

from __future__ import annotations

from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import connected, written
from fareflow.sources.tables import read_table

COSINE = 0.95
MISS = 1e-4
PROJECTIONS = 24
CELL, BLOCK = 250, 1_500


def plan(rows: int, cosine: float = COSINE) -> tuple[int, int]:
    """How many cuts make a cell, and how many repeats keep the chance of a miss below ``MISS``."""
    cuts = max(1, ceil(log2(max(2, rows / CELL))))
    meet = (1 - acos(cosine) / pi) ** cuts
    return cuts, ceil(log(MISS) / log(1 - meet))


def calibrated(cosine: float = COSINE) -> tuple[float, int]:
    """Half the window's width on a line, and the least number of collisions of a pair.

    A pair at the threshold differs on a line by a normal value of deviation
    sqrt(2 - 2 * cosine).
    """
    half = 1.5 * sqrt(2 - 2 * cosine)
    p = erf(1.5 / sqrt(2))
    least, below = 0, 0.0
    while True:
        below += comb(PROJECTIONS, least) * p**least * (1 - p) ** (PROJECTIONS - least)
        if below > MISS:
            return half, least
        least += 1


def _directions(dimension: int, n: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal((dimension, n))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors with length 1, in double precision."""
    x = np.array(vectors.tolist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(vectors: DataFrame, cuts: int, repeats: int) -> DataFrame:
    """``vectors`` with ``codes``: the cell of each repeat."""

    @F.pandas_udf("array<long>")
    def codes(embedding: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(embedding), dtype=object)
        for length, own in embedding.groupby(embedding.map(len)):
            side = (_matrix(own) @ _directions(length, cuts * repeats, 1) > 0).reshape(len(own), repeats, cuts)
            values = side @ (1 << np.arange(cuts, dtype=np.int64))
            for i, v in zip(own.index, values, strict=True):
                out[i] = v
        return out

    return vectors.withColumn("codes", codes("embedding"))


def _collisions(line: np.ndarray, others: np.ndarray, half: float) -> np.ndarray:
    """Which of ``others`` fall into the window around each value of ``line``."""
    order = np.argsort(others, kind="stable")
    place = np.empty(len(others), dtype=np.int32)
    place[order] = np.arange(len(others), dtype=np.int32)
    low = np.searchsorted(others[order], line - half).astype(np.int32)
    high = np.searchsorted(others[order], line + half, side="right").astype(np.int32)
    return (place[None, :] >= low[:, None]) & (place[None, :] < high[:, None])


def join_cell(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """For every vector of a pair of blocks: the weight of its links there, and a vector that leads to the others."""
    rows = rows.reset_index(drop=True)
    x = _matrix(rows["embedding"])
    ids, weight, block = (rows[c].to_numpy() for c in ("vec_id", "weight", "block"))
    codes = np.array(rows["codes"].tolist())
    repeat = int(rows["repeat"].iloc[0])
    half, least = calibrated(cosine)
    lines = x @ _directions(x.shape[1], PROJECTIONS, 2)
    links, label = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    across = rows["one"].iloc[0] != rows["other"].iloc[0]
    found = []
    for lo in range(0, len(ids), 256):
        part = slice(lo, lo + 256)
        count = np.zeros((len(ids[part]), len(ids)), dtype=np.int8)
        for k in range(PROJECTIONS):
            count += _collisions(lines[part, k], lines[:, k], half)
        a, b = np.nonzero(count >= least)
        a += lo
        use = (a < b) & ((block[a] != block[b]) if across else True)
        a, b = a[use], b[use]
        for start in range(0, len(a), 100_000):
            i, j = a[start : start + 100_000], b[start : start + 100_000]
            near = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
            i, j = i[near], j[near]
            fresh = ~(codes[i, :repeat] == codes[j, :repeat]).any(axis=1)
            i, j = i[fresh], j[fresh]
            np.add.at(links, i, weight[j])
            np.add.at(links, j, weight[i])
            found.append((i, j))
    i, j = (np.concatenate(v) for v in zip(*found, strict=True)) if found else (np.empty(0, int), np.empty(0, int))
    while True:  # every vector takes the smallest label among its links
        before = label.copy()
        np.minimum.at(label, i, label[j])
        np.minimum.at(label, j, label[i])
        label = label[label]
        if (label == before).all():
            break
    out = pd.DataFrame({"vec_id": ids, "links": links, "lead": ids[label]})
    return out[links > 0]


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Rows without an id link with nothing and get no component.  Rows that repeat
    an id each count, and share their component.
    """
    number = F.col("embedding")
    sound = F.coalesce(
        F.col("vec_id").isNotNull()
        & F.forall(number, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        & F.exists(number, lambda v: v != 0),
        F.lit(False),
    )
    named = vectors.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding"))
    classes = named.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("weight"))
    classes = written(classes, "vector-classes")
    cuts, repeats = plan(classes.count(), cosine)
    cells = _cells(classes.withColumnRenamed("rep", "vec_id"), cuts, repeats)
    cells = written(cells.withColumn("length", F.size("embedding")), "vector-cells")
    placed = cells.select("*", F.posexplode("codes").alias("repeat", "code"))
    key = ["length", "repeat", "code"]
    blocks = placed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed = placed.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("embedding"), "blocks"))
    placed = placed.withColumn("mate", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.withColumns({"one": F.least("block", "mate"), "other": F.greatest("block", "mate")})
    found = placed.groupBy(*key, "one", "other").applyInPandas(lambda rows: join_cell(rows, cosine), "vec_id long, links long, lead long")
    found = written(found, "vector-links")
    sums = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    counts = classes.join(sums, classes["rep"] == sums["vec_id"], "left").select(
        "embedding", "rep", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    rows = written(
        named.join(counts, "embedding", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "rep"), "vector-rows"
    )
    same = rows.where("rep is not null and rep != vec_id").select(F.col("vec_id").alias("src"), F.col("rep").alias("dst"))
    reached = connected(same.union(found.select("vec_id", "lead")))
    component = F.coalesce("component", "vec_id")
    return rows.join(reached, rows["vec_id"] == reached["node"], "left").select(
        "vec_id", "n_links", component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector with its number of links at a cosine of 0.95, and the smallest id that links reach."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
