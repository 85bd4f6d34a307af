"""Helpers that the text operators share: intermediate tables, bounded samples and whole-text passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.operators.sizing import with_small_batches
from fareflow.session import work_dir
from fareflow.sinks.fs import remove_own

#: Paths written within each open block of :func:`passing_tables`, the innermost last.
_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`written` stores within this block when it ends.

    Whatever is built on them must be stored by then, with ``keep``.
    """
    _passing.append([])
    try:
        yield
    finally:
        for path in _passing.pop():
            remove_own(spark, path)


def written(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    The written table cuts the lineage, survives lost executors, and tells
    Spark its true size, so that joins pick their strategy from bytes.
    """
    path = work_dir(df.sparkSession, name)
    if _passing and not keep:
        _passing[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def boxed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs``, and all of them as the struct ``row``, so that no name can clash with a stage's own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_chars: int = 40_000_000
) -> tuple[pd.DataFrame, float]:
    """At most ``per_class`` labelled texts of each class as pandas, and the share of class 1 among all labels.

    Only labels of ``docs`` count.  Rows are taken in the order of a hash of the
    id, so a rerun takes the same ones, as long as a class has at most
    ``most_chars`` characters.  An id with several labels counts once, with the
    largest.
    """
    one = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("y"))
    )
    sizes = docs.groupBy("doc_id").agg(F.max(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    one = written(one.join(sizes, "doc_id"), "labels")
    counts = {r["y"]: r["n"] for r in one.groupBy("y").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("doc_id"), F.col("doc_id")
    picked = one.where("y = 1").orderBy(*order).limit(per_class).union(
        one.where("y = 0").orderBy(*order).limit(per_class)
    )
    # A running total over the sample's ids alone.
    total = F.sum("size").over(Window.partitionBy("y").orderBy(*order))
    picked = picked.withColumn("total", total).where(F.col("total") <= most_chars).select("doc_id", "y")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The sample's bound makes it safe to broadcast.
    rows = texts.join(F.broadcast(picked), "doc_id").toPandas().sort_values(["doc_id", "text"])
    return rows.drop_duplicates("doc_id").reset_index(drop=True), counts.get(1, 0) / max(1, sum(counts.values()))


def with_scores(
    docs: DataFrame, text: str, names: list[str], score: Callable[[list[str]], "object"], batch_chars: int = 1_000_000
) -> DataFrame:
    """``docs`` with double columns ``names``, which ``score`` gives as an array of one row for each text.

    Texts go to ``score`` in slices of about ``batch_chars`` characters, so long
    texts do not add up in memory.
    """
    from pyspark.sql.types import DoubleType, StructField, StructType

    schema = StructType([StructField(n, DoubleType()) for n in names])

    @F.pandas_udf(schema)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, out = ["" if t is None else t for t in batch], []
            for lo, hi in slices([len(t) for t in texts], batch_chars):
                out.append(pd.DataFrame(score(texts[lo:hi]), columns=names))
            yield pd.concat(out) if out else pd.DataFrame(columns=names, dtype="float64")

    result = "scored"
    while result in docs.columns:
        result += "_"
    return with_small_batches(docs).withColumn(result, scored(F.col(text))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in names], *[F.col(f"{result}.{n}").alias(n) for n in names]
    )


def slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges whose sizes add up to about ``most``; a larger item stands alone."""
    lo = total = 0
    for i, n in enumerate(sizes):
        if i > lo and total + n > most:
            yield lo, i
            lo, total = i, 0
        total += n
    if sizes:
        yield lo, len(sizes)


def connected(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (src, dst): the smallest node that links reach.

    Alternates two star contractions: each node's larger neighbours, then its
    smaller ones, move to the smallest neighbour, until nothing moves.  Rows
    are pairs of ids; a hub's rows are spread by the skew-join split.
    """
    edges = written(_pairs(edges), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = both.where("dst > src").join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        large = _pairs(large.union(low.select("src", F.col("low").alias("dst"))))
        low = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(low)
        edges = written(_pairs(small), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    leaves = edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return leaves.union(edges.select("dst", "dst")).groupBy("node").agg(F.min("component").alias("component"))


def _pairs(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    a, b = F.col("src"), F.col("dst")
    return edges.where(a != b).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct()


def running_total(value: Column, group: list[str], order: list[Column]) -> Column:
    """Sum of ``value`` over the rows of ``group`` before this one."""
    frame = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(frame), F.lit(0))
