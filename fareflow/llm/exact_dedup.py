"""Exact de-duplication by a tree of merges over digest runs.

Every text is reduced to the SHA-256 of its characters without white space.
The rows are dealt to a fixed number of runs by a hash of their id, so a text
that fills a third of the table is spread over all runs.  Each run keeps one
row for each digest: the winner so far and the size of its group.  Then runs
merge, ``fan_in`` at a time, until one is left; at every level equal digests
meet and the better winner stays.  Only DataFrame functions are used, and only
digests, lengths and ids are shuffled, never texts.

Defined cases: a null text counts as empty, and empty texts equal each other.
Of equal texts the longest original stays, then the smallest id; rows without
an id lose to rows with one.  Rows that repeat an id each get a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import written
from fareflow.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
KEY = ["digest", "check"]


def with_digest(docs: DataFrame) -> DataFrame:
    """``docs`` with the digest of the text without white space, and a second hash that verifies it."""
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), SPACES, "")
    return docs.withColumn("_bare", text).withColumns(
        {"digest": F.unhex(F.sha2("_bare", 256)), "check": F.xxhash64("_bare")}
    ).drop("_bare")


def merge_runs(digests: DataFrame, runs: int = 64, fan_in: int = 8) -> DataFrame:
    """One row for each text: its digest, ``keep_id``, and ``group_size``, merged over ``runs`` runs.

    The winner is the smallest (minus length, id); a merge only joins rows on
    which both hashes agree.
    """
    order = F.struct((-F.col("length")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    level = digests.select(
        *KEY, F.pmod(F.xxhash64("doc_id", "length"), F.lit(runs)).alias("run"), order.alias("best"), F.lit(1).alias("size")
    )
    while True:
        level = level.groupBy("run", *KEY).agg(F.min("best").alias("best"), F.sum("size").alias("size"))
        if runs == 1:
            break
        runs = -(-runs // fan_in)
        level = level.withColumn("run", F.floor(F.col("run") / fan_in) if runs > 1 else F.lit(0))
    return level.select(*KEY, F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the row of its group that stays, the group's size and the digest."""
    digests = written(
        with_digest(docs.select("doc_id", "text", F.length(F.coalesce("text", F.lit(""))).alias("length"))).drop("text"),
        "digests",
    )
    return digests.join(merge_runs(digests), KEY).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all columns as they were.

    The join is on digest and id together, so a large group of copies is not
    one key of it.  Rows that repeat both id and text become one.
    """
    names = docs.columns
    own = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), "doc_id", "text"
    )
    own = with_digest(own).select("row", "digest", F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id"))
    stay = exact_duplicates(docs).where("kept").select(
        F.unhex("text_sha256").alias("digest"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id")
    )
    key = ["digest", "id", "no_id"]
    return own.join(stay, key, "left_semi").dropDuplicates(key).select("row.*")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays: the longest original, then the smallest id."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))
