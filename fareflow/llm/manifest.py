"""A Merkle manifest: one digest that vouches for a whole table, and a proof for every row.

Each row is a leaf.  The leaves of a group stand in a fixed order, and every
``fan_out`` consecutive nodes become one parent, until one node is left: the
group's root.  The roots of all groups form a tree of the same kind.

A level is built by joins of the level with itself.  The first node of every
run of siblings knows the positions of the others from its own, so one
equijoin for each slot brings them in, and the first nodes then emit the
parents.  On the way back each node gets its path: at every level what stands
before and behind it among its siblings.  Only digests are shuffled, and keys
are positions, so the largest group is spread like any other.

Defined cases: a null value is hashed as a mark of its own, not as an empty
text.  Rows that repeat an id are ordered by their digests.  A group of one
row has its leaf as root and an empty path.  An empty table gives no rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import written
from fareflow.operators.numbering import number_rows
from fareflow.sources.tables import read_table

FAN_OUT = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODE = ["tree", "pos"]


def row_digest(values: list[Column]) -> Column:
    """SHA-256 in hex of all values, each with its length in bytes, so that none can pass into the next."""
    parts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p), F.lit(":"), p), F.lit("-")) for p in parts]), 256)


def _levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """The runs of siblings of every level above ``leaves`` (tree, pos, digest), each a written table.

    A run has the position of its parent, the siblings' digests in order, and
    the parent's digest.  ``top`` marks a single node at position 0, which is
    its tree's root and gets no parent.
    """
    levels, nodes = [], leaves
    while True:
        slot = F.pmod("pos", F.lit(fan_out))
        run = nodes.where(slot == 0).select(*NODE, F.col("digest").alias("d0"))
        for k in range(1, fan_out):
            sibling = nodes.where(slot == k).select("tree", (F.col("pos") - k).alias("pos"), F.col("digest").alias(f"d{k}"))
            run = run.join(sibling, NODE, "left")
        siblings = F.array_compact(F.array(*[f"d{k}" for k in range(fan_out)]))
        top = (F.col("pos") == 0) & F.col("d1").isNull()
        run = run.select(
            "tree",
            F.floor(F.col("pos") / fan_out).alias("pos"),
            siblings.alias("siblings"),
            F.when(top, F.col("d0")).otherwise(F.sha2(F.array_join(siblings, ""), 256)).alias("digest"),
            top.alias("top"),
        )
        levels.append(written(run, "manifest-level"))
        nodes = levels[-1].where("NOT top")
        if nodes.isEmpty():
            return levels


def _step(slot: Column) -> Column:
    """What stands before and behind the node at ``slot`` among ``siblings``."""
    before, behind = F.slice("siblings", 1, slot), F.slice("siblings", slot + 2, F.size("siblings"))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(behind, "").alias("behind"))


def _paths(levels: list[DataFrame], fan_out: int, above: DataFrame) -> DataFrame:
    """``tree``, ``pos``, ``siblings``, ``path`` for the runs of the lowest level.

    ``path`` leads from a run's parent to the root.  ``above`` (tree, root,
    path) says how it goes on from the root of each tree.
    """
    paths = None
    for level in reversed(levels):
        tops = level.where("top").join(above, "tree").select(*NODE, "siblings", "top", "root", "path")
        if paths is None:
            paths = tops
            continue
        # The node at position p of this level's parents is sibling p % fan_out in run p / fan_out above.
        child = paths.where("NOT top").select("tree", "root", "path", "siblings", F.col("pos").alias("up"))
        child = child.select("*", F.explode(F.sequence(F.lit(0), F.size("siblings") - 1)).alias("slot")).select(
            "tree",
            (F.col("up") * fan_out + F.col("slot")).alias("pos"),
            "root",
            F.concat(F.array(_step(F.col("slot"))), "path").alias("path"),
        )
        # A tree's single top node has its path from above; the runs under it are found one level down.
        under = paths.where("top").select(*NODE, "root", "path")
        runs = level.where("NOT top").select(*NODE, "siblings", "top")
        paths = tops.union(runs.join(child.union(under), NODE).select(*NODE, "siblings", "top", "root", "path"))
    return paths


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to by ``path``."""
    return F.aggregate(path, leaf, lambda d, s: F.sha2(F.concat(s["before"], d, s["behind"]), 256))


def manifest(leaves: DataFrame, order: list[str], fan_out: int = FAN_OUT) -> DataFrame:
    """``leaves`` (tree, leaf and others) with ``subroot``, ``root`` and ``path``.

    ``tree`` is a text that is never null.  Leaves stand by ``order`` within it, and trees by its bytes.
    """
    leaves = written(leaves, "manifest-rows")  # the numbering reads its input twice
    placed = written(number_rows(leaves, order, ["tree"], "pos").withColumn("pos", F.col("pos") - 1), "manifest-leaves")
    levels = _levels(placed.select(*NODE, F.col("leaf").alias("digest")), fan_out)
    roots = levels[0].where("top")
    for level in levels[1:]:
        roots = roots.union(level.where("top"))
    roots = roots.select(F.col("tree").alias("name"), F.col("digest").alias("subroot"))
    roots = written(number_rows(roots, ["name"], name="pos").select("name", "subroot", F.lit("").alias("tree"), F.col("pos") - 1), "manifest-roots")
    roots = roots.toDF("name", "subroot", *NODE)
    upper = _levels(roots.select(*NODE, F.col("subroot").alias("digest")), fan_out)
    empty = F.array().cast("array<struct<before:string,behind:string>>")
    end = upper[-1].select("tree", F.col("digest").alias("root"), empty.alias("path"))
    above = _attached(roots, _paths(upper, fan_out, end), fan_out)
    above = written(above.select(F.col("name").alias("tree"), F.struct("subroot", "root").alias("root"), "path"), "manifest-roots")
    return _attached(placed, _paths(levels, fan_out, above), fan_out).select(
        *[c for c in placed.columns if c not in NODE], "root.subroot", "root.root", "path"
    )


def _attached(nodes: DataFrame, paths: DataFrame, fan_out: int) -> DataFrame:
    """``nodes`` (tree, pos) with ``root`` and each one's ``path``, from the runs they stand in."""
    up = paths.select("tree", F.col("pos").alias("up"), "siblings", "top", "root", F.col("path").alias("rest"))
    slot = F.pmod("pos", F.lit(fan_out)).cast("int")
    path = F.when(F.col("top"), F.col("rest")).otherwise(F.concat(F.array(_step(slot)), "rest"))
    joined = nodes.withColumn("up", F.floor(F.col("pos") / fan_out)).join(up, ["tree", "up"])
    return joined.select(*nodes.columns, "root", path.alias("path"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's leaf and proof, and whether its text is still the one that the manifest was made of.

    To show what a change does, one document in three is checked with its
    capital letters A-Z made small; a hash of the id decides which.
    """
    docs = read_table(spark, sf_dir, "documents")
    changed = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 0
    found = row_digest([F.translate("text", ascii_uppercase, ascii_lowercase) if f == "text" else F.col(f) for f in FIELDS])
    leaf = row_digest([F.col(f) for f in FIELDS])
    leaves = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        leaf.alias("leaf"),
        F.when(changed, found).alias("found"),
    )
    rows = manifest(leaves, ["doc_id", "leaf"])
    siblings = F.transform("path", lambda s: F.concat(s["before"], s["behind"]))
    return rows.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.coalesce("found", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
