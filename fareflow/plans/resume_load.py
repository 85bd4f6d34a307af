"""Loading the snapshot tree in batches that survive stops and restarts.

A run deals the files that are not in the ledger to batches once, oldest first,
and stores the files' contents by batch in one pass, so a run opens every file
once, however many batches it has.  A chunk is one batch, or in a long run
several batches in a row, so that the number of jobs doesn't grow with the
tree.  Each chunk writes ``loaded/chunk=<id>`` and ``audit/chunk=<id>`` with
overwrite, and only then records its files in ``ledger/chunk=<id>``.  A run
stopped anywhere inside a chunk leaves that chunk id uncommitted; the next
run reuses the id and overwrites whatever the stopped attempt wrote, so every
file is loaded, and audited, exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.operators.grid import DEFAULT_SNAPSHOT_ROOT
from fareflow.operators.numbering import number_rows
from fareflow.schema import FILE_AUDIT_SCHEMA, LOADED_SCHEMA
from fareflow.session import work_dir
from fareflow.sinks.fs import exists, remove_own
from fareflow.sources import snapshot_tree as tree

DEFAULT_BATCH_FILES = 1000
# A stopped run loses at most the chunk it was at: a tenth of its files, or one batch.
MOST_CHUNKS = 10


def _ledger(spark: SparkSession, target: str) -> DataFrame | None:
    path = f"{target.rstrip('/')}/ledger"
    return spark.read.schema("path string, chunk int").parquet(path) if exists(spark, path) else None


def load_in_batches(
    spark: SparkSession,
    files: DataFrame,
    target: str,
    batch_files: int = DEFAULT_BATCH_FILES,
    max_batches: int | None = None,
    root: str = DEFAULT_SNAPSHOT_ROOT,
) -> int:
    """Load pending files in batches of ``batch_files``; stop after ``max_batches``.  Returns batches run."""
    target = target.rstrip("/")
    scanned = tree.scan_tree(files, root).select("path", "modified_at", "content")
    ledger = _ledger(spark, target)
    pending = scanned.select("path", "modified_at")
    pending = pending if ledger is None else pending.join(ledger.select("path"), "path", "left_anti")
    chunk = 0 if ledger is None else ledger.agg(F.coalesce(F.max("chunk") + 1, F.lit(0))).first()[0]
    place = F.floor((F.col("place") - 1) / batch_files).cast("int")
    planned = number_rows(pending.dropDuplicates(["path"]), ["modified_at", "path"], name="place").select(
        "path", place.alias("batch")
    )
    planned = planned if max_batches is None else planned.where(F.col("batch") < max_batches)
    batches = planned.agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    if not batches:
        return 0
    batches_a_chunk = -(-batches // MOST_CHUNKS)
    planned = planned.select("path", (F.floor(F.col("batch") / batches_a_chunk) + chunk).cast("int").alias("chunk"))
    staged = work_dir(spark, "load-batches")
    scanned.join(planned, "path").hint("rebalance", "chunk").write.partitionBy("chunk").parquet(staged)
    stored = spark.read.schema(T.StructType([*scanned.schema.fields, T.StructField("chunk", T.IntegerType())])).parquet(staged)
    for chunk_id in range(chunk, chunk - (-batches // batches_a_chunk)):
        own = stored.where(F.col("chunk") == chunk_id).drop("chunk")
        tree.load_tree(own, root).write.mode("overwrite").parquet(f"{target}/loaded/chunk={chunk_id}")
        tree.audit_tree(own, root).write.mode("overwrite").parquet(f"{target}/audit/chunk={chunk_id}")
        # One file, so that a stop lists the whole chunk or nothing of it.
        own.select("path").coalesce(1).write.mode("overwrite").parquet(f"{target}/ledger/chunk={chunk_id}")
    remove_own(spark, staged)
    return batches


def _committed(spark: SparkSession, target: str, name: str, schema) -> DataFrame:
    ledger = _ledger(spark, target)
    path = f"{target.rstrip('/')}/{name}"
    if ledger is None or not exists(spark, path):
        return spark.createDataFrame([], schema)
    chunks = ledger.select("chunk").distinct()
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("chunk", T.IntegerType())])).parquet(path)
    rows = stored.join(chunks, "chunk", "left_semi")
    return rows.select(*[f.name for f in schema.fields])


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """Records of committed chunks only."""
    return _committed(spark, target, "loaded", LOADED_SCHEMA)


def read_audit(spark: SparkSession, target: str) -> DataFrame:
    """Audit rows of committed chunks only."""
    return _committed(spark, target, "audit", FILE_AUDIT_SCHEMA)
