"""Named queries over the snapshot file tree (rows shaped like the ``binaryFile`` source)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators import coverage
from fareflow.operators.items import second_text
from fareflow.plans import import_tree, resume_load
from fareflow.plans.analyze import analyze
from fareflow.schema import OFFER_FIELDS
from fareflow.session import work_dir
from fareflow.sinks import store
from fareflow.sources import snapshot_tree as tree
from fareflow.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_files")


def scan_snapshot_tree(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot files the tree reader takes in, with their folder names."""
    return tree.scan_tree(_files(spark, root)).select("path", "folder_date", "fetch_folder", "file_name")


def scan_mixed_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encoding that decoded each in-scope file."""
    return tree.decode_report(_files(spark, root))


def scan_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Status and data-row count of each in-scope file."""
    return tree.audit_tree(_files(spark, root))


def load_snapshot_tree(spark: SparkSession, root: str) -> DataFrame:
    """All data records of the tree, bound by header name, with file lineage."""
    return tree.load_tree(_files(spark, root))


def scan_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded record with its source file and the dates of its folders."""
    loaded = tree.with_lineage_dates(tree.load_tree(_files(spark, root)))
    return loaded.select(
        "source_file",
        "row_pos",
        "folder_date",
        F.col("lineage_flight_date").alias("flight_date"),
        F.col("lineage_fetch_date").alias("fetch_date"),
    )


def clean_rank_price(spark: SparkSession, root: str) -> DataFrame:
    """Ranking integer of every loaded price text."""
    return tree.with_rank_price(tree.load_tree(_files(spark, root))).select("source_file", "row_pos", "price_num")


def _offers_as_text(offers: DataFrame) -> DataFrame:
    def text(name: str) -> F.Column:
        c = F.col(name)
        if name == "arrival_next_day":
            return F.when(c, "True").when(~c, "False")
        if name == "flight_date":
            return F.date_format(c, "yyyy-MM-dd")
        if name == "data_get_time":
            return second_text(c)
        return c.cast("string")

    return offers.select(
        F.lit("offers").alias("source"),
        "offer_id",
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("int").alias("row_pos"),
        *[text(n).alias(n) for n in OFFER_FIELDS],
    )


def union_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The offer store and the loaded snapshot records stacked by column name."""
    offers = _offers_as_text(read_table(spark, root, "offers"))
    loaded = tree.load_tree(_files(spark, root)).select(
        F.lit("files").alias("source"), "source_file", "row_pos", *OFFER_FIELDS
    )
    return offers.unionByName(loaded, allowMissingColumns=True)


def analyze_snapshot_tree(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the tree, rank and de-duplicate its records, save and return the top-ten report.

    ``run_ts`` names the saved report; it is the current time by default.
    """
    loaded = tree.load_tree(_files(spark, root))
    return analyze(spark, loaded, work_dir(spark, "reports"), run_ts or dt.datetime.now())


def resume_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """The tree loaded in batches, stopped after two batches and restarted until caught up."""
    target = work_dir(spark, "batched-load")
    files = _files(spark, root)
    resume_load.load_in_batches(spark, files, target, batch_files=100, max_batches=2)
    resume_load.load_in_batches(spark, files, target, batch_files=100)
    return resume_load.read_loaded(spark, target)


def reconcile_store_and_tree(spark: SparkSession, root: str) -> DataFrame:
    """The offer store compared with the snapshot tree, file by file."""
    return coverage.reconcile_store_and_tree(read_table(spark, root, "offers"), _files(spark, root))


def import_snapshot_tree(spark: SparkSession, root: str) -> DataFrame:
    """The tree's records brought into a typed offer store, read back; incomplete ones go to a quarantine table."""
    target = work_dir(spark, "imported-offers")
    import_tree.import_tree(_files(spark, root), target, work_dir(spark, "import-quarantine"))
    return store.read_store(spark, target, import_tree.IMPORTED_SCHEMA.names, import_tree.IMPORTED_SCHEMA)
