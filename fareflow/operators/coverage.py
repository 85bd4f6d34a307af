"""What a collection has saved: searches that no recent run finished, and files that differ from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.grid import DEFAULT_SNAPSHOT_ROOT
from fareflow.operators.sizing import broadcast_if_small
from fareflow.schema import OFFER_FIELDS
from fareflow.sinks.csv_tree import latest_records
from fareflow.sources.snapshot_tree import NA_TOKENS, files_and_records, folder_as_date, scan_tree


def search_coverage_gaps(
    grid: DataFrame, files: DataFrame, days: int = 3, root: str = DEFAULT_SNAPSHOT_ROOT
) -> DataFrame:
    """Per run day the searches of ``grid`` that were finished on none of the last ``days`` days, itself included.

    A search is finished on a day if its snapshot file of that day exists.  Run
    days are those with any file; searches count until their flight date.  Each
    search carries the list of days on which it was finished, which is no longer
    than the calendar, so the searches and run days meet once.
    """
    saved = (
        scan_tree(files.select("path"), root)
        .select(folder_as_date("folder_date").alias("flight_date"), folder_as_date("fetch_folder").alias("day"), "file_name")
        .filter(F.col("flight_date").isNotNull() & F.col("day").isNotNull())
    )
    finished = saved.groupBy("flight_date", "file_name").agg(F.collect_set("day").alias("finished"))
    searches = grid.select("departure_city", "arrival_city", "flight_date").distinct()
    name = F.concat("departure_city", F.lit("-"), "arrival_city", F.lit(".csv"))
    searches = searches.withColumn("file_name", name).join(finished, ["flight_date", "file_name"], "left")
    run_days = broadcast_if_small(saved.select(F.col("day").alias("run_day")).distinct())
    last = F.array_max(F.filter("finished", lambda day: day <= F.col("run_day")))
    return (
        searches.join(run_days, F.col("run_day") <= F.col("flight_date"))
        .select("run_day", "departure_city", "arrival_city", "flight_date", last.alias("last_finished_day"))
        .filter(F.col("last_finished_day").isNull() | (F.date_diff("run_day", "last_finished_day") >= days))
    )


def reconcile_store_and_tree(offers: DataFrame, files: DataFrame, root: str = DEFAULT_SNAPSHOT_ROOT) -> DataFrame:
    """Every snapshot file that the store would write or the tree holds, and whether both have the same records.

    ``status`` is ``unreadable``, ``store_only``, ``tree_only``, ``same`` or
    ``different``; the order of records does not matter, their number does.
    Equal records of a file meet in one group with a count for each side, so
    the comparison is exact and no file is held in memory.
    """
    stored = latest_records(offers).select(
        F.concat(F.lit(root.rstrip("/") + "/"), "file").alias("path"),
        *[F.when(~F.col(f).isin(*NA_TOKENS), F.col(f)).alias(f) for f in OFFER_FIELDS],
        F.lit(1).alias("in_store"),
        F.lit(0).alias("in_tree"),
        F.lit(None).cast("string").alias("audit"),
    )
    read = files_and_records(files, root).select(
        F.col("source_file").alias("path"),
        *OFFER_FIELDS,
        F.lit(0).alias("in_store"),
        F.when(F.col("audit").isNull(), 1).otherwise(0).alias("in_tree"),
        "audit",
    )
    records = stored.union(read).groupBy("path", *OFFER_FIELDS, "audit").agg(
        F.sum("in_store").alias("in_store"), F.sum("in_tree").alias("in_tree")
    )
    both = records.groupBy("path").agg(
        F.sum("in_store").alias("stored"),
        F.sum("in_tree").alias("read"),
        F.max("audit").alias("audit"),
        F.max(F.col("in_store") != F.col("in_tree")).alias("differ"),
    )
    return both.select(
        "path",
        F.when(F.col("stored") > 0, F.col("stored")).alias("n_store"),
        F.when(F.col("audit").isNotNull(), F.col("read")).alias("n_tree"),
        F.when(F.col("audit") == "error", "unreadable")
        .when(F.col("audit").isNull(), "store_only")
        .when(F.col("stored") == 0, "tree_only")
        .when(F.col("differ"), "different")
        .otherwise("same")
        .alias("status"),
    )
