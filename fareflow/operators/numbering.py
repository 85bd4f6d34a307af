"""Row numbering that stays balanced when one group holds most rows.

A window partitioned by the group sends a hot group to a single task.  Here
the rows are range-partitioned on (group, order) instead, so a hot group is
spread over many balanced partitions; each row's position inside its
partition comes from ``monotonically_increasing_id`` and every (partition,
group) gets the count of that group in earlier partitions as an offset.
The range-partitioned data is checkpointed first so that the counting pass
and the numbering pass see identical partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.session import ensure_checkpoint_dir


def _sort_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order: Sequence,
    group: Sequence[str] = (),
    name: str = "row_num",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within ``group``.

    ``order`` must be a total order inside each group (end it with a unique
    column), otherwise equal rows are numbered in an arbitrary order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group = list(group)
    sort_cols = [F.col(g).asc_nulls_first() for g in group] + [_sort_col(c) for c in order]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols).checkpoint(eager=True)
    pid = F.spark_partition_id()
    x = ranged.withColumn("_pid", pid).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    )
    counts = x.groupBy("_pid", *group).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).select(
        "_pid", *group, (F.col("_offset") - F.col("_first")).alias("_shift")
    )
    if not group:
        # One row per partition: a bounded table, safe to broadcast.
        joined = x.join(F.broadcast(offsets), "_pid")
    else:
        cond = [x["_pid"] == offsets["_pid"]] + [x[g].eqNullSafe(offsets[g]) for g in group]
        joined = x.join(offsets, cond).drop(offsets["_pid"]).drop(*[offsets[g] for g in group])
    return joined.withColumn(name, F.col("_local") + F.col("_shift") + 1).drop("_pid", "_local", "_shift")
