"""Sizes of what is broadcast, of tasks and of the batches that Python gets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is shipped whole to every executor.
MAX_BROADCAST_ROWS = 100_000
# Tasks for each core in the Python stages of large tables, so that a slow one holds up little.
TASKS_A_CORE = 4


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count reads the table once; above the bound the plain DataFrame is
    returned and the join shuffles both sides instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt out evenly over the cluster by ``key``, a column of mostly different values, before a Python stage.

    A scan can't split a file's row groups.  So a small table would run its whole
    Python stage in one task, and a large one in a few long tasks beside empty ones.
    For plain table scans: counting the partitions of a join would run it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores if df.rdd.getNumPartitions() < cores else TASKS_A_CORE * cores, key)


def with_small_batches(df: DataFrame, rows: int = 1_000) -> DataFrame:
    """``df``, for a Python stage that reads whole texts.

    Python gets at most ``rows`` rows at a time from now on in this session: by
    default it is 10,000, too many when texts are long.  A smaller setting stays.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= rows:
        conf.set(name, str(rows))
    return df
