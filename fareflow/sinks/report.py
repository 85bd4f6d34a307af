"""Saving a ranked report under a name built from its size and the run timestamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fareflow.session import ensure_checkpoint_dir


def report_name(k: int, run_ts: dt.datetime) -> str:
    """``top<k>_flights_<YYYYMMDD_HHMMSS>``."""
    return f"top{k}_flights_{run_ts.strftime('%Y%m%d_%H%M%S')}"


def write_report(report: DataFrame, out_root: str, k: int, run_ts: dt.datetime) -> str | None:
    """Write a non-empty report to ``<out_root>/top<k>_flights_<run ts>``; return its path.

    The report has at most ``k`` rows, so it is written as one file in rank
    order, and ``rank`` keeps the order for any reader.  An empty report
    writes nothing and returns None.
    """
    # The report holds at most k rows: checkpoint them so the ranking runs
    # once for both the emptiness test and the write.
    ensure_checkpoint_dir(report.sparkSession)
    report = report.checkpoint(eager=True)
    if report.isEmpty():
        return None
    path = f"{out_root.rstrip('/')}/{report_name(k, run_ts)}"
    report.orderBy("rank").coalesce(1).write.mode("overwrite").parquet(path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report, in rank order."""
    return spark.read.parquet(path).orderBy("rank")
