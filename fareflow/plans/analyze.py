"""The analysis run over loaded snapshot records: classify, rank, de-duplicate, report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions import rank_price
from fareflow.operators import ranking
from fareflow.schema import DEFAULT_HUB, REPORT_SIZE
from fareflow.sinks.report import read_report, write_report

# Loaded records are identified by file and position, which settles ties.
LOADED_ORDER = ["type_priority", "time_priority", "price_priority", "source_file", "row_pos"]
LOADED_KEY = ["departure_city", "arrival_city", "folder_date", "departure_time"]

# Report columns: the folder's date stands in for the flight date and the
# stored price text is shown as it is.
LOADED_REPORT = [
    "rank",
    ("folder_date", "flight_date"),
    "departure_city",
    "departure_airport",
    "departure_time",
    "arrival_city",
    "arrival_airport",
    "arrival_time",
    "arrival_next_day",
    "transit_city",
    "flight_type",
    "airline_name",
    "flight_no",
    "aircraft_type",
    "duration",
    ("price", "price_raw"),
]


def recommend_loaded(loaded: DataFrame, hub: str = DEFAULT_HUB, k: int = REPORT_SIZE) -> DataFrame:
    """Top ``k`` loaded records after de-duplication, as a report with the raw price text.

    The price key comes from the stored text (a plain number is truncated,
    other text gives all its digits); the flight date is the folder's name.
    """
    ranked = ranking.with_rank_keys(loaded, hub, price=rank_price(F.col("price")))
    best = ranking.dedup_best(ranked, LOADED_KEY, LOADED_ORDER)
    cols = [F.col(c[0]).alias(c[1]) if isinstance(c, tuple) else F.col(c) for c in LOADED_REPORT]
    return ranking.top_k(best, k, order=LOADED_ORDER).select(*cols)


def analyze(
    spark: SparkSession,
    loaded: DataFrame,
    out_root: str,
    run_ts: dt.datetime,
    hub: str = DEFAULT_HUB,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Rank the loaded records, save the non-empty top-``k`` report and return it as written."""
    report = recommend_loaded(loaded, hub, k)
    path = write_report(report, out_root, k, run_ts)
    return read_report(spark, path) if path else report
