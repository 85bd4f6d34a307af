"""The search grid: which searches a collection run makes, and which are still missing.

The configured cities are a small table; routes are every origin with every
destination (plus a direct-only leg to the hub) and the grid is every route
on every flight date.  Both products are the required output itself, so their
size is exactly the work; the smaller side is broadcast behind a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.sizing import broadcast_if_small

DEFAULT_SNAPSHOT_ROOT = "file:/data/fare_snapshots"
DEFAULT_HOST = "https://flights.example.com"
URL_TEMPLATE = "{host}/international/search/oneway-{dep}-{arr}?depdate={date}&cabin=y_s&adult=1&child=0&infant=0"

# Grid defaults: a 60-day span from the begin date, one day apart, cut at the end date.
DEFAULT_BEGIN = "2026-04-06"
DEFAULT_END = "2026-04-06"
DEFAULT_SPAN_DAYS = 60
DEFAULT_STEP_DAYS = 1

GRID_COLUMNS = ["departure_city", "arrival_city", "direct_only", "flight_date"]


def _role(cities: DataFrame, role: str) -> DataFrame:
    return cities.filter(F.col("role") == role).select("city")


def route_pairs(cities: DataFrame) -> DataFrame:
    """Every origin with every destination (``direct_only`` false), then every origin to each hub (true).

    Rows are taken as typed: repeated cities give repeated routes and a
    destination equal to an origin gives a self-pair.
    """
    origins = _role(cities, "origin").withColumnRenamed("city", "departure_city")
    dests = _role(cities, "destination").withColumnRenamed("city", "arrival_city")
    hubs = _role(cities, "hub").withColumnRenamed("city", "arrival_city")
    to_dest = origins.crossJoin(broadcast_if_small(dests)).withColumn("direct_only", F.lit(False))
    to_hub = origins.crossJoin(broadcast_if_small(hubs)).withColumn("direct_only", F.lit(True))
    return to_dest.unionByName(to_hub).select("departure_city", "arrival_city", "direct_only")


def flight_dates(
    spark: SparkSession,
    begin: str | dt.date | None = DEFAULT_BEGIN,
    n: int = DEFAULT_SPAN_DAYS,
    step: int = DEFAULT_STEP_DAYS,
    end: str | dt.date | None = DEFAULT_END,
    as_of: str | dt.date | None = None,
    start_interval: int | None = None,
) -> DataFrame:
    """Dates ``begin + i`` for ``i = 0, step, 2*step, ...`` below ``n``, none after ``end``.

    ``n`` is a span in days, not a count.  Without ``begin`` the series starts
    ``start_interval`` days after ``as_of``.
    """
    if step <= 0:
        raise ValueError("step must be positive")
    if begin is None:
        if as_of is None or not start_interval:
            raise ValueError("give begin, or as_of with a non-zero start_interval")
        begin = dt.date.fromisoformat(str(as_of)) + dt.timedelta(days=start_interval)
    start = F.lit(str(begin)).cast("date")
    dates = spark.range(0, max(n, 0), step).select(F.date_add(start, F.col("id").cast("int")).alias("flight_date"))
    if end is not None:
        dates = dates.filter(F.col("flight_date") <= F.lit(str(end)).cast("date"))
    return dates


def search_grid(routes: DataFrame, dates: DataFrame) -> DataFrame:
    """Every route on every flight date; repeated routes give repeated rows."""
    return routes.crossJoin(broadcast_if_small(dates)).select(*GRID_COLUMNS)


def resolve_city_codes(cities: DataFrame, codes: DataFrame) -> DataFrame:
    """Code of each distinct configured city.

    A value of exactly three characters is upper-cased and never looked up (so
    哈尔滨 stays 哈尔滨); other names take their code from the lookup, or their
    upper-cased value when missing.
    """
    distinct = cities.select("city").distinct()
    looked = distinct.join(broadcast_if_small(codes.select("city", F.col("code").alias("_code"))), "city", "left")
    code = F.when(F.length("city") == 3, F.upper("city")).otherwise(F.coalesce(F.col("_code"), F.upper("city")))
    return looked.select("city", code.alias("code"))


def search_urls(grid: DataFrame, city_codes: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Attach the one-way search URL built from both codes and the flight date."""
    codes = broadcast_if_small(city_codes)
    dep = codes.select(F.col("city").alias("departure_city"), F.col("code").alias("_dep"))
    arr = codes.select(F.col("city").alias("arrival_city"), F.col("code").alias("_arr"))
    joined = grid.join(dep, "departure_city", "left").join(arr, "arrival_city", "left")
    url = F.format_string(
        URL_TEMPLATE.format(host=host.replace("%", "%%"), dep="%s", arr="%s", date="%s"),
        F.col("_dep"),
        F.col("_arr"),
        F.date_format("flight_date", "yyyy-MM-dd"),
    )
    return joined.select(*[c for c in grid.columns], url.alias("url"))


def snapshot_path(flight_date, fetch_day: str, dep, arr, root: str = DEFAULT_SNAPSHOT_ROOT) -> F.Column:
    """Path of the snapshot file of one search fetched on ``fetch_day``."""
    return F.concat(
        F.lit(root.rstrip("/") + "/"),
        F.date_format(flight_date, "yyyy-MM-dd"),
        F.lit(f"/{fetch_day}/"),
        dep,
        F.lit("-"),
        arr,
        F.lit(".csv"),
    )


def _with_finished(grid: DataFrame, files: DataFrame, as_of: str, root: str) -> DataFrame:
    day = str(as_of)
    saved = (
        files.select("path")
        .filter(F.col("path").contains(f"/{day}/"))
        .distinct()
        .withColumn("_finished", F.lit(True))
    )
    path = snapshot_path(F.col("flight_date"), day, F.col("departure_city"), F.col("arrival_city"), root)
    keyed = grid.withColumn("path", path)
    return keyed.join(saved, "path", "left").withColumn("_finished", F.coalesce(F.col("_finished"), F.lit(False)))


def pending_searches(grid: DataFrame, files: DataFrame, as_of: str, root: str = DEFAULT_SNAPSHOT_ROOT) -> DataFrame:
    """Grid rows without a snapshot file for the run day ``as_of``.

    Any file at the exact path counts, even header-only or broken ones; files
    of other fetch days do not.  Repeated grid rows stay.
    """
    day = str(as_of)
    saved = files.select("path").filter(F.col("path").contains(f"/{day}/"))
    path = snapshot_path(F.col("flight_date"), day, F.col("departure_city"), F.col("arrival_city"), root)
    keyed = grid.withColumn("path", path)
    return keyed.join(saved, "path", "left_anti").select(*grid.columns)


def grid_progress(grid: DataFrame, files: DataFrame, as_of: str, root: str = DEFAULT_SNAPSHOT_ROOT) -> DataFrame:
    """Per route: searches planned, already saved for ``as_of``, and still pending."""
    flagged = _with_finished(grid, files, as_of, root)
    return flagged.groupBy("departure_city", "arrival_city", "direct_only").agg(
        F.count(F.lit(1)).alias("n_planned"),
        F.count_if(F.col("_finished")).cast("bigint").alias("n_finished"),
        F.count_if(~F.col("_finished")).cast("bigint").alias("n_pending"),
    )


def plan_pending_searches(
    spark: SparkSession,
    cities: DataFrame,
    codes: DataFrame,
    files: DataFrame,
    as_of: str,
    begin: str | None = DEFAULT_BEGIN,
    n: int = DEFAULT_SPAN_DAYS,
    step: int = DEFAULT_STEP_DAYS,
    end: str | None = DEFAULT_END,
    host: str = DEFAULT_HOST,
    root: str = DEFAULT_SNAPSHOT_ROOT,
) -> DataFrame:
    """Grid from the configured cities and dates, minus saved searches, with search URLs."""
    grid = search_grid(route_pairs(cities), flight_dates(spark, begin, n, step, end, as_of=as_of))
    pending = pending_searches(grid, files, as_of, root)
    return search_urls(pending, resolve_city_codes(cities, codes), host)
