"""Named queries planning the collection: routes, dates, grid, URLs, pending searches.

The grid uses the default configuration (flight dates from 2026-04-06 over a
60-day span, one day apart, cut at 2026-04-06).  The run day of the
pending-search queries is ``AS_OF``; a collection run passes its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators import coverage, grid
from fareflow.sources.tables import read_table

AS_OF = "2026-03-26"


def _cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_cities")


def _grid(spark: SparkSession, root: str) -> DataFrame:
    return grid.search_grid(grid.route_pairs(_cities(spark, root)), grid.flight_dates(spark))


def resolve_city_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code of every configured city."""
    return grid.resolve_city_codes(_cities(spark, root), read_table(spark, root, "city_codes"))


def route_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every origin-destination route plus the direct-only hub legs."""
    return grid.route_pairs(_cities(spark, root))


def search_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every route on every flight date."""
    return _grid(spark, root)


def search_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every search of the grid with its one-way search URL."""
    codes = grid.resolve_city_codes(_cities(spark, root), read_table(spark, root, "city_codes"))
    return grid.search_urls(_grid(spark, root), codes)


def pending_searches(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Searches of the grid not yet saved for the run day."""
    return grid.pending_searches(_grid(spark, root), read_table(spark, root, "snapshot_files"), as_of)


def grid_progress(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Planned, saved and pending searches per route for the run day."""
    return grid.grid_progress(_grid(spark, root), read_table(spark, root, "snapshot_files"), as_of)


def plan_pending_searches(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Pending searches of the default configuration with their URLs."""
    return grid.plan_pending_searches(
        spark,
        _cities(spark, root),
        read_table(spark, root, "city_codes"),
        read_table(spark, root, "snapshot_files"),
        as_of,
    )


def search_coverage_gaps(spark: SparkSession, root: str, days: int = 3) -> DataFrame:
    """Per run day the searches of the grid that no run of the last ``days`` days finished."""
    return coverage.search_coverage_gaps(_grid(spark, root), read_table(spark, root, "snapshot_files"), days)
