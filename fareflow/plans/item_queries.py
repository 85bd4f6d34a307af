"""Named queries over ``raw_items``: the texts cut from result-page items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators import items as ops
from fareflow.operators import ranking, trends
from fareflow.schema import SEARCH_KEY
from fareflow.sources.tables import read_table


def _items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_items")


def split_flight_label(spark: SparkSession, root: str) -> DataFrame:
    """Flight number and aircraft type of every item."""
    return ops.split_flight_label(_items(spark, root)).select("item_id", "flight_no", "aircraft_type")


def parse_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Arrival clock and next-day flag of every item."""
    return ops.parse_arrival(_items(spark, root)).select("item_id", "arrival_time", "arrival_next_day")


def parse_listing_price(spark: SparkSession, root: str) -> DataFrame:
    """Listed price of every item."""
    return ops.parse_listing_price(_items(spark, root)).select("item_id", "price")


def extract_transit_city(spark: SparkSession, root: str) -> DataFrame:
    """Connection city of every item."""
    return ops.extract_transit_city(_items(spark, root)).select("item_id", "transit_city")


def attach_search_context(spark: SparkSession, root: str) -> DataFrame:
    """Every item stamped with its search and fetch time to the second."""
    return ops.attach_search_context(_items(spark, root)).select("item_id", "item_pos", *SEARCH_KEY, "data_get_time")


def clean_raw_items(spark: SparkSession, root: str) -> DataFrame:
    """Clean offers from the item texts, rows without number and time dropped."""
    return ops.clean_items(_items(spark, root)).select(*ops.CLEAN_COLUMNS)


def select_cheapest_offers(spark: SparkSession, root: str) -> DataFrame:
    """What each search saves when it looks for low fares: the five cheapest, via the hub if possible."""
    chosen = ranking.cheapest_per_search(ops.clean_items(_items(spark, root)), id_col="item_id")
    return chosen.select("item_id", *SEARCH_KEY, "data_get_time", "pos", "flight_no", "transit_city", "price")


def extraction_health(spark: SparkSession, root: str) -> DataFrame:
    """Share of blank texts per fetch day and field, beside that of the fetch day before."""
    return trends.extraction_health(_items(spark, root))
