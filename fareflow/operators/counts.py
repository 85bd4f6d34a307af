"""Diagnostic counts of the collection and the analysis, returned as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.numbering import number_rows
from fareflow.functions import type_priority
from fareflow.operators.ranking import with_clock, with_flight_type
from fareflow.schema import DEFAULT_HUB, ITINERARY_KEY, ROUTE_KEY, SEARCH_FETCH_KEY

# Relative standard deviation asked of the distinct-count sketches; the
# reported estimates stay well inside 5% of the exact counts.
# Power of two of the sketch's buckets: small groups are exact, large ones within about 1%.
SKETCH_BITS = 14


def _estimated(keys: Sequence[str]) -> F.Column:
    """Distinct values of ``keys`` together, NULL being one of them, from a sketch that merges map-side."""
    value = F.xxhash64(*[x for k in keys for x in (F.col(k), F.col(k).isNull())])
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_BITS))).cast("double")


def transit_counts(offers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Offers per transit city (NULL and '' are separate groups).

    Without ``by`` a ``rank_pos`` is added: most frequent first, ties by city
    with NULL last.
    """
    counts = offers.groupBy(*by, "transit_city").agg(F.count(F.lit(1)).alias("n_offers"))
    if by:
        return counts
    ranked = number_rows(
        counts, [F.col("n_offers").desc(), F.col("transit_city").asc_nulls_last()], name="rank_pos"
    )
    return ranked.withColumn("rank_pos", F.col("rank_pos").cast("int"))


def transit_counts_per_search(offers: DataFrame) -> DataFrame:
    """Offers per search fetch and transit city, as logged before the hub filter."""
    return transit_counts(offers, by=SEARCH_FETCH_KEY)


def type_counts(offers: DataFrame, hub: str = DEFAULT_HUB, by: Sequence[str] = ()) -> DataFrame:
    """Offers per itinerary type, optionally per ``by`` columns."""
    return with_flight_type(offers, hub).groupBy(*by, "flight_type").agg(F.count(F.lit(1)).alias("n_offers"))


def type_counts_by_route(offers: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Offers per route and itinerary type."""
    return type_counts(offers, hub, by=ROUTE_KEY)


def hub_connection_share(offers: DataFrame, hub: str = DEFAULT_HUB) -> DataFrame:
    """Per route and fetch day: offers direct, via the hub and via another city, and the hub's share.

    One aggregate of conditional counts, combined map-side, so a route holding
    most offers still shuffles one row per map task.
    """
    typed = with_flight_type(offers, hub).withColumn("_type", type_priority(F.col("flight_type"), hub))
    counts = typed.groupBy(*ROUTE_KEY, "fetch_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_offers"),
        F.count_if(F.col("_type") == 0).cast("bigint").alias("n_direct"),
        F.count_if(F.col("_type") == 1).cast("bigint").alias("n_via_hub"),
        F.count_if(F.col("_type") == 2).cast("bigint").alias("n_via_other"),
    )
    return counts.withColumn("hub_share", (F.col("n_via_hub") / F.col("n_offers")).cast("double"))


def analysis_counts(offers: DataFrame, keys: Sequence[str] = ITINERARY_KEY, approximate: bool = False) -> DataFrame:
    """Total rows, rows in the departure window and distinct itinerary keys.

    Keys are counted as a struct so that a NULL departure time is still a key.
    ``approximate`` swaps the exact distinct count (one shuffle on the key)
    for a HyperLogLog++ sketch that merges map-side.
    """
    x = with_clock(offers)
    key = F.struct(*keys)
    distinct = (
        _estimated(keys).alias("n_after_dedup_approx")
        if approximate
        else F.count_distinct(key).cast("bigint").alias("n_after_dedup")
    )
    return x.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("in_window")).cast("bigint").alias("n_in_window"),
        distinct,
    )


def approx_distinct_itineraries(offers: DataFrame, keys: Sequence[str] = ITINERARY_KEY) -> DataFrame:
    """Estimated distinct itinerary keys per route, from a mergeable sketch."""
    rest = [k for k in keys if k not in ROUTE_KEY]
    return offers.groupBy(*ROUTE_KEY).agg(
        _estimated(rest).alias("n_itineraries_approx")
    )
