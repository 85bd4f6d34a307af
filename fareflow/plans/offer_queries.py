"""Named queries over the stored ``offers`` table.

Each function takes a session and the folder holding the tables and returns
the query's DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions import depart_clock, in_window, itinerary_key_text
from fareflow.operators import (
    bargains,
    counts,
    dedup,
    fare_levels,
    forecast,
    places,
    projection,
    ranking,
    tradeoffs,
    trends,
    trips,
)
from fareflow.schema import ITINERARY_KEY, SEARCH_FETCH_KEY
from fareflow.session import work_dir
from fareflow.sources.tables import read_table


def _offers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offers")


def normalize_depart_time(spark: SparkSession, root: str) -> DataFrame:
    """Zero-padded HH:MM departure clock of every offer, NULL when none is found."""
    o = _offers(spark, root)
    return o.select("offer_id", depart_clock(F.col("departure_time")).alias("depart_clock"))


def flag_time_window(spark: SparkSession, root: str) -> DataFrame:
    """Whether each offer departs in 15:00 up to but excluding 18:00."""
    o = _offers(spark, root)
    return o.select("offer_id", in_window(depart_clock(F.col("departure_time"))).alias("in_window"))


def classify_itinerary(spark: SparkSession, root: str) -> DataFrame:
    """Direct, via the hub or via another city, for every offer."""
    return ranking.with_flight_type(_offers(spark, root)).select("offer_id", "flight_type")


def priority_keys(spark: SparkSession, root: str) -> DataFrame:
    """The three ranking keys of every offer."""
    return ranking.with_rank_keys(_offers(spark, root)).select(
        "offer_id", "type_priority", "time_priority", "price_priority"
    )


def itinerary_key(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplication key of every offer as text."""
    o = _offers(spark, root)
    return o.select("offer_id", itinerary_key_text(*[F.col(c) for c in ITINERARY_KEY]).alias("itinerary_key"))


def drop_invalid_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offers that have a flight number or a departure time (NULL counts as empty)."""
    o = _offers(spark, root)
    keep = (F.coalesce(F.col("flight_no"), F.lit("")) != "") | (F.coalesce(F.col("departure_time"), F.lit("")) != "")
    return o.filter(keep).select("offer_id")


def filter_hub(spark: SparkSession, root: str) -> DataFrame:
    """Offers connecting through the hub."""
    return ranking.filter_hub(_offers(spark, root)).select("offer_id", "transit_city")


def filter_hub_tiered(spark: SparkSession, root: str) -> DataFrame:
    """Per search fetch, the offers of the best hub tier present."""
    return ranking.filter_hub_tiered(_offers(spark, root)).select("offer_id", "tier")


def filter_hub_window(spark: SparkSession, root: str) -> DataFrame:
    """Hub connections departing 15:00 to 17:59."""
    return ranking.filter_hub_window(_offers(spark, root)).select("offer_id", "depart_clock")


def cheapest_per_route_day(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest offer for each route and flight date."""
    return ranking.cheapest_per_route_day(_offers(spark, root))


def dedup_best(spark: SparkSession, root: str) -> DataFrame:
    """Best-ranked offer of each itinerary key."""
    ranked = ranking.with_rank_keys(_offers(spark, root)).select(*ITINERARY_KEY, *ranking.RANK_ORDER)
    return ranking.dedup_best(ranked, carry=[]).select(*ITINERARY_KEY, "offer_id")


def rank_offers(spark: SparkSession, root: str) -> DataFrame:
    """Position of every offer in the full ranking."""
    ranked = ranking.with_rank_keys(_offers(spark, root)).select("offer_id", *ranking.RANK_ORDER[:-1])
    return ranking.rank_all(ranked).select("offer_id", F.col("rank").cast("bigint"))


def top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """First ``k`` offers of the full ranking, without de-duplication."""
    ranked = ranking.with_rank_keys(_offers(spark, root))
    return ranking.top_k(ranked, k).select("rank", "offer_id")


def recommend_top10(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report: best offer per itinerary, top ten by type, window and price."""
    return ranking.report(ranking.recommend(_offers(spark, root)))


def recommend_top_k_per_route(spark: SparkSession, root: str) -> DataFrame:
    """A top-ten shortlist for every route."""
    best = ranking.recommend_per_route(_offers(spark, root))
    return best.select(
        "departure_city", "arrival_city", "rank", "offer_id", "flight_date", "departure_time", "flight_type", "price"
    )


def documented_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """Hub connections in the window, cheapest per route-day, ten cheapest overall."""
    return ranking.report(ranking.documented_shortlist(_offers(spark, root)))


def sort_by_price(spark: SparkSession, root: str) -> DataFrame:
    """Position of each offer in its fetch's cheapest-first order."""
    narrow = _offers(spark, root).select(*SEARCH_FETCH_KEY, "price", "item_pos", "offer_id")
    return ranking.sort_by_price(narrow).select("offer_id", "price_pos")


def top_n_per_search(spark: SparkSession, root: str) -> DataFrame:
    """First five offers of every search fetch in page order."""
    return ranking.top_n_per_search(_offers(spark, root)).select("offer_id", "pos")


def transit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Offers per transit city, most frequent first."""
    return counts.transit_counts(_offers(spark, root)).select("transit_city", "n_offers", "rank_pos")


def transit_counts_per_search(spark: SparkSession, root: str) -> DataFrame:
    """Offers per search fetch and transit city."""
    return counts.transit_counts_per_search(_offers(spark, root))


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Offers per itinerary type."""
    return counts.type_counts(_offers(spark, root))


def type_counts_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Offers per route and itinerary type."""
    return counts.type_counts_by_route(_offers(spark, root))


def hub_connection_share(spark: SparkSession, root: str) -> DataFrame:
    """Direct, via-hub and other connections per route and fetch day, with the hub's share."""
    return counts.hub_connection_share(_offers(spark, root))


def analysis_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total offers, offers in the window, itineraries after de-duplication."""
    return counts.analysis_counts(_offers(spark, root))


def approx_analysis_counts(spark: SparkSession, root: str) -> DataFrame:
    """The analysis counters with the itinerary count estimated by a sketch."""
    return counts.analysis_counts(_offers(spark, root), approximate=True)


def approx_distinct_itineraries(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct itineraries per route."""
    return counts.approx_distinct_itineraries(_offers(spark, root))


def dedup_replayed_offers(spark: SparkSession, root: str) -> DataFrame:
    """The offer store without replayed copies."""
    return dedup.dedup_replayed(_offers(spark, root))


def fare_history(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest known fare of every route and flight date on each fetch day, with its change."""
    return trends.fare_history(_offers(spark, root))


def project_report(spark: SparkSession, root: str) -> DataFrame:
    """Every offer reduced to the report fields with its itinerary type."""
    return projection.project_report(_offers(spark, root))


def recommend_per_window(spark: SparkSession, root: str) -> DataFrame:
    """A top ten for each three-hour departure window of the day, unknown prices last."""
    return ranking.recommend_per_window(_offers(spark, root)).select(
        "window_from", "window_to", "rank", "offer_id", "in_window", "flight_type", *ITINERARY_KEY, "flight_no", "transit_city", "price"
    )


def best_booking_lead(spark: SparkSession, root: str) -> DataFrame:
    """Per route the median cheapest fare by days left before the flight."""
    return trends.best_booking_lead(_offers(spark, root))


def best_tradeoffs(spark: SparkSession, root: str) -> DataFrame:
    """Per route and flight date the offers that none beats on price, duration and departure time together."""
    return tradeoffs.best_tradeoffs(_offers(spark, root))


def fare_at_fetch(spark: SparkSession, root: str) -> DataFrame:
    """For each stored page the fare last known before it was fetched."""
    return fare_levels.fare_at_fetch(read_table(spark, root, "search_pages"), _offers(spark, root))


def fare_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Per route the spans of fetch days over which the fare keeps its level."""
    return fare_levels.fare_change_points(_offers(spark, root))


def fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Fare quantiles per route, month and over all days, answered from stored daily summaries."""
    store = work_dir(spark, "fare-summaries")
    fare_levels.store_fare_summaries(_offers(spark, root), store)
    summaries = spark.read.parquet(store)
    return fare_levels.fare_quantiles(summaries, fare_levels.months_and_all(summaries))


def repair_transit_city(spark: SparkSession, root: str) -> DataFrame:
    """The city that each offer's connection text begins with."""
    offers = _offers(spark, root).select("offer_id", "transit_city")
    return places.repair_transit_city(offers, read_table(spark, root, "city_codes"))


def find_bargains(spark: SparkSession, root: str) -> DataFrame:
    """Current offers at most 70 percent of what their flight usually costs."""
    return bargains.find_bargains(_offers(spark, root))


def flexible_trip_fares(spark: SparkSession, root: str) -> DataFrame:
    """Per trip and flight date the cheapest date within three days, cities under one code each."""
    return trips.flexible_trip_fares(_offers(spark, root), read_table(spark, root, "city_codes"))


def self_transfer_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per trip and flight date the cheapest pair of separately sold flights, beside the through fare."""
    return trips.self_transfer_trips(_offers(spark, root))


def forecast_fares(spark: SparkSession, root: str) -> DataFrame:
    """The expected fare of every search from June 2026 on, learned from earlier ones."""
    return forecast.forecast_fares(_offers(spark, root))
