"""How fares and the quality of the extraction move over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions import blank
from fareflow.schema import ROUTE_KEY, SEARCH_KEY

# Texts that are cut out of every item of a result page.
ITEM_TEXTS = [
    "airline_name",
    "flight_label",
    "departure_time",
    "departure_airport",
    "departure_terminal",
    "arrival_text",
    "arrival_airport",
    "arrival_terminal",
    "duration",
    "price_text",
    "transfer_text",
]


def fare_history(offers: DataFrame) -> DataFrame:
    """Per route, flight date and fetch date: offers seen, cheapest known fare, change since the previous fetch.

    A price of 0 or NULL means the listing showed none, so it never counts as
    the cheapest.  The aggregate combines map-side; the window then runs over
    one row per fetch day of a route and flight date, so a hot route never
    puts its raw offers into one task.
    """
    known = F.when(F.col("price") > 0, F.col("price"))
    daily = offers.groupBy(*ROUTE_KEY, "flight_date", "fetch_date").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.min(known).alias("min_price"),
    )
    w = Window.partitionBy(*ROUTE_KEY, "flight_date").orderBy("fetch_date")
    return daily.select(
        *ROUTE_KEY,
        "flight_date",
        "fetch_date",
        "n_offers",
        "min_price",
        F.lag("fetch_date").over(w).alias("prev_fetch_date"),
        F.lag("min_price").over(w).alias("prev_min_price"),
        (F.col("min_price") - F.lag("min_price").over(w)).alias("price_change"),
    )


def best_booking_lead(offers: DataFrame) -> DataFrame:
    """Per route and days left before the flight: the median of the cheapest known fares, and its rank.

    Every search counts once, with its lowest price above 0, so repeated offers
    change nothing.  The rank's window holds one row per day of lead.
    """
    fares = offers.filter(F.col("price") > 0).groupBy(*SEARCH_KEY).agg(F.min("price").alias("fare"))
    leads = fares.groupBy(*ROUTE_KEY, F.date_diff("flight_date", "fetch_date").alias("lead_days")).agg(
        F.count(F.lit(1)).alias("n_searches"), F.median("fare").alias("median_fare")
    )
    cheapest_first = Window.partitionBy(*ROUTE_KEY).orderBy("median_fare")
    return leads.withColumn("lead_rank", F.rank().over(cheapest_first))


def extraction_health(items: DataFrame, fields: Sequence[str] = ITEM_TEXTS) -> DataFrame:
    """Per fetch day and field: how many items leave it blank, and the share of the fetch day before.

    A share that jumps says that the pages changed and a selector needs an
    update.  One pass counts all fields; the window then sees one row per day
    and field.
    """
    blanks = [F.struct(F.lit(f).alias("field"), F.count_if(blank(F.col(f))).alias("n_blank")) for f in fields]
    daily = items.groupBy("fetch_date").agg(F.count(F.lit(1)).alias("n_items"), F.array(*blanks).alias("counts"))
    share = F.col("n_blank") / F.col("n_items")
    return (
        daily.select("fetch_date", "n_items", F.inline("counts"))
        .select("fetch_date", "field", "n_items", "n_blank", share.alias("blank_share"))
        .withColumn("previous_share", F.lag("blank_share").over(Window.partitionBy("field").orderBy("fetch_date")))
    )
