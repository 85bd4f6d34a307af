"""What a search will cost, learned from the fares collected before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.schema import ROUTE_KEY, SEARCH_KEY

DEFAULT_CUTOFF = "2026-06-01"
#: Days of lead that share one factor, and the searches that weigh as much as assuming no effect of the lead.
LEAD_BAND, PRIOR_SEARCHES = 7, 50


def forecast_fares(offers: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The expected lowest fare of every search fetched on or after ``cutoff``.

    The forecast is the route's median fare before the cutoff times a factor for
    the weeks left until the flight: the median ratio of fares to their route's
    median, drawn towards 1 where few searches show it.  A route without
    earlier fares takes the median of its destination, else of its origin, else of
    all.  Nothing of the later offers is read but the search they belong to.
    The forecast is NULL only if there is no earlier fare at all.
    """
    day = F.lit(str(cutoff)).cast("date")
    band = F.floor(F.date_diff("flight_date", "fetch_date") / LEAD_BAND).alias("band")
    earlier = offers.where((F.col("fetch_date") < day) & (F.col("price") > 0))
    fares = earlier.groupBy(*SEARCH_KEY).agg(F.min("price").alias("fare"))

    def typical(*key: str, name: str) -> DataFrame:
        return fares.groupBy(*key).agg(F.median("fare").alias(name))

    by_route = typical(*ROUTE_KEY, name="of_route")
    ratios = fares.join(by_route, ROUTE_KEY).groupBy(band).agg(
        F.median(F.col("fare") / F.col("of_route")).alias("ratio"), F.count(F.lit(1)).alias("n")
    )
    factor = (F.col("n") * F.col("ratio") + PRIOR_SEARCHES) / (F.col("n") + PRIOR_SEARCHES)
    searches = offers.where(F.col("fetch_date") >= day).select(*SEARCH_KEY).distinct()
    known = (
        searches.withColumn("band", band)
        .join(by_route, ROUTE_KEY, "left")
        .join(typical("arrival_city", name="of_destination"), "arrival_city", "left")
        .join(typical("departure_city", name="of_origin"), "departure_city", "left")
        .join(ratios.select("band", factor.alias("factor")), "band", "left")
    )
    level = F.coalesce("of_route", "of_destination", "of_origin", typical(name="of_all").scalar())
    return known.select(*SEARCH_KEY, (level * F.coalesce("factor", F.lit(1.0))).alias("forecast"))
