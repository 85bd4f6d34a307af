"""Offers far below what their flight usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions import blank
from fareflow.operators.dedup import dedup_replayed
from fareflow.schema import ROUTE_KEY

FLIGHT_KEY = [*ROUTE_KEY, "flight_no"]
TRIP_KEY = [*ROUTE_KEY, "flight_date"]


def find_bargains(offers: DataFrame, percent: int = 70) -> DataFrame:
    """Current offers priced at most ``percent`` of their flight's median price over all dates.

    An offer is current if nothing newer was collected for its route and flight
    date, priced or not.  Replayed copies count once; a price of 0 or NULL is
    unknown; offers without a flight number have no usual fare.  Spark applies
    the test for current offers before it removes their copies, so only the median
    shuffles the whole history.
    """
    comparable = offers.where((F.col("price") > 0) & ~blank(F.col("flight_no")))
    priced = dedup_replayed(comparable)
    usual = priced.groupBy(*FLIGHT_KEY).agg(F.median("price").alias("usual_fare"))
    newest = offers.groupBy(*TRIP_KEY).agg(F.max("data_get_time").alias("data_get_time"))
    current = priced.join(newest, [*TRIP_KEY, "data_get_time"], "left_semi")
    # Whole numbers on both sides: a price of exactly the limit counts.
    cheap = F.col("price") * 100 <= F.col("usual_fare") * percent
    return (
        current.join(usual, FLIGHT_KEY)
        .where(cheap)
        .select(
            "offer_id",
            *ROUTE_KEY,
            "flight_date",
            "flight_no",
            "price",
            "usual_fare",
            (F.col("price") / F.col("usual_fare")).alias("price_share"),
        )
    )
