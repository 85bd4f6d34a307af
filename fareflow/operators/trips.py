"""Ways to pay less for a trip: another day close by, or two flights sold separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions import depart_clock, strip_ws
from fareflow.operators.dedup import latest_fetch_only
from fareflow.operators.sizing import broadcast_if_small
from fareflow.schema import ROUTE_KEY

TRIP_KEY = [*ROUTE_KEY, "flight_date"]
#: Minutes between the arrival of the first flight and the departure of the second.
SHORTEST_STOP, LONGEST_STOP = 3 * 60, 24 * 60


def _with_place(rows: DataFrame, city: str, place: str, codes: DataFrame) -> DataFrame:
    """Add ``place``, the code that stands for the text in ``city``, however it was typed."""
    typed = strip_ws(F.col(city))
    known = codes.groupBy(F.col("city").alias("_typed")).agg(F.min("code").alias("_code"))
    joined = rows.withColumn("_typed", typed).join(broadcast_if_small(known), "_typed", "left")
    code = F.when(F.length("_typed") == 3, F.upper("_typed")).otherwise(F.coalesce("_code", F.upper("_typed")))
    return joined.withColumn(place, code).drop("_typed", "_code")


def flexible_trip_fares(offers: DataFrame, codes: DataFrame, days: int = 3) -> DataFrame:
    """Per trip and flight date the fare, and the cheapest flight date at most ``days`` away.

    A trip's fare is the lowest known price of the latest fetch day that has
    one.  Offers are reduced to one row per search before names are replaced by
    codes.  The window then sees one row per flight date of a trip, and each of
    its frames holds at most ``2 * days + 1`` dates.
    """
    searches = offers.where(F.col("price") > 0).groupBy(*TRIP_KEY, "fetch_date").agg(F.min("price").alias("fare"))
    placed = _with_place(_with_place(searches, "departure_city", "origin", codes), "arrival_city", "destination", codes)
    daily = placed.groupBy("origin", "destination", "flight_date", "fetch_date").agg(F.min("fare").alias("fare"))
    fares = daily.groupBy("origin", "destination", "flight_date").agg(F.max_by("fare", "fetch_date").alias("fare"))
    near = Window.partitionBy("origin", "destination").orderBy(F.unix_date("flight_date")).rangeBetween(-days, days)
    options = F.collect_list(F.struct("fare", F.col("flight_date").alias("date"))).over(near)

    def by_preference(option: Column) -> Column:
        away = F.abs(F.date_diff(option["date"], F.col("flight_date")))
        return F.struct(option["fare"].alias("fare"), away.alias("away"), option["date"].alias("date"))

    best = fares.withColumn("options", options).withColumn("best", F.array_min(F.transform("options", by_preference)))
    return best.select(
        "origin",
        "destination",
        "flight_date",
        "fare",
        F.col("best.date").alias("best_date"),
        F.col("best.fare").alias("best_fare"),
        (F.col("fare") - F.col("best.fare")).alias("saving"),
    )


def _minute_of_day(text: Column) -> Column:
    """Minutes since midnight of the first clock in the text; NULL for none or an impossible one."""
    clock = depart_clock(text)
    hours, minutes = F.substring(clock, 1, 2).cast("int"), F.substring(clock, 4, 2).cast("int")
    return F.when((hours < 24) & (minutes < 60), hours * 60 + minutes)


def self_transfer_trips(offers: DataFrame) -> DataFrame:
    """Per origin, final destination and flight date the cheapest trip of two separately sold flights.

    Only the latest collection of each route and flight date counts, and of it
    the offers with a known price.  Of first flights that arrive at the same
    minute, and of second flights that leave at the same minute, only the
    cheapest can be part of the cheapest trip, so only they are joined.  A stop
    of at most a day ends on the day of arrival or the next, which makes the join
    one on city and date.
    """
    usable = latest_fetch_only(offers.select(*TRIP_KEY, "data_get_time", "offer_id", "price", "departure_time", "arrival_time", "arrival_next_day"), TRIP_KEY)
    usable = usable.where(F.col("price") > 0)
    day = F.unix_date("flight_date")
    next_day = F.coalesce("arrival_next_day", F.lit(False)) | F.coalesce(F.col("arrival_time").contains("+1"), F.lit(False))
    cheapest = F.min(F.struct("price", "offer_id"))
    first = (
        usable.withColumn("arrives", (day + next_day.cast("int")) * 1440 + _minute_of_day(F.col("arrival_time")))
        .where(F.col("arrives").isNotNull() & (F.col("departure_city") != F.col("arrival_city")))
        .groupBy("departure_city", F.col("arrival_city").alias("connecting_city"), "flight_date", "arrives")
        .agg(cheapest.alias("first"))
        .withColumn("day", F.explode(F.sequence(F.floor(F.col("arrives") / 1440), F.floor(F.col("arrives") / 1440) + 1)))
    )
    second = (
        usable.withColumn("leaves", day * 1440 + _minute_of_day(F.col("departure_time")))
        .where(F.col("leaves").isNotNull() & (F.col("departure_city") != F.col("arrival_city")))
        .groupBy(F.col("departure_city").alias("connecting_city"), "arrival_city", day.cast("long").alias("day"), "leaves")
        .agg(cheapest.alias("second"))
    )
    stop = F.col("leaves") - F.col("arrives")
    trips = first.join(second, ["connecting_city", "day"]).where(
        stop.between(SHORTEST_STOP, LONGEST_STOP) & (F.col("departure_city") != F.col("arrival_city"))
    )
    total = F.col("first.price") + F.col("second.price")
    trip = F.struct(total.alias("total"), F.col("first.offer_id").alias("a"), F.col("second.offer_id").alias("b"), "connecting_city")
    best = trips.groupBy(*TRIP_KEY).agg(F.min(trip).alias("best"))
    through = usable.groupBy(*TRIP_KEY).agg(F.min("price").alias("through_price"))
    return best.join(through, TRIP_KEY, "left").select(
        *TRIP_KEY,
        F.col("best.connecting_city").alias("connecting_city"),
        F.col("best.a").alias("first_offer_id"),
        F.col("best.b").alias("second_offer_id"),
        F.col("best.total").alias("total_price"),
        "through_price",
    )
