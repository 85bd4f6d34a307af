"""Offers that are worth a look: no other offer is at least as good in every respect."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions import depart_clock
from fareflow.operators.dedup import dedup_replayed
from fareflow.schema import ROUTE_KEY, WINDOW_END_HOUR, WINDOW_START_HOUR

TRIP_KEY = [*ROUTE_KEY, "flight_date"]
MEASURES = ["price", "duration_min", "minutes_off"]


def duration_minutes(c: Column) -> Column:
    """Minutes of a duration such as ``2小时15分`` or ``2h15m``; a missing part counts 0, NULL if both are missing."""
    hours, minutes = (
        F.regexp_extract(c, f"([0-9]*)(?:{units})", 1).try_cast("int") for units in ("小时|h", "分|m")
    )
    total = 60 * F.coalesce(hours, F.lit(0)) + F.coalesce(minutes, F.lit(0))
    return F.when(hours.isNotNull() | minutes.isNotNull(), total)


def minutes_outside(clock: Column, start_hour: int = WINDOW_START_HOUR, end_hour: int = WINDOW_END_HOUR) -> Column:
    """Minutes between an ``HH:MM`` clock and the nearest minute of the window, 0 inside; NULL for no time of day."""
    hour, minute = F.substring(clock, 1, 2).cast("int"), F.substring(clock, 4, 2).cast("int")
    at = 60 * hour + minute
    off = F.greatest(F.lit(0), F.lit(60 * start_hour) - at, at - F.lit(60 * end_hour - 1))
    return F.when((hour <= 23) & (minute <= 59), off)


def _unbeaten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The points that no earlier point of their trip matches in price and duration.

    The points of a trip come together, those with fewer minutes off first and
    shorter ones before longer ones, so only an earlier point can beat one.
    ``longest`` and ``lowest`` describe the earlier points: longer durations with lower prices.
    """
    trip, longest, lowest = None, [], []
    for batch in batches:
        keep = []
        for *key, duration, price in zip(*(batch[name].to_pylist() for name in [*TRIP_KEY, "duration_min", "price"])):
            if key != trip:
                trip, longest, lowest = key, [], []
            lo = hi = bisect_right(longest, duration)
            unbeaten = lo == 0 or lowest[lo - 1] > price
            keep.append(unbeaten)
            if unbeaten:
                if lo and longest[lo - 1] == duration:
                    lo -= 1
                while hi < len(longest) and lowest[hi] >= price:
                    hi += 1
                longest[lo:hi], lowest[lo:hi] = [duration], [price]
        yield batch.filter(pa.array(keep, pa.bool_()))


def best_tradeoffs(offers: DataFrame) -> DataFrame:
    """Per route and flight date the offers that none beats on price, duration and departure time together.

    Of all offers that take equally long and leave equally close to the preferred window only the
    cheapest price matters, so Spark first reduces each trip to one price for each pair of these.  What is left of
    a trip is bounded by the minutes of a day and the durations that occur, however many offers it has.
    Replayed copies change no price, so they are only removed from the offers that are left.  Equal offers all stay.
    """
    rated = (
        offers.where(F.col("price") > 0)
        .withColumns(
            {
                "duration_min": duration_minutes(F.col("duration")),
                "minutes_off": minutes_outside(depart_clock(F.col("departure_time"))),
            }
        )
        .dropna(subset=["duration_min", "minutes_off"])
    )
    columns = [*TRIP_KEY, *MEASURES]
    points = rated.groupBy(*TRIP_KEY, "duration_min", "minutes_off").agg(F.min("price").alias("price")).select(*columns)
    in_order = points.repartition(*TRIP_KEY).sortWithinPartitions(*TRIP_KEY, "minutes_off", "duration_min")
    best = in_order.mapInArrow(_unbeaten, points.schema)
    return dedup_replayed(rated.join(best, columns, "left_semi")).select("offer_id", *columns)
