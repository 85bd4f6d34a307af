"""What a fare was, is and usually is: the last known fare, lasting shifts, and quantiles from daily summaries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.schema import ROUTE_KEY

TRIP_KEY = [*ROUTE_KEY, "flight_date"]
#: Size of a day's sketch; the rank of a quantile is off by less than half a percent.
SKETCH_SIZE = 800
SHARES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def fare_at_fetch(pages: DataFrame, offers: DataFrame) -> DataFrame:
    """For each page the lowest fare of the latest collection before it was fetched, and that collection's time.

    Pages and collections of one trip and day are read once in the order of
    time.  Where the day has no earlier collection, the last one of the days
    before counts; that look-up sees one row for each trip and day.  So even a
    trip with very many pages is dealt out by days.
    """
    known = F.struct(F.col("data_get_time").alias("at"), F.col("fare"))
    fares = offers.where(F.col("price") > 0).groupBy(*TRIP_KEY, "data_get_time").agg(F.min("price").alias("fare"))
    seen = fares.select(*TRIP_KEY, F.col("data_get_time").alias("at"), known.alias("known"))
    fetched = pages.select(*TRIP_KEY, F.col("fetched_at").alias("at"), "page_id", F.lit(True).alias("is_page"))
    both = fetched.unionByName(seen, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    # At the same instant pages come first: only what was collected before a fetch was known.
    in_time = Window.partitionBy(*TRIP_KEY, "day").orderBy("at", F.col("is_page").isNull())
    same_day = both.withColumn("known", F.last("known", ignorenulls=True).over(in_time)).where("is_page")
    by_day = Window.partitionBy(*TRIP_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*TRIP_KEY, "day").agg(F.max("known").alias("latest"))
    days = days.select(*TRIP_KEY, "day", F.last("latest", ignorenulls=True).over(by_day).alias("earlier"))
    found = F.coalesce("known", "earlier")
    return same_day.join(days, [*TRIP_KEY, "day"]).select(
        "page_id", found["fare"].alias("known_fare"), found["at"].alias("known_at")
    )


def _levels(values: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """The cheapest cut of ``values`` into consecutive levels, as first and last + 1 positions."""
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values - values.mean(), (values - values.mean()) ** 2))
    cost, levels, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(spread, 0) + penalty + cost[ends]
        equal = ends[total <= total.min() + 1e-9]
        following[i] = equal[np.argmin(levels[equal])]
        cost[i], levels[i] = total[following[i] - i - 1], levels[following[i]] + 1
    out, i = [], 0
    while i < n:
        out.append((i, int(following[i])))
        i = int(following[i])
    return out


def fare_change_points(offers: DataFrame, penalty: float = 0.2) -> DataFrame:
    """Per route the spans of fetch days over which the fare keeps its level.

    A route's series has one value for each fetch day, the logarithm of the
    median fare, so a shift counts by its ratio.  The cut with the lowest sum of squared distances from
    the levels' means plus ``penalty`` for each level is exact, not a greedy search; a series is no longer
    than the calendar.
    """
    daily = offers.where(F.col("price") > 0).groupBy(*ROUTE_KEY, "fetch_date").agg(F.log(F.median("price")).alias("value"))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("fetch_date")
        days, values = series["fetch_date"].tolist(), series["value"].to_numpy()
        route = series[ROUTE_KEY].iloc[0].tolist()
        return pd.DataFrame(
            [(*route, days[a], days[b - 1], b - a, float(np.exp(values[a:b].mean()))) for a, b in _levels(values, penalty)]
        )

    schema = "departure_city string, arrival_city string, first_day date, last_day date, n_days long, level_fare double"
    return daily.groupBy(*ROUTE_KEY).applyInPandas(cut, schema)


def daily_fare_summaries(offers: DataFrame) -> DataFrame:
    """One row per fetch day and route: the number of known fares and a sketch of their distribution."""
    return (
        offers.where(F.col("price") > 0)
        .groupBy("fetch_date", *ROUTE_KEY)
        .agg(F.count(F.lit(1)).alias("n_fares"), F.kll_sketch_agg_bigint("price", SKETCH_SIZE).alias("sketch"))
    )


def store_fare_summaries(offers: DataFrame, path: str) -> None:
    """Write the summaries of the fetch days in ``offers`` to ``path``; other days there stay as they are."""
    summaries = daily_fare_summaries(offers).repartition("fetch_date")
    summaries.write.partitionBy("fetch_date").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def months_and_all(summaries: DataFrame) -> DataFrame:
    """``period``, ``fetch_date``: every fetch day under its month, such as ``2026-04``, and under ``all``."""
    names = F.array(F.date_format("fetch_date", "yyyy-MM"), F.lit("all"))
    return summaries.select("fetch_date").distinct().select(F.explode(names).alias("period"), "fetch_date")


def fare_quantiles(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Fare quantiles per route for every period of ``periods`` (period, fetch_date), from stored summaries alone."""
    merged = (
        summaries.join(periods, "fetch_date")
        .groupBy("period", *ROUTE_KEY)
        .agg(F.sum("n_fares").alias("n_fares"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    )
    return merged.select(
        "period",
        *ROUTE_KEY,
        "n_fares",
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()],
    )
