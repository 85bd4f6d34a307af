"""Fare levels, quantiles, outages and page structures against plain Python.  Texts and pages are made up."""

import datetime as dt
import itertools
import math
import os
import random
from collections import defaultdict
from statistics import median

import pandas as pd
import pytest

from fareflow.operators import fare_levels, outages
from fareflow.plans import offer_queries
from tests.conftest import data_dir

DAY = dt.date(2026, 3, 1)


def day(i: int) -> dt.date:
    return DAY + dt.timedelta(days=i)


def best_cut(values: list[float], penalty: float) -> list[tuple[int, int]]:
    """All cuts tried."""
    n, best = len(values), None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        edges = [0, *cuts, n]
        cost = 0.0
        for a, b in zip(edges, edges[1:]):
            mean = sum(values[a:b]) / (b - a)
            cost += penalty + sum((v - mean) ** 2 for v in values[a:b])
        if best is None or cost < best[0] - 1e-9:
            best = cost, edges
    return list(zip(best[1], best[1][1:]))


def test_change_points_equal_all_cuts_tried(spark):
    pick, rows = random.Random(4), []
    for route in range(12):
        level = 1000
        for i in range(9):
            level = level * pick.choice([1, 1, 1, 2, 0.4])
            rows += [(f"r{route}", "x", day(i * 2), int(level * pick.uniform(0.8, 1.2))) for _ in range(pick.choice([0, 1, 2, 5]))]
        rows.append((f"r{route}", "x", day(3), pick.choice([0, None])))
    offers = spark.createDataFrame(rows, "departure_city string, arrival_city string, fetch_date date, price long")
    want = set()
    series = defaultdict(lambda: defaultdict(list))
    for route, _, at, price in rows:
        if price:
            series[route][at].append(price)
    for route, days in series.items():
        days = sorted(days.items())
        values = [math.log(median(prices)) for _, prices in days]
        for a, b in best_cut(values, 0.2):
            want.add((route, days[a][0], days[b - 1][0], b - a, round(math.exp(sum(values[a:b]) / (b - a)), 6)))
    got = fare_levels.fare_change_points(offers).collect()
    assert {(r[0], r[2], r[3], r[4], round(r[5], 6)) for r in got} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_lie_within_the_allowed_error(spark, scale):
    root = os.path.join(data_dir(), scale)
    offers = pd.read_parquet(f"{root}/offers.parquet")
    offers = offers[offers["price"] > 0]
    offers["month"] = offers["fetch_date"].map(lambda d: d.strftime("%Y-%m"))
    key = ["departure_city", "arrival_city"]
    fares = {("all", *k): sorted(g) for k, g in offers.groupby(key)["price"]}
    fares |= {k: sorted(g) for k, g in offers.groupby(["month", *key])["price"]}
    rows = offer_queries.fare_quantiles(spark, root).collect()
    assert {tuple(r[:3]): r["n_fares"] for r in rows} == {k: len(v) for k, v in fares.items()} and len(rows) == len(fares)
    for r in rows:
        own = fares[tuple(r[:3])]
        values = [r[name] for name in fare_levels.SHARES]
        assert values == sorted(values)
        for v, q in zip(values, fare_levels.SHARES.values()):
            below, upto = sum(x < v for x in own) / len(own), sum(x <= v for x in own) / len(own)
            assert v in own and below <= q + 0.01 and upto >= q - 0.01


def test_a_new_fetch_day_leaves_stored_summaries_alone(spark, tmp_path):
    schema = "departure_city string, arrival_city string, fetch_date date, price long"
    path = f"{tmp_path}/summaries"
    for rows in ([("a", "b", day(0), 5), ("a", "b", day(40), 7)], [("a", "b", day(1), 6)], [("a", "b", day(1), 8), ("a", "b", day(1), 9)]):
        fare_levels.store_fare_summaries(spark.createDataFrame(rows, schema), path)
    stored = spark.read.parquet(path)
    got = fare_levels.fare_quantiles(stored, fare_levels.months_and_all(stored)).collect()
    assert {r["period"]: (r["n_fares"], r["p10"], r["p90"]) for r in got} == {"all": (4, 5, 9), "2026-03": (3, 5, 9), "2026-04": (1, 7, 7)}


def brute_outages(pages: list[tuple]) -> list[tuple]:
    out, run = [], []
    for at, good, _, status in sorted((p[1], p[2] in ("results", "no_results"), p[0], p[2]) for p in pages):
        if not good:
            run.append((at, status))
        elif run:
            out.append((run[0][0], run[-1][0], at, len(run), sum(s == "blocked" for _, s in run)))
            run = []
    if run:
        out.append((run[0][0], run[-1][0], None, len(run), sum(s == "blocked" for _, s in run)))
    return out


@pytest.mark.parametrize("n", [0, 1, 400])
def test_outages_equal_one_pass_in_order(spark, n):
    pick, start = random.Random(n), dt.datetime(2026, 3, 1)
    kinds = ["results", "no_results", "blocked", "error", "error"]
    pages = [(i, start + dt.timedelta(minutes=pick.randrange(n)), pick.choice(kinds)) for i in range(n)]
    facts = spark.createDataFrame(pages, "page_id long, fetched_at timestamp_ntz, status string")
    assert sorted(tuple(r) for r in outages.collection_outages(facts).collect()) == brute_outages(pages)
