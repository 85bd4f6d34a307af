"""Bargains, flexible dates, self-transfer trips, forecasts, and the import of the file tree.

All offers and files here are made up for the tests.
"""

import datetime as dt
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareflow.operators import bargains, forecast, places, tradeoffs, trips
from fareflow.plans import import_tree
from fareflow.schema import OFFER_SCHEMA, SNAPSHOT_HEADERS
from fareflow.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_dir

DAY = dt.date(2026, 5, 10)


def offer(number, origin="甲", destination="乙", price=100, day=DAY, fetched=dt.date(2026, 5, 1), **fields):
    row = dict.fromkeys(OFFER_SCHEMA.names)
    row |= {
        "offer_id": number,
        "flight_no": "XX1",
        "departure_city": origin,
        "arrival_city": destination,
        "price": price,
        "flight_date": day,
        "fetch_date": fetched,
        "data_get_time": dt.datetime.combine(fetched, dt.time(8)),
        "item_pos": number,
    }
    return tuple((row | fields).values())


def table(spark, *rows):
    return spark.createDataFrame(list(rows), OFFER_SCHEMA)


def test_bargain_at_exactly_the_limit_and_replays_once(spark):
    later = dt.date(2026, 5, 2)
    rows = [offer(1), offer(2, price=100, item_pos=1), offer(3, price=100, day=DAY + dt.timedelta(1)), offer(4, price=70, fetched=later)]
    unnumbered = [offer(5, price=1, flight_no=" 　"), offer(6, price=0, fetched=later)]
    # Offer 2 is a copy of offer 1, so the prices are 100, 100 and 70.
    found = bargains.find_bargains(table(spark, *rows, *unnumbered)).collect()
    assert [(r.offer_id, r.usual_fare, r.price_share) for r in found] == [(4, 100.0, 0.7)]


def test_a_newer_search_without_price_ends_a_bargain(spark):
    rows = [offer(1, price=10), offer(2, day=DAY + dt.timedelta(1)), offer(3, day=DAY + dt.timedelta(2))]
    assert bargains.find_bargains(table(spark, *rows)).count() == 1
    newer = offer(4, price=None, fetched=dt.date(2026, 5, 3))
    assert bargains.find_bargains(table(spark, *rows, newer)).count() == 0


def test_flexible_dates_prefer_the_nearest_then_the_earlier(spark):
    codes = spark.createDataFrame([("东京湾区", "TYO")], "city string, code string")
    days = [DAY + dt.timedelta(n) for n in range(-4, 3)]
    prices = [10, 50, 90, 50, 90, 50, 90]
    rows = [offer(n, " abc", "东京湾区" if n % 2 else "TYO", price, day) for n, (price, day) in enumerate(zip(prices, days, strict=True))]
    found = {r.flight_date: (r.best_date, r.saving) for r in trips.flexible_trip_fares(table(spark, *rows), codes).collect()}
    assert found[DAY] == (days[3], 40)
    assert found[days[3]] == (days[0], 40)
    assert found[days[6]] == (days[5], 40)
    wider = {r.flight_date: r.saving for r in trips.flexible_trip_fares(table(spark, *rows), codes, days=5).collect()}
    assert all(wider[day] >= saving for day, (_, saving) in found.items())


@pytest.mark.parametrize(
    "arrives,next_day,leaves,day,joins",
    [
        ("10:00", None, "13:00", DAY, True),
        ("10:00", None, "12:59", DAY, False),
        ("10:00", False, "10:00", DAY + dt.timedelta(1), True),
        ("10:00", False, "10:01", DAY + dt.timedelta(1), False),
        ("00:25+1", None, "03:25", DAY + dt.timedelta(1), True),
        ("23:30", True, "02:30", DAY + dt.timedelta(2), True),
        ("10:75", False, "14:00", DAY, False),
        ("10:00", False, None, DAY, False),
    ],
)
def test_stops_last_three_to_twenty_four_hours(spark, arrives, next_day, leaves, day, joins):
    first = offer(1, "甲", "沪", arrival_time=arrives, arrival_next_day=next_day)
    second = offer(2, "沪", "乙", day=day, departure_time=leaves)
    back = offer(3, "沪", "甲", day=day, departure_time=leaves)
    found = trips.self_transfer_trips(table(spark, first, second, back)).collect()
    assert [(r.first_offer_id, r.second_offer_id, r.total_price, r.through_price) for r in found] == [(1, 2, 200, None)] * joins


def test_forecast_reads_nothing_of_later_offers_but_their_search(spark):
    offers = read_table(spark, os.path.join(data_dir(), "sf0.01"), "offers").select(*OFFER_SCHEMA.names)
    later = F.col("fetch_date") >= F.lit(forecast.DEFAULT_CUTOFF).cast("date")
    changed = offers.withColumn("price", F.when(later, F.lit(7).cast("bigint")).otherwise(F.col("price")))
    assert spark_rows(forecast.forecast_fares(changed.unionByName(changed.where(later)))) == spark_rows(forecast.forecast_fares(offers))


def test_forecast_is_as_good_as_the_median_of_the_route(spark):
    offers = read_table(spark, os.path.join(data_dir(), "sf0.1"), "offers")
    key = ["departure_city", "arrival_city", "flight_date", "fetch_date"]
    day = F.lit(forecast.DEFAULT_CUTOFF).cast("date")
    fares = offers.where("price > 0").groupBy(*key).agg(F.min("price").alias("fare"))
    median = fares.where(F.col("fetch_date") < day).groupBy(*key[:2]).agg(F.median("fare").alias("median"))
    errors = forecast.forecast_fares(offers).join(fares, key).join(median, key[:2])
    own, plain = errors.agg(F.avg(F.abs(F.col("forecast") - F.col("fare"))), F.avg(F.abs(F.col("median") - F.col("fare")))).first()
    assert own <= 1.05 * plain


def test_forecast_without_earlier_fares(spark):
    first = offer(1, price=80)
    new = offer(2, "丙", "丁", fetched=dt.date(2026, 6, 1), price=None)
    assert [r.forecast for r in forecast.forecast_fares(table(spark, first, new)).collect()] == [80.0]
    assert [r.forecast for r in forecast.forecast_fares(table(spark, new)).collect()] == [None]


def snapshot(path, *records):
    lines = [",".join(header for _, header in SNAPSHOT_HEADERS)]
    lines += [",".join(record.get(name, "") for name, _ in SNAPSHOT_HEADERS) for record in records]
    content = bytearray("\n".join(lines).encode("utf-8-sig"))
    return (f"file:/data/fare_snapshots/{path}", dt.datetime(2026, 5, 1), len(content), content)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_offers_are_not_shuffled_by_their_transit_text(spark):
    name, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    offers = table(spark, offer(1, transit_city="香港停留"), offer(2), offer(3, transit_city="直飞")).select("offer_id", "transit_city")
    spark.conf.set(name, "-1")
    try:
        repaired = places.repair_transit_city(offers, spark.createDataFrame([("香港",), ("上海",)], "city string"))
        assert "BroadcastHashJoin [transit_city" in plan_of(repaired)
        assert {tuple(r) for r in repaired.collect()} == {(1, "香港"), (2, None), (3, "直飞")}
    finally:
        spark.conf.set(name, before)


def test_unbeaten_points_of_trips_that_span_batches():
    chance, rows = random.Random(5), []
    for trip in range(20):
        points = {(chance.randrange(6), chance.randrange(8)): chance.randrange(9) for _ in range(30)}
        rows += [("甲", f"乙{trip:02}", DAY, price, duration, off) for (off, duration), price in sorted(points.items())]
    names = [*tradeoffs.TRIP_KEY, *tradeoffs.MEASURES]
    batches = pa.table(dict(zip(names, zip(*rows)))).to_batches(max_chunksize=7)
    got = [tuple(row[n] for n in names) for batch in tradeoffs._unbeaten(iter(batches)) for row in batch.to_pylist()]
    want = [r for r in rows if not any(q != r and q[:3] == r[:3] and all(a <= b for a, b in zip(q[3:], r[3:])) for q in rows)]
    assert got == want
