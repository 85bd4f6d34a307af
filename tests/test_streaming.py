"""What a stream keeps equals the result of a batch run, whatever the order in which rows arrive."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fareflow.operators import ranking
from fareflow.sources.tables import read_table
from fareflow.streaming import fare_drops, jobs
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale,best_first", [("sf0.001", True), ("sf0.001", False), ("odd", True)])
def test_streamed_report_equals_the_batch_report(spark, tmp_path, scale, best_first):
    offers = read_table(spark, os.path.join(data_dir(), scale), "offers")
    # With the best offers first, later batches bring worse offers of itineraries that are in the report.
    price = F.coalesce("price", F.lit(0))
    bucket = F.ntile(3).over(ranking.Window.orderBy(price if best_first else price.desc(), "offer_id"))
    parts = offers.withColumn("part", bucket).persist()
    target = jobs.StreamTarget(f"file:{tmp_path}/out", f"file:{tmp_path}/checkpoint")
    for part in (1, 2, 3):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"file:{tmp_path}/landing")
        jobs.stream_recommend(spark.readStream.schema(offers.schema).parquet(f"file:{tmp_path}/landing"), target)
        seen = parts.where(F.col("part") <= part).drop("part")
        assert spark_rows(jobs.read_current_report(spark, target)) == spark_rows(ranking.report(ranking.recommend(seen)))
    parts.unpersist()


def test_the_latest_page_needs_nothing_but_its_table(spark, tmp_path):
    # Made-up pages: a newer one lands first, the late one and a copy after it.
    schema = "page_id long, departure_city string, arrival_city string, flight_date date, fetch_date date, fetched_at timestamp_ntz, html string"
    day, html = dt.date(2026, 3, 1), '<div class="no-result"></div>'
    for page_id, hour in ((2, 9), (1, 8), (2, 9)):
        row = (page_id, "A", "B", day, day, dt.datetime(2026, 3, 1, hour), html)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    pages = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/landing")
    target = jobs.StreamTarget(f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    jobs.stream_latest_page_per_search(pages, target)
    assert [(r.page_id, r.status) for r in spark.read.parquet(target.output).collect()] == [(2, "no_results")]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_fare_drops_keep_only_the_last_fetch_of_trips_to_come(spark, tmp_path):
    # Made-up offers: a fetch that lands in two parts, a copy of an old one, and a trip that is over in the end.
    schema = "departure_city string, arrival_city string, flight_date date, data_get_time timestamp_ntz, price long"
    soon, late = dt.date(2026, 3, 3), dt.date(2026, 4, 1)
    landings = [
        [("A", "B", soon, 1, 100), ("A", "B", late, 1, 100)],
        [("A", "B", soon, 2, 95), ("A", "B", late, 2, 120)],
        [("A", "B", late, 2, 80), ("A", "B", late, 1, 100), ("A", "B", late, 12, 70)],
    ]
    target = jobs.StreamTarget(f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    for rows in landings:
        rows = [(*trip, dt.datetime(2026, 3, day), price) for *trip, day, price in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        fare_drops.stream_fare_drops(spark.readStream.schema(schema).parquet(f"{tmp_path}/landing"), target)
    drops = {(r.flight_date, r.data_get_time.day, r.fare, r.previous_fare) for r in fare_drops.read_fare_drops(spark, target).collect()}
    assert drops == {(soon, 2, 95, 100), (late, 2, 80, 100), (late, 12, 70, 80)}
    assert not (tmp_path / "checkpoint" / "state").exists()
    last = spark.read.parquet(f"{target.output}/last/batch=2").collect()
    assert [(r.flight_date, r.fetched.day, r.fare) for r in last] == [(late, 12, 70)]
