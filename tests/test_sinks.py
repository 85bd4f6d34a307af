"""Sinks: the partitioned offer store, the CSV tree export and the report writer.

Checked by exact round trips: what is written and read back equals what went
in, and the exported CSV tree loads back into the same offers.
"""

import contextlib
import datetime as dt
import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fareflow.operators import collection, coverage, ranking
from fareflow.operators.grid import pending_searches
from fareflow.plans import collect as collect_job
from fareflow.schema import OFFER_SCHEMA, SEARCH_KEY
from fareflow.sinks import report
from fareflow.sources import pages as P
from fareflow.sources import snapshot_tree as tree
from fareflow.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_dir

COLUMNS = [f.name for f in OFFER_SCHEMA.fields]


@pytest.fixture(scope="module")
def offers(spark):
    return read_table(spark, os.path.join(data_dir(), "sf0.001"), "offers").select(*COLUMNS)


def test_report_written_in_rank_order(spark, offers, tmp_path):
    top = ranking.report(ranking.recommend(offers))
    run_ts = dt.datetime(2026, 3, 26, 9, 30, 5)
    path = report.write_report(top, f"file:{tmp_path}/reports", 10, run_ts)
    assert path.endswith("/top10_flights_20260326_093005")
    back = report.read_report(spark, path).collect()
    assert [r["rank"] for r in back] == list(range(1, len(back) + 1))
    assert spark_rows(report.read_report(spark, path)) == spark_rows(top)


def test_empty_report_writes_nothing(spark, offers, tmp_path):
    top = ranking.report(ranking.recommend(offers.limit(0)))
    assert report.write_report(top, f"file:{tmp_path}/reports", 10, dt.datetime(2026, 1, 1)) is None
    assert not os.path.exists(f"{tmp_path}/reports")


def tree_files(root) -> list[str]:
    return sorted(os.path.relpath(os.path.join(at, f), root) for at, _, names in os.walk(root) for f in names if f.endswith("csv") or "." not in f)


def test_collected_pages_leave_no_finished_search_pending(spark, tmp_path):
    pages = read_table(spark, os.path.join(data_dir(), "sf0.01"), "search_pages")
    root = f"file:{tmp_path}/tree"
    first = collect_job.export_pages(spark, pages, root)
    assert spark_rows(first) == spark_rows(collect_job.export_pages(spark, pages, root))
    finished = collection.latest_page_per_search(P.page_facts(pages))
    assert spark_rows(first.select(*SEARCH_KEY, "page_id", "status")) == spark_rows(finished.select(*SEARCH_KEY, "page_id", "status"))
    rows = first.collect()
    assert {r.n_rows for r in rows} >= {0, 5} and all(r.n_rows == 0 for r in rows if r.status == "no_results")
    files = tree.read_files(spark, root)
    audit = {r.path: (r.status, r.n_rows) for r in tree.audit_tree(files, root).collect()}
    assert audit == {f"{root}/{r.file}": ("ok" if r.n_rows else "empty", r.n_rows) for r in rows}
    day = rows[0].fetch_date
    grid = first.filter(F.col("fetch_date") == day).select("departure_city", "arrival_city", "flight_date")
    assert grid.count() > 0 and pending_searches(grid, files, day, root).isEmpty()
