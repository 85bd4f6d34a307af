"""Plan shapes that keep the ranking jobs fast at scale.

The flagship ranking must stay JVM-side (no Python stage), never sort the
whole table through one range exchange, combine per key before the shuffle,
prune the scan to the columns it ranks on, and cap per-group top-k before
the shuffle.
"""

import contextlib
import io
import os
import re

import pytest

from fareflow.operators import ranking
from fareflow.plans import offer_queries
from tests.compare import spark_rows
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF")


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def test_flagship_stays_in_the_jvm(spark, root):
    text = formatted(offer_queries.recommend_top10(spark, root))
    assert not any(node in text for node in PYTHON_NODES)
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text.lower()


def test_flagship_combines_before_the_shuffle(spark, root):
    text = formatted(offer_queries.recommend_top10(spark, root))
    assert "partial_min(" in text
    # The de-duplication scan reads only the columns the ranking needs.
    narrow = [line for line in text.splitlines() if line.startswith("ReadSchema") and "airline_name" not in line]
    assert narrow, text


def test_report_rows_are_found_by_their_ids(spark, root):
    offers = spark.read.parquet(f"{root}/offers.parquet")
    rows = ranking.report(ranking.recommended_rows(offers))
    pushed = [line for line in formatted(rows).splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 1 and "In(offer_id" in pushed[0]
    assert spark_rows(rows) == spark_rows(offer_queries.recommend_top10(spark, root))
    assert ranking.recommended_rows(offers.limit(0)).count() == 0


def test_dedup_best_shuffles_once(spark, root):
    text = formatted(offer_queries.dedup_best(spark, root))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "partial_min(" in text


def test_per_route_top_k_limits_before_the_shuffle(spark, root):
    text = formatted(offer_queries.recommend_top_k_per_route(spark, root))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["filter_hub", "filter_hub_window", "drop_invalid_offers", "itinerary_key"])
def test_row_queries_do_not_shuffle(spark, root, name):
    text = formatted(getattr(offer_queries, name)(spark, root))
    assert "Exchange" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_hub_filter_reaches_the_scan(spark, root):
    text = formatted(offer_queries.filter_hub(spark, root))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("transit_city" in line for line in pushed), text
