"""Inputs and stops that must not lose or keep wrong rows.  All pages, files and offers are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareflow.functions import price_key
from fareflow.operators import counts, ranking
from fareflow.plans import collect as collect_job
from fareflow.plans import resume_load
from fareflow.sources import snapshot_tree
from fareflow.sources.html_dom import Document, Selector
from tests.compare import spark_rows


def parsed(html: str) -> Document:
    doc = Document(html)
    doc.index()
    return doc


def found(html: str, selector: str) -> int:
    return len(parsed(html).select(Selector(selector)))


def test_a_field_as_long_as_its_file_keeps_the_rows():
    text = "航班号,价格\nMU1,100\n" + "x" * 140_000 + ",200\n"
    rows, audit = snapshot_tree.file_rows("p", "d", "f", text.encode())
    assert (len(rows), audit["status"], audit["n_rows"]) == (2, "ok", 2)


@pytest.mark.parametrize("tag", ["textarea", "title", "iframe", "noscript", "template"])
def test_markup_inside_text_elements_is_no_element(tag):
    assert found(f"<{tag}><b class=x>1</b></{tag}><b class=x>2</b>", ".x") == 1


def test_pages_parse_as_in_a_browser():
    assert found('<i class="a" class="b">1</i>', ".a") == 1 and found('<i class="a" class="b">1</i>', ".b") == 0
    assert found("<!--><b class=x>1</b>", ".x") == 1
    assert found("<![foo[x]]><b class=x>1</b>", ".x") == 1
    doc = parsed("<table><tr><td class=noise>a<td class=keep>b<tr><td>c</table>")
    doc.remove(doc.select(Selector(".noise"))[0])
    assert doc.text(doc.root).split() == ["b", "c"]


def test_a_deeply_nested_page_parses():
    doc = parsed("<b>" * 5000 + "<i class=x>deep</i>")
    assert doc.text(doc.root) == "deep" and found("<div>" * 5000 + "<i class=x>deep</i>", "div .x") == 1


def test_small_routes_are_estimated_within_five_percent(spark, sf001):
    offers = spark.read.parquet(f"{sf001}/offers.parquet")
    near = {tuple(r)[:2]: r[2] for r in counts.approx_distinct_itineraries(offers).collect()}
    rest = [k for k in counts.ITINERARY_KEY if k not in counts.ROUTE_KEY]
    exact = offers.select(*counts.ROUTE_KEY, *rest).distinct().groupBy(*counts.ROUTE_KEY).count().collect()
    assert all(abs(near[tuple(r)[:2]] - r[2]) <= 0.05 * r[2] for r in exact)


def test_a_search_collected_again_without_offers_loses_its_old_ones(spark, sf0001, tmp_path):
    pages = spark.read.parquet(f"{sf0001}/search_pages.parquet")
    target = collect_job.CollectionStore(str(tmp_path / "first"))
    offers = collect_job.collect(spark, pages, target, mode="all")
    page = offers.select("page_id").first()[0]
    own = pages.where(F.col("page_id") == page)
    none = pages.join(
        spark.createDataFrame([r for r in collect_job.read_manifest(spark, target).where("status = 'no_results'").select("page_id").take(1)]), "page_id"
    ).select(F.lit(10**9).alias("page_id"), "html")
    newer = own.drop("page_id", "html").withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 1 minute")).crossJoin(none).select(*pages.columns)
    again = collect_job.CollectionStore(str(tmp_path / "second"))
    assert collect_job.collect(spark, own, again, mode="newer").count() > 0
    assert collect_job.collect(spark, newer, again, mode="newer").count() == 0
    row = collect_job.read_manifest(spark, again).first()
    assert (row["status"], row["n_offers"]) == ("no_results", 0)


def test_batched_load_stops_and_resumes_without_loading_a_file_twice(spark, sf0001, tmp_path):
    files = spark.read.parquet(f"{sf0001}/snapshot_files.parquet")
    target = str(tmp_path / "load")
    in_scope = snapshot_tree.scan_tree(files).count()
    assert resume_load.load_in_batches(spark, files, target, batch_files=10, max_batches=2) == 2
    # A batch that was stopped before its ledger entry leaves rows that no run has confirmed.
    snapshot_tree.load_tree(files).limit(3).write.parquet(f"{target}/loaded/chunk=2")
    assert resume_load.load_in_batches(spark, files, target, batch_files=10) == -(-in_scope // 10) - 2
    assert resume_load.load_in_batches(spark, files, target, batch_files=10) == 0
    assert spark_rows(resume_load.read_loaded(spark, target)) == spark_rows(snapshot_tree.load_tree(files))
    assert spark_rows(resume_load.read_audit(spark, target)) == spark_rows(snapshot_tree.audit_tree(files))


def test_the_ranking_takes_a_window_and_can_put_unknown_prices_last(spark):
    # Made-up offers: direct flights of one day, one of them without a price.
    rows = [(1, "08:00", 0), (2, "09:00", 500), (3, "16:00", 400), (4, "09:30", 300)]
    offers = spark.createDataFrame(rows, "offer_id long, departure_time string, price long").selectExpr(
        "*", "'' AS transit_city", "'A' AS departure_city", "'B' AS arrival_city", "DATE'2026-03-01' AS flight_date"
    )

    def ids(**options) -> list[int]:
        return [r.offer_id for r in ranking.recommend(offers, **options).orderBy("rank").collect()]

    assert ids() == [3, 1, 4, 2]
    assert ids(window=(8, 10)) == [1, 4, 2, 3]
    assert ids(window=(8, 10), price=price_key(F.col("price"), zero_is_missing=True)) == [4, 2, 1, 3]


def test_collection_can_save_the_cheapest_offers(spark, sf0001, tmp_path):
    pages = spark.read.parquet(f"{sf0001}/search_pages.parquet")
    every = collect_job.collect(spark, pages, collect_job.CollectionStore(str(tmp_path / "every")), n=1000)
    cheap = collect_job.collect(spark, pages, collect_job.CollectionStore(str(tmp_path / "cheap")), n=2, order_by="price")
    lowest = {}
    for r in every.collect():
        lowest.setdefault(r.page_id, []).append((r.price == 0, r.price, r.item_pos))
    got = {}
    for r in cheap.collect():
        got.setdefault(r.page_id, []).append((r.price == 0, r.price, r.item_pos))
    assert got and {k: sorted(v) for k, v in got.items()} == {k: sorted(v)[:2] for k, v in lowest.items()}
