"""Extraction from stored result pages: status, noise removal, items and field fallbacks.

The pages below are small made-up documents shaped like stored result pages;
the last tests check the bookkeeping queries against plain pandas over the
stored ``search_pages`` table.
"""

import gc
import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from fareflow.operators import collection
from fareflow.sources import pages as P
from fareflow.sources import html_dom
from fareflow.sources.html_dom import Document, Selector

RESULTS = """<html><head><style>.x{color:red}</style></head><body>
<div class="notice-box"><div class="flight-item"><span class="plane-No">ZZ999 A320</span></div></div>
<div class="flight-list root-flights">
  <div class="flight-item">
    <div class="airline-name"><span>东方航空</span></div>
    <span class="plane-No">MU5101&nbsp;空客320</span>
    <div class="depart-box"><div class="time">08:00</div>
      <div class="airport"><span class="name">首都机场</span></div><span class="terminal">T2</span></div>
    <div class="arrive-box"><div class="time">00:15<br>+1天</div>
      <div class="airport"><span class="name">虹桥机场</span></div></div>
    <div class="flight-consume">2h15m</div>
    <div class="flight-price"><span class="price">¥1,280</span></div>
    <div class="transfer-info">转上海</div>
  </div>
  <div class="flight-item">
    <div class="airline-name"><span>  </span></div>
    <div class="airline-info"><span class="name">国航</span></div>
    <span class="flight-number">CA1501</span>
    <div class="depart-box"><div class="time">15:30</div></div>
    <div class="flight-price"><span class="price"></span></div>
  </div>
</div>
<div class="shareline">分享</div>
</body></html>"""

# The gate is checked before noise removal, so a gate inside a modal still blocks.
BLOCKED = """<html><body><div class="modal"><div class="alert-title">请验证</div></div>
<div class="flight-list"><div class="flight-item"><span class="plane-No">MU1</span></div></div></body></html>"""

NO_RESULTS = """<html><body><div class="search-box"></div><div class="no-result">没有找到航班</div></body></html>"""

OTHER_ITEMS = """<html><body><div class="flight-result-list">
<div class="flight-search-result-item"><span class="flight-no">HO1234</span><span class="departure-time">7:45</span></div>
<div class="flight-search-result-item"><span class="flight-no">HO1236</span><span class="departure-time">9:10</span></div>
</div></body></html>"""

ERROR = """<html><body><p>服务暂时不可用</p></body></html>"""

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("departure_city", T.StringType()),
        T.StructField("arrival_city", T.StringType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("fetch_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)


@pytest.fixture(scope="module")
def pages(spark):
    day, fetch = dt.date(2026, 4, 6), dt.date(2026, 3, 26)
    at = dt.datetime(2026, 3, 26, 9, 0, 0)
    rows = [
        (1, "北京", "上海", day, fetch, at, RESULTS),
        (2, "北京", "成都", day, fetch, at, BLOCKED),
        (3, "北京", "西安", day, fetch, at, NO_RESULTS),
        (4, "广州", "海口", day, fetch, at, OTHER_ITEMS),
        (5, "广州", "三亚", day, fetch, at, ERROR),
        (6, "广州", "三亚", day, fetch, at + dt.timedelta(hours=1), None),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_status_and_noise(pages):
    facts = {r.page_id: r for r in P.page_facts(pages).collect()}
    assert {k: v.status for k, v in facts.items()} == {
        1: "results",
        2: "blocked",
        3: "no_results",
        4: "results",
        5: "error",
        6: "error",
    }
    assert (facts[1].n_removed, facts[1].n_items_removed) == (2, 1)
    assert facts[2].n_removed == 1


def test_items_in_document_order(pages):
    items = P.page_items(P.parse_pages(pages)).orderBy("page_id", "item_pos").collect()
    assert [(r.page_id, r.item_pos) for r in items] == [(1, 0), (1, 1), (4, 0), (4, 1)]
    assert [r.item_selector for r in items] == [".flight-item"] * 2 + [".flight-search-result-item"] * 2
    assert [r.flight_label for r in items if r.page_id == 4] == ["HO1234", "HO1236"]
    assert [r.departure_time for r in items if r.page_id == 4] == ["7:45", "9:10"]


def test_field_fallback(pages):
    items = {(r.page_id, r.item_pos): r for r in P.page_items(P.parse_pages(pages)).collect()}
    first, second = items[(1, 0)], items[(1, 1)]
    assert first.airline_name == "东方航空"
    assert first.flight_label.split() == ["MU5101", "空客320"]
    assert (first.departure_time, first.departure_airport, first.departure_terminal) == ("08:00", "首都机场", "T2")
    assert first.arrival_text.split() == ["00:15", "+1天"]
    assert (first.duration, first.price_text, first.transfer_text) == ("2h15m", "¥1,280", "转上海")
    # A blank first match falls through to the next selector of the list.
    assert second.airline_name == "国航"
    assert second.flight_label == "CA1501"
    assert (second.price_text, second.transfer_text, second.arrival_text) == ("", None, "")


def test_latest_page_and_retry(pages):
    latest = {(r.departure_city, r.arrival_city): r.page_id for r in collection.latest_page_per_search(
        P.page_facts(pages)).collect()}
    assert latest == {("北京", "上海"): 1, ("北京", "西安"): 3, ("广州", "海口"): 4}
    retry = {(r.departure_city, r.arrival_city): (r.n_attempts, r.last_status) for r in
             collection.retry_failed_searches(P.page_facts(pages)).collect()}
    assert retry == {("北京", "成都"): (1, "blocked"), ("广州", "三亚"): (2, "error")}


ITEM = '<div class="flight-item">{}</div>'


@pytest.mark.parametrize(
    "html, n_items, price",
    [
        # A second link ends the first, so the item is no part of the notice.
        ('<a class="shortcut">x<a class="flight-item">y<span class="price">5</span></a>', 1, "5"),
        # An end tag in a cell does not reach a block outside the table.
        (f'<div class="modal"><table><tr><td></div></td></tr></table>{ITEM.format("x")}</div>', 0, None),
        # The end of bold text leaves the item inside it open.
        ('<b><div class="flight-item">x</b><span class="price">5</span></div>', 1, "5"),
        ('<b><i><div class="flight-item">x</b><span class="price">5</span></div></i>', 1, "5"),
        # The end of an inline element does not end a block inside it.
        ('<span><div class="flight-item">x</span><span class="price">5</span></div>', 1, "5"),
        # Buttons, options and headings end an open one of their kind.
        ('<button class="shortcut">x<button class="flight-item"><span class="price">5</span></button>', 1, "5"),
        ('<h3 class="shareline">x<h2 class="flight-item"><span class="price">5</span></h3>', 1, "5"),
        # A list item ends at the next one, but not inside a list or section of its own.
        ('<ul><li class="modal">x<li class="flight-item"><span class="price">5</span></ul>', 1, "5"),
        ('<li class="modal"><section><li class="flight-item">x</section>', 0, None),
        # A table pushes out what stands between its rows.
        ('<table class="modal"><tr><div class="flight-item"><span class="price">5</span></div></tr></table>', 1, "5"),
        # What follows the end of the body still belongs to the open dialog.
        (f'<div class="dialog"></body>{ITEM.format("x")}', 0, None),
    ],
)
def test_misnested_markup_is_read_as_browsers_do(html, n_items, price):
    """Made-up fragments; the expected trees follow the HTML standard's parsing rules."""
    status, _, _, _, items = P.parse_page(f'<div class="flight-list"></div>{html}', P.PageRules())
    assert status == "results" and len(items) == n_items
    assert [next(filter(None, fields["price_text"]), None) for fields, _ in items] == [price] * n_items


def test_pages_are_parsed_a_few_at_a_time():
    html = '<div class="flight-list"><div class="flight-item"><span class="price">1</span></div></div>'
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "html": [html] * 999 + [None]})
    parsed = list(P._parse_batches(True, [])(iter([pages])))
    assert max(batch.num_rows for batch in parsed) <= 2 * P.PAGES_AT_ONCE
    assert sum(batch.num_rows for batch in parsed) == 1999


@pytest.mark.parametrize(
    "html,texts",
    [
        ("<div class='a'>x<br/>y</div><div class=\"a\" >z</div>", ["x\ny", "z"]),
        ('<DIV CLASS="a">1 &lt; 2</DIV><script>"<div class=\'a\'>"</script><div class="a">&amp', ["1 < 2", "&"]),
        ('<div class="a" class="b" title="a>b">x</div >y<textarea><div class="a"></textarea>', ["x"]),
    ],
)
def test_plain_and_unusual_tags_are_read_alike(html, texts):
    doc = Document(html)
    doc.index()
    assert [doc.text(node) for node in doc.select(Selector(".a"))] == texts


def test_nested_blocks_are_not_searched_for_open_paragraphs(monkeypatch):
    searches = []
    search = html_dom._Builder._find_open
    monkeypatch.setattr(html_dom._Builder, "_find_open", lambda *args: searches.append(1) or search(*args))
    status, *_ = P.parse_page("<p>x</p>" + "<div>" * 500 + '<p><div class="flight-list">', P.PageRules())
    assert status == "results"
    assert len(searches) < 10


def test_a_paragraph_outside_a_button_ends_at_the_next_block_behind_it():
    """Made-up fragment: the button keeps the inner paragraph apart from the outer one."""
    doc = Document('<p class="a">1<button><p>2</p></button>3<div>4</div>')
    doc.index()
    assert [doc.text(node) for node in doc.select(Selector(".a"))] == ["1\n2\n3"]


def test_a_page_is_freed_as_soon_as_it_is_read():
    html = '<div class="flight-list"><div class="modal">x</div><div class="flight-item"><span class="price">1</span></div></div>'
    gc.collect()
    gc.disable()
    try:
        P.parse_page(html, P.PageRules())
        assert not [e for e in gc.get_objects() if isinstance(e, html_dom.Element)]
    finally:
        gc.enable()
