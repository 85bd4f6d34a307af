"""Extraction from stored result pages.

One ``mapInArrow`` pass parses each page once (the only Python stage) and
emits a page row with its status and noise counts, plus one row per item
with the candidate texts of every field.  Everything after that (picking the
first non-blank candidate, cleaning, hub tiers, limits, the manifest) is
Spark expressions, joins and windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.operators.sizing import spread, with_small_batches
from fareflow.schema import SEARCH_KEY
from fareflow.sources.html_dom import Document, Selector

# Ordered selector lists of the result page markup.
LIST_SELECTORS = [
    ".flight-list.root-flights",
    ".flight-list",
    '[class*="flight-list"]',
    ".flight-search-result-list",
    ".flight-result-list",
    '[data-testid="flight-list"]',
]
ITEM_SELECTORS = [
    ".flight-item",
    ".flight-search-result-item",
    '[class*="flight-item"]',
    ".flight-result-item",
    '[data-testid="flight-item"]',
]
NO_RESULT_SELECTORS = [".no-result", ".empty-result", '[class*="no-flight"]', ".empty", ".no-data"]
# Verification and login gates: an element id and two class names.
GATE_SELECTORS = ["#verification-code", ".alert-title", ".lg_loginbox_modal"]
# Noise blocks removed before anything is extracted.
NOISE_CLASSES = ["notice-box", "shortcut", "shareline", "modal", "dialog"]
TRANSFER_SELECTOR = ".transfer-info"
FIELD_SELECTORS = {
    "airline_name": [
        ".airline-name span",
        ".airline-name",
        ".airline-info .name",
        '[class*="airline"] [class*="name"]',
        ".flight-airline",
    ],
    "flight_label": [".plane-No", ".flight-number", '[class*="flight-number"]', ".airline-info .flight-no", ".flight-no"],
    "departure_time": [
        ".depart-box .time",
        ".departure-time",
        '[class*="depart"] [class*="time"]',
        ".flight-time-departure",
        ".departure .time",
    ],
    "departure_airport": [
        ".depart-box .airport .name",
        ".departure-airport",
        '[class*="depart"] [class*="airport"]',
        ".departure .airport",
    ],
    "departure_terminal": [
        ".depart-box .terminal",
        ".departure-terminal",
        '[class*="depart"] [class*="terminal"]',
        ".departure .terminal",
    ],
    "arrival_text": [
        ".arrive-box .time",
        ".arrival-time",
        '[class*="arrive"] [class*="time"]',
        ".flight-time-arrival",
        ".arrival .time",
    ],
    "arrival_airport": [
        ".arrive-box .airport .name",
        ".arrival-airport",
        '[class*="arrive"] [class*="airport"]',
        ".arrival .airport",
    ],
    "arrival_terminal": [
        ".arrive-box .terminal",
        ".arrival-terminal",
        '[class*="arrive"] [class*="terminal"]',
        ".arrival .terminal",
    ],
    "duration": [".flight-consume", ".flight-duration", '[class*="duration"]', ".flight-time-total", ".duration"],
    "price_text": [
        ".flight-price .price",
        ".price .amount",
        '[class*="price"] [class*="amount"]',
        ".flight-price",
        ".price",
    ],
}
FIELDS = list(FIELD_SELECTORS)

GOOD_STATUSES = ["results", "no_results"]

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_removed", T.IntegerType()),
        T.StructField("n_items_removed", T.IntegerType()),
        T.StructField("item_selector", T.StringType()),
    ]
    + [T.StructField(f + "_candidates", T.ArrayType(T.StringType())) for f in FIELDS]
    + [T.StructField("transfer_text", T.StringType())]
)


class PageRules:
    """Compiled selectors; built once per Python worker batch stream."""

    def __init__(self):
        self.gate = [Selector(s) for s in GATE_SELECTORS]
        self.lists = [Selector(s) for s in LIST_SELECTORS]
        self.empty = [Selector(s) for s in NO_RESULT_SELECTORS]
        self.items = [Selector(s) for s in ITEM_SELECTORS]
        self.fields = {f: [Selector(s) for s in sels] for f, sels in FIELD_SELECTORS.items()}
        self.transfer = Selector(TRANSFER_SELECTOR)
        self.noise = frozenset(NOISE_CLASSES)


def strip_noise(doc: Document, noise: frozenset) -> tuple[int, int]:
    """Remove noise blocks with their subtrees; count top-level removals and flight items inside them."""
    n_removed = n_items = 0
    for node in doc.with_class(*noise):
        if node.removed:
            continue
        n_removed += 1
        n_items += sum(1 for e in node.iter() if "flight-item" in e.classes)
        doc.remove(node)
    return n_removed, n_items


def open_page(html: str, rules: PageRules) -> tuple[Document, str, int, int]:
    """The page without its noise blocks, its status, and how many blocks and flight items went."""
    doc = Document(html)
    doc.index()
    blocked = any(doc.any_match(sel) for sel in rules.gate)
    n_removed, n_items_removed = strip_noise(doc, rules.noise)
    if blocked:
        status = "blocked"
    elif any(doc.any_match(sel) for sel in rules.lists):
        status = "results"
    elif any(doc.any_match(sel) for sel in rules.empty):
        status = "no_results"
    else:
        status = "error"
    return doc, status, n_removed, n_items_removed


def parse_page(html: str | None, rules: PageRules, with_items: bool = True):
    """``(status, n_removed, n_items_removed, item_selector, items)`` of one page.

    ``items`` holds, per item, a dict of field -> candidate texts (stopping at
    the first non-blank one) and the transfer text (None when absent).
    """
    if not html:
        return "error", 0, 0, None, []
    doc, status, n_removed, n_items_removed = open_page(html, rules)
    chosen, items = _read_items(doc, rules) if status == "results" and with_items else (None, [])
    doc.release()
    return status, n_removed, n_items_removed, chosen, items


def _read_items(doc: Document, rules: PageRules) -> tuple[str | None, list]:
    """The item selector that matched and, per item, its field candidates and transfer text."""
    chosen, found = None, []
    for sel in rules.items:
        found = doc.select(sel)
        if found:
            chosen = sel.text
            break
    items = []
    for item in found:
        fields = {}
        for name, selectors in rules.fields.items():
            candidates = []
            for sel in selectors:
                hit = doc.first_in(sel, item)
                if hit is None:
                    continue
                text = doc.text(hit)
                candidates.append(text)
                if text:
                    break
            fields[name] = candidates
        hit = doc.first_in(rules.transfer, item)
        transfer = None if hit is None else doc.text(hit)
        items.append((fields, transfer))
    return chosen, items


# Page columns carried through the parse, so facts need no join back to the pages.
CARRIED = [*SEARCH_KEY, "fetched_at", "stored_at"]


# Pages parsed before their rows are passed on, so that memory doesn't depend on how many pages a task gets.
PAGES_AT_ONCE = 128
# Pages that Python gets at a time; they run to tens of kilobytes.
PAGES_A_BATCH = 512


def _parse_batches(with_items: bool, carried: list[str]):
    types = {
        "item_pos": pa.int32(),
        "status": pa.string(),
        "n_removed": pa.int32(),
        "n_items_removed": pa.int32(),
        "item_selector": pa.string(),
        **{name + "_candidates": pa.list_(pa.string()) for name in FIELDS},
        "transfer_text": pa.string(),
    }

    def parse(pages: pa.RecordBatch, rules: PageRules) -> pa.RecordBatch:
        source, rows = [], []
        for i, html in enumerate(pages.column("html").to_pylist()):
            status, n_removed, n_items_removed, chosen, items = parse_page(html, rules, with_items)
            about = (status, n_removed, n_items_removed, chosen)
            rows.append((None, *about, *[None] * len(FIELDS), None))
            rows.extend((pos, *about, *fields.values(), transfer) for pos, (fields, transfer) in enumerate(items))
            source.extend([i] * (1 + len(items)))
        # Page id and carried columns are taken per output row in one vectorized step.
        meta = pages.select(["page_id", *carried]).take(pa.array(source, pa.int32()))
        parsed = [pa.array(values, kind) for values, kind in zip(zip(*rows), types.values())]
        return pa.RecordBatch.from_arrays([*meta.columns, *parsed], names=["page_id", *carried, *types])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = PageRules()
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                yield parse(batch.slice(start, PAGES_AT_ONCE), rules)

    return run


def parse_pages(pages: DataFrame, with_items: bool = True, carry: bool = True, spread_out: bool = False) -> DataFrame:
    """Parse every page once: one page row (``item_pos`` NULL) and one row per item of result pages.

    With ``carry`` the search key and fetch times of the page ride along on
    every row, for callers that also need page facts; columns cannot be
    pruned through the Python stage, so item-only callers pass ``carry=False``.
    A caller that has spread the table itself, before joining or streaming it,
    says so in ``spread_out``.
    """
    carried = [c for c in CARRIED if c in pages.columns] if carry else []
    schema = T.StructType(
        [PARSED_SCHEMA["page_id"]] + [pages.schema[c] for c in carried] + PARSED_SCHEMA.fields[1:]
    )
    source = pages.select(F.col("page_id").cast("long"), *carried, "html")
    source = with_small_batches(source if spread_out else spread(source, "page_id"), PAGES_A_BATCH)
    return source.mapInArrow(_parse_batches(with_items, carried), schema)


def page_facts(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per page: search key, times, ``status``, ``n_removed``, ``n_items_removed``, ``item_selector``.

    Built from the page rows of one parse pass, with no join back to the pages.
    """
    parsed = parsed if parsed is not None else parse_pages(pages, with_items=False)
    carried = [c for c in CARRIED if c in parsed.columns]
    return parsed.filter(F.col("item_pos").isNull()).select(
        "page_id", *carried, "status", "n_removed", "n_items_removed", "item_selector"
    )


def first_non_blank(candidates) -> F.Column:
    """First non-empty candidate text, else ''."""
    return F.coalesce(F.get(F.filter(candidates, lambda x: x != ""), 0), F.lit(""))


def page_items(parsed: DataFrame) -> DataFrame:
    """Item rows with the ten field texts picked from their candidates."""
    items = parsed.filter(F.col("item_pos").isNotNull())
    return items.select(
        "page_id",
        "item_pos",
        "item_selector",
        *[first_non_blank(F.col(f + "_candidates")).alias(f) for f in FIELDS],
        "transfer_text",
    )
