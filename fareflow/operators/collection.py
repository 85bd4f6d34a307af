"""Collection bookkeeping over parsed pages: which page counts, what is finished, what to retry.

All per-search choices are aggregates of ``max(struct(fetched_at, page_id,
status))``, which combine map-side, so a search with many refetches never
concentrates in one task.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.items import clean_items
from fareflow.operators.ranking import cheapest_per_search, filter_hub_tiered, top_n_per_search
from fareflow.schema import DEFAULT_HUB, OFFER_FIELDS, OFFERS_PER_SEARCH, SEARCH_FETCH_KEY, SEARCH_KEY
from fareflow.sources.pages import GOOD_STATUSES, page_items


def _latest() -> F.Column:
    """Ordering of a search's pages: latest fetch, then highest page id."""
    return F.struct("fetched_at", "page_id", "status")


def latest_page_per_search(facts: DataFrame) -> DataFrame:
    """Per search, the latest page with results or a no-results notice (ties to the highest page id).

    Arrival order plays no part: a late-stored older page never wins.
    """
    good = facts.filter(F.col("status").isin(GOOD_STATUSES))
    best = good.groupBy(*SEARCH_KEY).agg(F.max(_latest()).alias("_l"))
    return best.select(*SEARCH_KEY, "_l.page_id", "_l.status", "_l.fetched_at")


def page_status_counts(facts: DataFrame) -> DataFrame:
    """Pages and distinct searches per fetch date and page status."""
    return facts.groupBy("fetch_date", "status").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_distinct(F.struct(*SEARCH_KEY)).cast("bigint").alias("n_searches"),
    )


def retry_failed_searches(facts: DataFrame) -> DataFrame:
    """Searches whose pages were all blocked or in error, with attempt count and last status."""
    per = facts.groupBy(*SEARCH_KEY).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(F.col("status").isin(GOOD_STATUSES)).alias("_any_good"),
        F.max(_latest()).alias("_l"),
    )
    return per.filter(~F.col("_any_good")).select(
        *SEARCH_KEY, "n_attempts", F.col("_l.status").alias("last_status"), F.col("_l.fetched_at").alias("last_fetched_at")
    )


def manifest(facts: DataFrame, offers: DataFrame, with_page: bool = False) -> DataFrame:
    """Finished searches with the status of the page that counts and their number of offers (0 if none).

    Blocked and error pages alone finish nothing, so those searches stay
    pending.  ``with_page`` also records the counting page's id and fetch time.
    """
    page_cols = ["page_id", "fetched_at"] if with_page else []
    finished = latest_page_per_search(facts).select(*SEARCH_KEY, "status", *page_cols)
    counts = offers.groupBy(*SEARCH_KEY).agg(F.count(F.lit(1)).alias("n_offers"))
    cond = [finished[k].eqNullSafe(counts[k]) for k in SEARCH_KEY]
    joined = finished.join(counts, cond, "left")
    return joined.select(
        *[finished[k] for k in SEARCH_KEY],
        "status",
        F.coalesce(F.col("n_offers"), F.lit(0)).cast("bigint").alias("n_offers"),
        *[finished[c] for c in page_cols],
    )


def collect_offers(
    facts: DataFrame,
    parsed: DataFrame,
    hub: str = DEFAULT_HUB,
    n: int = OFFERS_PER_SEARCH,
    order_by: Literal["page", "price"] = "page",
) -> DataFrame:
    """Offers saved from the page that counts of every search.

    Items of that page are cleaned, rows without number and time dropped, the
    best hub tier of each fetch kept, and the first ``n`` saved: in page order,
    or the cheapest.
    """
    counting = latest_page_per_search(facts).filter(F.col("status") == "results").select(
        "page_id", *SEARCH_KEY, "fetched_at"
    )
    items = page_items(parsed).join(counting, "page_id")
    cleaned = clean_items(items, hub).withColumn("offer_id", F.xxhash64("page_id", "item_pos"))
    if order_by == "price":
        kept = cheapest_per_search(cleaned, hub, n)
    else:
        kept = top_n_per_search(filter_hub_tiered(cleaned, hub, SEARCH_FETCH_KEY), n, SEARCH_FETCH_KEY)
    return kept.select("offer_id", *OFFER_FIELDS, "fetch_date", "item_pos", "page_id")
