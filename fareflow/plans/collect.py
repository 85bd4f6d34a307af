"""Page collection as a re-runnable job: stored pages to saved offers and a manifest.

The pages are parsed once into an items table in the shared work folder, so
the offers and the manifest are both derived from one parse.  Offers are
written before the manifest, so a search only counts as finished once its
offers are stored; a run stopped in between redoes that search, replacing
its offers instead of appending.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators import collection
from fareflow.operators.sizing import spread
from fareflow.schema import DEFAULT_HUB, OFFER_FIELDS, OFFERS_PER_SEARCH, SEARCH_KEY
from fareflow.session import work_dir
from fareflow.sinks import csv_tree, store
from fareflow.sinks.fs import committed, remove_own
from fareflow.sources import pages as P


@dataclass
class CollectionStore:
    """Where a collection keeps its offers and its manifest of finished searches."""

    root: str

    @property
    def offers(self) -> str:
        return self.root.rstrip("/") + "/offers"

    @property
    def manifest(self) -> str:
        return self.root.rstrip("/") + "/manifest"


def pending_pages(spark: SparkSession, pages: DataFrame, target: CollectionStore) -> DataFrame:
    """Pages of searches the manifest does not list yet."""
    if not committed(spark, target.manifest):
        return pages
    done = spark.read.parquet(target.manifest).select(*SEARCH_KEY)
    return pages.join(done, SEARCH_KEY, "left_anti")


def _newer_than_manifest(spark: SparkSession, facts: DataFrame, target: CollectionStore) -> DataFrame:
    """Facts of searches whose counting page here is newer than the one the manifest records."""
    if not committed(spark, target.manifest):
        return facts
    here = collection.latest_page_per_search(facts).select(
        *SEARCH_KEY, F.struct("fetched_at", "page_id").alias("_here")
    )
    recorded = spark.read.parquet(target.manifest).select(
        *SEARCH_KEY, F.struct("fetched_at", "page_id").alias("_recorded")
    )
    newer = here.join(recorded, SEARCH_KEY, "left").filter(
        F.col("_recorded").isNull() | (F.col("_here") > F.col("_recorded"))
    )
    return facts.join(newer.select(*SEARCH_KEY), SEARCH_KEY, "left_semi")


def collect(
    spark: SparkSession,
    pages: DataFrame,
    target: CollectionStore,
    hub: str = DEFAULT_HUB,
    n: int = OFFERS_PER_SEARCH,
    mode: str = "pending",
    order_by: Literal["page", "price"] = "page",
) -> DataFrame:
    """Collect offers from ``pages`` into ``target``; returns all offers that it holds then.

    A search without offers is stored as one row that has only its key.  So a
    search that had offers and is collected again without any loses the old ones.

    ``mode`` is ``pending`` (skip searches the manifest lists: resuming a
    stopped run), ``newer`` (redo a search only for a newer counting page:
    pages arriving over time) or ``all``.  ``order_by`` says which ``n`` offers
    a search saves: the first of its page, or the cheapest.
    """
    pages = spread(pages, "page_id")
    todo = pending_pages(spark, pages, target) if mode == "pending" else pages
    staging = work_dir(spark, "parsed-pages")
    P.parse_pages(todo, spread_out=True).write.parquet(staging)
    parsed = spark.read.parquet(staging)
    facts = P.page_facts(todo, parsed)
    if mode == "newer":
        facts = _newer_than_manifest(spark, facts, target)
    chosen = work_dir(spark, "chosen-offers")
    collection.collect_offers(facts, parsed, hub, n, order_by).write.parquet(chosen)
    offers = spark.read.parquet(chosen)
    searches = facts.select(*SEARCH_KEY).distinct()
    bare = searches.join(offers.select(*SEARCH_KEY).distinct(), SEARCH_KEY, "left_anti")
    store.write_offers(offers.unionByName(bare, allowMissingColumns=True), target.offers)
    saved = _with_offers(store.read_store(spark, target.offers, schema=offers.schema))
    counted = saved.join(searches, SEARCH_KEY, "left_semi")
    store.write_keyed(collection.manifest(facts, counted, with_page=True), target.manifest)
    remove_own(spark, staging)
    remove_own(spark, chosen)
    return saved


def export_pages(
    spark: SparkSession, pages: DataFrame, root: str, hub: str = DEFAULT_HUB, n: int = OFFERS_PER_SEARCH
) -> DataFrame:
    """Write the snapshot tree of ``pages`` under ``root``: one CSV file for every finished search.

    A finished search without offers gets a file with just the header, so that
    planning sees it as done.  One row per file: the search, ``file`` (below
    ``root``), the page that counts with its status, and ``n_rows``.  Files are
    replaced whole, so running it again changes nothing.
    """
    staging = work_dir(spark, "parsed-pages")
    P.parse_pages(pages).write.parquet(staging)
    parsed = spark.read.parquet(staging)
    facts = P.page_facts(pages, parsed)
    offers = collection.collect_offers(facts, parsed, hub, n)
    records = offers.select("page_id", "item_pos", csv_tree.csv_line([csv_tree.csv_text(f) for f in OFFER_FIELDS]).alias("line"))
    finished = collection.latest_page_per_search(facts).withColumn("file", csv_tree.file_of_search())
    about = [*SEARCH_KEY, "page_id", "status"]
    files = csv_tree.write_files(finished.join(records, "page_id", "left"), root, ["item_pos"], carry=about)
    remove_own(spark, staging)
    return files.select(*SEARCH_KEY, "file", "page_id", "status", "n_rows")


def _with_offers(rows: DataFrame) -> DataFrame:
    """``rows`` without those that only say that a search had no offers."""
    return rows.filter(F.col("offer_id").isNotNull())


def read_offers(spark: SparkSession, target: CollectionStore) -> DataFrame:
    return _with_offers(spark.read.parquet(target.offers))


def read_manifest(spark: SparkSession, target: CollectionStore) -> DataFrame:
    return spark.read.parquet(target.manifest)


def offer_columns(df: DataFrame) -> DataFrame:
    return df.select("offer_id", *OFFER_FIELDS, "fetch_date", "item_pos", F.col("page_id"))
