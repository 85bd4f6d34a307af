"""Spells in which a collection got no usable page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.numbering import number_rows
from fareflow.sources.pages import GOOD_STATUSES


def collection_outages(facts: DataFrame) -> DataFrame:
    """Unbroken runs of failed pages in ``facts`` (page_id, fetched_at, status), and when a good page followed.

    Every page gets its number among all pages and among those of its kind.
    For failed pages the difference is the number of good pages before them,
    which is the same throughout a run.  Both numberings are sorts over many tasks, never one
    window over all pages.  At the same instant failed pages come first.
    """
    good = F.col("status").isin(GOOD_STATUSES)
    pages = facts.select("page_id", "fetched_at", good.alias("good"), (F.col("status") == "blocked").alias("blocked"))
    pages = number_rows(pages, ["fetched_at", "good", "page_id"], name="place")
    pages = number_rows(pages, ["place"], ["good"], name="own_place")
    outages = (
        pages.where("NOT good")
        .groupBy((F.col("place") - F.col("own_place")).alias("good_before"))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count(F.lit(1)).alias("n_pages"),
            F.count_if("blocked").alias("n_blocked"),
        )
    )
    next_good = pages.where("good").select((F.col("own_place") - 1).alias("good_before"), F.col("fetched_at").alias("resumed_at"))
    return outages.join(next_good, "good_before", "left").select("started_at", "ended_at", "resumed_at", "n_pages", "n_blocked")
