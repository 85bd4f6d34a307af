"""URL lists whose entries come and go, applied as they stood when a page was fetched.

A list is a log of dated changes: an entry is added or removed.  Changes become
validity intervals, and an as-of join gives every capture the entries that were
active at its fetch.  An entry names a domain (with all hosts below it) or a path
under a host.  The most specific active entry decides; between equally specific
ones ``allow`` goes before ``block``.

All steps are DataFrame functions.  Captures are first reduced to distinct
(url, time), and each meets only intervals of its own keys, of which one at most
is active, so a host with a third of all captures makes no more rows than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.tables import written

SITE = r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#]*@)?([^/?#:@]*)"
PATH = r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"


def host_of(url: Column) -> Column:
    """The host in lower case, without user, port and closing full stop; empty if there is none."""
    return F.rtrim(F.lower(F.regexp_extract(url, SITE, 1)), F.lit("."))


def keys_of(url: Column) -> Column:
    """Everything that an entry could name ``url`` by: its host, the domains above it, and its path's folders.

    For http://a.b.org/x/y: a.b.org, b.org, org, a.b.org/x/ and a.b.org/x/y.
    """
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.split(F.regexp_extract(url, PATH, 1), "(?<=/)")
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(host_of(url), F.array_join(F.slice(steps, 1, i), "")))
    return F.array_distinct(F.filter(F.concat(domains, paths), lambda k: (k != "") & ~k.startswith("/")))


def intervals(changes: DataFrame) -> DataFrame:
    """When each entry of ``changes`` (key, action, change, changed_at) is active: from ``since`` until before ``until``.

    ``action`` is block or allow, ``change`` is add or remove.  Of changes at the
    same time the removal counts.  An entry that is never removed has no end.
    Changes without a key or time are ignored.
    """
    sound = changes.where(F.col("key").isNotNull() & F.col("changed_at").isNotNull() & F.col("change").isin("add", "remove"))
    at_once = sound.groupBy("key", "action", "changed_at").agg(F.max("change").alias("change"))
    next_ = F.lead("changed_at").over(Window.partitionBy("key", "action").orderBy("changed_at"))
    return at_once.withColumn("until", next_).where("change = 'add'").select("key", "action", F.col("changed_at").alias("since"), "until")


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at) with ``blocked``, and the entry that decided: ``entry``, ``action``, ``since``.

    Captures without an active entry, a readable URL or a time are not blocked.
    """
    asked = captures.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).where("_url is not null and _at is not null").distinct()
    keyed = asked.select("_url", "_at", F.explode(keys_of(F.col("_url"))).alias("key"))
    active = written(intervals(changes), "list-intervals")
    at_fetch = (F.col("_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    rank = F.struct(F.length("key"), (F.col("action") == "allow").alias("allows"), "key", "action", "since")
    decided = keyed.join(active, "key").where(at_fetch).groupBy("_url", "_at").agg(F.max(rank).alias("_top"))
    kept = captures.drop("blocked", "entry", "action", "since")
    return kept.join(decided, (kept["url"] == decided["_url"]) & (kept["fetched_at"] == decided["_at"]), "left").select(
        *[kept[f"`{c}`"] for c in kept.columns],
        F.coalesce(F.col("_top.action") == "block", F.lit(False)).alias("blocked"),
        F.col("_top.key").alias("entry"),
        F.col("_top.action").alias("action"),
        F.col("_top.since").alias("since"),
    )
