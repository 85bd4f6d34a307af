"""Streaming ingestion of pages, offers and snapshot files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.operators import collection, ranking
from fareflow.plans import collect as collect_job
from fareflow.schema import DEFAULT_HUB, REPORT_SIZE, SEARCH_KEY
from fareflow.sinks import store
from fareflow.sinks.fs import exists, last_committed_batch
from fareflow.sources import pages as P
from fareflow.sources import snapshot_tree as tree


@dataclass
class StreamTarget:
    """Output folder and checkpoint folder of one streaming job."""

    output: str
    checkpoint: str


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
    return query


def _stream_facts(pages: DataFrame) -> DataFrame:
    """The facts of each page as pages stream in, parsed by the whole cluster even if they land in one file."""
    spread_out = pages.repartition(pages.sparkSession.sparkContext.defaultParallelism, "page_id")
    return P.page_facts(pages, P.parse_pages(spread_out, with_items=False, spread_out=True))


def stream_page_status_counts(pages: DataFrame, target: StreamTarget, trigger: dict | None = None,
                              until_done: bool = True) -> StreamingQuery:
    """Running count of pages per fetch date and status; late-stored pages still count.

    A streaming aggregation keeps the counts in the state store (the keys are
    fetch dates times four statuses, so the state stays small) and every
    batch overwrites the result table with the complete counts.
    """
    counts = _stream_facts(pages).groupBy("fetch_date", "status").agg(F.count(F.lit(1)).alias("n_pages"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target.output)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", target.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return _run(query, until_done)


def stream_latest_page_per_search(pages: DataFrame, target: StreamTarget, trigger: dict | None = None,
                                  until_done: bool = True) -> StreamingQuery:
    """Upsert, per search, the page that counts as pages stream in.

    The table itself is all that is kept between batches: each batch merges its
    searches with the stored ones, and the latest page (by fetch time, then page
    id) stays.  So arrival order does not matter, and a repeated batch changes nothing.
    """

    def newer(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return collection.latest_page_per_search(stored.unionByName(incoming))

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_keyed(collection.latest_page_per_search(batch), target.output, combine=newer)

    query = (
        _stream_facts(pages)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", target.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return _run(query, until_done)


def stream_recommend(offers: DataFrame, target: StreamTarget, hub: str = DEFAULT_HUB, k: int = REPORT_SIZE,
                     trigger: dict | None = None, until_done: bool = True) -> StreamingQuery:
    """Keep the top-``k`` report current as offers stream in.

    Each batch ranks its own offers together with the report before it.  That is
    all it needs: an itinerary's best offer only improves, so one that was not
    among the first ``k`` can't return by itself.  Nothing but the ``k`` rows is
    kept between batches, however long the stream runs.
    """
    spark = offers.sparkSession
    columns = offers.columns
    output = target.output.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        # A repeated batch reads what the batch before it left, and writes only its own folder.
        before = last_committed_batch(spark, output, below=batch_id)
        if before is not None:
            batch = batch.unionByName(spark.read.parquet(f"{output}/batch={before}").select(*columns))
        ranking.recommend(batch, hub, k, unique_id=False).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    query = (
        offers.writeStream.foreachBatch(write)
        .option("checkpointLocation", target.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return _run(query, until_done)


def read_current_report(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The report after the last batch that was written to its end."""
    output = target.output.rstrip("/")
    return ranking.report(spark.read.parquet(f"{output}/batch={last_committed_batch(spark, output)}"))


def stream_snapshot_ingest(files: DataFrame, target: StreamTarget, trigger: dict | None = None,
                           until_done: bool = True) -> StreamingQuery:
    """Append the records and audit rows of snapshot files as they land.

    Each batch writes ``loaded/batch=<id>`` and ``audit/batch=<id>`` with
    overwrite, so a batch replayed after a failure replaces its own output
    and every file is loaded exactly once.
    """
    out = target.output.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        tree.load_tree(batch).write.mode("overwrite").parquet(f"{out}/loaded/batch={batch_id}")
        tree.audit_tree(batch).write.mode("overwrite").parquet(f"{out}/audit/batch={batch_id}")
        batch.unpersist()

    query = (
        files.writeStream.foreachBatch(write)
        .option("checkpointLocation", target.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return _run(query, until_done)


def read_loaded(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The loaded snapshot records (empty with the schema before the first batch)."""
    path = target.output.rstrip("/") + "/loaded"
    if not exists(spark, path):
        return spark.createDataFrame([], tree.LOADED_SCHEMA)
    return spark.read.parquet(path).select(*[f.name for f in tree.LOADED_SCHEMA.fields])


def read_audit(spark: SparkSession, target: StreamTarget) -> DataFrame:
    path = target.output.rstrip("/") + "/audit"
    if not exists(spark, path):
        return spark.createDataFrame([], tree.FILE_AUDIT_SCHEMA)
    return spark.read.parquet(path).select("path", "status", "n_rows")


def stream_pages_to_offers(pages: DataFrame, target: StreamTarget, hub: str = DEFAULT_HUB,
                           trigger: dict | None = None, until_done: bool = True) -> StreamingQuery:
    """Run page collection on each batch of landed pages, upserting offers and manifest rows.

    A search is (re)collected from a batch only when the batch holds a newer
    counting page than the one its manifest row records, so late-stored old
    pages change nothing and a refetch replaces the search's offers.
    """
    spark = pages.sparkSession
    collection_store = collect_job.CollectionStore(target.output)

    def write(batch: DataFrame, batch_id: int) -> None:
        collect_job.collect(spark, batch, collection_store, hub, mode="newer")

    query = (
        pages.writeStream.foreachBatch(write)
        .option("checkpointLocation", target.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return _run(query, until_done)
