"""Alerts for trips that became cheaper since the fetch before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.schema import ROUTE_KEY
from fareflow.sinks.fs import last_committed_batch
from fareflow.streaming.jobs import StreamTarget, _run

TRIP_KEY = [*ROUTE_KEY, "flight_date"]
FETCH = (
    "departure_city string, arrival_city string, flight_date date, "
    "fetched timestamp_ntz, fare long, previous_fare long, previous timestamp_ntz"
)
#: Days after its flight date until a trip is forgotten: one for the flight, the others for offers that arrive late.
DAYS_KEPT = 3


def _not_flown(fetches: DataFrame, newest: DataFrame) -> DataFrame:
    """``fetches`` without those of trips that were over when the ``newest`` fetch (one row) was made."""
    over = F.date_add("flight_date", DAYS_KEPT).cast("timestamp_ntz") <= F.col("_newest")
    return fetches.crossJoin(F.broadcast(newest)).where(F.col("_newest").isNull() | ~over).drop("_newest")


def _newest(fetches: DataFrame) -> DataFrame:
    return fetches.agg(F.max("fetched").alias("_newest"))


def compare_fetches(offers: DataFrame, last: DataFrame) -> DataFrame:
    """The fetches that ``offers`` bring, each with its fare and that of the fetch before it.

    ``last`` has the last fetch of each trip so far.  It goes on if ``offers``
    has more of it; copies of earlier fetches are left out.
    """
    known = offers.where((F.col("price") > 0) & (F.to_date("data_get_time") <= F.col("flight_date"))).select(
        *TRIP_KEY, F.col("data_get_time").cast("timestamp_ntz").alias("fetched"), F.col("price").cast("long").alias("fare")
    )
    new = _not_flown(known.groupBy(*TRIP_KEY, "fetched").agg(F.min("fare").alias("fare")), _newest(last))
    both = new.withColumn("is_new", F.lit(True)).unionByName(last.withColumn("is_last", F.lit(True)), allowMissingColumns=True)
    fetches = both.groupBy(*TRIP_KEY, "fetched").agg(
        *[F.min("fare").alias("fare"), *[F.max(c).alias(c) for c in ("previous_fare", "previous", "is_new", "is_last")]]
    )
    trip = Window.partitionBy(*TRIP_KEY)
    in_time = trip.orderBy("fetched")
    compared = fetches.select(
        *TRIP_KEY,
        "fetched",
        "fare",
        F.when(F.col("is_last"), F.col("previous_fare")).otherwise(F.lag("fare").over(in_time)).alias("previous_fare"),
        F.when(F.col("is_last"), F.col("previous")).otherwise(F.lag("fetched").over(in_time)).alias("previous"),
        "is_new",
        F.max(F.when(F.col("is_last"), F.col("fetched"))).over(trip).alias("_last"),
    )
    current = F.col("_last").isNull() | (F.col("fetched") >= F.col("_last"))
    return compared.where(F.col("is_new") & current).drop("is_new", "_last")


def last_fetches(fetches: DataFrame) -> DataFrame:
    """The last fetch of each trip that is not over yet."""
    values = ["fetched", "fare", "previous_fare", "previous"]
    # Of a fetch that went on, the later row has the lower fare or the same.
    newest_first = F.struct("fetched", (-F.col("fare")).alias("_cheaper"), *values[1:])
    last = fetches.groupBy(*TRIP_KEY).agg(F.max(newest_first).alias("_l")).select(*TRIP_KEY, *[f"_l.{v}" for v in values])
    return _not_flown(last, _newest(fetches))


def stream_fare_drops(
    offers: DataFrame, target: StreamTarget, trigger: dict | None = None, until_done: bool = True
) -> StreamingQuery:
    """Compare every fetch of a trip with the one before it, as offers stream in by their fetch time.

    Each batch writes the fetches it changed, and then the last fetch of each
    trip for the next batch, to folders of its own, with overwrite.  So a repeated
    batch replaces its output.  A trip is forgotten once its flight date has passed.
    """
    spark, output = offers.sparkSession, target.output.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = last_committed_batch(spark, f"{output}/last", below=batch_id)
        read = spark.read.schema(FETCH)
        last = spark.createDataFrame([], FETCH) if before is None else read.parquet(f"{output}/last/batch={before}")
        fetches = f"{output}/fetches/batch={batch_id}"
        compare_fetches(batch, last).write.mode("overwrite").parquet(fetches)
        last_fetches(last.unionByName(read.parquet(fetches))).write.mode("overwrite").parquet(f"{output}/last/batch={batch_id}")

    query = (
        offers.writeStream.foreachBatch(write)
        .option("checkpointLocation", target.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return _run(query, until_done)


def read_fare_drops(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The fetches that found a lower fare than the one before, as of the last batch."""
    fetches = spark.read.schema(f"{FETCH}, batch long").parquet(f"{target.output.rstrip('/')}/fetches")
    # A fetch that arrived in parts counts as its last batch left it.
    last = fetches.groupBy(*TRIP_KEY, "fetched").agg(F.max(F.struct("batch", "fare", "previous_fare", "previous")).alias("now"))
    return last.where("now.fare < now.previous_fare").select(
        *TRIP_KEY,
        F.col("fetched").alias("data_get_time"),
        "now.fare",
        "now.previous_fare",
        F.col("now.previous").alias("previous_get_time"),
    )
