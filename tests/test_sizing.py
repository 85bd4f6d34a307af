"""Python stages get even tasks and small batches, however a table is stored."""

from pyspark.sql import functions as F

from fareflow.operators.sizing import spread
from fareflow.sources import pages as P


def test_rows_in_one_large_partition_reach_every_task(spark):
    cores = spark.sparkContext.defaultParallelism
    lopsided = spark.range(4000).repartition(2 * cores, F.lit(1))
    sizes = spread(lopsided, "id").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= 2 * cores
    assert max(r["count"] for r in sizes) < 1000


def test_python_gets_few_pages_at_a_time(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "10000")
    try:
        P.parse_pages(spark.createDataFrame([(1, "<p>")], "page_id long, html string"))
        assert int(spark.conf.get(name)) <= 512
    finally:
        spark.conf.set(name, before)
