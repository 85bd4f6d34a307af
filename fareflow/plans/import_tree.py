"""Import of the snapshot file tree into a typed, partitioned offer store.

Both tables are written file by file: a file that is imported again replaces its
own rows, so an import may be repeated or restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions import stored_price
from fareflow.operators.grid import DEFAULT_SNAPSHOT_ROOT
from fareflow.schema import OFFER_SCHEMA
from fareflow.session import work_dir
from fareflow.sinks import store
from fareflow.sinks.fs import remove_own
from fareflow.sources import snapshot_tree as tree

#: Fields without which the store cannot hold a record.
REQUIRED = ["departure_city", "arrival_city", "flight_date", "fetch_date", "data_get_time"]
IMPORTED_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("row_pos", T.IntegerType())]
    + [f for f in OFFER_SCHEMA.fields if f.name != "offer_id"]
)
REJECTED_SCHEMA = "source_file string, row_pos int, missing array<string>, folder_date string"


def typed_records(loaded: DataFrame) -> DataFrame:
    """Loaded records with the types of the offer store.

    The dates are those of the folders.  A value that does not fit its type
    becomes NULL.
    """
    time = F.col("data_get_time")
    said = F.lower("arrival_next_day")
    typed = {
        "price": stored_price(F.col("price")),
        "arrival_next_day": F.when(said == "true", True).when(said == "false", False),
        "data_get_time": F.when(
            time.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"), time.try_cast("timestamp_ntz")
        ),
        "flight_date": tree.folder_as_date("folder_date"),
        "fetch_date": tree.folder_as_date("fetch_folder"),
        "item_pos": F.col("row_pos") - 1,
    }
    return loaded.withColumns(typed).select(*IMPORTED_SCHEMA.names, "folder_date")


def import_tree(files: DataFrame, target: str, quarantine: str, root: str = DEFAULT_SNAPSHOT_ROOT) -> None:
    """Write the records of ``files`` to the offer store ``target``, and those it cannot hold to ``quarantine``.

    A rejected record is listed with its file, its row and its missing fields.
    The files are parsed once.
    """
    spark = files.sparkSession
    parsed = work_dir(spark, "import-parsed")
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]), lambda name: name.isNotNull())
    typed_records(tree.load_tree(files, root)).withColumn("missing", missing).write.parquet(parsed)
    rows = spark.read.parquet(parsed)
    complete = F.size("missing") == 0
    store.upsert(rows.where(complete).select(*IMPORTED_SCHEMA.names), target, key=["source_file"])
    rejected = rows.where(~complete).select("source_file", "row_pos", "missing", "folder_date")
    store.upsert(rejected, quarantine, key=["source_file"], partitions=["folder_date"])
    remove_own(spark, parsed)
