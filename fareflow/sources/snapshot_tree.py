"""Reader of the snapshot CSV tree ``<root>/<flight date>/<fetch day>/<origin>-<destination>.csv``.

Files arrive as rows shaped like Spark's ``binaryFile`` source (``path``,
``content``).  Paths are filtered in the JVM; decoding and CSV parsing run in
one ``mapInPandas`` pass with no shuffle, one file per row, so a task never
holds more than its batch of files.  Columns are bound by header name, so
reordered headers and missing columns read correctly.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions import rank_price
from fareflow.operators.grid import DEFAULT_SNAPSHOT_ROOT
from fareflow.operators.sizing import spread
from fareflow.schema import FILE_AUDIT_SCHEMA, HEADER_TO_FIELD, LOADED_SCHEMA, OFFER_FIELDS

# Values read back as missing, besides the empty string.
NA_TOKENS = frozenset(["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"])
UTF8_BOM = b"\xef\xbb\xbf"

ENCODING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("has_bom", T.BooleanType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("folder_date", T.StringType()),
        T.StructField("fetch_folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)


def path_pattern(root: str = DEFAULT_SNAPSHOT_ROOT) -> str:
    """Regex of in-scope paths: a date-like first folder, any second folder, ``.csv`` at that depth."""
    return "^" + re.escape(root.rstrip("/")) + "/([0-9]{4}-[0-9]{2}-[0-9]{2}[^/]*)/([^/]+)/([^/]*\\.csv)$"


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """List and read a snapshot tree from storage with the ``binaryFile`` source.

    Only date-like first folders are globbed, so other folders are never
    listed.  Columns: ``path``, ``modified_at``, ``length``, ``content``.
    """
    glob = root.rstrip("/") + "/[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]*/*/*.csv"
    files = spark.read.format("binaryFile").load(glob)
    return files.select("path", F.col("modificationTime").alias("modified_at"), "length", "content")


def scan_tree(files: DataFrame, root: str = DEFAULT_SNAPSHOT_ROOT) -> DataFrame:
    """In-scope files with their folder names: ``path, folder_date, fetch_folder, file_name`` (+ other columns)."""
    pattern = path_pattern(root)
    in_scope = files.filter(F.col("path").rlike(pattern))
    return in_scope.withColumns(
        {
            "folder_date": F.regexp_extract("path", pattern, 1),
            "fetch_folder": F.regexp_extract("path", pattern, 2),
            "file_name": F.regexp_extract("path", pattern, 3),
        }
    )


def decode(content: bytes | None) -> tuple[str | None, str | None, bool]:
    """``(text, encoding, has_bom)``: UTF-8 with an optional BOM, else GBK, else unreadable."""
    if content is None:
        return None, None, False
    content = bytes(content)
    has_bom = content.startswith(UTF8_BOM)
    if not content:
        return None, None, False
    try:
        return content.decode("utf-8-sig"), "utf-8", has_bom
    except UnicodeDecodeError:
        pass
    try:
        return content.decode("gbk"), "gbk", has_bom
    except UnicodeDecodeError:
        return None, None, has_bom


def parse_records(text: str) -> list[list[str]]:
    """CSV records (commas, double-quote quoting, quoted newlines kept), blank lines skipped.

    A field may be as long as its file.
    """
    csv.field_size_limit(max(len(text) + 1, csv.field_size_limit()))
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def file_rows(path: str, folder_date: str, fetch_folder: str, content) -> tuple[list[dict], dict]:
    """Loaded rows and the audit row of one file."""
    text, encoding, _ = decode(content)
    if text is None:
        return [], {"path": path, "status": "error", "n_rows": 0}
    try:
        records = parse_records(text)
    except csv.Error:
        return [], {"path": path, "status": "error", "n_rows": 0}
    if not records:
        return [], {"path": path, "status": "error", "n_rows": 0}
    header, data = records[0], records[1:]
    if not data:
        return [], {"path": path, "status": "empty", "n_rows": 0}
    index: dict[str, int] = {}
    for i, name in enumerate(header):
        field = HEADER_TO_FIELD.get(name)
        if field is not None and field not in index:
            index[field] = i
    rows = []
    for pos, record in enumerate(data, start=1):
        row = {
            "source_file": path,
            "row_pos": pos,
            "folder_date": folder_date,
            "fetch_folder": fetch_folder,
            "encoding": encoding,
        }
        for field in OFFER_FIELDS:
            i = index.get(field)
            value = record[i] if i is not None and i < len(record) else None
            row[field] = None if value is None or value in NA_TOKENS else value
        rows.append(row)
    return rows, {"path": path, "status": "ok", "n_rows": len(data)}


# Rows passed on at a time, so that memory doesn't depend on how many files a task gets.
ROWS_AT_ONCE = 5000


def _frames(rows: Iterator[dict], columns: list[str]) -> Iterator[pd.DataFrame]:
    while part := list(islice(rows, ROWS_AT_ONCE)):
        frame = pd.DataFrame(part, columns=columns, dtype=object)
        frame["row_pos"] = frame["row_pos"].astype("int32")
        yield frame


def _loaded_batches(batches):
    files = (file for pdf in batches for file in zip(pdf["path"], pdf["folder_date"], pdf["fetch_folder"], pdf["content"]))
    rows = (row for file in files for row in file_rows(*file)[0])
    return _frames(rows, LOADED_SCHEMA.names)


def _files_and_records(batches):
    def rows():
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                records, audit = file_rows(path, "", "", content)
                yield {"source_file": path, "row_pos": 0, "audit": audit["status"]}
                yield from records

    return _frames(rows(), [*LOADED_SCHEMA.names, "audit"])


def _audit_batches(batches):
    for pdf in batches:
        out = [
            file_rows(path, "", "", content)[1]
            for path, content in zip(pdf["path"], pdf["content"])
        ]
        frame = pd.DataFrame(out, columns=["path", "status", "n_rows"])
        frame["n_rows"] = frame["n_rows"].astype("int64")
        yield frame


def _encoding_batches(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            text, encoding, has_bom = decode(content)
            out.append({"path": path, "encoding": encoding, "has_bom": has_bom,
                        "n_chars": None if text is None else len(text)})
        frame = pd.DataFrame(out, columns=["path", "encoding", "has_bom", "n_chars"])
        frame["n_chars"] = frame["n_chars"].astype("Int64")
        yield frame


def load_tree(files: DataFrame, root: str = DEFAULT_SNAPSHOT_ROOT) -> DataFrame:
    """One row per data record of every readable in-scope file, with file lineage.

    Header-only and unreadable files give no rows; an unreadable file never
    stops the scan, and no readable file gives an empty table with the schema.
    """
    scanned = scan_tree(files.select("path", "content"), root).select("path", "folder_date", "fetch_folder", "content")
    return spread(scanned, "path").mapInPandas(_loaded_batches, LOADED_SCHEMA)


def files_and_records(files: DataFrame, root: str = DEFAULT_SNAPSHOT_ROOT) -> DataFrame:
    """The records of :func:`load_tree` with one row more for every file, which alone has its status in ``audit``.

    For jobs that need both, so that each file is decoded once.
    """
    scanned = scan_tree(files.select("path", "content"), root).select("path", "content")
    schema = T.StructType([*LOADED_SCHEMA.fields, T.StructField("audit", T.StringType())])
    return spread(scanned, "path").mapInPandas(_files_and_records, schema)


def audit_tree(files: DataFrame, root: str = DEFAULT_SNAPSHOT_ROOT) -> DataFrame:
    """One audit row per in-scope file: ``ok`` with rows, ``empty`` header only, or ``error``."""
    scanned = scan_tree(files.select("path", "content"), root).select("path", "content")
    return spread(scanned, "path").mapInPandas(_audit_batches, FILE_AUDIT_SCHEMA)


def decode_report(files: DataFrame, root: str = DEFAULT_SNAPSHOT_ROOT) -> DataFrame:
    """Per in-scope file: which encoding decoded it, BOM presence and decoded length."""
    scanned = scan_tree(files.select("path", "content"), root).select("path", "content")
    return spread(scanned, "path").mapInPandas(_encoding_batches, ENCODING_SCHEMA)


def folder_as_date(name) -> F.Column:
    """A folder name read as a date, NULL unless the whole name is a valid ``YYYY-MM-DD``."""
    name = F.col(name) if isinstance(name, str) else name
    return F.when(name.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(name, "yyyy-MM-dd"))


def with_lineage_dates(loaded: DataFrame) -> DataFrame:
    """Add ``lineage_flight_date`` and ``lineage_fetch_date`` read from the folder names."""
    return loaded.withColumn("lineage_flight_date", folder_as_date("folder_date")).withColumn(
        "lineage_fetch_date", folder_as_date("fetch_folder")
    )


def with_rank_price(loaded: DataFrame) -> DataFrame:
    """Add ``price_num``, the ranking integer of the stored price text."""
    return loaded.withColumn("price_num", rank_price(F.col("price")))
