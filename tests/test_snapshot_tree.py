"""The snapshot tree reader: scope, encodings, header binding, audit and lineage.

The small trees here are made up for the test; the last test checks the
reader against a plain per-file decode of the stored ``snapshot_files``.
"""

import csv
import datetime as dt
import io
import os
import re
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.plans import resume_load, tree_queries
from fareflow.schema import OFFER_FIELDS, SNAPSHOT_HEADERS
from fareflow.sources import snapshot_tree as tree
from tests.conftest import data_dir

ROOT = "file:/snapshots"
FILES_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())])
HEADER = {name: header for name, header in SNAPSHOT_HEADERS}


def csv_bytes(fields, rows, encoding="utf-8", bom=False):
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow([HEADER[f] for f in fields])
    writer.writerows(rows)
    data = buf.getvalue().encode(encoding)
    return (b"\xef\xbb\xbf" + data) if bom else data


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        # UTF-8 with BOM, a quoted comma in the price and an empty terminal.
        (
            f"{ROOT}/2026-04-06/2026-03-26/北京-上海.csv",
            csv_bytes(
                ["flight_no", "departure_city", "arrival_city", "departure_time", "price", "departure_terminal"],
                [["MU5101", "北京", "上海", "08:00", "1,280", ""], ["CA1501", "北京", "上海", "15:30", "NaN", "T3"]],
                bom=True,
            ),
        ),
        # GBK with the columns in another order and no price column.
        (
            f"{ROOT}/2026-04-06/2026-03-27/广州-成都.csv",
            csv_bytes(["departure_time", "flight_no", "transit_city"], [["9:05", "CZ3401", "转上海"]], encoding="gbk"),
        ),
        # A header with no data rows.
        (f"{ROOT}/2026-04-07/2026-03-26/深圳-西安.csv", csv_bytes(["flight_no", "price"], [])),
        # Bytes that are neither UTF-8 nor GBK.
        (f"{ROOT}/2026-04-07/2026-03-26/bad.csv", b"\x81\x20\xff\xfe\x80"),
        # A date-prefixed folder is in scope; its flight date does not parse.
        (f"{ROOT}/2026-04-08_old/x/杭州-重庆.csv", csv_bytes(["flight_no"], [["HU7001"]])),
        # Out of scope: wrong depth, non-date folder, not a CSV.
        (f"{ROOT}/2026-04-06/top.csv", csv_bytes(["flight_no"], [["X1"]])),
        (f"{ROOT}/2026-04-06/a/b/deep.csv", csv_bytes(["flight_no"], [["X2"]])),
        (f"{ROOT}/archive/2026-03-26/a.csv", csv_bytes(["flight_no"], [["X3"]])),
        (f"{ROOT}/2026-04-06/2026-03-26/notes.txt", b"flight_no\nX4\n"),
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


IN_SCOPE = {
    f"{ROOT}/2026-04-06/2026-03-26/北京-上海.csv",
    f"{ROOT}/2026-04-06/2026-03-27/广州-成都.csv",
    f"{ROOT}/2026-04-07/2026-03-26/深圳-西安.csv",
    f"{ROOT}/2026-04-07/2026-03-26/bad.csv",
    f"{ROOT}/2026-04-08_old/x/杭州-重庆.csv",
}


def test_scope(files):
    scanned = tree.scan_tree(files, ROOT).collect()
    assert {r.path for r in scanned} == IN_SCOPE
    by_path = {r.path: r for r in scanned}
    old = by_path[f"{ROOT}/2026-04-08_old/x/杭州-重庆.csv"]
    assert (old.folder_date, old.fetch_folder, old.file_name) == ("2026-04-08_old", "x", "杭州-重庆.csv")


def test_encodings(files):
    got = {r.path.rsplit("/", 1)[1]: (r.encoding, r.has_bom) for r in tree.decode_report(files, ROOT).collect()}
    assert got == {
        "北京-上海.csv": ("utf-8", True),
        "广州-成都.csv": ("gbk", False),
        "深圳-西安.csv": ("utf-8", False),
        "bad.csv": (None, False),
        "杭州-重庆.csv": ("utf-8", False),
    }


def test_audit(files):
    got = {r.path.rsplit("/", 1)[1]: (r.status, r.n_rows) for r in tree.audit_tree(files, ROOT).collect()}
    assert got == {
        "北京-上海.csv": ("ok", 2),
        "广州-成都.csv": ("ok", 1),
        "深圳-西安.csv": ("empty", 0),
        "bad.csv": ("error", 0),
        "杭州-重庆.csv": ("ok", 1),
    }


def test_load_binds_by_header(files):
    rows = {(r.source_file.rsplit("/", 1)[1], r.row_pos): r for r in tree.load_tree(files, ROOT).collect()}
    assert set(rows) == {("北京-上海.csv", 1), ("北京-上海.csv", 2), ("广州-成都.csv", 1), ("杭州-重庆.csv", 1)}
    first = rows[("北京-上海.csv", 1)]
    assert (first.flight_no, first.price, first.departure_terminal) == ("MU5101", "1,280", None)
    assert rows[("北京-上海.csv", 2)].price is None
    gbk = rows[("广州-成都.csv", 1)]
    assert (gbk.flight_no, gbk.departure_time, gbk.transit_city, gbk.price) == ("CZ3401", "9:05", "转上海", None)
    assert gbk.encoding == "gbk"


def test_lineage_and_rank_price(files):
    loaded = tree.with_rank_price(tree.with_lineage_dates(tree.load_tree(files, ROOT)))
    got = {(r.source_file.rsplit("/", 1)[1], r.row_pos): r for r in loaded.collect()}
    first = got[("北京-上海.csv", 1)]
    assert str(first.lineage_flight_date) == "2026-04-06" and str(first.lineage_fetch_date) == "2026-03-26"
    assert first.price_num == 1280
    assert got[("北京-上海.csv", 2)].price_num == 999999
    assert got[("杭州-重庆.csv", 1)].lineage_flight_date is None


def test_empty_tree_keeps_schema(spark):
    empty = spark.createDataFrame([], FILES_SCHEMA)
    loaded = tree.load_tree(empty, ROOT)
    assert loaded.count() == 0
    assert loaded.schema == tree.LOADED_SCHEMA


def _plain_decode(content: bytes):
    for encoding in ("utf-8-sig", "gbk"):
        try:
            return content.decode(encoding)
        except UnicodeDecodeError:
            continue
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_row_counts_match_plain_decode(spark, scale):
    root = os.path.join(data_dir(), scale)
    table = pq.read_table(os.path.join(root, "snapshot_files.parquet"), columns=["path", "content"]).to_pylist()
    pattern = tree.path_pattern()
    want = Counter()
    for row in table:
        if not re.match(pattern, row["path"]):
            continue
        text = _plain_decode(bytes(row["content"]))
        if text is None:
            continue
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if len(records) > 1:
            want[row["path"]] = len(records) - 1
    files = spark.read.parquet(os.path.join(root, "snapshot_files.parquet"))
    got = Counter({r.source_file: r.n for r in tree.load_tree(files).groupBy("source_file").count()
                  .withColumnRenamed("count", "n").collect()})
    assert got == want


def test_a_batched_load_opens_every_file_once(spark, tmp_path):
    opened = spark.sparkContext.accumulator(0)

    def content(path: str) -> bytes:
        opened.add(1)
        return csv_bytes(["flight_no"], [[path[-5]]])

    paths = [(f"{ROOT}/2026-04-06/2026-03-2{i}/a-b.csv", i) for i in range(9)]
    files = spark.createDataFrame(paths, "path string, modified_at int")
    files = files.withColumn("content", F.udf(content, "binary")("path"))
    assert resume_load.load_in_batches(spark, files, str(tmp_path), batch_files=2, root=ROOT) == 5
    assert opened.value == 9 and resume_load.read_loaded(spark, str(tmp_path)).count() == 9


def test_records_are_passed_on_a_few_files_at_a_time():
    content = csv_bytes(["flight_no"], [["MU1"]] * 1000)
    files = pd.DataFrame([(f"{i}.csv", "", "", content) for i in range(12)], columns=["path", "folder_date", "fetch_folder", "content"])
    for read in (tree._loaded_batches, tree._files_and_records):
        sizes = [len(frame) for frame in read(iter([files]))]
        assert max(sizes) <= tree.ROWS_AT_ONCE and sum(sizes) >= 12_000


def test_a_long_batched_load_commits_several_batches_at_once(spark, tmp_path):
    paths = [(f"{ROOT}/2026-04-06/2026-03-26/{i}-b.csv", i, csv_bytes(["flight_no"], [[str(i)]])) for i in range(45)]
    files = spark.createDataFrame(paths, "path string, modified_at int, content binary")
    assert resume_load.load_in_batches(spark, files, str(tmp_path), batch_files=2, max_batches=1, root=ROOT) == 1
    assert sorted(r.flight_no for r in resume_load.read_loaded(spark, str(tmp_path)).collect()) == ["0", "1"]
    assert resume_load.load_in_batches(spark, files, str(tmp_path), batch_files=2, root=ROOT) == 22
    assert len(list((tmp_path / "ledger").glob("chunk=*"))) <= 1 + resume_load.MOST_CHUNKS
    assert sorted(int(r.flight_no) for r in resume_load.read_loaded(spark, str(tmp_path)).collect()) == list(range(45))
    assert resume_load.read_audit(spark, str(tmp_path)).count() == 45


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_union_holds_both_sides_as_text(spark, scale):
    root = os.path.join(data_dir(), scale)

    def text(value):
        if isinstance(value, dt.datetime):
            return value.strftime("%Y-%m-%d %H:%M:%S")
        return None if value is None else str(value)

    offers = pq.read_table(f"{root}/offers.parquet").to_pylist()
    want = Counter(("offers", o["offer_id"], None, None, *[text(o[f]) for f in OFFER_FIELDS]) for o in offers)
    loaded = tree_queries.load_snapshot_tree(spark, root).collect()
    want += Counter(("files", None, r["source_file"], r["row_pos"], *[r[f] for f in OFFER_FIELDS]) for r in loaded)
    got = tree_queries.union_snapshots(spark, root)
    assert Counter(tuple(r) for r in got.select("source", "offer_id", "source_file", "row_pos", *OFFER_FIELDS).collect()) == want
