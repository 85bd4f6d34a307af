"""The corpus pipeline over stored documents with made-up additions: what goes, what stays, and which columns."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fareflow.llm import tables
from fareflow.session import ensure_checkpoint_dir

EXTRA = ["a.b", "_scored", "scored", "score", "_toxicity", "quality", "row", "digest", "component_id"]


@pytest.fixture(scope="module")
def stages(spark, sf0001):
    """The documents before the first stage and after each one but the last, and the packed pieces."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    plain = [" ".join(f"{word}{i}" for i in range(60)) for word in ("river", "garden", "window")]
    near = plain[0].replace("river30", "harbour")
    rows = [(10**6, plain[0]), (10**6 + 1, plain[0] + "  "), (10**6 + 2, near), (10**6 + 3, plain[1]), (10**6 + 3, plain[2]), (10**6 + 3, plain[2])]
    own = spark.createDataFrame([(i, t, "en", "src1", len(t)) for i, t in rows], docs.schema)
    docs = docs.union(own).withColumns({c: F.concat(F.lit(c), "doc_id") for c in EXTRA})
    out = [tables.written(docs, "test-documents")]
    for name, stage in corpus_pipeline.STAGES:
        out.append(tables.written(stage(spark, out[-1], sf0001), "test-stage"))
    return out


def test_stages_only_remove_rows(stages):
    for before, after in zip(stages[:-2], stages[1:-1]):
        assert after.columns == before.columns
        assert after.select("doc_id", "text", "`a.b`", "score", "row").exceptAll(before.select("doc_id", "text", "`a.b`", "score", "row")).count() == 0
        assert 0.5 * before.count() < after.count() <= before.count()


def test_copies_go_and_different_texts_under_one_id_stay(stages):
    exact, near = ([r for r in stages[k].where("doc_id >= 1000000").collect()] for k in (3, 4))
    assert Counter(r["doc_id"] - 10**6 for r in exact) == {1: 1, 2: 1, 3: 2}  # the longer of two equal texts stays
    assert Counter(r["doc_id"] - 10**6 for r in near) == {1: 1, 3: 2}


def test_every_kept_document_is_packed(stages):
    kept = {r["doc_id"] for r in stages[-2].select("doc_id").collect()}
    assert {r["doc_id"] for r in stages[-1].select("doc_id").collect()} == kept


def test_passing_tables_go_and_kept_ones_stay(spark):
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:")) / "fareflow"
    folder.mkdir(exist_ok=True)
    before = set(folder.iterdir())
    with tables.passing_tables(spark):
        passing = tables.written(spark.range(5), "passing")
        result = tables.written(passing.where("id > 1"), "result", keep=True)
    assert [path.name.split("-")[0] for path in set(folder.iterdir()) - before] == ["result"]
    assert result.count() == 3


def test_labels_of_absent_documents_take_no_place(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(6)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(5_000)], "doc_id long, toxic int")
    rows, share = tables.labelled_sample(docs, labels, "toxic", per_class=2)
    assert Counter(rows["y"]) == {0: 2, 1: 2} and share == 0.5
    rows, _ = tables.labelled_sample(docs, labels, "toxic", per_class=3, most_chars=12)
    assert Counter(rows["y"]) == {0: 2, 1: 2}
