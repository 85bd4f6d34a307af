"""Distributed row numbering against a plain sort in Python.

The rows are made up for the test: one group holds half of them, some group
keys and order values are NULL, and the data spans many partitions.
"""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.operators.numbering import number_rows

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("grp", T.StringType()),
        T.StructField("price", T.LongType()),
    ]
)


def made_up_rows(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        grp = "hot" if i % 2 == 0 else rnd.choice(["a", "b", "c", None])
        price = None if rnd.random() < 0.1 else rnd.randint(0, 50)
        rows.append((i, grp, price))
    return rows


def expected(rows, grouped: bool):
    def key(r):
        return (r[2] is None, r[2] if r[2] is not None else 0, r[0])

    groups = {}
    for r in rows:
        groups.setdefault(r[1] if grouped else "", []).append(r)
    out = {}
    for members in groups.values():
        for pos, r in enumerate(sorted(members, key=key), start=1):
            out[r[0]] = pos
    return out


@pytest.mark.parametrize("grouped", [False, True])
@pytest.mark.parametrize("seed", [1, 2])
def test_matches_plain_sort(spark, grouped, seed):
    rows = made_up_rows(3000, seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    numbered = number_rows(
        df,
        [F.col("price").asc_nulls_last(), F.col("id")],
        group=["grp"] if grouped else [],
        name="pos",
        num_partitions=5,
    )
    got = {r.id: r.pos for r in numbered.select("id", "pos").collect()}
    assert got == expected(rows, grouped)


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert number_rows(df, ["id"], name="pos").count() == 0
