"""Documents as SentencePiece ids, encoded on the executors (see :mod:`fareflow.llm.pieces`)."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.pieces import SPACE, Encoder, load
from fareflow.llm.tables import slices, with_small_batches
from fareflow.sources.tables import read_table

MODEL = "piece_bpe_32k.model"


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """One encoder for each Python worker; it keeps the words it knows between tasks."""
    return Encoder(load(model))


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the byte-pair model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def with_pieces(docs: DataFrame, model: bytes, batch_chars: int = 2_000_000) -> DataFrame:
    """doc_id, ``pieces`` (ids), ``n_pieces`` and ``restored``: whether the ids decode to the text again.

    Null and empty texts have no pieces.  The space mark U+2581 in a text counts
    as a space, as the model can't tell them apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        own = _encoder(shared.value)
        for batch in batches:
            texts = ["" if t is None else t for t in batch["text"]]
            for lo, hi in slices([len(t) for t in texts], batch_chars):
                ids = own.encode(texts[lo:hi])
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[lo:hi].astype("Int64").to_numpy(),
                        "pieces": ids,
                        "n_pieces": np.array([len(i) for i in ids], dtype=np.int64),
                        "restored": [own.decode(i) == t.replace(SPACE, " ") for i, t in zip(ids, texts[lo:hi], strict=True)],
                    }
                ).astype({"doc_id": "Int64"})

    return with_small_batches(docs, 3_000).select("doc_id", "text").mapInPandas(encode, "doc_id long, pieces array<int>, n_pieces long, restored boolean")


def from_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text of ``encoded`` (doc_id, pieces); null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(pieces: pd.Series) -> pd.Series:
        own = _encoder(shared.value)
        return pd.Series([None if p is None else own.decode(np.asarray(p, dtype=np.int64)) for p in pieces], dtype=object)

    return encoded.select("doc_id", decode("pieces").alias("text"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every whole document as piece ids, with a check that they decode to it."""
    return with_pieces(read_table(spark, sf_dir, "documents"), read_model())
