"""Toxicity scores from a subsequence string-kernel machine.

The machine (:mod:`fareflow.llm.char_kernel`) is trained on the driver, on a
bounded sample of labelled texts; its weight table is then applied to every
whole text in one pass without a shuffle.  A text's score follows from its most
insulting windows, so one insult in a long text is not averaged away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import char_kernel
from fareflow.llm.tables import boxed, labelled_sample, slices, with_scores
from fareflow.sources.tables import read_table

#: Labelled texts of each class that the machine and its calibration see at most.
SAMPLE_PER_CLASS = 4_000
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of all subsequences, and the calibration from window values to a probability."""

    weights: np.ndarray
    slope: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic; a text without words gets that of its empty window."""
        z = _evidence(char_kernel.best_windows(texts, self.weights)) @ self.slope[:-1] + self.slope[-1]
        return (1 / (1 + np.exp(-np.clip(z, -40, 40))))[:, None]


def _evidence(best: np.ndarray) -> np.ndarray:
    return np.clip(best, -3, 3)


def fit(texts: list[str], y: np.ndarray, share: float) -> ToxicityModel:
    """A model from labelled texts; ``share`` is the part of toxic texts in the corpus.

    Every third text is kept from the machine and calibrates its values.
    """
    y = np.asarray(y)
    apart = np.arange(len(y)) % 3 == 0
    if len(set(y[~apart])) < 2 or len(set(y[apart])) < 2:  # nothing to tell apart: the share is the score
        share = min(max(share, 1e-3), 1 - 1e-3)
        return ToxicityModel(np.zeros(1 << 20, dtype=np.float32), np.array([0, 0, np.log(share / (1 - share))]))
    weights = char_kernel.train([t for t, a in zip(texts, apart, strict=True) if not a], y[~apart])
    rest = [t for t, a in zip(texts, apart, strict=True) if a]
    best = [char_kernel.best_windows(rest[lo:hi], weights) for lo, hi in slices([len(t) for t in rest], 1_000_000)]
    best = _evidence(np.concatenate(best))
    held = y[apart]
    weight = np.where(held == 1, share / max(held.mean(), 1e-9), (1 - share) / max(1 - held.mean(), 1e-9))
    return ToxicityModel(weights, char_kernel.logistic(best, held, weight, ridge=0.1))


def train_on(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """A model from at most ``per_class`` labelled documents of each class."""
    rows, share = labelled_sample(docs, labels, "toxic", per_class)
    return fit(rows["text"].tolist(), rows["y"].to_numpy(dtype=int), share)


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability ``name`` that the text is toxic; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_scores(docs, "text", [name], lambda texts: shared.value.score(texts))


def is_held_out() -> "F.Column":
    """Whether a document is kept from training: a third of all ids by their checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score; no label of a held-out document is used in training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_on(docs, read_table(spark, sf_dir, "labels").where(~is_held_out()))
    return with_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(is_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, all columns as they were."""
    scored = with_toxicity(boxed(docs, "text"), train_on(docs, labels))
    return scored.where(F.col("score") < threshold).select("row.*")
