"""Document quality from text evidence and from the record of the site it came from.

A small classifier turns the shape of a text (shares of letters, marks, digits,
line and word lengths) into evidence for or against good quality.  Sites form a
hierarchy: a host, and a path below it.  One grouped pass sums the classifier's
probabilities over every document of each path.  A path's rate shrinks toward
its host's, and a host's toward the global rate, by a beta prior whose strength
is estimated from how much the rates differ (empirical Bayes); a site with few
documents so keeps close to its parent.  A document's posterior adds its own
evidence to the odds of its path.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.char_kernel import logistic
from fareflow.llm.tables import boxed, labelled_sample, slices, with_scores, written
from fareflow.llm.wordhash import WHITESPACE, byte_values, words_of
from fareflow.sources.tables import read_table

#: Labelled texts of each class that fit the classifier at most.
SAMPLE_PER_CLASS = 4_000
THRESHOLD = 0.5
LEVELS = ("source", "lang")

KINDS = ["letter", "capital", "digit", "space", "line end", "full stop or comma", "other mark", "beyond ASCII"]
#: Characters that a text's shares are diluted by, so that a few words prove little.
SMOOTHING = 64
_WORDS = byte_values(WHITESPACE)


def _byte_kinds() -> np.ndarray:
    kind = np.full(256, 6, dtype=np.int64)
    kind[97:123], kind[65:91], kind[48:58], kind[[9, 11, 12, 32]], kind[[10, 13]] = 0, 1, 2, 3, 4
    kind[[44, 46]], kind[128:] = 5, 7
    return kind


def text_shape(texts: list[str]) -> np.ndarray:
    """What the classifier sees of every text: the shares of each pair of neighbouring character kinds,
    the length on a log scale, and the share of words that repeat the word before."""
    n = len(KINDS)
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(r) for r in raw])
    kind = _byte_kinds()[np.frombuffer(b"".join(r + b"\n" for r in raw), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(raw)), sizes + 1)[:-1] if len(kind) else np.empty(0, dtype=np.int64)
    pairs = np.bincount(owner * n * n + kind[:-1] * n + kind[1:], minlength=len(raw) * n * n).reshape(len(raw), n * n)
    hashes, bounds, _, _ = words_of(texts, _WORDS)
    again = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])[: len(hashes)] if len(hashes) else np.zeros(1)
    last = np.maximum(bounds[1:] - 1, bounds[:-1])
    echoes = np.where(np.diff(bounds) > 1, again[np.minimum(last, len(again) - 1)] - again[np.minimum(bounds[:-1], len(again) - 1)], 0)
    return np.column_stack(
        [np.sqrt(pairs / (sizes + SMOOTHING)[:, None]), np.log1p(sizes) / 10, echoes / (np.diff(bounds) + SMOOTHING / 8)]
    )


@dataclass(frozen=True)
class QualityModel:
    """The text classifier: standardised shape, weights, and the share of good texts it assumes."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    share: float

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Log likelihood ratio of good against poor quality, free of the share of good texts."""
        z = (text_shape(texts) - self.centre) / self.scale
        return np.clip(z @ self.weights[:-1] + self.weights[-1], -12, 12)[:, None]


def fit(texts: list[str], y: np.ndarray, share: float) -> QualityModel:
    """A classifier from labelled texts, both classes weighing the same."""
    share = min(max(share, 0.01), 0.99)
    if not len(y):
        width = len(KINDS) ** 2 + 2
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5)
    x = np.concatenate([text_shape(texts[lo:hi]) for lo, hi in slices([len(t) for t in texts], 1_000_000)])
    centre, scale = x.mean(0), x.std(0) + 1e-3
    if len(set(y)) < 2:
        return QualityModel(centre, scale, np.zeros(x.shape[1] + 1), share)
    weight = np.where(y == 1, 0.5 / (y == 1).mean(), 0.5 / (y == 0).mean())
    return QualityModel(centre, scale, logistic((x - centre) / scale, y, weight, ridge=1.0), share)


def train_on(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """A classifier from at most ``per_class`` labelled documents of each class."""
    rows, share = labelled_sample(docs, labels, "quality", per_class)
    return fit(rows["text"].tolist(), rows["y"].to_numpy(dtype=int), share)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_rates(evidence: DataFrame, host: str, path: str, share: float) -> DataFrame:
    """The shrunk rate of good documents of every (host, path), from ``evidence`` of all documents.

    Sums combine before the shuffle, so a host with a third of all documents
    sends one row from each task.
    """
    p = 1 / (1 + F.exp(-(F.col("evidence") + F.lit(float(np.log(share / (1 - share)))))))
    paths = written(
        evidence.groupBy(F.col(host).alias("host"), F.col(path).alias("path")).agg(F.sum(p).alias("good"), F.count("*").alias("n")),
        "sites",
    )
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    total = hosts.agg(F.sum("host_good") / F.sum("host_n")).first()[0]
    total = min(max(share if total is None else total, 1e-3), 1 - 1e-3)
    host_prior = _strength(hosts.select((F.col("host_good") / F.col("host_n")).alias("rate"), F.lit(total).alias("parent"), F.col("host_n").alias("n")))
    hosts = hosts.select("host", ((F.col("host_good") + host_prior * total) / (F.col("host_n") + host_prior)).alias("host_rate"))
    both = paths.join(hosts, paths["host"].eqNullSafe(hosts["host"])).drop(hosts["host"])
    path_prior = _strength(both.select((F.col("good") / F.col("n")).alias("rate"), F.col("host_rate").alias("parent"), "n"))
    rate = (F.col("good") + path_prior * F.col("host_rate")) / (F.col("n") + path_prior)
    return written(both.select("host", "path", "n", "host_rate", rate.alias("site_rate")), "site-rates")


def _strength(rates: DataFrame, least: float = 10.0, most: float = 10_000.0) -> float:
    """How many documents a parent's rate counts for, by the method of moments.

    Rates that differ no more than chance gives get the strongest prior.
    """
    parent, gap = F.col("parent"), (F.col("rate") - F.col("parent")) ** 2
    noise = parent * (1 - parent) / F.col("n")
    row = rates.agg(F.sum(F.col("n") * (gap - noise)) / F.sum("n"), F.sum(F.col("n") * parent * (1 - parent)) / F.sum("n")).first()
    if row[0] is None or row[0] <= 0:
        return most
    return float(min(max(row[1] / row[0] - 1, least), most))


def with_quality(docs: DataFrame, model: QualityModel, levels: tuple[str, str] = LEVELS) -> DataFrame:
    """``docs`` with ``evidence``, ``site_rate`` and the posterior ``quality`` (0 to 1).

    Null texts count as empty; a null host or path is a site of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    host, path = levels
    seen = with_scores(docs, "text", ["evidence"], lambda texts: shared.value.evidence(texts))
    rates = site_rates(seen.select(host, path, "evidence"), host, path, model.share).select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), "site_rate"
    )
    at = seen[host].eqNullSafe(rates["_host"]) & seen[path].eqNullSafe(rates["_path"])
    odds = F.col("evidence") + _logit(F.least(F.greatest("site_rate", F.lit(1e-3)), F.lit(1 - 1e-3)))
    return seen.drop("site_rate", "quality").join(rates, at, "left").drop("_host", "_path").withColumn("quality", 1 / (1 + F.exp(-odds)))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text evidence, its site's rate, the posterior quality, and whether it would be kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", *LEVELS)
    model = train_on(docs, read_table(spark, sf_dir, "labels"))
    return with_quality(docs, model).select(
        "doc_id", *LEVELS, "evidence", "site_rate", "quality", (F.col("quality") >= THRESHOLD).alias("kept")
    )


def without_poor(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those whose posterior quality is below ``threshold``, all columns as they were."""
    kept = boxed(docs, "doc_id", "text", *LEVELS)
    return with_quality(kept, train_on(docs, labels)).where(F.col("quality") >= threshold).select("row.*")
