"""Best-fit packing of documents into training sequences that keep sources and duplicates apart.

A sequence holds ``capacity`` bytes.  It holds at most ``per_source`` documents of
one source and never two of one duplicate cluster (texts that are equal but for
white space), so that a model doesn't see much of one site or one text twice in a
context.  With one document per source, sequences stay half empty where a source
has half of all rows.  A document longer than a sequence fills sequences of its
own; only its rest is packed with others.

Only ids, sizes and keys are shuffled.  Documents are dealt to shards by a hash
of their id, which gives each shard its share of a large source or cluster, and
each shard packs on its own: largest first, into the tightest compatible bin.
Open bins are ordered by their free space.  Each carries bitmaps of its sources,
one for each document that a source may have, and one of its clusters; the search starts at the first bin with room and goes
on to the next larger one until no bit clashes.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.exact_dedup import SPACES
from fareflow.sources.tables import read_table

CAPACITY = 8_192
SHARD_DOCS = 10_000
#: Documents of one source in a sequence, for corpora in which one source may hold a large share of all rows.
PER_SOURCE = 2
PIECES = "doc_id long, piece long, n_bytes long, sequence_id long, position long"


def _bits(keys: pd.Series) -> list[int]:
    """A bit for every key that occurs twice or more; 0 for the others and for null, which clash with nothing."""
    codes, _ = pd.factorize(keys)
    often = np.flatnonzero(np.bincount(codes[codes >= 0]) > 1) if (codes >= 0).any() else []
    bit = {int(code): 1 << i for i, code in enumerate(often)}
    return [bit.get(int(code), 0) for code in codes]


def pack(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int = 1) -> list[int]:
    """The bin of every item; items come largest first, and keys are bitmaps."""
    space: list[tuple[int, int]] = []  # (free bytes, bin), in order
    held: list[tuple[list[int], int]] = []  # sources with one document or more, two or more, ...; clusters
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        at = bisect_left(space, (size, -1))
        while at < len(space):
            own = held[space[at][1]]
            if not (own[0][-1] & source or own[1] & cluster):
                break
            at += 1
        if at < len(space):
            free, number = space.pop(at)
        else:
            free, number = capacity, len(held)
            held.append(([0] * per_source, 0))
        seen, clusters_seen = held[number]
        level = next((k for k in range(per_source) if not seen[k] & source), 0)
        seen[level] |= source
        held[number] = seen, clusters_seen | cluster
        if free > size:
            insort(space, (free - size, number))
        placed.append(number)
    return placed


def pack_shard(rows: pd.DataFrame, capacity: int, per_source: int = 1) -> pd.DataFrame:
    """Pieces of the shard's documents with their sequences and their order in them."""
    rows = rows.sort_values(["n_bytes", "doc_id", "cluster"], kind="stable").reset_index(drop=True)
    size = rows["n_bytes"].to_numpy(dtype=np.int64)
    whole = np.where(size > capacity, size // capacity, 0)
    rest = size - whole * capacity
    items = np.flatnonzero((rest > 0) | (whole == 0))
    items = items[np.argsort(-rest[items], kind="stable")]
    taken = rows.iloc[items]
    bins = np.array(pack(rest[items].tolist(), _bits(taken["source"]), _bits(taken["cluster"]), capacity, per_source), dtype=np.int64)
    full = np.repeat(np.arange(len(rows)), whole)
    first = np.cumsum(whole) - whole
    out = pd.DataFrame(
        {
            "row": np.concatenate([full, items]),
            "piece": np.concatenate([np.arange(len(full)) - first[full], whole[items]]),
            "n_bytes": np.concatenate([np.full(len(full), capacity), rest[items]]),
            "bin": np.concatenate([np.arange(len(full)) + (bins.max() + 1 if len(bins) else 0), bins]),
        }
    )
    out["position"] = out.groupby("bin").cumcount()
    out["doc_id"] = rows["doc_id"].astype("Int64").to_numpy()[out["row"]]
    out["sequence_id"] = (int(rows["shard"].iloc[0]) << 32) + out["bin"]
    return out[["doc_id", "piece", "n_bytes", "sequence_id", "position"]].astype({"doc_id": "Int64"})


def packed_sequences(
    docs: DataFrame, capacity: int = CAPACITY, shard_docs: int = SHARD_DOCS, per_source: int = 1
) -> DataFrame:
    """The sequence and position of every piece of every document (doc_id, text, source).

    Piece k of a document begins at its byte ``k * capacity``.  Defined cases:
    null and empty texts have one piece of 0 bytes; a null source clashes with
    nothing; rows that repeat an id are packed each on their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, SPACES, "")
    items = docs.select(
        "doc_id",
        "source",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.when(F.octet_length(bare) > 0, F.xxhash64(bare)).alias("cluster"),
    )
    shards = max(1, -(-docs.count() // shard_docs))
    items = items.withColumn("shard", F.pmod(F.xxhash64("doc_id", "n_bytes"), F.lit(shards)))
    return items.groupBy("shard").applyInPandas(lambda rows: pack_shard(rows, capacity, per_source), PIECES)


def fill(sequences: DataFrame, capacity: int = CAPACITY) -> float:
    """The share of ``sequences`` that holds text."""
    used = F.sum("n_bytes") / (F.count_distinct("sequence_id") * capacity)
    return sequences.agg(used).first()[0] or 0.0


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of ``CAPACITY`` bytes with at most ``PER_SOURCE`` of one source."""
    return packed_sequences(read_table(spark, sf_dir, "documents"), per_source=PER_SOURCE)
