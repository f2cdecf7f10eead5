"""Importance resampling: draw the documents whose wording is likest a target collection's.

Words and word pairs are hashed into buckets.  A bucket's gain is the log ratio
of its frequency in the target and in the documents; a document's weight is the
mean gain of its features.  Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement in proportion to exp(weight).
The sums are ranked by a distributed radix sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.radix import radix_ranked
from termweave.storage import stored

BUCKETS = 10_000
#: Weights, gains and noise are whole thousandths of a natural logarithm.
SCALE = 1000

# Words are runs of digits, letters and non-ASCII characters, so every UTF-8 byte belongs to one side alone.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and pair of neighbouring words (repeats included)."""
    words = text.translate(_TO_WORDS).split(b" ")
    words = [w for w in words if w]
    single = list(map(crc32, words))
    # The checksum of "a b" carries on from that of "a".
    pairs = map(crc32, [b" " + w for w in words[1:]], single)
    return len(words), np.fromiter((*single, *pairs), np.int64, max(2 * len(words) - 1, 0)) % BUCKETS


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                totals += np.bincount(feature_buckets(value.as_py() or b"")[1], minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    parts = texts.select(F.col(text).cast("binary").alias("t")).mapInArrow(count, "bucket long, n long")
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most BUCKETS rows
        counts[r.bucket] = r.n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Floor of SCALE times the log ratio of each bucket's smoothed frequencies."""
    all_target, all_source = float(target.sum() + BUCKETS), float(source.sum() + BUCKETS)
    ratios = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for t, s in zip(target.tolist(), source.tolist(), strict=True))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def text_weights(documents: DataFrame, gains: np.ndarray, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_words, n_features, weight`` of every document; a text without words has weight 0."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                n_words, buckets = feature_buckets(value.as_py() or b"")
                rows.append((n_words, len(buckets), int(gains[buckets].sum()) // len(buckets) if len(buckets) else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["id", "n_words", "n_features", "weight"])

    return documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("t")).mapInArrow(
        weigh, "id long, n_words long, n_features long, weight long"
    )


def resample(
    documents: DataFrame, target: DataFrame, *, percent: int = 25, least_words: int = 20, seed: int = 7, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's ``key, n_features, weight, score, rank``; ``rank`` is null where it isn't drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn:
    those of the highest weight plus noise, ties to the smaller key.  The noise
    depends on ``seed`` and the key alone, so a run repeats its draw.

    Null texts are empty; texts without words weigh 0.  Keys are whole numbers;
    rows without one share their noise and come last among ties.  Repeated rows
    are drawn each.  An empty target or an empty table works, other columns are
    ignored.
    """
    gains = bucket_gains(bucket_counts(target, text), bucket_counts(documents, text))
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-float(SCALE) * F.log(-F.log(uniform)))
    scored = stored(text_weights(documents, gains, key=key, text=text).withColumn("score", F.col("weight") + noise), "weights")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    order = {"falling": -F.col("score"), "no_key": F.col("id").isNull().cast("long"), "tie": F.coalesce("id", F.lit(0))}
    ranked = radix_ranked(scored.where(able).withColumns(order), list(order))
    columns = [F.col("id").alias(key), "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
