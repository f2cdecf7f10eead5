"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def free_name(df: DataFrame) -> str:
    """A column name that ``df`` doesn't have, for a helper column beside its own."""
    return "_" + "_".join(df.columns)


def fold(key: str | Column, folds: int) -> Column:
    """Fold number of a row: crc32 of the key's text, modulo ``folds`` (null keys: fold 0)."""
    column = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(column.cast("string")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All rows if there are at most ``max_rows``, else about that many, chosen by a hash of the key.

    The choice depends on keys only, so it is the same in every run.
    """
    total = rows.count()
    if total <= max_rows:
        return rows
    buckets = 1_000_000
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(buckets)) * total < max_rows * buckets)


def bounded_sample_each(rows: DataFrame, key: str, group: str, max_rows: int) -> DataFrame:
    """All rows of every group of at most ``max_rows``, about that many of each larger one, chosen by a hash of the key."""
    buckets = 1_000_000
    size = free_name(rows)
    sizes = rows.groupBy(group).agg(F.count("*").alias(size))
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(buckets))
    return rows.join(F.broadcast(sizes), group).where(place * F.col(size) < max_rows * buckets).drop(size)


def texts_of(column: pa.Array) -> Iterator[str]:
    """Python strings of an Arrow string column, one at a time; null is the empty text."""
    for value in column:
        yield value.as_py() or ""


def spans_of(lengths: np.ndarray) -> np.ndarray:
    """Start offsets of consecutive runs with these lengths, and the total at the end."""
    return np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
