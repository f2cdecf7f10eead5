"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.common import bounded_sample


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, *, rows: Column, max_rows: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(text, label) of at most about ``max_rows`` labelled documents for which ``rows`` holds.

    Labels are 0 or 1; null labels and keys are left out, and a key with
    several labels has the larger one.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & rows).groupBy(key).agg(F.max(label).alias("label"))
    # The sample is bounded by max_rows (keys and labels only), so every task can hold it.
    sample = F.broadcast(bounded_sample(known, key, max_rows))
    return documents.select(key, F.col(text).alias("text")).join(sample, key).select("text", F.col("label").cast("int").alias("label"))
