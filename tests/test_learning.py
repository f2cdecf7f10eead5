"""Clustering, topic model and learned ranker: structural guarantees."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from termweave.plans import queries
from termweave.storage import stored


def two_subjects(spark):
    """Counts of 30 documents on two subjects that share no word but 'the'."""
    rows = [("the", d, 1) for d in range(30)]
    rows += [(f"{'sea' if d % 2 else 'rock'}{w}", d, 1 + (d + w) % 3) for d in range(30) for w in range(12) if (d + w) % 5]
    return spark.createDataFrame(rows, "term string, file_id long, n long")


def split_by(rows) -> set[frozenset]:
    groups: dict = {}
    for file_id, group in rows:
        groups.setdefault(group, set()).add(file_id)
    return {frozenset(g) for g in groups.values()}


SUBJECTS = {frozenset(range(0, 30, 2)), frozenset(range(1, 30, 2))}


def test_size_estimates_stay_level_over_many_rounds(spark):
    """Joining a table with itself multiplies estimates; stored tables start from their real size each round."""
    table = spark.range(20).withColumn("v", F.col("id"))
    for _ in range(45):
        table = stored(table.join(table.withColumnRenamed("v", "w"), "id").select("id", (F.col("v") + F.col("w")).alias("v")), "rounds")
    assert int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1 << 20
    assert table.where("id = 1").first().v == 2**45
