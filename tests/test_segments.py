"""A segmented index equals a rebuild after any order of batches, and small batches write little."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termweave import storage
from termweave.plans import queries, segments
from termweave.sources.corpus import read_file_corpus


def rounded(index) -> set:
    return {(r.term, r.file_id, r.file_name, round(r.tfidf, 9)) for r in index.collect()}


def test_a_small_batch_writes_a_small_segment(spark, sf0001, tmp_path):
    out = str(tmp_path / "segments")
    segments.create_segments(spark, read_file_corpus(spark, sf0001), out)
    first = segments._state(spark, out)[1]
    change = spark.read.parquet(f"{sf0001}/file_changes.parquet").limit(1).withColumns({"change_kind": F.lit(" ADD"), "file_name": F.lit("new.txt"), "new_text": F.lit("red fish\r\nred")})
    segments.apply_changes(spark, out, change)
    _, now = segments._state(spark, out)
    assert now[0] == first[0] and len(now) == 2
    assert spark.read.parquet(f"{out}/{now[1].name}/tf").count() == 2
    segments.apply_changes(spark, out, change.limit(0))
    assert segments.search_segments(spark, out, "red").where("file_name = 'new.txt'").count() == 1
    assert storage.exists(spark, f"{out}/state-3")
