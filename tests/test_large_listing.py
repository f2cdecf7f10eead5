"""With the document listing treated as too large to broadcast, results do not change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termweave.plans import queries
from termweave.sources import corpus as corpus_module


def rounded(df):
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


@pytest.mark.parametrize("name", ["tfidf_index_job", "corpus_ingest", "batch_search_job", "per_collection_index"])
def test_same_results_without_broadcast(spark, sf0001, monkeypatch, name):
    expected = rounded(getattr(queries, name)(spark, sf0001)).collect()
    monkeypatch.setattr(corpus_module, "BROADCAST_DOCS_ROWS", 0)
    import termweave.operators.search as search_module

    monkeypatch.setattr(search_module, "BROADCAST_DOCS_ROWS", 0)
    got = rounded(getattr(queries, name)(spark, sf0001)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)
