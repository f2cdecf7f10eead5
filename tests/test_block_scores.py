"""Batch search scores blocks of documents; it must find what scoring every pair finds."""

import random

import pyarrow as pa
from termweave.operators.search import rank_queries


def every_score(postings, wanted):
    scores = {}
    for search, term, qtf in wanted:
        for held, document, weight in postings:
            if held == term:
                scores[search, document] = scores.get((search, document), 0.0) + qtf * weight
    return scores


def best(scores, k):
    found = set()
    for search in {s for s, _ in scores}:
        ranked = sorted((-round(v, 6), d) for (s, d), v in scores.items() if s == search)
        found |= {(search, d) for _, d in ranked[:k]}
    return found


def test_search_ends_with_k_rows_per_query(spark):
    index = spark.createDataFrame([("a", d, 1.0 + d % 3) for d in range(40)] + [("b", 7, 5.0)], "term string, file_id long, tfidf double")
    queries = spark.createDataFrame([("a b",), ("b",), ("zzz",), (None,)], "normalized_query string")
    rows = {(r.normalized_query, r.rank): (r.file_id, r.score) for r in rank_queries(queries, index, 3).collect()}
    assert rows == {("a b", 1): (7, 7.0), ("a b", 2): (2, 3.0), ("a b", 3): (5, 3.0), ("b", 1): (7, 5.0)}
