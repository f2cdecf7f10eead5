"""Replaying a search log month by month, and labelling documents by words and collection."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from termweave import storage
from termweave.operators.labelling import collection_fit, keywords
from termweave.operators.querylog import clean_requests
from termweave.plans import queries
from termweave.sources.corpus import Corpus

EVENTS = "change_id long, changed_at timestamp, change_kind string, file_id long, collection_id long, file_name string, new_text string"
REQUESTS = "request_id long, collection_id long, normalized_query string, submitted_at timestamp"


@pytest.fixture()
def corpus(spark):
    docs = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "c")], "file_id long, collection_id long, file_name string")
    lines = spark.createDataFrame([(1, "red fish"), (2, "red red"), (3, "blue")], "file_id long, line string")
    return Corpus(docs=docs, lines=lines, n_docs=3)


def test_no_document_vouches_for_itself(spark):
    index = spark.createDataFrame(
        [("x", 1, 1.0), ("x", 2, 2.0), ("y", 2, 2.0), ("y", 3, 5.0), ("z", 4, 1.0), ("z", 5, 3.0)], "term string, file_id long, tfidf double"
    )
    docs = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, 30), (5, 10), (6, 10)], "file_id long, collection_id long")
    got = {r.file_id: (r.collection_id, round(r.own_fit, 6), r.best_collection_id, round(r.best_fit, 6)) for r in collection_fit(index, docs).collect()}
    half = math.sqrt(0.5)
    assert got == {
        1: (10, 0.5, 10, 0.5),  # the others of 10 are (half, half, 0) and (0, 0, 1)
        2: (10, 0.5, 20, round(half, 6)),
        3: (20, 0.0, 10, round(half / math.sqrt((1 + half) ** 2 + 0.5 + 1), 6)),  # alone in its collection
        4: (30, 0.0, 10, round(1 / math.sqrt((1 + half) ** 2 + 0.5 + 1), 6)),
        5: (10, 0.0, 30, 1.0),
    }


def test_keywords_hold_a_letter_and_ties_go_by_term(spark):
    index = spark.createDataFrame([("b", 1, 1.0), ("a", 1, 1.0000001), ("é9", 1, 2.0), ("42", 1, 9.0), ("--", 2, 1.0)], "term string, file_id long, tfidf double")
    assert [(r.file_id, r.rank, r.term) for r in keywords(index, 2).orderBy("rank").collect()] == [(1, 1, "é9"), (1, 2, "a")]
