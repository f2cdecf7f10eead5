"""TF-IDF arithmetic and search semantics on hand-made corpora."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from termweave.operators.counting import (
    corpus_size,
    doc_word_count,
    document_count,
    inverse_document_frequency,
    posting_lists,
    term_frequency,
    tfidf_index,
    tfidf_weights,
)
from termweave.operators.search import match_terms, search, top_k
from termweave.sources.corpus import text_corpus

# Made up for the test: documents fitted so that two-word queries give
# known scores (N = 8 with five filler documents).
GOLDEN_COUNTS = {
    "cp.html": {"computer": 1, "science": 1, "data": 8, "analysis": 1},
    "lcet10.txt": {"computer": 111, "science": 14, "data": 132, "analysis": 18},
    "plrabn12.txt": {"computer": 1, "science": 1},
}
GOLDEN_SCORES = {
    "computer science": {
        "cp.html": 1.128542860877125,
        "lcet10.txt": 2.9293874899838332,
        "plrabn12.txt": 1.128542860877125,
    },
    "data analysis": {"cp.html": 2.029172820795612, "lcet10.txt": 3.757555406896782},
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        (name, " ".join(w for w, n in counts.items() for _ in range(n)))
        for name, counts in GOLDEN_COUNTS.items()
    ]
    rows += [(f"filler{i}.txt", "filler") for i in range(1, 6)]
    return text_corpus(spark.createDataFrame(rows, "doc_id string, text string"), "doc_id")


@pytest.mark.parametrize("query", sorted(GOLDEN_SCORES))
def test_golden_scores(spark, golden, query):
    got = {r.doc_id: r.score for r in search(spark, tfidf_index(golden), query, key="doc_id").collect()}
    assert set(got) == set(GOLDEN_SCORES[query])
    for doc, score in GOLDEN_SCORES[query].items():
        assert got[doc] == pytest.approx(score, abs=1e-12)


@pytest.fixture(scope="module")
def small(spark):
    rows = [("a.txt", "Red fish, red boat."), ("b.txt", "blue fish\nFish fish"), ("c.txt", "")]
    return text_corpus(spark.createDataFrame(rows, "doc_id string, text string"), "doc_id")


def test_small_corpus_tables(spark, small):
    assert corpus_size(small).first().n_docs == 3
    w = {(r.term, r.doc_id): r for r in tfidf_weights(
        term_frequency(small).join(doc_word_count(small), ["term", "doc_id"]),
        document_count(small),
        "doc_id",
    ).collect()}
    expected = {
        (",", "a.txt"): (1, 1.0, 1, 0.602060, 0.602060),
        (".", "a.txt"): (1, 1.0, 1, 0.602060, 0.602060),
        ("blue", "b.txt"): (1, 1.0, 1, 0.602060, 0.602060),
        ("boat", "a.txt"): (1, 1.0, 1, 0.602060, 0.602060),
        ("fish", "a.txt"): (1, 1.0, 2, 0.397940, 0.397940),
        ("fish", "b.txt"): (3, 1.477121, 2, 0.397940, 0.587806),
        ("red", "a.txt"): (2, 1.301030, 1, 0.602060, 0.783298),
    }
    assert set(w) == set(expected)
    for k, (n, tf, df, idf, tfidf) in expected.items():
        r = w[k]
        assert (r.n, r.df) == (n, df)
        assert r.tf == pytest.approx(tf, abs=1e-6)
        assert r.idf == pytest.approx(idf, abs=1e-6)
        assert r.tfidf == pytest.approx(tfidf, abs=1e-6)


@pytest.mark.parametrize(
    "query,expected",
    [
        ("fish", {"a.txt": 0.397940, "b.txt": 0.587806}),
        ("RED fish", {"a.txt": 1.181238, "b.txt": 0.587806}),
        ("red  fish", {"a.txt": 1.181238, "b.txt": 0.587806}),
        ("red red", {"a.txt": 1.566596}),
        (",", {"a.txt": 0.602060}),
        ("fish,", {}),
        ("red\tfish", {}),
        ("zzz", {}),
        ("", {}),
        (None, {}),
    ],
)
def test_small_corpus_search(spark, small, query, expected):
    got = {r.doc_id: r.score for r in search(spark, tfidf_index(small), query, key="doc_id").collect()}
    assert set(got) == set(expected)
    for d, s in expected.items():
        assert got[d] == pytest.approx(s, abs=1e-6)


def test_match_terms_counts_repeats(spark, small):
    rows = match_terms(spark, tfidf_index(small), "Red red fish", key="doc_id").collect()
    qtf = {(r.term, r.doc_id): r.qtf for r in rows}
    assert qtf == {("red", "a.txt"): 2, ("fish", "a.txt"): 1, ("fish", "b.txt"): 1}


def test_idf_of_term_in_every_document(spark):
    corpus = text_corpus(spark.createDataFrame([("x", "a b"), ("y", "a")], "doc_id string, text string"), "doc_id")
    idf = {r.term: r.idf for r in inverse_document_frequency(term_frequency(corpus), document_count(corpus)).collect()}
    assert idf["a"] == pytest.approx(math.log10(2), abs=1e-15)


def test_posting_lists_sorted_by_key(spark, small):
    rows = {r.term: r.postings for r in posting_lists(term_frequency(small), key="doc_id").collect()}
    assert [p.doc_id for p in rows["fish"]] == ["a.txt", "b.txt"]
    assert rows["fish"][1].tf == pytest.approx(1 + math.log10(3))


def test_top_k_ties_break_by_key(spark):
    scores = spark.createDataFrame(
        [(3, 1.0), (1, 1.0000000001), (2, 2.0), (4, 0.5)], "file_id long, score double"
    )
    got = [(r.rank, r.file_id) for r in top_k(scores, 3).collect()]
    assert got == [(1, 2), (2, 1), (3, 3)]


def test_null_text_is_an_empty_document(spark):
    corpus = text_corpus(
        spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string"), "doc_id"
    )
    assert corpus_size(corpus).first().n_docs == 2
    idf = inverse_document_frequency(term_frequency(corpus), document_count(corpus)).first()
    assert idf.idf == pytest.approx(math.log10(3))
    assert doc_word_count(corpus).where(F.col("doc_id") == 2).count() == 0
