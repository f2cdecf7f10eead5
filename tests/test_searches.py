"""Phrases, wildcards, bounded top-k, versions of an index and its layout, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termweave import storage
from termweave.operators.blocks import blocked_postings, bounded_top_documents
from termweave.operators.positions import phrase_counts, token_positions
from termweave.operators.search import search, top_k
from termweave.operators.wildcards import fitting_terms, term_grams
from termweave.plans import queries

SCHEMA = "file_id long, line_no long, line string"


def phrase_brute_force(lines, pieces):
    texts: dict = {}
    for key, _, line in sorted((r for r in lines if r[2] is not None)):
        texts.setdefault(key, []).extend(line.split())
    found = {k: sum(t[i : i + len(pieces)] == pieces for i in range(len(t))) for k, t in texts.items()}
    return {k: n for k, n in found.items() if n}


@pytest.mark.parametrize("pieces", [["a"], ["a", "a"], ["a", "b"], ["b", "a", "a"], ["a", "x"]])
def test_phrases_equal_a_scan_of_the_tokens(spark, monkeypatch, pieces):
    monkeypatch.setattr("termweave.operators.positions.LINE_BLOCK_BITS", 2)
    rng = random.Random(7)
    lines = [(d, n, " ".join(rng.choices("aab c".split(), k=rng.randint(0, 6)))) for d in range(9) for n in range(15)] + [(99, None, None)]
    table = spark.createDataFrame(lines, SCHEMA)
    for terms in (None, pieces):
        got = {r.file_id: r.n for r in phrase_counts(token_positions(table, terms), pieces).collect()}
        assert got == phrase_brute_force(lines, pieces)


VOCABULARY = ["report", "reports", "rept", "rep", "re", "r", "*", "a*b", "a.b", "x\ny", "tab\tbed", "é", "𝒳yz", "r\\t", "(", "[a]", "ind ex", "repo rt"]


@pytest.mark.parametrize("query", ["rep*t", "*", "*t", "r*", "*ep*", "é*", "a.b a*b", "REP* rep*", "x*y", "𝒳*", "r\\t", "(*", "[a] **", "re*p*t*", "none*", "", None])
def test_wildcards_equal_a_scan_of_all_terms(spark, query):
    terms = spark.createDataFrame([(t,) for t in VOCABULARY], "term string")
    want: Counter = Counter()
    for piece in (query or "").lower().split(" "):
        if piece:
            fits = re.compile(".*".join(map(re.escape, piece.split("*"))), re.DOTALL).fullmatch
            want.update(t for t in VOCABULARY if fits(t))
    assert {r.term: r.fits for r in fitting_terms(spark, terms, term_grams(terms), query).collect()} == dict(want)


def test_bounded_search_gives_the_same_ranks_from_fewer_blocks(spark, sf001):
    index = storage.stored(queries.tfidf_weights(spark, sf001).select("term", "file_id", "tfidf"), "index")
    postings = storage.stored(blocked_postings(index, 8), "postings")
    assert postings.agg(F.sum(F.size("documents"))).first()[0] == index.count()
    for query in ("index report", "the", "of the of", "zzz", None):
        found = bounded_top_documents(spark, postings, query, 5)
        want = [(r["rank"], r.file_id, round(r.score, 9)) for r in top_k(search(spark, index, query), 5).collect()]
        assert sorted((r["rank"], r.file_id, round(r.score, 9)) for r in found.best.collect()) == sorted(want)
        if query == "the":
            assert 0 < found.blocks_read < found.blocks / 2


def test_bounded_search_keeps_ties(spark):
    index = spark.createDataFrame([("a", d, 1.0) for d in range(40)], "term string, file_id long, tfidf double")
    found = bounded_top_documents(spark, blocked_postings(index, 4), "a", 3).best.collect()
    assert [r.file_id for r in found] == [0, 1, 2]
