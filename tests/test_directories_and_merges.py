"""Indexes of plain directories, merges published to readers, and searches built on them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from termweave import storage
from termweave.operators.querylog import term_suggestions
from termweave.plans import jobs, queries
from termweave.sources.corpus import read_text_directory


def test_suggestions_match_brute_force(spark):
    # Made-up words, among them one letter, doubled letters, an astral letter and repeated endings.
    known = {"report": 5, "reports": 2, "a": 9, "?": 9, "index": 3, "inde": 3, "aab": 1, "ab": 4, "naïve": 2, "𝒳y": 1}
    asked = ["repor", "report?", "b", "indexx", "aabb", "naive", "𝒳", "nothing", "index", "xreports"]

    def one_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    expected = {}
    for term in asked:
        near = sorted((-df, k) for k, df in known.items() if one_apart(term, k))
        if term not in known:
            expected[term] = (near[0][1], -near[0][0]) if near else (None, None)
    got = term_suggestions(
        spark.createDataFrame([(t, 1) for t in asked], "term string, n_requests long"),
        spark.createDataFrame(list(known.items()), "term string, df long"),
    )
    assert {r.term: (r.suggestion, r.suggestion_df) for r in got.collect()} == expected


def test_result_lines_hold_most_pieces(spark, sf0001):
    shown = {r.rank: r for r in queries.search_results_with_lines(spark, sf0001).collect()}
    best = {r["rank"]: r.file_id for r in queries.top_documents(spark, sf0001).collect()}
    assert {rank: r.file_id for rank, r in shown.items()} == best
    most = {}
    for r in queries.tokenize_lines(spark, sf0001).where(F.col("term").isin("index", "report")).distinct().collect():
        most.setdefault((r.file_id, r.line_no), set()).add(r.term)
    for r in shown.values():
        line = min((-len(terms), no) for (file, no), terms in most.items() if file == r.file_id)
        assert (-r.n_terms, r.line_no) == line
    assert queries.search_results_with_lines(spark, sf0001, None).count() == 0


def test_postings_folder_reads_direct_visible_files_only(spark, tmp_path):
    """File names are made up: hidden ones, a folder like a partition, and an ending that file listings skip."""
    root = tmp_path / "index"
    files = {"part-1": 1, "part=x": 2, "b [1]._COPYING_": 4, "_a=1": 8, ".x": 16, "part=1/part-1": 32, "old/part-1": 64}
    for name, value in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(f"word#####doc\t{value}\r\njunk\n")
    (root / "empty").write_text("")
    assert [r.score for r in jobs.search_postings_directory(spark, str(root), "Word").collect()] == [7.0]
    texts = read_text_directory(spark, str(root))
    assert {r.doc_id for r in texts.docs.collect()} == {"part-1", "part=x", "b [1]._COPYING_", "empty"}
    assert {r.doc_id for r in texts.lines.collect()} == {"part-1", "part=x", "b [1]._COPYING_"}


def test_text_tables_are_indexed_once_and_searched_often(spark, sf0001, tmp_path):
    out = str(tmp_path / "tables")
    first = queries.text_tables_search_job(spark, sf0001, "the license", out)
    assert {r.source for r in first.collect()} == {"documents", "pages", "conversations"}
    documents = {r.doc_id: round(r.score, 9) for r in queries.search_documents_table(spark, sf0001, "the license").collect()}
    assert {r.doc_key: round(r.score, 9) for r in first.where("source = 'documents'").collect()} == documents
    with pytest.raises(FileExistsError):
        queries.text_tables_search_job(spark, sf0001, "the license", out)
    stored = sorted(os.listdir(f"{out}/pages/index"))
    again = jobs.search_text_tables(spark, out, "The  license")
    assert again.exceptAll(first).count() == 0 == first.exceptAll(again).count()
    assert sorted(os.listdir(f"{out}/pages/index")) == stored
    assert jobs.search_text_tables(spark, out, None).count() == 0
