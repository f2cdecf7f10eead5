"""Laws the analyses obey on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termweave.operators.counting import document_count, doc_word_count, term_frequency, token_rows
from termweave.operators.search import search
from termweave.operators.counting import tfidf_index
from termweave.plans import jobs, queries
from termweave.sources.corpus import file_corpus, read_file_corpus
from termweave.sources.tables import read_table


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return read_file_corpus(spark, sf001)


def test_counts_add_up_to_tokens(corpus):
    total = doc_word_count(corpus).agg(F.sum("n")).first()[0]
    assert total == token_rows(corpus).count()


def test_df_between_one_and_n(spark, sf001, corpus):
    n = document_count(corpus)
    stats = queries.document_frequency(spark, sf001).agg(F.min("df"), F.max("df")).first()
    assert 1 <= stats[0] and stats[1] <= n


def test_scores_add_across_pieces(spark, corpus):
    index = tfidf_index(corpus).cache()
    both = {r.file_id: r.score for r in search(spark, index, "index report").collect()}
    one = {r.file_id: r.score for r in search(spark, index, "index").collect()}
    two = {r.file_id: r.score for r in search(spark, index, "report").collect()}
    index.unpersist()
    for d, s in both.items():
        assert s == pytest.approx(one.get(d, 0.0) + two.get(d, 0.0), abs=1e-9)
    assert set(both) == set(one) | set(two)


def test_query_case_and_spacing_do_not_matter(spark, corpus):
    index = tfidf_index(corpus).cache()
    a = sorted((r.file_id, round(r.score, 9)) for r in search(spark, index, "index report").collect())
    b = sorted((r.file_id, round(r.score, 9)) for r in search(spark, index, "  INDEX   Report ").collect())
    index.unpersist()
    assert a == b


def test_partitioning_does_not_change_counts(spark, sf001, corpus):
    lines = read_table(spark, sf001, "corpus_lines")
    spread = file_corpus(
        read_table(spark, sf001, "collections"), read_table(spark, sf001, "corpus_files"), lines.repartition(13)
    )
    a, b = doc_word_count(corpus), doc_word_count(spread)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_rows_count_once(spark, sf001, corpus):
    lines = read_table(spark, sf001, "corpus_lines")
    doubled = file_corpus(
        read_table(spark, sf001, "collections"), read_table(spark, sf001, "corpus_files"), lines.unionByName(lines)
    )
    a, b = doc_word_count(corpus), doc_word_count(doubled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_documents_count_in_n(spark, sf001, corpus):
    with_tokens = term_frequency(corpus).select("file_id").distinct().count()
    assert document_count(corpus) > with_tokens


def test_stopped_build_resumes_to_the_same_index(spark, sf001, tmp_path):
    out = str(tmp_path / "build")
    corpus = read_file_corpus(spark, sf001)
    tf = jobs.with_file_names(term_frequency(corpus), corpus).select("term", "file_id", "file_name", "tf")
    jobs.run_stage(spark, f"{out}/tf", lambda p: tf.write.parquet(p))
    # Rows of an index attempt that stopped before committing (no _SUCCESS marker).
    partial = tmp_path / "build" / "index" / "attempt-stopped"
    tf.limit(100).select("term", "file_id", "file_name", F.col("tf").alias("tfidf")).write.parquet(str(partial))
    (partial / "_SUCCESS").unlink()
    resumed = jobs.tfidf_index_job(spark, sf001, out, resume=True)
    fresh = queries.tfidf_index_job(spark, sf001)
    assert resumed.exceptAll(fresh).count() == 0 and fresh.exceptAll(resumed).count() == 0
    again = jobs.tfidf_index_job(spark, sf001, out, resume=True)
    assert again.exceptAll(resumed).count() == 0


def test_new_build_refuses_existing_folder(spark, sf001, tmp_path):
    with pytest.raises(FileExistsError):
        jobs.tfidf_index_job(spark, sf001, str(tmp_path))


def test_stored_index_search_equals_on_the_fly(spark, sf001, corpus, tmp_path):
    out = str(tmp_path / "idx")
    jobs.tfidf_index_job(spark, sf001, out)
    stored = {r.file_id: r.score for r in jobs.search_stored_index(spark, out, "the license").collect()}
    fly = {r.file_id: r.score for r in search(spark, tfidf_index(corpus), "the license").collect()}
    assert set(stored) == set(fly)
    for d, s in fly.items():
        assert stored[d] == pytest.approx(s, abs=1e-9)
    top = jobs.search_stored_index(spark, out, "the license", k=3).orderBy("rank").collect()
    assert [r.rank for r in top] == [1, 2, 3]
