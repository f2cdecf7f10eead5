"""Physical plans keep the properties large inputs depend on."""

from __future__ import annotations

import re

import pytest

from termweave.operators.counting import tfidf_index
from termweave.plans import queries
from termweave.sources import corpus as corpus_module
from termweave.sources.corpus import read_file_corpus


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    spark.catalog.clearCache()
    yield


def final_plan(df) -> str:
    df.collect()
    ep = df._jdf.queryExecution().executedPlan()
    if ep.nodeName() == "AdaptiveSparkPlan":
        ep = ep.executedPlan()
    return ep.toString()


def test_index_tokenizes_once(spark, sf001):
    plan = final_plan(tfidf_index(read_file_corpus(spark, sf001)))
    assert plan.count("regexp_extract_all") == 1


def test_term_counts_shuffle_on_term_and_document(spark, sf001):
    """Counting never rides on a partitioning by file alone, which would put a huge file in one task."""
    plan = final_plan(tfidf_index(read_file_corpus(spark, sf001)))
    assert re.search(r"Exchange hashpartitioning\(term#\d+, file_id#\d+L?,", plan)
    assert not re.search(r"Exchange hashpartitioning\(file_id#\d+L?, \d+\)", plan)


def test_salted_document_filter_gives_same_index(spark, sf001, monkeypatch):
    expected = tfidf_index(read_file_corpus(spark, sf001))
    monkeypatch.setattr(corpus_module, "BROADCAST_DOCS_ROWS", 0)
    salted = tfidf_index(read_file_corpus(spark, sf001))
    plan = final_plan(salted)
    assert "_salt" in plan
    assert salted.exceptAll(expected).count() == 0
    assert expected.exceptAll(salted).count() == 0


def test_stored_index_search_pushes_terms_into_scan(spark, sf001, tmp_path):
    index = queries.tfidf_index_job(spark, sf001)
    from termweave.operators.search import search

    df = search(spark, index, "index report")
    plan = final_plan(df)
    assert re.search(r"PushedFilters: \[[^\]]*In\(term", plan)


@pytest.mark.parametrize(
    "name", ["tfidf_index_job", "batch_search_job"]
)
def test_no_python_in_plans(spark, sf0001, name):
    plan = final_plan(getattr(queries, name)(spark, sf0001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "PythonRunner" not in plan


def test_batch_search_limits_before_shuffle(spark, sf001):
    from termweave.operators.search import batch_top_documents
    from termweave.sources.tables import read_table

    corpus, index = queries._index_with_names(spark, sf001)
    df = batch_top_documents(read_table(spark, sf001, "query_log"), index, corpus.docs)
    plan = final_plan(df)
    assert "WindowGroupLimit" in plan
    # A document's scores are summed where its postings lie; only the best leave their task.
    assert not re.search(r"hashpartitioning\((normalized_query|search)#[^)]*file_id#", plan)
