"""Every stage of the corpus pipeline on a small made-up table, the whole run, and the registered analyses."""

from __future__ import annotations

from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from termweave.llm import queries


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, long and repeated rows under columns named like the operators' own."""
    good = " ".join(f"word{i} says thing{i * 7}" for i in range(60)) + "."
    rows = [(1, good), (2, good), (2, good), (2, "another text " + good[::-1]), (3, None), (4, ""), (None, good), (None, None), (5, "again " * 50_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({c: F.lit("kept") for c in ("_row", "_size", "fingerprint", "label", "score")})


def test_toxicity_stage(spark, odd, tables):
    documents = queries.table(spark, tables, "documents")
    kept = pipeline.drop_toxic(spark, documents, tables)
    assert kept.columns == documents.columns
    labels = queries.table(spark, tables, "labels")
    left = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    stay = {r.toxic: r.n for r in kept.join(labels, "doc_id").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    assert stay.get(1, 0) < left[1] * 0.4 and stay[0] > left[0] * 0.99
    assert pipeline.drop_toxic(spark, odd, tables).count() == odd.count()


def test_quality_stage(spark, odd, tables):
    kept = pipeline.keep_good_texts(spark, odd, tables)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 2, 2]


def test_near_duplicate_stage(spark, odd, tables):
    kept = pipeline.drop_near_duplicates(spark, odd, tables)
    assert kept.columns == odd.columns
    # One of the equal texts, the other text of the same id, one empty text, the long one, and both rows without id.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 2, 3, 5]
    assert pipeline.drop_near_duplicates(spark, odd.limit(0), tables).count() == 0


def test_packing_stage(spark, odd, tables):
    packed = pipeline.pack_sequences(spark, odd, tables)
    assert packed.agg(F.count_distinct("doc_id")).first()[0] == 5
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 4096 for r in filled)


def test_whole_run(spark, data_root):
    tables = f"{data_root}/sf0.001"
    packed = pipeline.run(spark, tables)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < 200 and [name for name, _ in pipeline.STAGES] == ["toxicity", "quality rules", "SimHash near-dedup", "best-fit packing"]


def test_analyses_return_a_row_per_document(spark, data_root):
    tables = f"{data_root}/sf0.001"
    documents = queries.table(spark, tables, "documents")
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    tokens = {r.doc_id: r for r in queries.token_file_digest(spark, tables).collect()}
    start = 0
    for key in sorted(texts):
        assert tokens[key].start == start
        start += tokens[key].n_tokens
    packed = queries.packed_sequences(spark, tables)
    lengths = packed.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in lengths} == {k: t.n_tokens for k, t in tokens.items()}
    prints = queries.near_duplicate_components(spark, tables).collect()
    assert {r.doc_id for r in prints} == texts.keys() and all(len(r.fingerprint) == 16 and r.component_id <= r.doc_id for r in prints)
    rules = {r.doc_id: r for r in queries.text_quality_rules(spark, tables).collect()}
    assert all(rules[k].n_words == len(t.split()) for k, t in texts.items() if t.isascii())
    pieces = queries.piece_segmentations(spark, tables).where("rank = 1").collect()
    assert {r.doc_id: r.text_crc32 for r in pieces} == {k: crc32(t.encode()) for k, t in texts.items()}
    nearest = queries.nearest_embeddings(spark, tables)
    assert {r.query_id % 100 for r in nearest.collect()} == {0}


def test_most_toxic_texts_are_found(spark, data_root):
    tables = f"{data_root}/sf0.1"
    toxic = queries.text_toxicity(spark, tables).where("held_out").join(queries.table(spark, tables, "labels").where("toxic = 1"), "doc_id")
    assert toxic.agg(F.avg("predicted")).first()[0] > 0.85
