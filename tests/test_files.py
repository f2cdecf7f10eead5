"""Reading directories of text files and writing packed text."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from termweave.operators.counting import corpus_size, doc_word_count
from termweave.plans.jobs import write_index, write_packed_text, write_scores_text
from termweave.sources.corpus import cleaned_lines, read_text_directory


@pytest.fixture()
def corpus_dir(tmp_path):
    d = tmp_path / "corpus"
    d.mkdir()
    (d / "a.txt").write_bytes("﻿one\r\ntwo\nthree\n".encode("utf-8"))
    (d / "empty.txt").write_bytes(b"")
    (d / "nl.txt").write_bytes(b"\n")
    (d / "b c.txt").write_bytes(b"sp\n")
    (d / "p+q%.txt").write_bytes(b"pl\n")
    (d / "bad.txt").write_bytes(b"x\xffy\n")
    with gzip.open(d / "z.gz", "wb") as f:
        f.write(b"zip\n")
    (d / "_h.txt").write_bytes(b"hidden\n")
    (d / ".dot").write_bytes(b"dot\n")
    (d / "sub").mkdir()
    (d / "sub" / "n.txt").write_bytes(b"nested\n")
    return str(d)


def test_directory_corpus(spark, corpus_dir):
    corpus = read_text_directory(spark, corpus_dir)
    assert corpus_size(corpus).first().n_docs == 7
    names = {r.doc_id for r in corpus.docs.collect()}
    assert names == {"a.txt", "empty.txt", "nl.txt", "b c.txt", "p+q%.txt", "bad.txt", "z.gz"}
    counts = {(r.term, r.doc_id): r.n for r in doc_word_count(corpus).collect()}
    assert counts[("one", "a.txt")] == 1 and counts[("three", "a.txt")] == 1
    assert counts[("sp", "b c.txt")] == 1 and counts[("pl", "p+q%.txt")] == 1
    assert counts[("zip", "z.gz")] == 1
    bad_terms = {t for (t, d) in counts if d == "bad.txt"}
    assert bad_terms == {"x", "�", "y"}
    assert not any(d in ("_h.txt", ".dot", "n.txt") for (_, d) in counts)


def test_scores_text_sorted_without_header(spark, tmp_path):
    df = spark.createDataFrame([("b.txt", 2.0), ("a.txt", 1.5)], "file_name string, score double")
    path = str(tmp_path / "scores")
    write_scores_text(df.coalesce(1), path)
    lines = [l for f in sorted(os.listdir(path)) if f.startswith("part-") for l in open(os.path.join(path, f)).read().splitlines()]
    assert lines == ["a.txt\t1.5", "b.txt\t2.0"]


def test_neighbouring_lines_are_counted_in_one_task(spark):
    lines = spark.range(0, 4_000, numPartitions=8).selectExpr("id % 40 AS file_id", "id AS line_offset", "concat('line ', id) AS line")
    docs = spark.range(40).withColumnRenamed("id", "file_id")
    placed = cleaned_lines(lines.union(lines), docs).withColumn("task", F.spark_partition_id())
    tasks = placed.groupBy("file_id").agg(F.count("*").alias("n"), F.count_distinct("task").alias("tasks"))
    assert {(r.n, r.tasks) for r in tasks.collect()} == {(100, 1)}


def test_packed_text_and_index_are_stored_small(spark, tmp_path):
    tf = spark.createDataFrame([("b", 2, "y", 1.0), ("a", 1, "x", 2.0), ("a", 2, "y", 1.0)], "term string, file_id long, file_name string, tf double")
    docs = tf.select("file_id", "file_name").distinct()
    write_index(tf, 2, docs, 2, f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    assert sorted((r.term, r.file_id, r.file_name) for r in index.collect()) == [("a", 1, "x"), ("a", 2, "y"), ("b", 2, "y")]
    write_packed_text(index, f"{tmp_path}/text", "tfidf")
    names = [p.name for p in (tmp_path / "text").glob("part-*")]
    assert names and all(n.endswith(".gz") for n in names)
