"""Quality rules, classifiers and language profiles: brute force, held-out accuracy and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweave.llm import quality, queries, toxicity
from termweave.llm.common import bounded_sample_each
from termweave.llm.language import fit_languages, language
from termweave.llm.repetition import quality_rules, repeated_prefixes

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "?! 12"), (5, "word " * 30_000), (5, "word " * 30_000)]


@pytest.mark.parametrize("seed", range(30))
def test_repeated_prefixes_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 14))) for _ in range(4)]
    codes = np.array([ord(c) for t in texts for c in t], np.int64)
    want = [max((k for k in range(1, len(t) - i + 1) if any(t.startswith(t[i : i + k], j) for j in range(len(t)) if j != i)), default=0) for t in texts for i in range(len(t))]
    assert repeated_prefixes(codes, np.repeat(np.arange(4), [len(t) for t in texts])).tolist() == want


def test_quality_rules(spark):
    clean = " ".join(f"w{i}" for i in range(100))
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [*ODD, (6, clean), (7, f"{clean} {passage} {clean[::-1]} {passage}"), (8, f"a # b\n{clean}\na # b\n \n ")]
    got = {r.doc_id: r.r for r in spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", quality_rules("text").alias("r")).collect()}
    assert [got[i].n_words for i in (1, 2, 3, 4, 5, 6)] == [0, 0, 0, 2, 30_000, 100]
    assert got[5].base_failed and got[5].n_repeat_words == 30_000 and got[5].longest_repeat == 29_999
    assert got[6].kept and not got[6].longest_repeat
    assert not got[7].base_failed and got[7].longest_repeat == 60 and not got[7].kept
    assert (got[8].n_symbols, got[8].n_dup_lines, got[8].n_repeat_words, got[8].kept) == (2, 1, 6, True)


@pytest.mark.parametrize(("query", "label", "least"), [(queries.text_quality, "quality", 0.97), (queries.text_toxicity, "toxic", 0.95)])
def test_classifiers_on_held_out_labels(spark, data_root, query, label, least):
    tables = f"{data_root}/sf0.1"
    scored = query(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


@pytest.mark.parametrize(("fit", "score"), [(quality.fit_quality, quality.quality), (toxicity.fit_toxicity, toxicity.toxicity)])
def test_classifiers_on_odd_rows(spark, fit, score):
    texts = spark.createDataFrame(ODD, "doc_id long, text string")
    labelled = spark.createDataFrame([(t, i % 2) for i in range(40) for t in ("good words here" if i % 2 else "bad !! words", None)], "text string, label int")
    for training in (labelled, labelled.where("label = 1"), labelled.limit(0)):
        got = [r.s for r in texts.select(score("text", fit(training)).alias("s")).collect()]
        assert len(got) == len(ODD) and all(0 <= s <= 1 for s in got) and got[0] == got[1]


def test_machine_learns_a_pair_of_terms(spark):
    """Toxic only when both words meet: neither word decides alone."""
    rows = [(f"{a} {b} filler", int(a == "insult" and b == "group")) for a in ("insult", "kind") for b in ("group", "table")] * 60
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    assert {t for t, y in rows if y} == {t for t, _ in rows if model.score(t) > 0.5}


def test_languages(spark, data_root):
    found = queries.text_language(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.98
    texts = spark.createDataFrame(ODD, "doc_id long, text string")
    for rows in ([("the word", "en"), ("le mot", "fr"), (None, "de"), ("x", None)], []):
        profiles = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
        got = [r.l for r in texts.select(language("text", profiles).alias("l")).collect()]
        assert [x.lang for x in got] == ["und"] * 4 + (["en"] * 2 if rows else ["und"] * 2)


def test_numerals_are_no_letters_and_columns_may_clash(spark):
    rows = [("the word", "en"), ("le mot", "fr")] * 3
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string").withColumn("_size", F.lit(1))
    sample = bounded_sample_each(table, "doc_id", "lang", 100)
    assert sample.count() == 6 and sorted(sample.columns) == sorted(table.columns)
    profiles = fit_languages(sample)
    found = {t: profiles.identify(t)[0] for t in ("²", "½ ⅔", "Ⅷ", "１２", "the²", "mot½")}
    assert found == {"²": "und", "½ ⅔": "und", "Ⅷ": "und", "１２": "und", "the²": "en", "mot½": "fr"}


def test_rare_languages_are_learned_from_large_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "LANGUAGE_ROWS", 50)
    rows = spark.range(20_000).selectExpr("id as doc_id", "if(id % 5000 = 7, 'le mot juste', 'the right word') as text", "if(id % 5000 = 7, 'fr', 'en') as lang")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.text_language(spark, str(tmp_path)).where("doc_id % 5000 = 7").collect()
    assert [r.lang_pred for r in found] == ["fr"] * 4
