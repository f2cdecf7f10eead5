"""Keyword queries whose pieces may hold ``*`` for any run of characters.

Which terms a piece fits is decided on the vocabulary, not on the postings.  A
table of the terms' three-letter runs narrows the vocabulary down first: a term
can only fit if it holds every run that the piece's plain parts hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.search import keep_terms, parse_query

GRAM = 3
# Stand for a term's start and end, so that runs there can be told from those inside.
START, END = "\x02", "\x03"


def _runs(text: str) -> set[str]:
    return {text[i : i + GRAM] for i in range(len(text) - GRAM + 1)}


def term_grams(vocabulary: DataFrame) -> DataFrame:
    """``gram, term``: every run of three characters of each term, its start and end included."""
    marked = vocabulary.select("term", F.concat(F.lit(START), "term", F.lit(END)).alias("m"))
    places = F.sequence(F.lit(1), F.char_length("m") - (GRAM - 1))
    runs = F.when(F.char_length("m") >= GRAM, F.array_distinct(F.transform(places, lambda i: F.substr("m", i, F.lit(GRAM)))))
    return marked.select(F.explode(runs).alias("gram"), "term")


def fitting_terms(spark: SparkSession, vocabulary: DataFrame, grams: DataFrame, query: str | None) -> DataFrame:
    """``term, fits``: every term that a piece of the query fits, and how many pieces do (repeats included).

    ``vocabulary`` holds each ``term`` once and ``grams`` its :func:`term_grams`.
    A piece without a plain run of three characters is compared with all terms.
    """
    found = spark.createDataFrame([], "term string, fits int")
    for piece, times in parse_query(spark, query):
        runs = {r for part in f"{START}{piece}{END}".split("*") for r in _runs(part)}
        candidates = vocabulary.select("term")
        if runs:
            held = grams.where(F.col("gram").isin(sorted(runs))).groupBy("term").agg(F.count("*").alias("n"))
            candidates = held.where(F.col("n") == len(runs)).select("term")
        pattern = r"(?s)\A" + ".*".join(_literal(part) for part in piece.split("*")) + r"\z"
        found = found.unionByName(candidates.where(F.col("term").rlike(pattern)).select("term", F.lit(times).alias("fits")))
    return found.groupBy("term").agg(F.sum("fits").alias("fits"))


def _literal(text: str) -> str:
    """``text`` as a pattern that matches it alone."""
    return "".join(f"\\x{{{ord(c):x}}}" for c in text)


def wildcard_scores(index: DataFrame, terms: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, n_terms, score`` from index rows and :func:`fitting_terms`."""
    return (
        keep_terms(index, terms)
        .join(terms, "term")
        .groupBy(*keys)
        .agg(F.count("*").alias("n_terms"), F.sum(F.col("tfidf") * F.col("fits")).alias("score"))
    )
