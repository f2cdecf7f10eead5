"""Tokenizer and query parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termweave.functions.text import lower_tokens, normalized_query, query_pieces

TOKEN_CASES = [
    ("Hello, World!", ["hello", ",", "world", "!"]),
    ("don't re-use foo_bar 3.14", ["don", "'", "t", "re", "-", "use", "foo_bar", "3", ".", "14"]),
    ("end. (Next", ["end", ". (", "next"]),
    ("  - item", ["  -", "item"]),
    ("done. ", ["done", ". "]),
    ("  word  ", ["word"]),
    ("   ", ["   "]),
    ("", []),
    ("<b>Data</b>", ["<", "b", ">", "data", "</", "b", ">"]),
    ("C# x", ["c", "#", "x"]),
    ("a ##### b", ["a", "#####", "b"]),
    ("a,\t,b", ["a", ",\t,", "b"]),
    ("Café STRAßE", ["café", "straße"]),
    ("ét", ["ét"]),
    ("a b", ["a", " ", "b"]),
    ("数据 分析", ["数据", "分析"]),
]


@pytest.mark.parametrize("text,expected", TOKEN_CASES)
def test_tokens(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(lower_tokens(F.col("t")).alias("x")).first()
    assert row.x == expected


def test_null_line_has_no_tokens(spark):
    row = spark.createDataFrame([(None,)], "t string").select(lower_tokens(F.col("t")).alias("x")).first()
    assert row.x == []


@pytest.mark.parametrize(
    "query,pieces,norm",
    [
        ("RED fish", ["red", "fish"], "red fish"),
        ("red  fish", ["red", "fish"], "red fish"),
        (" red fish ", ["red", "fish"], "red fish"),
        ("fish,", ["fish,"], "fish,"),
        ("red\tfish", ["red\tfish"], "red\tfish"),
        ("red red", ["red", "red"], "red red"),
        ("", [], None),
        ("   ", [], None),
        (None, [], None),
    ],
)
def test_query_pieces(spark, query, pieces, norm):
    row = (
        spark.createDataFrame([(query,)], "q string")
        .select(query_pieces(F.col("q")).alias("p"), normalized_query(F.col("q")).alias("n"))
        .first()
    )
    assert row.p == pieces
    assert row.n == norm
