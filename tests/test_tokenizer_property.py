"""The token pattern agrees with splitting at \\s*\\b\\s* on random lines.

On JDK 17, Java's \\b treats accented letters as word characters, which is
the rule the token pattern spells out so it no longer depends on the JDK.
The only known difference is a combining mark straight after '_'.
"""

from __future__ import annotations

import random
import shutil
import subprocess

import pytest
from pyspark.sql import functions as F

from termweave.functions.text import lower_tokens

ALPHABET = ["a", "B", "é", "1", "_", " ", "\t", ".", ",", "#", "-", "́", " ", "数", "'"]


def java_major() -> int:
    java = shutil.which("java")
    if not java:
        return 0
    out = subprocess.run([java, "-version"], capture_output=True, text=True).stderr
    try:
        return int(out.split('"')[1].split(".")[0])
    except (IndexError, ValueError):
        return 0


@pytest.mark.skipif(java_major() != 17, reason="the word-boundary rule compared here is JDK 17's")
def test_matches_word_boundary_split(spark):
    rng = random.Random(20260109)
    lines = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 9))) for _ in range(4000)]
    lines = [s for s in lines if "_́" not in s]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    split = F.filter(F.split(F.col("line"), r"\s*\b\s*", -1), lambda p: F.length(p) > 0)
    rows = df.select(
        "line",
        lower_tokens(F.col("line")).alias("ours"),
        F.transform(split, lambda p: F.lower(p)).alias("split"),
    ).collect()
    bad = [(r.line, r.ours, r.split) for r in rows if r.ours != r.split]
    assert not bad, bad[:5]
