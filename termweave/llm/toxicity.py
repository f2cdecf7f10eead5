"""Toxicity scores by a factorization machine over hashed terms.

A linear model adds up words; the factorization machine also learns a weight
for every pair of terms, such as an insult together with a mention of a group,
from one short vector per term.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from termweave.llm.common import texts_of
from termweave.storage import stored

TRAINING_ROWS = 20_000
#: Terms that get weights.  More of them overfit: with all terms of the sample, far fewer toxic texts are found.
MAX_TERMS = 1 << 13
MIN_TEXTS = 3
FACTORS = 4
THRESHOLD = 0.7
STEM_CHARS = (4, 5, 6)
_WORDS = re.compile(r"[^\W\d_]+").findall


def term_hashes(text: str) -> set[int]:
    """Signed 64-bit hashes of a text's distinct lower-cased words and of their stems.

    Stems (the first 4, 5 and 6 letters) recognise inflected and compound
    forms that training never saw; 64 bits keep collisions out.
    """
    half, whole = 1 << 63, 1 << 64
    terms = set(_WORDS(text.lower()))
    terms.update([w[:n] + "~" for n in STEM_CHARS for w in terms if len(w) > n])
    return {h - whole if h >= half else h for h in map(xxhash.xxh64_intdigest, terms)}


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights by hashed term: ``terms[h]`` is a row of ``linear`` and ``factors``."""

    terms: dict[int, int]
    linear: np.ndarray
    factors: np.ndarray
    intercept: float

    def score(self, text: str) -> float:
        """Probability of label 1; terms that training did not keep have no weight."""
        rows = sorted(self.terms[h] for h in term_hashes(text) & self.terms.keys())
        vectors = self.factors[rows]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
        margin = self.intercept + self.linear[rows].sum() + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def fit_toxicity(training: DataFrame, *, max_terms: int = MAX_TERMS, min_texts: int = MIN_TEXTS, factors: int = FACTORS) -> FactorizationMachine:
    """Fit on (text, label) rows, a sample of bounded size.

    The ``max_terms`` terms whose presence depends most on the label (by
    chi-square, found in at least ``min_texts`` texts) get weights.  Without
    both labels in the sample every text scores the share of label 1.
    """

    @arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(term_hashes(t)) for t in texts_of(texts)], pa.list_(pa.int64()))

    rows = stored(training.select(hashes("text").alias("terms"), "label"), "toxicity-training")
    totals = rows.agg(F.count("*").alias("texts"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    share = totals.toxic / totals.texts if totals.texts else 0.0
    constant = FactorizationMachine({}, np.zeros(0), np.zeros((0, factors)), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    if share in (0.0, 1.0):
        return constant
    excess = F.col("toxic") - F.col("texts") * share
    kept = (
        rows.select(F.explode("terms").alias("term"), "label")
        .groupBy("term").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
        .where(F.col("texts") >= min_texts)
        .orderBy(F.desc(excess * excess / F.col("texts")), "term")
        .limit(max_terms)
        .collect()
    )
    if not kept:
        return constant
    index = {r.term: i for i, r in enumerate(kept)}

    @F.udf(VectorUDT(), useArrow=False)
    def vector(terms: list[int]):
        present = sorted(index[t] for t in terms if t in index)
        return Vectors.sparse(len(index), present, [1.0] * len(present))

    features = rows.select(vector("terms").alias("features"), F.col("label").cast("double")).coalesce(4).cache()
    try:
        fitted = FMClassifier(factorSize=factors, maxIter=80, stepSize=0.1, regParam=1e-3, initStd=0.01, seed=7).fit(features)
    finally:
        features.unpersist()
    return FactorizationMachine(index, fitted.linear.toArray(), fitted.factors.toArray(), float(fitted.intercept))


def toxicity(text: str | Column, model: FactorizationMachine) -> Column:
    """Score column, 0 to 1, of a text column; null and empty texts get the score of a text without terms."""

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts_of(texts)], pa.float64())

    return scores(text)
