"""Text quality scores by a support vector machine on naive Bayes features.

Indicators of word and punctuation n-grams are scaled by the log ratio of
their class counts; dual coordinate descent then fits a linear hinge-loss
model to the scaled indicators.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from termweave.llm.common import spans_of, texts_of
from termweave.storage import stored

TRAINING_ROWS = 10_000
MAX_GRAMS = 1 << 15
MIN_TEXTS = 5
THRESHOLD = 0.3
_TOKENS = re.compile(r"\w+|[^\w\s]+").findall


def gram_hashes(text: str) -> set[int]:
    """Hashes of a text's distinct 1- and 2-grams, as unsigned 63-bit numbers.

    Tokens are lower-cased words and runs of punctuation.  A word that repeats
    one of the two tokens before it becomes ``=``, so that stuttering shows
    whatever the word is.
    """
    tokens = _TOKENS(text.lower())
    marked = [
        "=" if (a == c or b == c) and c.isalnum() else c
        for a, b, c in zip(["", "", *tokens[:-2]], ["", *tokens[:-1]], tokens, strict=False)
    ]
    grams = set(marked)
    grams.update(map(" ".join, zip(marked, marked[1:], strict=False)))
    return {xxhash.xxh64_intdigest(g) >> 1 for g in grams}


@dataclass(frozen=True)
class NaiveBayesSVM:
    """Weights of scaled n-gram indicators, and the logistic curve from margins to scores.

    ``grams`` gives the position of a hashed n-gram in ``ratios`` (naive Bayes
    log ratios) and ``weights`` (of the hinge-loss machine, its bias last).
    """

    grams: dict[int, int]
    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, at: np.ndarray) -> float:
        """Distance from the boundary of a text with the n-grams at these positions, scaled to length 1."""
        scaled = self.ratios[at]
        return (scaled @ self.weights[at] + self.weights[-1]) / np.sqrt(scaled @ scaled + 1)

    def score(self, text: str) -> float:
        """Probability-like score of label 1."""
        at = np.array(sorted(self.grams[g] for g in gram_hashes(text) & self.grams.keys()), np.int64)
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(at) + self.offset, -50, 50))))


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: np.ndarray, tolerance: float = 0.01, max_rounds: int = 200
) -> np.ndarray:
    """Weights of the linear hinge-loss machine for sparse rows (positions, values) and signs +1 or -1.

    Solves the dual one row at a time, in random order, until no row's
    projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(size)
    alpha = np.zeros(len(rows))
    squares = np.array([v @ v for _, v in rows])
    order = np.random.default_rng(0)
    for _ in range(max_rounds):
        worst = 0.0
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            if not squares[i]:
                continue
            gradient = signs[i] * (weights[at] @ values) - 1
            new = min(max(alpha[i] - gradient / squares[i], 0.0), cost[i])
            if new != alpha[i]:
                worst = max(worst, abs(new - alpha[i]) * squares[i])
                weights[at] += (new - alpha[i]) * signs[i] * values
                alpha[i] = new
        if worst <= tolerance:
            break
    return weights


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best fits labels to margins (Newton's method)."""
    positive = labels.sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    columns = np.stack([margins, np.ones_like(margins)])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(curve @ columns, -50, 50)))
        step = np.linalg.solve((columns * (p * (1 - p))) @ columns.T + 1e-3 * np.eye(2), columns @ (p - target))
        curve = curve - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(curve[0], 0.0)), float(curve[1])


def fit_quality(training: DataFrame, *, max_grams: int = MAX_GRAMS, min_texts: int = MIN_TEXTS, cost: float = 1.0) -> NaiveBayesSVM:
    """Fit on (text, label) rows, a sample of bounded size.

    The ``max_grams`` n-grams with the clearest class ratios, found in at
    least ``min_texts`` texts, get weights.  A fifth of the sample is left out
    of the fit and sets the curve from margins to scores.  Without both labels
    every text scores the share of label 1.
    """

    @arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(gram_hashes(t)) for t in texts_of(texts)], pa.list_(pa.int64()))

    rows = stored(training.select(hashes("text").alias("grams"), "label"), "quality-training")
    totals = rows.agg(F.count("*").alias("texts"), F.coalesce(F.sum("label"), F.lit(0)).alias("good")).first()
    good, bad = totals.good, totals.texts - totals.good
    prior = float(np.log((good + 1) / (bad + 1)))
    if not good or not bad:
        return NaiveBayesSVM({}, np.zeros(0), np.zeros(1), 1.0, prior)
    ratio = F.log(((F.col("good") + 1) / (good + 1)) / ((F.col("texts") - F.col("good") + 1) / (bad + 1)))
    kept = (
        rows.select(F.explode("grams").alias("gram"), "label")
        .groupBy("gram").agg(F.count("*").alias("texts"), F.sum("label").alias("good"))
        .where(F.col("texts") >= min_texts)
        .select("gram", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt("texts")).alias("weight"))
        .orderBy(F.desc("weight"), "gram").limit(max_grams).collect()
    )
    index = {r.gram: i for i, r in enumerate(kept)}
    ratios = np.array([r.ratio for r in kept])

    @F.udf("array<int>", useArrow=False)
    def positions(grams: list[int]) -> list[int]:
        return sorted(index[g] for g in grams if g in index)

    sample = rows.select(positions("grams").alias("at"), "label").toArrow()
    at = sample.column("at").combine_chunks()
    cuts = spans_of(np.array(at.value_lengths(), np.int64))
    flat, labels = at.flatten().to_numpy(), sample.column("label").to_numpy()
    found = [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    data = []
    for positions_of_text in found:
        values = np.r_[ratios[positions_of_text], 1.0]  # the last feature, which every text has, is the bias
        data.append((np.r_[positions_of_text, len(ratios)], values / np.sqrt(values @ values)))
    fitting = np.arange(len(data)) % 5 != 0
    if len(set(labels[fitting])) < 2:
        fitting[:] = True
    signs = np.where(labels == 1, 1.0, -1.0)
    costs = np.where(labels == 1, 1.0, good / bad) * cost
    weights = dual_coordinate_descent([d for d, f in zip(data, fitting, strict=True) if f], signs[fitting], len(ratios) + 1, costs[fitting])
    machine = NaiveBayesSVM(index, ratios, weights, 1.0, 0.0)
    held = ~fitting if len(set(labels[~fitting])) == 2 else fitting
    margins = np.array([machine.margin(at) for at, h in zip(found, held, strict=True) if h])
    slope, offset = logistic_curve(margins, labels[held])
    return replace(machine, slope=slope, offset=offset)


def quality(text: str | Column, model: NaiveBayesSVM) -> Column:
    """Score column, 0 to 1, of a text column; null and empty texts get the score of a text without n-grams."""

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts_of(texts)], pa.float64())

    return scores(text)
