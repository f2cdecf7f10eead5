"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent letter n-grams in order.  A text's
own list is compared with each profile by the out-of-place distance: how far
each of its n-grams is from its place there, or the list's length if missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from termweave.llm.common import texts_of

#: Texts of each language that its profile is learned from.
TRAINING_ROWS = 10_000
PROFILE_GRAMS = 300
UNKNOWN = "und"
LETTER_BITS = 21
SPACE = ord(" ")
_WORDS = re.compile(r"[^\W\d_]+").findall
# ``\w`` also takes numerals that are no decimal digits, such as superscripts and fractions; all lie in the first two planes.
_NUMERALS = re.compile("[" + "".join(c for c in map(chr, range(1 << 17)) if c.isalnum() and not c.isalpha() and not c.isdecimal()) + "]")


def letter_runs(text: str) -> list[str]:
    """The text's runs of letters."""
    words = _WORDS(text)
    return words if "".join(words).isalpha() else _NUMERALS.sub(" ", " ".join(words)).split()


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of a text's lower-cased words, as numbers, and their counts.

    Words have a space on both sides; n-grams reach over no word's end.
    """
    words = letter_runs(text.lower())
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4").astype(np.int64)
    pairs = a[:-1] << LETTER_BITS | a[1:]
    triples = pairs[:-1] << LETTER_BITS | a[2:]
    return np.unique(np.concatenate((a[a != SPACE], pairs, triples[a[1:-1] != SPACE])), return_counts=True)


def ranked_grams(text: str, size: int = PROFILE_GRAMS) -> np.ndarray:
    """A text's most frequent n-grams, most frequent first, ties by n-gram number."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Places of all profiled n-grams: ``ranks[language, gram]``, ``size`` where a profile lacks one."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str) -> tuple[str, float]:
        """The nearest language and a score: 0.5 if two are equally near, up to 1 if only one is near."""
        own = ranked_grams(text, self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = np.where(self.grams[at] == own, self.ranks[:, at], self.size)
        distance = np.where(places < self.size, np.abs(places - np.arange(len(own))), self.size).sum(axis=1)
        best = int(np.argmin(distance))
        second = float(np.delete(distance, best).min()) if len(distance) > 1 else float(self.size * len(own))
        total = distance[best] + second
        return self.languages[best], float(second / total) if total else 0.5


def fit_languages(training: DataFrame, *, size: int = PROFILE_GRAMS) -> LanguageProfiles:
    """Profiles from (text, lang) rows; rows without a language are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(1).to_pylist()
            found = [gram_counts(t) for t in texts_of(batch.column(0))]
            for language in sorted(set(languages)):
                own = [f for f, x in zip(found, languages, strict=True) if x == language]
                grams, inverse = np.unique(np.concatenate([g for g, _ in own]), return_inverse=True)
                counts = np.bincount(inverse, np.concatenate([c for _, c in own]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    totals = training.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    rows = totals.select("lang", "gram", place.alias("place")).where(F.col("place") < size).collect()
    languages = sorted({r.lang for r in rows})
    grams = np.array(sorted({r.gram for r in rows}), np.int64)
    ranks = np.full((len(languages), len(grams)), size, np.int64)
    for r in rows:
        ranks[languages.index(r.lang), np.searchsorted(grams, r.gram)] = r.place
    return LanguageProfiles(languages, grams, ranks, size)


def language(text: str | Column, profiles: LanguageProfiles) -> Column:
    """Struct column (``lang``, ``score``) of a text column; ``und`` and 0 for texts without a letter."""

    @arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [profiles.identify(t) for t in texts_of(texts)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

    return identify(text)
