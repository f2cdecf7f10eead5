"""Quality rules for texts: word count, and repetition found with suffix arrays.

A text's word suffixes are sorted by prefix doubling.  The longest common
prefixes of neighbours in that order span the intervals of maximal repeated
substrings; a text is rejected when their union covers too many of its words
or when one of them is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from termweave.llm.common import spans_of, texts_of

MIN_WORDS = 50
WINDOW_WORDS = 3
MAX_WINDOW_PERCENT = 50
REPEAT_WORDS = 5
MAX_COVERED_PERCENT = 40
MAX_REPEAT_WORDS = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WORDS_AT_ONCE = 1 << 18

COLUMNS = (
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("covered_words", pa.int64()), ("longest_repeat", pa.int64()),
    ("base_failed", pa.bool_()), ("kept", pa.bool_()),
)
RULES = ", ".join(f"{name} {'boolean' if kind == pa.bool_() else 'long'}" for name, kind in COLUMNS)


def repeated_prefixes(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run starting there that occurs again in its text.

    ``codes`` are the words of several texts in a row and ``text`` the number
    of each word's text.  It is the larger of the two common prefixes that
    the word's suffix shares with its neighbours in suffix order, that is, the
    deepest interval of maximal repeated substrings that holds it.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    end = np.searchsorted(text, text, side="right")
    key = text.astype(np.int64) * (int(codes.max()) + 1) + codes
    suffixes = np.argsort(key, kind="stable")
    ordered = key[suffixes]
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[suffixes] = np.flatnonzero(first)[np.cumsum(first) - 1]
    levels = [rank.copy()]
    step = 1
    while True:
        tied = np.flatnonzero(~(first & np.r_[first[1:], True]))
        if not len(tied):
            break
        # Only suffixes that are still tied are sorted again; each stays within its group's places.
        held = suffixes[tied]
        follower = held + step
        second = np.where(follower < end[held], rank[np.minimum(follower, n)], -1)
        order = np.lexsort((second, rank[held]))
        held, second = held[order], second[order]
        group = rank[held]
        suffixes[tied] = held
        first[tied] = np.r_[True, (group[1:] != group[:-1]) | (second[1:] != second[:-1])]
        starts = tied[first[tied]]
        rank[held] = starts[np.cumsum(first[tied]) - 1]
        levels.append(rank.copy())
        step *= 2
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 2, -1, -1):
        i, j = left + common, right + common
        inside = (i < end[left]) & (j < end[right])
        same = inside & (levels[level][np.minimum(i, n)] == levels[level][np.minimum(j, n)])
        common[same] += 1 << level
    longest = np.empty(n, np.int64)
    longest[suffixes] = np.maximum(np.r_[0, common], np.r_[common, 0])
    return longest


def covered(longest: np.ndarray, at_least: int, length: int | None = None) -> np.ndarray:
    """Which words lie in a repeated run of at least that length (or in its first ``length`` words)."""
    starts = np.flatnonzero(longest >= at_least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + (longest[starts] if length is None else length), -1)
    return np.cumsum(change[:-1]) > 0


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def judge(texts: list[str], max_covered_percent: int, max_repeat_words: int) -> list[np.ndarray]:
    """The columns of ``COLUMNS`` for some texts."""
    known: dict[bytes, int] = {}
    words = [[known.setdefault(w, len(known)) for w in t.encode().split()] for t in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    codes = np.concatenate([np.array(w, np.int64) for w in words])
    number = np.repeat(np.arange(len(texts)), n_words)
    longest = repeated_prefixes(codes, number)
    cuts = spans_of(n_words)

    def count(marked: np.ndarray) -> np.ndarray:
        sums = spans_of(marked)
        return sums[cuts[1:]] - sums[cuts[:-1]]

    windows = count(covered(longest, WINDOW_WORDS, WINDOW_WORDS))
    covering = count(covered(longest, REPEAT_WORDS))
    deepest = np.zeros(len(texts), np.int64)
    np.maximum.at(deepest, number, longest)
    failed = (n_words < MIN_WORDS) | (100 * windows > MAX_WINDOW_PERCENT * n_words)
    kept = ~failed & (100 * covering <= max_covered_percent * n_words) & (deepest <= max_repeat_words)
    return [
        n_words,
        np.array([len(t) - sum(map(t.count, SPACES)) for t in texts], np.int64),
        np.array([sum(map(t.count, SYMBOLS)) for t in texts], np.int64),
        np.array([_duplicate_lines(t) for t in texts], np.int64),
        windows, covering, deepest, failed, kept,
    ]


def quality_rules(
    text: str | Column, *, max_covered_percent: int = MAX_COVERED_PERCENT, max_repeat_words: int = MAX_REPEAT_WORDS
) -> Column:
    """A struct column with counts and verdicts about a text column.

    * ``n_words``, ``word_chars``: words (runs without ASCII white space) and their code points;
    * ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words in 3-word windows that occur twice or more;
    * ``covered_words``: words inside repeated runs of 5 or more words; ``longest_repeat``: words of the longest;
    * ``base_failed``: under 50 words, or over half of them in repeated windows;
    * ``kept``: false if ``base_failed``, if repeated runs cover more than
      ``max_covered_percent`` of the words, or if one exceeds ``max_repeat_words``.

    A null or empty text has no words and fails.
    """

    @arrow_udf(RULES)
    def rules(texts: pa.Array) -> pa.Array:
        done: list[list[np.ndarray]] = []
        held: list[str] = []
        size = 0
        for value in texts_of(texts):
            held.append(value)
            size += len(value) // 5 + 1
            if size >= WORDS_AT_ONCE:
                done.append(judge(held, max_covered_percent, max_repeat_words))
                held, size = [], 0
        if held:
            done.append(judge(held, max_covered_percent, max_repeat_words))
        columns = [np.concatenate(c) for c in zip(*done, strict=True)] or [[] for _ in COLUMNS]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, COLUMNS, strict=True)], names=[n for n, _ in COLUMNS])

    return rules(text)
