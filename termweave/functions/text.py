"""Column expressions for lines, tokens and keyword queries.

Everything here builds Spark Column expressions, so tokenizing and query
parsing run inside the JVM (whole-stage codegen), never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the tokenizer understands it: space, tab, LF, VT, FF, CR.
WS = r"[ \t\n\x0B\f\r]"

# Token pattern: the pieces left between matches of \s*\b\s* on one line,
# with word characters = Unicode letters, decimal digits, '_' and combining
# marks that follow them.  Three alternatives, in order:
#   1. a word;
#   2. a run of non-word characters that starts and ends with a
#      non-space, plus the white space touching the line's start or end;
#   3. a line of white space only.
TOKEN_PATTERN = (
    r"[\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{Mn}]*"
    r"|(?:\A" + WS + r"*)?[^\p{L}\p{Nd}_ \t\n\x0B\f\r]"
    r"(?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_ \t\n\x0B\f\r])?"
    r"(?:" + WS + r"*\z)?"
    r"|\A" + WS + r"+\z"
)

BOM = "﻿"


def tokens(line: Column) -> Column:
    """Array of the line's tokens, in order, not yet lower-cased.

    A null line gives an empty array, so it contributes no tokens.
    """
    return F.coalesce(
        F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def lower_tokens(line: Column) -> Column:
    """Array of the line's lower-cased tokens."""
    return F.transform(tokens(line), lambda t: F.lower(t))


def clean_stored_line(line: Column, line_offset: Column) -> Column:
    """Strip a byte-order mark opening a file and one trailing CR."""
    no_bom = F.when(
        (line_offset == 0) & line.startswith(BOM), F.substring(line, 2, 1 << 30)
    ).otherwise(line)
    return F.regexp_replace(no_bom, r"\r\z", "")


def split_cr(line: Column) -> Column:
    """Split a stored line at each remaining CR (any other CR ends a line)."""
    return F.split(line, "\r", -1)


def split_text_lines(text: Column) -> Column:
    """Split a whole text into lines at CRLF, LF or CR.

    A null text gives a null array (an empty document).
    """
    return F.split(text, "\r\n|\r|\n", -1)


def query_pieces(query: Column) -> Column:
    """Lower-case a keyword query and split it at single spaces.

    Empty pieces (from doubled, leading or trailing spaces) are dropped;
    tabs and punctuation stay inside pieces.  A null query gives an empty
    array.
    """
    parts = F.split(F.lower(query), " ", -1)
    return F.coalesce(
        F.filter(parts, lambda p: F.length(p) > 0), F.array().cast("array<string>")
    )


def normalized_query(query: Column) -> Column:
    """Pieces rejoined with one space; null when there are no pieces."""
    pieces = query_pieces(query)
    return F.when(F.size(pieces) > 0, F.array_join(pieces, " "))
