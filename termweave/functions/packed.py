"""The packed text form of postings: ``term#####file_name<TAB>value``.

Terms can hold '#', tabs and commas, so a line is cut at its last tab and,
before that, at the last '#####'.  Values are decimals as the JVM prints
doubles ('2.0', '0.30102999566398114', '1.2E-4'); integers ('3') parse too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "#####"

# Whole line: term, then the last '#####' before the last tab, then the file
# name, then the value after the last tab.
PACKED_LINE = r"(?s)\A(.*)#####(.*)\t([^\t]*)\z"

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def packed_line(term: Column, file_name: Column, value: Column) -> Column:
    """``term#####file_name<TAB>value``; the double prints so it parses back equal."""
    return F.concat(term, F.lit(SEPARATOR), file_name, F.lit("\t"), value.cast("string"))


def ambiguous_file_name(file_name: Column) -> Column:
    """Names that would make a packed line read back differently."""
    return (
        file_name.startswith("#")
        | file_name.contains(SEPARATOR)
        | file_name.rlike("[\t\r\n]")
    )


def parsed_fields(line: Column) -> dict[str, Column]:
    """Term, file name, value text and the reason a line is invalid (null if valid)."""
    term = F.regexp_extract(line, PACKED_LINE, 1)
    file_name = F.regexp_extract(line, PACKED_LINE, 2)
    value_text = F.regexp_extract(line, PACKED_LINE, 3)
    has_tab = line.contains("\t")
    has_sep = line.rlike(PACKED_LINE)
    reason = (
        F.when(~has_tab, F.lit("no_tab"))
        .when(~has_sep, F.lit("no_separator"))
        .when((F.length(term) == 0) | (F.length(file_name) == 0), F.lit("empty_field"))
        .when(~value_text.rlike(DECIMAL), F.lit("bad_number"))
    )
    return {
        "term": term,
        "file_name": file_name,
        "value": F.when(value_text.rlike(DECIMAL), value_text.try_cast("double")),
        "reason": reason,
    }
