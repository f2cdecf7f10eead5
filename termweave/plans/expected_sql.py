"""DuckDB SQL stating what some analyses return (expected results), used to test them.

Each ``<name>.sql`` file beside this module computes the named analysis
over views named after the tables.  Shared definitions of the corpus
(documents, their lines, their tokens) live in ``corpus_tokens.sql`` and
are put in front of every statement that starts with ``-- uses corpus``;
such a statement continues that WITH clause (with more definitions after
a comma, or directly with its SELECT).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"
CORPUS_PREFIX = "-- uses corpus"


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    body = _read(name)
    if body.startswith(CORPUS_PREFIX):
        body = _read("corpus_tokens").rstrip() + "\n" + body.split("\n", 1)[1]
    return body


def expected_sql() -> dict[str, str]:
    return {
        p.stem: statement(p.stem)
        for p in sorted(HERE.glob("*.sql"))
        if p.stem != "corpus_tokens"
    }
