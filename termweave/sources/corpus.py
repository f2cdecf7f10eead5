"""The corpus: which rows are documents, and the lines each document holds.

A corpus is two DataFrames sharing a key column:

* ``docs``: one row per document (its key plus attributes such as
  ``collection_id`` and ``file_name``).  Every document counts towards the
  corpus size N, also when it has no lines or no tokens.
* ``lines``: one row per line of a document (``key``, ``line``), already
  de-duplicated and split at line breaks.

Lines are never grouped per document here, so a very long file does not
land in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.functions.text import clean_stored_line, split_cr, split_text_lines
from termweave.sources.directory import visible_files, visible_lines
from termweave.sources.tables import read_table

# Lines of one file are numbered in blocks of 2**26 bytes of line offsets, so
# the numbering of a huge file is spread over many tasks.
OFFSET_BLOCK_BITS = 26
# Lines to count are dealt to tasks in blocks of 2**18 bytes of a file.
COUNT_BLOCK_BITS = 18


# A document listing up to this many rows is broadcast to filter lines
# (about 16 bytes a row); a larger one is joined with salted keys.
BROADCAST_DOCS_ROWS = 4_000_000
# Salt values per document in that join, so no single file is one task.
SALT_BUCKETS = 64


@dataclass(frozen=True)
class Corpus:
    docs: DataFrame
    lines: DataFrame
    key: str = "file_id"
    n_docs: int | None = None


def is_hidden(file_name) -> F.Column:
    return file_name.startswith("_") | file_name.startswith(".")


def listed_documents(collections: DataFrame, files: DataFrame) -> DataFrame:
    """Listed files that are documents: visible, directly under their root.

    Returns ``file_id, collection_id, file_name``.
    """
    roots = collections.select("collection_id", "root_dir")
    f = files.join(roots, "collection_id")
    is_doc = ~is_hidden(F.col("file_name")) & (
        F.col("path") == F.concat(F.col("root_dir"), F.lit("/"), F.col("file_name"))
    )
    return f.where(is_doc).select("file_id", "collection_id", "file_name")


def attach_documents(df: DataFrame, corpus: Corpus, columns: list[str]) -> DataFrame:
    """Join document attributes (such as file_name) to rows keyed by document.

    The listing is broadcast when its row count is within the bound, else
    left to a shuffled join.
    """
    docs = corpus.docs.select(corpus.key, *columns)
    if corpus.n_docs is not None and corpus.n_docs <= BROADCAST_DOCS_ROWS:
        docs = F.broadcast(docs)
    return df.join(docs, corpus.key)


def keep_document_rows(rows: DataFrame, doc_ids: DataFrame, n_docs: int, spread_by: str) -> DataFrame:
    """Rows whose file_id is a document's, without putting a file in one task.

    A listing of at most BROADCAST_DOCS_ROWS rows (checked by count) is
    broadcast, so rows keep their partitioning.  A larger one is joined on
    (file_id, salt): each listed file_id is repeated for SALT_BUCKETS salt
    values and each row takes the salt of its ``spread_by`` column, so a
    huge file is spread over SALT_BUCKETS tasks and later aggregations
    still shuffle on their own keys.
    """
    if n_docs <= BROADCAST_DOCS_ROWS:
        return rows.join(F.broadcast(doc_ids.select("file_id")), "file_id", "left_semi")
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS)))
    ids = doc_ids.select("file_id", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))).alias("_salt"))
    return salted.join(ids.withColumn("_salt", F.col("_salt").cast("long")), ["file_id", "_salt"], "left_semi").drop("_salt")


def cleaned_lines(raw_lines: DataFrame, docs: DataFrame, n_docs: int | None = None) -> DataFrame:
    """De-duplicated, cleaned lines of the documents: ``file_id, line``.

    A row repeated on (file_id, line_offset) is a retried read (an exact
    copy) and counts once.  Lines are shuffled in blocks of neighbouring
    lines: a huge file is spread over many tasks, while a term's occurrences
    in a block are counted before anything is shuffled again.  Lines of files
    that are not documents are dropped.  A byte-order mark opening a file and
    one trailing CR are removed; any other CR ends a line.
    """
    block = F.shiftright("line_offset", COUNT_BLOCK_BITS).alias("block")
    dedup = raw_lines.select("file_id", block, "line_offset", "line").repartition("file_id", "block").distinct()
    if n_docs is None:
        n_docs = docs.count()
    kept = keep_document_rows(dedup, docs, n_docs, "line_offset")
    return kept.select(
        "file_id",
        F.explode(split_cr(clean_stored_line(F.col("line"), F.col("line_offset")))).alias(
            "line"
        ),
    )


def file_corpus(collections: DataFrame, files: DataFrame, raw_lines: DataFrame) -> Corpus:
    """The corpus of listed files, keyed by file_id."""
    docs = listed_documents(collections, files)
    n_docs = docs.count()
    return Corpus(docs=docs, lines=cleaned_lines(raw_lines, docs, n_docs), key="file_id", n_docs=n_docs)


def read_file_corpus(spark: SparkSession, tables_dir: str) -> Corpus:
    """Read collections, corpus_files and corpus_lines into a corpus."""
    return file_corpus(
        read_table(spark, tables_dir, "collections"),
        read_table(spark, tables_dir, "corpus_files"),
        read_table(spark, tables_dir, "corpus_lines"),
    )


def text_corpus(table: DataFrame, key: str, text: str = "text") -> Corpus:
    """A corpus from any table with a key and a text column.

    Each row's text is split into lines at CRLF, LF or CR; several rows with
    the same key make one document.  A null text is an empty document that
    still counts in N.
    """
    docs = table.select(key).distinct()
    lines = table.select(key, F.explode(split_text_lines(F.col(text))).alias("line"))
    return Corpus(docs=docs, lines=lines, key=key)


def numbered_document_lines(raw_lines: DataFrame, docs: DataFrame, n_docs: int | None = None) -> DataFrame:
    """Every document line with its 0-based position in the document.

    Lines are ordered by line_offset, then by position after CR splits.  A
    document without lines gets one row with null line_no and line.  Returns
    ``file_id, collection_id, file_name, line_no, line``.

    Numbering is done per block of line offsets: each block numbers its own
    lines, and a small per-file running sum over block sizes gives each
    block's first number.  No task ever holds a whole file.
    """
    blocked = (
        raw_lines.select("file_id", "line_offset", "line")
        .withColumn("block", F.shiftright("line_offset", OFFSET_BLOCK_BITS))
        .repartition("file_id", "block")
        .distinct()
        .select(
            "file_id",
            "block",
            "line_offset",
            F.posexplode(split_cr(clean_stored_line(F.col("line"), F.col("line_offset")))).alias(
                "sub", "line"
            ),
        )
    )
    in_block = blocked.withColumn(
        "pos_in_block",
        F.row_number().over(
            Window.partitionBy("file_id", "block").orderBy("line_offset", "sub")
        )
        - 1,
    )
    sizes = blocked.groupBy("file_id", "block").agg(F.count("*").alias("block_lines"))
    starts = sizes.select(
        "file_id",
        "block",
        F.coalesce(
            F.sum("block_lines").over(
                Window.partitionBy("file_id")
                .orderBy("block")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("block_start"),
    )
    numbered = in_block.join(starts, ["file_id", "block"]).select(
        "file_id", (F.col("block_start") + F.col("pos_in_block")).alias("line_no"), "line"
    )
    if n_docs is None:
        n_docs = docs.count()
    listing = F.broadcast(docs) if n_docs <= BROADCAST_DOCS_ROWS else docs
    with_docs = numbered.join(listing, "file_id")
    empty_docs = docs.join(numbered.select("file_id"), "file_id", "left_anti").select(
        "file_id",
        "collection_id",
        "file_name",
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("line"),
    )
    return with_docs.select(
        "file_id", "collection_id", "file_name", "line_no", "line"
    ).unionByName(empty_docs)


def read_text_directory(spark: SparkSession, path: str, key: str = "doc_id") -> Corpus:
    """A corpus from one flat directory of text files, keyed by file name.

    Every visible file directly in ``path`` is a document named by its
    base name, which ``key`` holds; see :func:`visible_lines` for which files
    count and how they are read.  Bad bytes become U+FFFD.  A zero-byte file
    yields no line, so the documents come from the file listing, which keeps
    empty files and so counts them in N.
    """
    names = [(name,) for name in visible_files(spark, path)]
    docs = spark.createDataFrame(names, f"`{key}` string")
    lines = visible_lines(spark, path).select(F.col("file_name").alias(key), F.make_valid_utf8(F.col("line")).alias("line"))
    return Corpus(docs=docs, lines=lines, key=key, n_docs=len(names))
