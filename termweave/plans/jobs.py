"""Batch jobs that read a corpus, store tables and packed text, and search.

Every job takes the folder holding the input tables and an output folder.
Outputs are never written over: a job refuses an output folder that
already exists (unless it is resuming its own build).  Tables are Parquet;
text outputs are the packed line forms other tools read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import storage
from termweave.functions.packed import ambiguous_file_name, packed_line
from termweave.operators.counting import (
    document_count,
    doc_word_count,
    stored_tf_weights,
    term_frequency,
    tfidf_index,
)
from termweave.operators.search import QUERY_TERMS_SCHEMA, match_terms, parse_query, search, sum_scores, top_k
from termweave.sources.corpus import (
    BROADCAST_DOCS_ROWS,
    Corpus,
    attach_documents,
    is_hidden,
    listed_documents,
    numbered_document_lines,
    read_file_corpus,
    read_text_directory,
)
from termweave.sources.postings import (
    quarantined_postings,
    read_postings_text,
    valid_postings,
)
from termweave.sources.tables import read_table


def _output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    if out_dir is None:
        return storage.new_output_dir(spark, name)
    if storage.exists(spark, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")
    return out_dir.rstrip("/")


def document_columns(df: DataFrame) -> list[str]:
    """The columns of an index, TF or counts table that say which document a row is about."""
    return [c for c in df.columns if c not in ("term", "n", "tf", "df", "idf", "tfidf")]


def with_file_names(df: DataFrame, corpus: Corpus) -> DataFrame:
    """Attach each document's file_name (joined once, after aggregation)."""
    return attach_documents(df, corpus, ["file_name"])


def write_packed_text(df: DataFrame, path: str, value: str, quarantine: str | None = None) -> None:
    """Write ``term#####file_name<TAB>value`` lines sorted by term, then file_name.

    A table without a ``file_name`` column is named by its document key.
    Rows whose name would make a line read back differently (a leading '#',
    '#####', tab, CR or LF) are set aside as a table in ``quarantine``;
    without that folder they fail the write.  The sort is a range-partitioned
    global sort, so part files follow one another in order; they are
    compressed with gzip.  Refuses an existing path.
    """
    keys = document_columns(df)
    name = "file_name" if "file_name" in keys else keys[0]
    text_name = F.col(name).cast("string")
    ambiguous = ambiguous_file_name(text_name)
    line = packed_line(F.col("term"), text_name, F.col(value))
    if quarantine is None:
        line = F.when(ambiguous, F.raise_error(F.concat(F.lit("name is ambiguous in packed text: "), text_name))).otherwise(line)
    else:
        df.where(ambiguous).write.mode("errorifexists").parquet(quarantine)
        df = df.where(~ambiguous)
    (
        df.select("term", name, value)
        .orderBy("term", name, value)
        .select(line.alias("value"))
        .write.mode("errorifexists")
        .text(path, compression="gzip")
    )


def write_scores_text(scores: DataFrame, path: str) -> None:
    """Write ``file_name<TAB>score`` lines sorted by file_name, without a header."""
    order = ["file_name"] + (["file_id"] if "file_id" in scores.columns else [])
    (
        scores.orderBy(*order)
        .select(
            F.concat(F.col("file_name"), F.lit("\t"), F.col("score").cast("string")).alias("value")
        )
        .write.mode("errorifexists")
        .text(path)
    )


# ---------------------------------------------------------------- counting jobs


def doc_word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every term of every document; store a table and packed text.

    Writes ``<out>/counts`` (Parquet: term, file_id, file_name, n) and
    ``<out>/text`` (``term#####file_name<TAB>n`` lines sorted by term, then
    file_name; rows with ambiguous names in ``<out>/quarantine``).  Returns the
    stored table.
    """
    out = _output_dir(spark, out_dir, "doc_word_count")
    corpus = read_file_corpus(spark, tables_dir)
    counts = with_file_names(doc_word_count(corpus), corpus).select(
        "term", "file_id", "file_name", "n"
    )
    counts.write.mode("errorifexists").parquet(f"{out}/counts")
    stored = spark.read.parquet(f"{out}/counts")
    write_packed_text(stored, f"{out}/text", "n", f"{out}/quarantine")
    return stored


def term_frequency_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log-scaled term frequency of every term in every document; table and text.

    Writes ``<out>/tf`` (Parquet: term, file_id, file_name, tf) and
    ``<out>/text``.  Returns the stored table.
    """
    out = _output_dir(spark, out_dir, "term_frequency")
    corpus = read_file_corpus(spark, tables_dir)
    tf = with_file_names(term_frequency(corpus), corpus).select(
        "term", "file_id", "file_name", "tf"
    )
    tf.write.mode("errorifexists").parquet(f"{out}/tf")
    stored = spark.read.parquet(f"{out}/tf")
    write_packed_text(stored, f"{out}/text", "tf", f"{out}/quarantine")
    return stored


# ------------------------------------------------------------------ index build


def run_stage(spark: SparkSession, stage_root: str, write: Callable[[str], None]) -> str:
    """Run one stage of a build unless a committed output of it exists.

    Each attempt writes into its own folder ``<stage_root>/attempt-<id>``;
    Spark's commit marker (_SUCCESS) records that the attempt completed.
    A stopped attempt never gets the marker, so it is never read: its
    partial files leave no rows in any result.  Returns the folder holding
    the stage's complete output.
    """
    for name in storage.subdirs(spark, stage_root):
        path = f"{stage_root}/{name}"
        if name.startswith("attempt-") and storage.is_complete(spark, path):
            return path
    path = f"{stage_root}/attempt-{uuid.uuid4().hex}"
    write(path)
    return path


def completed_stage(spark: SparkSession, stage_root: str) -> str | None:
    """The committed output folder of a stage, or None."""
    for name in storage.subdirs(spark, stage_root):
        path = f"{stage_root}/{name}"
        if name.startswith("attempt-") and storage.is_complete(spark, path):
            return path
    return None


def write_index(tf: DataFrame, n_docs: int, docs: DataFrame, docs_rows: int, path: str) -> None:
    """Weight a stored TF table and write it sorted by term and document.

    The file names of at most BROADCAST_DOCS_ROWS documents are left out of the
    shuffle and attached again before its partitions are sorted.
    """
    key, *names = document_columns(tf)
    attach = bool(names) and docs_rows <= BROADCAST_DOCS_ROWS
    index = stored_tf_weights(tf.drop(*names) if attach else tf, n_docs).select("term", key, *([] if attach else names), "tfidf")
    index = index.repartitionByRange("term", key)
    if attach:
        index = index.join(F.broadcast(docs.select(key, *names)), key)
    index.select("term", key, *names, "tfidf").sortWithinPartitions("term", key).write.parquet(path)


def build_index(
    spark: SparkSession,
    corpus: Corpus,
    out_dir: str,
    n_docs: int | None = None,
    text: bool = True,
) -> str:
    """Build and store the TF-IDF index of any corpus in three stages.

    1. ``<out>/tf``: the TF table (term, the corpus's key, file_name if its
       documents have one, tf).
    2. ``<out>/index``: derived from the *stored* TF table; N counts every
       listed document, also empty ones (``n_docs`` overrides it).  Sorted
       by term so Parquet statistics let a search skip row groups.
    3. ``<out>/text``: ``term#####file_name<TAB>tfidf`` lines; rows whose
       file name can't be read back from such a line go to ``<out>/quarantine``.

    A stage whose committed output exists is not redone, so calling this
    again after a stop finishes the build, and calling it after a complete
    build changes nothing.  Returns the index folder.
    """
    tf, keys = term_frequency(corpus), [corpus.key]
    if "file_name" in corpus.docs.columns and corpus.key != "file_name":
        tf, keys = with_file_names(tf, corpus), [corpus.key, "file_name"]
    tf = tf.select("term", *keys, "tf")
    tf_path = run_stage(spark, f"{out_dir}/tf", lambda p: tf.write.parquet(p))
    stored_tf = spark.read.parquet(tf_path)
    n = document_count(corpus) if n_docs is None else n_docs
    index_path = run_stage(spark, f"{out_dir}/index", lambda p: write_index(stored_tf, n, corpus.docs, document_count(corpus), p))
    if text:
        stored = spark.read.parquet(index_path)
        run_stage(spark, f"{out_dir}/text", lambda p: write_packed_text(stored, p, "tfidf", f"{out_dir}/quarantine/{p.rsplit('/', 1)[1]}"))
    return index_path


def tfidf_index_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build and store the TF-IDF index of the whole file corpus.

    A new build refuses an existing output folder; with ``resume`` the
    build continues in that folder from its last committed stage.  Returns
    the stored index (term, file_id, file_name, tfidf).
    """
    if resume and out_dir is not None:
        out = out_dir.rstrip("/")
    else:
        out = _output_dir(spark, out_dir, "tfidf_index")
    corpus = read_file_corpus(spark, tables_dir)
    return spark.read.parquet(build_index(spark, corpus, out))


def published_merges(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders of the merges published for a build, oldest first.

    Marker ``<out>/published-<n>`` names the n-th; a marker without a name
    is still being written and doesn't count.
    """
    out = out_dir.rstrip("/")
    merges: list[str] = []
    while name := storage.read_marker(spark, f"{out}/published-{len(merges) + 1}"):
        merges.append(f"{out}/{name}")
    return merges


def read_index(spark: SparkSession, out_dir: str, version: int | None = None) -> DataFrame:
    """A published index of a build folder; fails if the build is incomplete.

    Version 0 is the build itself, version n the one after its n-th merge;
    without a number the newest is read.
    """
    merges = published_merges(spark, out_dir)[:version]
    if version and len(merges) < version:
        raise FileNotFoundError(f"no version {version} under {out_dir}")
    if merges:
        return spark.read.parquet(f"{merges[-1]}/index")
    path = completed_stage(spark, f"{out_dir.rstrip('/')}/index")
    if path is None:
        raise FileNotFoundError(f"no completed index under {out_dir}")
    return spark.read.parquet(path)


# ------------------------------------------------------------------ search jobs


def search_corpus_job(
    spark: SparkSession,
    tables_dir: str,
    query: str | None = "index report",
    out_dir: str | None = None,
) -> DataFrame:
    """Score every document against one query, straight from the files.

    The weights are computed on the fly; the query's terms filter the
    token stream right after tokenizing, so only matching terms are
    counted.  Writes ``file_name<TAB>score`` lines to ``<out>/scores``
    sorted by file_name.  Returns ``file_id, file_name, score``.
    """
    out = _output_dir(spark, out_dir, "search_corpus")
    corpus = read_file_corpus(spark, tables_dir)
    scores = with_file_names(search(spark, tfidf_index(corpus), query), corpus).select(
        "file_id", "file_name", "score"
    )
    scores.write.mode("errorifexists").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_scores_text(stored, f"{out}/scores")
    return stored


def search_job(
    spark: SparkSession,
    tables_dir: str,
    query: str | None = "index report",
    out_dir: str | None = None,
) -> DataFrame:
    """Score file names against one query using the stored older index.

    Every part file is read.  Unparsable lines go to ``<out>/quarantine``
    with part_file and line_no; ``file_name<TAB>score`` lines go to
    ``<out>/scores``.  Every matching line counts, also repeats of a term
    and file name.  Returns ``file_name, score``.
    """
    return search_postings(spark, read_table(spark, tables_dir, "stored_postings"), query, out_dir)


def search_postings_directory(
    spark: SparkSession, directory: str, query: str | None = "index report", out_dir: str | None = None
) -> DataFrame:
    """``search_job`` over a folder of packed text files, compressed ones included."""
    return search_postings(spark, read_postings_text(spark, directory), query, out_dir)


def search_postings(spark: SparkSession, stored: DataFrame, query: str | None, out_dir: str | None = None) -> DataFrame:
    """Score file names from packed lines (part_file, line_no, line), as ``search_job`` describes."""
    out = _output_dir(spark, out_dir, "search_stored")
    quarantined_postings(stored).write.mode("errorifexists").parquet(f"{out}/quarantine")
    postings = valid_postings(stored).select("term", "file_name", "value")
    matched = match_terms(spark, postings, query, key="file_name", weight="value")
    scores = sum_scores(matched, ["file_name"], weight="value")
    scores.write.mode("errorifexists").parquet(f"{out}/table")
    result = spark.read.parquet(f"{out}/table")
    write_scores_text(result, f"{out}/scores")
    return result


def stored_postings_ingest_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the stored index lines into a typed table; quarantine the rest.

    Writes ``<out>/postings`` and ``<out>/quarantine`` (with line and
    reason).  Returns the typed postings.
    """
    out = _output_dir(spark, out_dir, "stored_postings")
    stored = read_table(spark, tables_dir, "stored_postings")
    quarantined_postings(stored).write.mode("errorifexists").parquet(f"{out}/quarantine")
    valid_postings(stored).write.mode("errorifexists").parquet(f"{out}/postings")
    return spark.read.parquet(f"{out}/postings")


# ------------------------------------------------------------------ export


def index_text_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the index as packed text and read it back.

    Rows whose file_name would make the text ambiguous (leading '#',
    '#####', tab, CR or LF) go to ``<out>/quarantine``; the others become
    lines in ``<out>/text``, sorted by term then file_name.  The text is
    read back by the stored-postings rules and compared with the exported
    rows as multisets; a difference raises.  Returns the read-back rows
    ``term, file_name, tfidf``.
    """
    out = _output_dir(spark, out_dir, "index_export")
    corpus = read_file_corpus(spark, tables_dir)
    index = with_file_names(tfidf_index(corpus), corpus)
    index.write.mode("errorifexists").parquet(f"{out}/index")
    stored = spark.read.parquet(f"{out}/index")
    write_packed_text(stored, f"{out}/text", "tfidf", f"{out}/quarantine")
    exportable = stored.where(~ambiguous_file_name(F.col("file_name")))
    back = valid_postings(read_postings_text(spark, f"{out}/text")).select(
        "term", "file_name", F.col("value").alias("tfidf")
    )
    expected = exportable.select("term", "file_name", "tfidf")
    # Exported rows count up and read-back rows down, so one shuffle compares both ways.
    both = expected.withColumn("n", F.lit(1)).unionByName(back.withColumn("n", F.lit(-1)))
    if both.groupBy("term", "file_name", "tfidf").agg(F.sum("n").alias("n")).where("n != 0").limit(1).count():
        raise AssertionError("packed index text does not read back to the exported rows")
    return back


# ------------------------------------------------------------------ ingest


def line_problems(collections: DataFrame, files: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Lines that belong to no document, with a reason.

    ``reason`` is 'unlisted' (file not in the listing), 'hidden' (name
    starts with '_' or '.') or 'subdirectory' (not directly under its
    collection's root).
    """
    listing = files.join(collections.select("collection_id", "root_dir"), "collection_id", "left")
    lines = raw_lines.join(
        listing.select("file_id", "file_name", "path", "root_dir"), "file_id", "left"
    )
    reason = (
        F.when(F.col("file_name").isNull(), F.lit("unlisted"))
        .when(is_hidden(F.col("file_name")), F.lit("hidden"))
        .when(
            F.col("root_dir").isNull()
            | (F.col("path") != F.concat(F.col("root_dir"), F.lit("/"), F.col("file_name"))),
            F.lit("subdirectory"),
        )
    )
    return lines.select(
        "file_id", "line_offset", "line", "read_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def corpus_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the listed files into a validated document-line table.

    Writes ``<out>/lines`` (file_id, collection_id, file_name, line_no,
    line; one null line for an empty document), ``<out>/quarantine`` (lines
    of hidden, subdirectory or unlisted files, with a reason) and
    ``<out>/bad_lines`` (lines holding U+FFFD, per file).  A null file_id in
    the lines fails the job.  Returns the document-line table.
    """
    out = _output_dir(spark, out_dir, "corpus_ingest")
    collections = read_table(spark, tables_dir, "collections")
    files = read_table(spark, tables_dir, "corpus_files")
    raw = read_table(spark, tables_dir, "corpus_lines", spread=True)
    checked = raw.withColumn(
        "file_id",
        F.when(F.col("file_id").isNull(), F.raise_error(F.lit("corpus line with null file_id")))
        .otherwise(F.col("file_id")),
    )
    docs = listed_documents(collections, files)
    lines = numbered_document_lines(checked, docs)
    lines.write.mode("errorifexists").parquet(f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    line_problems(collections, files, raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    (
        stored.where(F.col("line").contains("�"))
        .groupBy("file_id")
        .agg(F.count("*").alias("n_bad_lines"))
        .write.mode("errorifexists")
        .parquet(f"{out}/bad_lines")
    )
    return stored


def search_stored_index(
    spark: SparkSession, build_dir: str, query: str | None, k: int | None = None
) -> DataFrame:
    """Score documents against a query from a completed index build.

    The query's terms reach the Parquet scan of the term-sorted index as
    an IN filter, so row groups without them are skipped; the query's
    (term, qtf) rows, bounded by the query string, are broadcast.  Returns
    ``file_id, file_name, score``, or the k best with a ``rank`` when k is
    given.
    """
    index = read_index(spark, build_dir)
    scores = search_index(spark, index, query)
    return scores if k is None else top_k(scores, k, document_columns(index)[0])


def search_index(spark: SparkSession, index: DataFrame, query: str | None) -> DataFrame:
    """The document columns of an index table and each matching document's ``score``."""
    pieces = parse_query(spark, query)
    q = spark.createDataFrame(pieces, QUERY_TERMS_SCHEMA)
    found = index.where(F.col("term").isin([t for t, _ in pieces])).join(F.broadcast(q), "term")
    return sum_scores(found, document_columns(index))


# ------------------------------------------------------------------ text directories


def text_directory_index_job(spark: SparkSession, directory: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the index of a plain directory of text files: ``term, file_name, tfidf``."""
    out = _output_dir(spark, out_dir, "directory_index")
    build_index(spark, read_text_directory(spark, directory, key="file_name"), out)
    return read_index(spark, out)


def search_text_directory(
    spark: SparkSession, directory: str, query: str | None = "index report", out_dir: str | None = None
) -> DataFrame:
    """Score a directory's files against one query; stores a table and sorted text, returns ``file_name, score``."""
    out = _output_dir(spark, out_dir, "search_directory")
    corpus = read_text_directory(spark, directory, key="file_name")
    search(spark, tfidf_index(corpus), query, key="file_name").write.parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_scores_text(stored, f"{out}/scores")
    return stored


# ------------------------------------------------------------------ several tables


def index_text_tables(spark: SparkSession, corpora: dict[str, Corpus], out_dir: str | None = None) -> str:
    """Store one index for each named corpus below a new folder; returns that folder."""
    out = _output_dir(spark, out_dir, "text_tables")
    for source, corpus in corpora.items():
        build_index(spark, corpus, f"{out}/{source}", text=False)
    return out


def search_text_tables(spark: SparkSession, out_dir: str, query: str | None) -> DataFrame:
    """``source, doc_key, score`` of a query over the indexes that ``index_text_tables`` stored; keys are whole numbers."""
    found = spark.createDataFrame([], "source string, doc_key long, score double")
    for source in storage.subdirs(spark, out_dir):
        scores = search_stored_index(spark, f"{out_dir}/{source}", query)
        found = found.unionByName(scores.select(F.lit(source).alias("source"), F.col(scores.columns[0]).cast("long").alias("doc_key"), "score"))
    return found
