"""Term counts, term frequencies, document frequencies and TF-IDF weights.

Definitions, for a term t and a document d of a corpus of N documents:

* n(t, d): occurrences of the lower-cased token t in d (no row when 0);
* tf(t, d) = 1 + log10(n), not divided by the document's length;
* df(t): documents containing t;  idf(t) = log10(1 + N / df);
* tfidf(t, d) = tf * idf.

All are plain aggregations and joins, so Spark combines counts map-side
before any shuffle and no task ever sees a whole document or term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import tokens
from termweave.sources.corpus import Corpus
from termweave.storage import stored

# Statistics of at most this many terms are broadcast (about 100 bytes each).
BROADCAST_TERMS = 500_000


def token_rows(corpus: Corpus) -> DataFrame:
    """One row per token occurrence: ``key, term``."""
    return corpus.lines.select(
        corpus.key, F.explode(tokens(F.col("line"))).alias("token")
    ).select(corpus.key, F.lower("token").alias("term"))


def doc_word_count(corpus: Corpus) -> DataFrame:
    """``term, key, n``: occurrences of each term in each document."""
    return token_rows(corpus).groupBy("term", corpus.key).agg(F.count("*").alias("n"))


def with_tf(counts: DataFrame) -> DataFrame:
    """Add ``tf = 1 + log10(n)`` to a counts table."""
    return counts.withColumn("tf", F.lit(1.0) + F.log10(F.col("n").cast("double")))


def term_frequency(corpus: Corpus) -> DataFrame:
    """``term, key, tf``."""
    return with_tf(doc_word_count(corpus)).select("term", corpus.key, "tf")


def corpus_size(corpus: Corpus) -> DataFrame:
    """One row, ``n_docs``: every document, also those without tokens."""
    return corpus.docs.agg(F.count_distinct(corpus.key).alias("n_docs"))


def document_count(corpus: Corpus) -> int:
    """N as a number: the corpus's documents, counted once on the listing.

    IDF needs this one scalar; as a literal it costs no join at all.
    """
    if corpus.n_docs is not None:
        return corpus.n_docs
    return corpus_size(corpus).first()["n_docs"]


def document_frequency(tf: DataFrame) -> DataFrame:
    """``term, df`` from a table with one row per (term, document).

    Counting the ``tf`` column (not ``*``) keeps that column in both uses
    of the TF table, so the corpus is tokenized once and the exchange is
    reused.
    """
    return tf.groupBy("term").agg(F.count("tf").alias("df"))


def idf_column(df_col: F.Column, n_docs: int | F.Column) -> F.Column:
    n = n_docs if isinstance(n_docs, F.Column) else F.lit(int(n_docs))
    return F.log10(F.lit(1.0) + n.cast("double") / df_col.cast("double"))


def inverse_document_frequency(tf: DataFrame, n_docs: int) -> DataFrame:
    """``term, df, idf`` with idf = log10(1 + N / df); ``n_docs`` is N."""
    return document_frequency(tf).select(
        "term", "df", idf_column(F.col("df"), n_docs).alias("idf")
    )


def reshuffled(column: str) -> F.Column:
    """A string column without nulls as a computed one, for the aggregated side of a join.

    Spark splits a skewed join partition only if both sides come straight
    from a shuffle.  An aggregate on the join key is not shuffled again, so a
    common term would stay in one task; a computed key is.  The aggregated
    side is small next to the other.
    """
    return F.coalesce(F.concat(F.col(column), F.lit("")), F.lit(""))


def tfidf_weights(tf: DataFrame, n_docs: int, key: str = "file_id") -> DataFrame:
    """The TF table's columns plus ``df, idf, tfidf``, one row per (term, document).

    Extra columns of the TF table (such as ``n`` or ``file_name``) are kept.

    The TF table is joined to the per-term statistics on ``term``.  Spark
    broadcasts the statistics when adaptive execution measures them small
    enough; otherwise it sort-merge joins and splits the partitions of very
    common terms (adaptive skew-join handling).
    """
    tf = tf.where("term is not null")  # said once, so that both uses of the table keep one plan
    idf = inverse_document_frequency(tf, n_docs).withColumn("term", reshuffled("term"))
    return tf.join(idf, "term").withColumn("tfidf", F.col("tf") * F.col("idf"))


def stored_tf_weights(tf: DataFrame, n_docs: int, most: int = BROADCAST_TERMS) -> DataFrame:
    """:func:`tfidf_weights` of a stored TF table, without shuffling the postings of common terms.

    A term is common if it has at least one in ``most`` of all postings, so no
    more than ``most`` terms are, and their statistics are broadcast.  Only the
    postings of the other terms, if there are any, are shuffled to theirs.
    """
    tf = tf.where("term is not null")
    idf = stored(inverse_document_frequency(tf, n_docs), "idf")
    n_terms, n_postings = idf.agg(F.count("*"), F.sum("df")).first()
    common = F.lit(True) if n_terms <= most else F.col("df") * most >= n_postings
    weighted = tf.join(F.broadcast(idf.where(common)), "term")
    if n_terms > most:
        others = tf.join(F.broadcast(idf.where(common).select("term")), "term", "left_anti")
        weighted = weighted.unionByName(others.join(idf.where(~common).withColumn("term", reshuffled("term")), "term"))
    return weighted.withColumn("tfidf", F.col("tf") * F.col("idf"))


def tfidf_index(corpus: Corpus) -> DataFrame:
    """``term, key, tfidf`` of a corpus, computed on the fly."""
    tf = term_frequency(corpus)
    return tfidf_weights(tf, document_count(corpus), corpus.key).select(
        "term", corpus.key, "tfidf"
    )


def posting_lists(tf: DataFrame, key: str = "file_id", terms: list[str] | None = None) -> DataFrame:
    """``term, postings``: each term with its (key, tf) pairs, ordered by key.

    One array per term, so a common term's row grows with the corpus; keep
    this off the scoring path and pass ``terms`` when only a few are needed
    (the filter reaches the scan of a stored TF table).
    """
    if terms is not None:
        tf = tf.where(F.col("term").isin(terms))
    return tf.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct(F.col(key), F.col("tf")))).alias("postings")
    )
