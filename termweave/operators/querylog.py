"""Analysis of the search log: cleaning, popularity, volume and delays.

A logged request repeated on request_id is a retry, an exact copy of the
row, and counts once (a hash de-duplication of the whole row).
A query's pieces are its lower-cased text split at single spaces, empty
pieces dropped; its normalized form joins the pieces with one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.text import normalized_query, query_pieces

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (independent of the session time zone)."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / HOUR_MICROS) * HOUR_MICROS)


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int"))


def clean_requests(log: DataFrame) -> DataFrame:
    """One row per request: ``request_id, collection_id, normalized_query,
    n_pieces, submitted_at, received_at, client_app``."""
    once = log.distinct()
    return once.select(
        "request_id",
        "collection_id",
        normalized_query(F.col("query")).alias("normalized_query"),
        F.size(query_pieces(F.col("query"))).cast("int").alias("n_pieces"),
        "submitted_at",
        "received_at",
        "client_app",
    )


def query_terms(log: DataFrame) -> DataFrame:
    """``request_id, term, qtf``: each request's distinct pieces and repeats."""
    once = log.select("request_id", "query").distinct()
    return (
        once.select("request_id", F.explode(query_pieces(F.col("query"))).alias("term"))
        .groupBy("request_id", "term")
        .agg(F.count("*").cast("int").alias("qtf"))
    )


def query_term_popularity(terms: DataFrame) -> DataFrame:
    """``term, n_requests, total_qtf`` from :func:`query_terms` rows."""
    return terms.groupBy("term").agg(
        F.count("*").alias("n_requests"), F.sum("qtf").cast("long").alias("total_qtf")
    )


def popular_queries(requests: DataFrame, k: int = 50) -> DataFrame:
    """``rank, normalized_query, n_requests, first_submitted_at``: the k most asked."""
    per_query = (
        requests.where(F.col("normalized_query").isNotNull())
        .groupBy("normalized_query")
        .agg(F.count("*").alias("n_requests"), F.min("submitted_at").alias("first_submitted_at"))
    )
    order = [F.col("n_requests").desc(), F.col("normalized_query").asc()]
    best = per_query.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "normalized_query",
        "n_requests",
        "first_submitted_at",
    )


def hourly_query_volume(requests: DataFrame) -> DataFrame:
    """``hour_start, n_requests, n_queries`` per UTC hour of submission."""
    return requests.groupBy(hour_start(F.col("submitted_at")).alias("hour_start")).agg(
        F.count("*").alias("n_requests"),
        F.count_distinct("normalized_query").alias("n_queries"),
    )


def late_requests(requests: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Requests logged more than ``max_delay_seconds`` after submission."""
    delay = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / 1e6
    return (
        requests.select("request_id", "submitted_at", "received_at", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > max_delay_seconds)
    )


def zero_hit_requests(requests: DataFrame, index_terms: DataFrame) -> DataFrame:
    """Requests with pieces of which none is an index term.

    ``index_terms`` holds one row per distinct term.  Pieces are joined to
    it once per distinct normalized query, not per request.
    """
    queries = requests.where(F.col("normalized_query").isNotNull()).select("normalized_query").distinct()
    pieces = queries.select("normalized_query", F.explode(F.split("normalized_query", " ")).alias("term"))
    hits = pieces.join(index_terms, "term", "left_semi").select("normalized_query").distinct()
    zero = queries.join(hits, "normalized_query", "left_anti")
    return requests.join(zero, "normalized_query", "left_semi")


def zero_hit_queries(requests: DataFrame, index_terms: DataFrame) -> DataFrame:
    """``normalized_query, n_requests`` for queries that match no index term."""
    return zero_hit_requests(requests, index_terms).groupBy("normalized_query").agg(
        F.count("*").alias("n_requests")
    )


# Hashes that two terms share when one edit turns one into the other: the same
# letter replaced, or one term equal to the other without a letter.
_WITHOUT_LETTER = "concat(left(term, i - 1), substring(term, i + 1))"
_LETTERS = "if(term = '', array(), sequence(1, char_length(term)))"
_REPLACED = f"transform({_LETTERS}, i -> xxhash64(i, {_WITHOUT_LETTER}))"
_SHORTER = f"transform({_LETTERS}, i -> xxhash64('%s', {_WITHOUT_LETTER}))"


def term_suggestions(asked: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``term, n_requests, suggestion, suggestion_df`` of the asked terms that the vocabulary lacks.

    The suggestion is the term one inserted, deleted or replaced code point
    away with the largest df, ties by code-point order; null if there is none.
    Candidates share a hash with the asked term and are then verified, so no
    term is compared with the whole vocabulary.
    """
    unknown = asked.join(vocabulary, "term", "left_anti").checkpoint()
    longest = unknown.agg(F.max(F.length("term"))).first()[0] or 0
    asked_keys = F.expr(f"concat({_REPLACED}, {_SHORTER % 'asked'}, array(xxhash64('known', term)))")
    known_keys = F.expr(f"concat({_REPLACED}, {_SHORTER % 'known'}, array(xxhash64('asked', term)))")
    left = unknown.select("term", F.explode(asked_keys).alias("edit"))
    right = vocabulary.where(F.length("term") <= longest + 1).select(
        F.col("term").alias("suggestion"), F.col("df").alias("suggestion_df"), F.explode(known_keys).alias("edit")
    )
    near = left.join(right, "edit").where(F.levenshtein("term", "suggestion") == 1)
    best = near.groupBy("term").agg(
        F.min(F.struct((-F.col("suggestion_df")).alias("order"), "suggestion", "suggestion_df")).alias("best")
    )
    return unknown.join(best, "term", "left").select("term", "n_requests", "best.suggestion", "best.suggestion_df")
