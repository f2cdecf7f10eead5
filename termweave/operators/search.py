"""Keyword search over a TF-IDF index.

A query is lower-cased and split at single spaces; empty pieces are
dropped, and tabs or punctuation stay inside a piece.  A piece matches the
index term equal to it.  A document's score is the sum, over pieces, of
its weight for the piece, a repeated piece counting again; documents
matching no piece are absent.  Scores are not normalised.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from termweave.functions.text import normalized_query, query_pieces
from termweave.operators.scoring import best_of_block
from termweave.sources.corpus import BROADCAST_DOCS_ROWS
from termweave.storage import stored

# Documents are dealt to at least this many blocks in a batch search, so that no
# task holds all documents (and all queries) of a common term.
DOCUMENT_BLOCKS = 32
# Postings of asked terms in one block, about.
POSTINGS_PER_BLOCK = 500_000
# Searches that one task scores at once, about.
SEARCHES_PER_PART = 50_000
# Up to this many terms of distinct searches are broadcast (about 60 bytes each).
BROADCAST_SEARCH_TERMS = 500_000
# Postings that one task matches with all searches where scores need more than a sum.
POSTINGS_PER_TASK = 100_000

# Up to this many asked terms are written into the plan as a filter.
PUSHED_TERMS = 10_000

QUERY_TERMS_SCHEMA = "term string, qtf int"


def parse_query(spark: SparkSession, query: str | None) -> list[tuple[str, int]]:
    """The query's distinct pieces and their repeat counts.

    The query is lower-cased by Spark, as the indexed terms are, so both
    sides use the same case mapping.  The result is bounded by the length
    of the query string.
    """
    if query is None:
        return []
    rows = (
        spark.range(1)
        .select(F.explode(query_pieces(F.lit(query))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").cast("int").alias("qtf"))
        .collect()
    )
    return sorted((r.term, r.qtf) for r in rows)


def match_terms(
    spark: SparkSession,
    index: DataFrame,
    query: str | None,
    key: str = "file_id",
    weight: str = "tfidf",
) -> DataFrame:
    """Index rows whose term is a piece of the query: ``term, key, weight, qtf``.

    The pieces are both a filter (pushed into the scan of a stored index)
    and a join to the query's (term, qtf) table, which is broadcast: its
    size is bounded by the query string.
    """
    pieces = parse_query(spark, query)
    q = spark.createDataFrame(pieces, QUERY_TERMS_SCHEMA)
    if not pieces:
        return index.limit(0).join(q, "term").select("term", key, weight, "qtf")
    terms = [t for t, _ in pieces]
    return (
        index.where(F.col("term").isin(terms))
        .join(F.broadcast(q), "term")
        .select("term", key, weight, "qtf")
    )


def keep_terms(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Index rows of the given ``terms``.

    Up to PUSHED_TERMS distinct terms become a filter, which reaches the scan
    of a stored index and the tokenizer of one computed on the fly; more are
    left to a join.
    """
    distinct = terms.select("term").distinct()
    found = [r.term for r in distinct.limit(PUSHED_TERMS + 1).collect()]
    if len(found) > PUSHED_TERMS:
        return index.join(distinct, "term", "left_semi")
    return index.where(F.col("term").isin(found))


def sum_scores(matched: DataFrame, keys: list[str], weight: str = "tfidf") -> DataFrame:
    """Sum matched weights per document, each counted qtf times."""
    return matched.groupBy(*keys).agg(F.sum(F.col(weight) * F.col("qtf")).alias("score"))


def search(
    spark: SparkSession,
    index: DataFrame,
    query: str | None,
    key: str = "file_id",
    weight: str = "tfidf",
) -> DataFrame:
    """``key, score`` for every document matching at least one piece."""
    return sum_scores(match_terms(spark, index, query, key, weight), [key], weight)


def rank_order(key: str) -> list[Column]:
    """Score rounded to 6 places, descending, then the key ascending."""
    return [F.round("score", 6).desc(), F.col(key).asc()]


def top_k(scores: DataFrame, k: int, key: str = "file_id") -> DataFrame:
    """The k best rows of a score table, with a 1-based ``rank``.

    Planned as a take-ordered: every partition keeps its own k best and only
    those reach the final merge.
    """
    best = scores.orderBy(*rank_order(key)).limit(k)
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy(*rank_order(key))).cast("int")
    )


def top_k_per_group(scores: DataFrame, groups: list[str], k: int, key: str = "file_id") -> DataFrame:
    """The k best rows of every group, with a 1-based ``rank``.

    Spark plans a rank filter over a window as a group limit applied before
    the shuffle as well as after it, so even a very common query ships at
    most k rows per map task.
    """
    w = Window.partitionBy(*groups).orderBy(*rank_order(key))
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= k
    )


def request_queries(requests: DataFrame) -> DataFrame:
    """``request_id, collection_id, normalized_query`` once per request.

    Rows repeated on request_id are exact copies, so a hash de-duplication
    of the whole row keeps one.
    """
    return requests.select("request_id", "collection_id", "query").distinct().select(
        "request_id", "collection_id", normalized_query(F.col("query")).alias("normalized_query")
    )


def each_of(n: int) -> Column:
    """Repeats a row for each of the numbers 0 to n - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def matched_by_document(postings: DataFrame, terms: DataFrame, key: str = "file_id") -> DataFrame:
    """Stored postings joined to the stored terms of many searches, all rows of a document in one task.

    Scores summed per search and document then need no shuffle, unless the
    searches have more than BROADCAST_SEARCH_TERMS terms.
    """
    blocks = max(DOCUMENT_BLOCKS, postings.count() // POSTINGS_PER_TASK)
    asked = F.broadcast(terms) if terms.count() <= BROADCAST_SEARCH_TERMS else terms
    return postings.repartition(blocks, key).join(asked, "term")


def scored_in_blocks(
    postings: DataFrame, wanted: DataFrame, n_searches: int, score: Callable[[pa.Table, pa.Table], pa.Table], least_blocks: int = DOCUMENT_BLOCKS
) -> DataFrame:
    """``search, document, score`` of searches, by a function of a block's postings and the terms asked of it.

    ``postings`` is a stored table with document and held_in, the document's
    collection; ``wanted`` has search and collection_id (null: all documents).
    Searches are dealt to parts and documents to blocks, both of bounded size, and
    every two meet in one task.  Searches are copied to every block, so a few
    documents do best with a small ``least_blocks``.
    """
    parts = 1 + n_searches // SEARCHES_PER_PART
    blocks = max(least_blocks, postings.count() // POSTINGS_PER_BLOCK)
    # Once for searches of everything, once for those of the document's own collection.
    everywhere = F.lit("")
    scopes = F.array_distinct(F.array(everywhere, F.coalesce(F.col("held_in").cast("string"), everywhere)))
    block = F.pmod(F.xxhash64("document"), F.lit(blocks))
    have = postings.withColumn("block", block).withColumn("scope", F.explode(scopes)).drop("held_in").withColumn("part", each_of(parts))
    scope = F.coalesce(F.col("collection_id").cast("string"), everywhere)
    asking = wanted.withColumn("scope", scope).withColumn("part", F.pmod(F.xxhash64("search"), F.lit(parts))).withColumn("block", each_of(blocks))
    places = ["scope", "part", "block"]
    schema = StructType([StructField("search", LongType()), StructField("document", postings.schema["document"].dataType), StructField("score", DoubleType())])

    def meet(documents: pa.Table, terms: pa.Table) -> pa.Table:
        return score(documents, terms)

    return have.groupBy(*places).cogroup(asking.groupBy(*places)).applyInArrow(meet, schema)


def best_documents(searches: DataFrame, postings: DataFrame, k: int = 10, key: str = "file_id") -> DataFrame:
    """``normalized_query, collection_id, rank, key, score``: the k best documents of every distinct search.

    ``searches`` has normalized_query and collection_id (null: all documents);
    ``postings`` has term, key, tfidf and held_in, the document's collection.

    Only the k best documents of each search leave a block of documents.
    """
    asked = searches.where("normalized_query is not null").distinct()
    asked = stored(asked.withColumn("search", F.monotonically_increasing_id()), "searches")
    pieces = asked.select("search", "collection_id", F.explode(F.split("normalized_query", " ")).alias("term"))
    qterms = pieces.groupBy("search", "collection_id", "term").agg(F.count("*").cast("double").alias("qtf"))
    held = stored(keep_terms(postings.select("term", key, "tfidf", "held_in"), qterms), "asked-postings")
    have = held.select("term", F.col(key).alias("document"), F.col("tfidf").alias("weight"), "held_in")
    scores = scored_in_blocks(have, qterms, asked.count(), lambda block, wanted: best_of_block(block, wanted, k)).withColumnRenamed("document", key)
    best = top_k_per_group(scores, ["search"], k, key)
    return best.join(asked, "search").select("normalized_query", "collection_id", "rank", key, "score")


def batch_top_documents(
    requests: DataFrame,
    index: DataFrame,
    docs: DataFrame,
    k: int = 10,
    key: str = "file_id",
    docs_rows: int | None = None,
) -> DataFrame:
    """Top-k documents for every request: ``request_id, rank, key, score``.

    ``requests`` has request_id, collection_id and query; a null
    collection_id searches all documents, else only that collection's.
    Identical (normalized query, collection) pairs are scored once, so a
    query asked by a tenth of all requests costs one search, not millions.
    ``docs_rows``, the counted size of ``docs``, lets the listing be
    broadcast when it is within BROADCAST_DOCS_ROWS.
    """
    reqs = request_queries(requests).where(F.col("normalized_query").isNotNull())
    listing = docs.select(key, F.col("collection_id").alias("held_in"))
    if docs_rows is not None and docs_rows <= BROADCAST_DOCS_ROWS:
        listing = F.broadcast(listing)
    postings = index.select("term", key, "tfidf").join(listing, key)
    best = best_documents(reqs.select("normalized_query", "collection_id"), postings, k, key)
    on = [
        reqs["normalized_query"] == best["normalized_query"],
        reqs["collection_id"].eqNullSafe(best["collection_id"]),
    ]
    return reqs.join(best, on).select(
        reqs["request_id"], best["rank"], best[key], best["score"]
    )


def rank_queries(queries: DataFrame, index: DataFrame, k: int = 10, key: str = "file_id") -> DataFrame:
    """``normalized_query, rank, key, score``: the k best documents of every distinct normalized query."""
    everywhere = F.lit(None).cast("long")
    searches = queries.select("normalized_query", everywhere.alias("collection_id"))
    return best_documents(searches, index.withColumn("held_in", everywhere), k, key).drop("collection_id")


def ranking_changes(queries: DataFrame, before: DataFrame, after: DataFrame, key: str = "file_id") -> DataFrame:
    """How two rankings of the same queries differ: one row per row of ``queries``.

    The rankings are :func:`rank_queries` rows.  Adds ``n_before``, ``n_after``,
    ``n_kept`` (documents in both) and ``first_changed`` (another document, or
    none, at rank 1) to the columns of ``queries``, which has one row per
    normalized query.
    """
    old, new = (r.select("normalized_query", key, F.col("rank").alias(name)) for r, name in ((before, "old"), (after, "new")))
    first = [F.max(F.when(F.col(name) == 1, F.col(key))) for name in ("old", "new")]
    found = old.join(new, ["normalized_query", key], "full_outer").groupBy("normalized_query").agg(
        F.count("old").alias("n_before"),
        F.count("new").alias("n_after"),
        F.count(F.col("old") + F.col("new")).alias("n_kept"),
        (~first[0].eqNullSafe(first[1])).alias("first_changed"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("n_before", "n_after", "n_kept")]
    return queries.join(found, "normalized_query", "left").select(*queries.columns, *counts, F.coalesce("first_changed", F.lit(False)).alias("first_changed"))
