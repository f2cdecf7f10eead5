"""Postings in blocks that carry their largest weight, and top-k search that skips blocks.

Documents of similar length share a block, because long documents collect the
high scores.  A query first reads only the blocks' largest weights.  They bound
the score of every document of a block, so once k documents are scored, blocks
that can't beat the k-th of them are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.search import QUERY_TERMS_SCHEMA, parse_query, top_k

BLOCK_DOCUMENTS = 1024
# Ranks compare scores rounded to six places, so a bound this much lower can still tie.
TIE = 1e-6


def blocked_postings(index: DataFrame, block_documents: int = BLOCK_DOCUMENTS, key: str = "file_id") -> DataFrame:
    """``term, block, largest, documents, weights``: each term's postings in blocks of similarly long documents.

    No row holds more than about ``block_documents`` postings, however common the term.
    """
    lengths = index.groupBy(key).agg(F.sum("tfidf").alias("length"))
    documents = lengths.count()
    blocks = -(-documents // block_documents)
    cuts = lengths.agg(F.percentile_approx("length", [i / blocks for i in range(1, blocks)] or [1.0], 50 * max(blocks, 2))).first()[0] or [0.0]
    place = Bucketizer(splits=[-float("inf"), *sorted(set(cuts)), float("inf")], inputCol="length", outputCol="block")
    dealt = place.transform(lengths).select(key, F.col("block").cast("int").alias("block"))
    posting = F.sort_array(F.collect_list(F.struct(key, "tfidf")))
    return (
        index.join(dealt, key)
        .groupBy("term", "block")
        .agg(F.max("tfidf").alias("largest"), posting.alias("p"))
        .select("term", "block", "largest", F.col(f"p.{key}").alias("documents"), F.col("p.tfidf").alias("weights"))
    )


@dataclass(frozen=True)
class BoundedSearch:
    """``best`` holds rank, key and score; the counts say how many blocks of documents were scored."""

    best: DataFrame
    blocks: int
    blocks_read: int


def bounded_top_documents(spark: SparkSession, postings: DataFrame, query: str | None, k: int = 10, key: str = "file_id") -> BoundedSearch:
    """The k best documents of a query, from stored :func:`blocked_postings`."""
    pieces = parse_query(spark, query)
    asked = F.broadcast(spark.createDataFrame(pieces, QUERY_TERMS_SCHEMA))  # bounded by the query string
    rows = postings.where(F.col("term").isin([t for t, _ in pieces])).join(asked, "term")
    bounds = rows.groupBy("block").agg(F.sum(F.col("largest") * F.col("qtf")).alias("bound"), F.max(F.size("documents")).alias("n"))
    # One small row per block of documents that holds a piece.
    ordered = bounds.orderBy(F.desc("bound"), "block").collect()

    def scores(blocks: list[int]) -> DataFrame:
        listed = rows.where(F.col("block").isin(blocks)).select("qtf", F.explode(F.arrays_zip("documents", "weights")).alias("p"))
        return listed.groupBy(F.col("p.documents").alias(key)).agg(F.sum(F.col("p.weights") * F.col("qtf")).alias("score"))

    first, held = 0, 0
    while first < len(ordered) and held < k:
        held += ordered[first].n
        first += 1
    least = float("-inf")
    if held >= k and first:
        least = top_k(scores([r.block for r in ordered[:first]]), k, key).agg(F.min("score")).first()[0]
    read = [r.block for r in ordered if r.bound + TIE >= least]
    return BoundedSearch(top_k(scores(read), k, key).select("rank", key, "score"), len(ordered), len(read))
