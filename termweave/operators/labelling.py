"""What a document is about: its most telling words and the collection it fits best."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.counting import reshuffled
from termweave.operators.search import top_k_per_group
from termweave.operators.similarity import unit_entries

LETTER = r"\p{L}"


def keywords(index: DataFrame, k: int = 10, key: str = "file_id") -> DataFrame:
    """``key, rank, term, tfidf``: the k heaviest terms with a letter of every document.

    Ties go to the first term in code-point order.  A document without such terms has no row.
    """
    words = index.where(F.col("term").rlike(LETTER)).select(key, "term", F.col("tfidf").alias("score"))
    return top_k_per_group(words, [key], k, key="term").select(key, "rank", "term", F.col("score").alias("tfidf"))


def collection_fit(index: DataFrame, docs: DataFrame, key: str = "file_id") -> DataFrame:
    """How well every document fits its own collection, and which collection it fits best.

    A fit is the cosine between the document's weights and the sum of the unit
    vectors of a collection's other documents, 0 if it has none.  Returns ``key,
    collection_id, own_fit, best_collection_id, best_fit`` for every document
    with tokens; equal fits (to 6 places) go to its own collection, then to the
    smaller id.  ``docs`` holds each document's key and collection_id.

    A document's own vector is taken out of its collection's sum u + s by
    arithmetic (u.s = u.(u + s) - 1), so there is one sum per collection, not
    one per document.
    """
    entries = unit_entries(index, key).join(docs.select(key, "collection_id"), key)
    sums = entries.groupBy("collection_id", "term").agg(F.sum("w").alias("s"))
    sizes = entries.groupBy("collection_id").agg(F.count_distinct(key).alias("n"))
    lengths = sums.groupBy("collection_id").agg(F.sum(F.col("s") * F.col("s")).alias("squared")).join(sizes, "collection_id")
    # One row per term with all collections' sums: no more entries than there are collections.
    per_term = sums.groupBy("term").agg(F.collect_list(F.struct(F.col("collection_id").alias("other"), "s")).alias("sums"))
    products = (
        entries.join(per_term.withColumn("term", reshuffled("term")), "term")
        .select(key, "collection_id", "w", F.explode("sums").alias("c"))
        .groupBy(key, "collection_id", F.col("c.other").alias("other"))
        .agg(F.sum(F.col("w") * F.col("c.s")).alias("dot"))
    )
    own = F.col("other") == F.col("collection_id")
    alone = own & (F.col("n") == 1)
    cosine = F.when(own, (F.col("dot") - 1) / F.sqrt(F.col("squared") - 2 * F.col("dot") + 1)).otherwise(F.col("dot") / F.sqrt("squared"))
    fit = F.when(alone, 0.0).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))
    fits = products.join(lengths.withColumnRenamed("collection_id", "other"), "other").withColumn("fit", fit)
    best = F.max_by(F.struct("other", "fit"), F.struct(F.round("fit", 6), own, -F.col("other")))
    return (
        fits.groupBy(key, "collection_id")
        .agg(F.max(F.when(own, F.col("fit"))).alias("own_fit"), best.alias("best"))
        .select(key, "collection_id", "own_fit", F.col("best.other").alias("best_collection_id"), F.col("best.fit").alias("best_fit"))
    )
