"""Sketch-based estimates of corpus and log statistics.

Each estimate is a mergeable sketch aggregated map-side, so only small
sketches cross the network instead of (term, document) pairs or distinct
values:

* HyperLogLog (``hll_sketch_agg``) for distinct counts;
* a frequent-items sketch (``approx_top_k``) for the heaviest terms;
* percentile_approx (Greenwald-Khanna style) for length quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.counting import token_rows
from termweave.sources.corpus import Corpus

# HLL register count 2**14: relative standard error about 0.8%.
HLL_LG_K = 14
# Items the frequent-items sketch tracks; its count error is a small
# multiple of total / FREQUENT_ITEMS.
FREQUENT_ITEMS = 65536
QUANTILE_ACCURACY = 10000


def approx_document_frequency(corpus: Corpus) -> DataFrame:
    """``term, df_estimate``: distinct documents per term from HLL sketches.

    The token stream is aggregated by term only; no (term, document)
    shuffle is needed.  The set of terms is exact.
    """
    return (
        token_rows(corpus)
        .groupBy("term")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(corpus.key, HLL_LG_K)).cast("double").alias("df_estimate"))
    )


def approx_vocabulary_size(corpus: Corpus, collections: DataFrame) -> DataFrame:
    """``collection_id, n_terms_estimate`` per collection, plus a null row for all.

    Per-collection sketches are unioned for the whole corpus, so the token
    stream is read once.
    """
    toks = token_rows(corpus).join(corpus.docs.select(corpus.key, "collection_id"), corpus.key)
    sketches = toks.groupBy("collection_id").agg(F.hll_sketch_agg("term", HLL_LG_K).alias("s"))
    per = collections.select("collection_id").join(sketches, "collection_id", "left").select(
        "collection_id",
        F.coalesce(F.hll_sketch_estimate("s").cast("double"), F.lit(0.0)).alias("n_terms_estimate"),
    )
    total = sketches.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("s")).cast("double"), F.lit(0.0)).alias(
            "n_terms_estimate"
        )
    ).select(F.lit(None).cast("long").alias("collection_id"), "n_terms_estimate")
    return per.unionByName(total)


def approx_top_terms(corpus: Corpus, k: int = 100) -> DataFrame:
    """``term, cf_estimate``: the k most frequent terms, one pass over tokens."""
    top = token_rows(corpus).agg(
        F.expr(f"approx_top_k(term, {k}, {FREQUENT_ITEMS})").alias("top")
    )
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("cf_estimate")
    )


def approx_length_quantiles(lengths: DataFrame, ps: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """``p, n_tokens``: approximate percentiles of document length in tokens."""
    q = lengths.agg(
        F.percentile_approx("n_tokens", list(ps), QUANTILE_ACCURACY).alias("q")
    )
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("v"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.v").cast("long").alias("n_tokens"))


def approx_distinct_queries_per_day(requests: DataFrame, day_col) -> DataFrame:
    """``day, n_queries_estimate``: distinct normalized queries per UTC day."""
    return (
        requests.where(F.col("normalized_query").isNotNull())
        .groupBy(day_col.alias("day"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("normalized_query", HLL_LG_K))
            .cast("double")
            .alias("n_queries_estimate")
        )
    )
