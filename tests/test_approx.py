"""Sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from termweave.operators import querylog
from termweave.plans import queries


def test_document_frequency_estimates(spark, sf001):
    exact = queries.document_frequency(spark, sf001)
    est = queries.approx_document_frequency(spark, sf001)
    both = exact.join(est, "term", "full_outer")
    assert both.where(F.col("df").isNull() | F.col("df_estimate").isNull()).count() == 0
    assert both.where(F.abs(F.col("df_estimate") - F.col("df")) > 0.05 * F.col("df") + 1).count() == 0


def test_distinct_queries_per_day(spark, sf001):
    requests = querylog.clean_requests(spark.read.parquet(f"{sf001}/query_log.parquet"))
    exact = {
        r.day: r.n
        for r in requests.where(F.col("normalized_query").isNotNull())
        .groupBy(querylog.utc_day(F.col("submitted_at")).alias("day"))
        .agg(F.count_distinct("normalized_query").alias("n"))
        .collect()
    }
    est = {r.day: r.n_queries_estimate for r in queries.approx_distinct_queries_per_day(spark, sf001).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.03 * n
