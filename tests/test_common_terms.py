"""A term that half of all postings hold is split over several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from termweave.operators.counting import stored_tf_weights, tfidf_weights

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def test_common_term_is_split(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            spark.conf.set(name, value)
        term = F.when(F.col("id") % 2 == 0, "the").otherwise(F.concat(F.lit("t"), (F.col("id") % 5000).cast("string")))
        postings = spark.range(0, 200_000, numPartitions=8).select(term.alias("term"), F.col("id").alias("file_id"))
        tf = postings.groupBy("term", "file_id").agg(F.count("*").cast("double").alias("tf"))
        placed = tfidf_weights(tf, 200_000).select("term", F.spark_partition_id().alias("task"))
        tasks = placed.where("term = 'the'").groupBy("task").count().collect()
        assert sum(r["count"] for r in tasks) == 100_000
        assert max(r["count"] for r in tasks) < 50_000
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_weights_don_t_depend_on_how_many_terms_are_broadcast(spark):
    rows = [(t, d, 1.0 + d / 8) for t, n in (("the", 40), ("of", 30), ("rare", 2), ("rarer", 1), ("rarest", 1)) for d in range(n)]
    tf = spark.createDataFrame(rows, "term string, file_id long, tf double")
    want = sorted(tfidf_weights(tf, 50).select("term", "file_id", "tfidf").collect())
    for most in (2, 4, 5):
        assert sorted(stored_tf_weights(tf, 50, most).select("term", "file_id", "tfidf").collect()) == want
