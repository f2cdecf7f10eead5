"""Reading the Parquet tables a collection of text files is described by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    With ``spread``, a scan that yields fewer partitions than the cluster has
    cores is spread round-robin over the cores.  Small inputs are often a
    single Parquet row group, which Spark cannot split; on large inputs the
    scan already has many partitions and nothing changes.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
