"""Where jobs write, and the few file-system checks they need.

Outputs go under the folder the session names in ``spark.checkpoint.dir``
(shared storage on a cluster).  Paths are checked through Hadoop's file
system API, so they work on HDFS, object stores and local disks alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; jobs write their outputs below it."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example with spark.sparkContext.setCheckpointDir)"
        )
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the work root and read it back.

    The result has no lineage, and Spark knows its real size.  A checkpoint
    would keep the size estimate of its plan: estimates multiply in joins, so
    in a loop they soon outgrow every number and no small table is broadcast.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark reports file paths."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path``."""
    fs, p = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file, failing if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()
