"""Checks of the file listing against the lines read for each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import BOM
from termweave.sources.corpus import is_hidden


def validation_report(collections: DataFrame, files: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """One row per listed file: whether it is a document and what is wrong with its lines.

    Columns: file_id, status ('hidden', 'subdirectory' or 'document'),
    n_lines, n_repeated_rows, n_bad_lines (U+FFFD), n_cr_lines, has_bom,
    size_ok (size_bytes equals the UTF-8 bytes of the distinct lines plus
    one LF each; null when size_bytes is unknown).  All per-file measures
    are partial-then-final aggregations, so a huge file is never one task.
    """
    rows = raw_lines.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    distinct = raw_lines.select("file_id", "line_offset", "line").distinct()
    per_file = distinct.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.when(F.col("line").contains("�"), 1).otherwise(0)).alias("n_bad_lines"),
        F.sum(F.when(F.col("line").contains("\r"), 1).otherwise(0)).alias("n_cr_lines"),
        F.max((F.col("line_offset") == 0) & F.col("line").startswith(BOM)).alias("has_bom"),
        F.sum(F.octet_length("line") + 1).alias("n_bytes"),
    )
    listing = files.join(collections.select("collection_id", "root_dir"), "collection_id", "left")
    status = (
        F.when(is_hidden(F.col("file_name")), F.lit("hidden"))
        .when(
            F.col("root_dir").isNull()
            | (F.col("path") != F.concat(F.col("root_dir"), F.lit("/"), F.col("file_name"))),
            F.lit("subdirectory"),
        )
        .otherwise(F.lit("document"))
    )
    out = listing.join(per_file, "file_id", "left").join(rows, "file_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_id",
        status.alias("status"),
        F.coalesce(F.col("n_lines"), zero).alias("n_lines"),
        (F.coalesce(F.col("n_rows"), zero) - F.coalesce(F.col("n_lines"), zero)).alias("n_repeated_rows"),
        F.coalesce(F.col("n_bad_lines"), zero).cast("long").alias("n_bad_lines"),
        F.coalesce(F.col("n_cr_lines"), zero).cast("long").alias("n_cr_lines"),
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
        F.when(
            F.col("size_bytes").isNotNull(),
            F.col("size_bytes") == F.coalesce(F.col("n_bytes"), zero),
        ).alias("size_ok"),
    )


def orphan_lines(files: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Lines read for file_ids the listing does not contain, summarised per file_id."""
    orphans = raw_lines.join(files.select("file_id"), "file_id", "left_anti")
    return orphans.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("line_offset").alias("n_lines"),
        F.min("read_at").alias("first_read_at"),
        F.max("read_at").alias("last_read_at"),
    )
