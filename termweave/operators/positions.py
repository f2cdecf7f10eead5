"""Where terms stand in documents, and phrases found from those positions.

Positions run through a whole document: its lines follow one another without a
gap, so a phrase can run over a line end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.text import lower_tokens

# Token counts of a document's lines are added up in blocks of 2**16 lines.
LINE_BLOCK_BITS = 16


def token_positions(lines: DataFrame, terms: list[str] | None = None, key: str = "file_id") -> DataFrame:
    """``term, key, position`` of every token, positions from 0 in each document.

    ``lines`` holds key, line_no and line.  With ``terms``, only their tokens are
    returned; the others are still counted but never leave the task that cuts them.
    """
    found = F.transform(lower_tokens(F.col("line")), lambda t, i: F.struct(i.alias("at"), t.alias("term")))
    if terms is not None:
        kept = F.filter(found, lambda f: f["term"].isin(terms))
    else:
        kept = found
    counted = lines.where("line is not null").select(
        key, "line_no", F.shiftright("line_no", LINE_BLOCK_BITS).alias("block"), F.size(found).alias("n"), kept.alias("found")
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_block = counted.withColumn("start", F.coalesce(F.sum("n").over(before.partitionBy(key, "block").orderBy("line_no")), F.lit(0)))
    sizes = counted.groupBy(key, "block").agg(F.sum("n").alias("n"))
    blocks = sizes.select(key, "block", F.coalesce(F.sum("n").over(before.partitionBy(key).orderBy("block")), F.lit(0)).alias("block_start"))
    return (
        in_block.where(F.size("found") > 0)
        .join(blocks, [key, "block"])
        .select(key, (F.col("block_start") + F.col("start")).alias("start"), F.explode("found").alias("f"))
        .select("f.term", key, (F.col("start") + F.col("f.at")).alias("position"))
    )


def phrase_counts(positions: DataFrame, pieces: list[str], key: str = "file_id") -> DataFrame:
    """``key, n``: how often the pieces stand next to each other, in order, in every document that has them so.

    Every token points to the places where a phrase holding it would start; a
    place that all pieces point to is an occurrence.  Occurrences may overlap.
    """
    if not pieces:
        return positions.select(key, F.lit(0).cast("long").alias("n")).limit(0)
    places = {t: [i for i, p in enumerate(pieces) if p == t] for t in pieces}
    offsets = F.coalesce(*(F.when(F.col("term") == t, F.array(*map(F.lit, at))) for t, at in places.items()))
    starts = positions.where(F.col("term").isin(list(places))).select(key, "position", F.explode(offsets).alias("place"))
    whole = starts.groupBy(key, (F.col("position") - F.col("place")).alias("start")).agg(F.count("*").alias("pieces"))
    return whole.where(F.col("pieces") == len(pieces)).groupBy(key).agg(F.count("*").alias("n"))
