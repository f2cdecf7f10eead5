"""Ranks of all rows of a table by a distributed radix sort.

The keys are cut into digits.  From the last digit to the first, every pass
counts the digits of each block of rows, adds the counts up over digits and
blocks, and so knows each row's place in the new order without comparing rows.
The places of the last pass are the ranks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.storage import stored


DIGIT_BITS = 12
#: Flipping the sign bit makes signed numbers sort as their bits do.
SIGN = -1 << 63
#: Rows that one task sorts at a time, at most.
BLOCK_ROWS = 1 << 20


def _digits(rows: DataFrame, keys: list[str]) -> tuple[int, list[tuple[str, int]]]:
    """Number of rows, and (key, shift) of every digit in which keys differ, last digit first."""
    ends = rows.agg(F.count("*"), *(f(k) for k in keys for f in (F.min, F.max))).first()
    digits = []
    for place in reversed(range(len(keys))):
        low, high = (x or 0 for x in ends[1 + 2 * place : 3 + 2 * place])
        # All keys between the two share the bits above the highest in which these differ.
        bits = ((low ^ high) % (1 << 64)).bit_length()
        digits += [(keys[place], shift) for shift in range(0, bits, DIGIT_BITS)]
    return ends[0], digits


def radix_ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with a column ``rank``: 1, 2, 3, ... by ascending ``keys``, the first key first.

    Keys are long columns without nulls.  Rows with equal keys follow one
    another in an order that is fixed once the result is made.  An empty table
    stays empty.  Names starting with ``_radix`` are taken.
    """
    # Rows are dealt out by a number that the stored table fixes, so equal rows spread over all blocks.
    rows = stored(rows.withColumn("_radix_place", F.monotonically_increasing_id()), "radix-rows")
    total, digits = _digits(rows, keys)
    blocks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BLOCK_ROWS))
    block_rows = max(-(-total // blocks), 1)
    block = F.pmod(F.xxhash64("_radix_place"), F.lit(blocks))
    # Without a digit to sort by, one pass over equal digits still numbers the rows.
    for key, shift in digits or [(keys[0], 0)]:
        digit = F.shiftrightunsigned(F.col(key).bitwiseXOR(F.lit(SIGN)), shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        rows = _pass(rows.withColumns({"_radix_block": block, "_radix_digit": digit.cast("int")}))
        block = F.floor(F.col("_radix_place") / block_rows)
    return rows.withColumn("rank", F.col("_radix_place") + 1).drop("_radix_place")


def _pass(rows: DataFrame) -> DataFrame:
    """Move every row to its place in a stable order by ``_radix_digit``."""
    counts = stored(rows.groupBy("_radix_block", "_radix_digit").agg(F.count("*").alias("n")), "radix-counts")
    sizes = np.zeros((1 << DIGIT_BITS) + 1, np.int64)
    for r in counts.groupBy("_radix_digit").agg(F.sum("n").alias("n")).collect():  # one row per value of a digit
        sizes[r["_radix_digit"] + 1] = r.n
    before_digit = np.cumsum(sizes)
    earlier = Window.partitionBy("_radix_digit").orderBy("_radix_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).select("_radix_block", "_radix_digit", "start")
    out = [f for f in rows.schema if f.name not in ("_radix_block", "_radix_digit")]
    names = [f.name for f in out]

    def place(own: pa.Table, offsets: pa.Table) -> pa.Table:
        if not own.num_rows:
            return own.select(names)
        digit = own.column("_radix_digit").to_numpy()
        first = np.zeros(1 << DIGIT_BITS, np.int64)
        first[offsets.column("_radix_digit").to_numpy()] = offsets.column("start").to_numpy()
        in_order = np.argsort(own.column("_radix_place").to_numpy(), kind="stable")
        by_digit = in_order[np.argsort(digit[in_order], kind="stable")]
        runs = np.cumsum(np.bincount(digit, minlength=1 << DIGIT_BITS)) - np.bincount(digit, minlength=1 << DIGIT_BITS)
        moved = np.empty(own.num_rows, np.int64)
        at = digit[by_digit]
        moved[by_digit] = before_digit[at] + first[at] + np.arange(own.num_rows) - runs[at]
        return own.select(names).set_column(names.index("_radix_place"), "_radix_place", pa.array(moved))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out)
    return stored(rows.groupBy("_radix_block").cogroup(starts.groupBy("_radix_block")).applyInArrow(place, schema), "radix-pass")
