"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``d`` bits agree on at least one of ``d + 1`` equal blocks
of bits, so the self-join runs inside groups that share a block.  Each group
is a binary trie whose nodes are joined in pairs, level by level: a pair adds
up the bits in which its two prefixes differ and ends when they exceed the
budget.  Only links that join components are kept, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from termweave.llm.common import texts_of
from termweave.llm.components import connected_components
from termweave.storage import stored

BITS = 64
SHINGLE_WORDS = 3
SHINGLE_SEED = 42
MAX_BITS = 3
SHINGLES_AT_ONCE = 1 << 16
FRONTIER = 1 << 20
TASK_FINGERPRINTS = 1 << 20
HOT_PARTS = 32


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are runs without ASCII white space, A-Z lower-cased; repeated
    shingles count each time.  A text with fewer words than a shingle has its
    whole word sequence as one; without words the fingerprint is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    hashed = xxhash.xxh64_intdigest
    for at in range(0, total, SHINGLES_AT_ONCE):
        runs = zip(*(words[at + i : min(at + SHINGLES_AT_ONCE, total) + i] for i in range(size)), strict=True)
        hashes = np.array([hashed(s, SHINGLE_SEED) for s in map(b" ".join, runs)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column of a text column, as a signed 64-bit number; null texts count as empty."""

    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, shingle_words) for t in texts_of(texts)], np.uint64)
        return pa.array(found.view(np.int64))

    return of(text)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of linked positions; a label is a component's smallest position."""
    while True:
        x, y = labels[a], labels[b]
        low = np.minimum(x, y)
        if (x == y).all():
            return labels
        np.minimum.at(labels, x, low)
        np.minimum.at(labels, y, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def trie_components(group: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Component label of each fingerprint, linking those of one group within ``max_bits``.

    Rows are distinct and sorted by (group, fingerprint), so a trie node is a
    range of rows that share a prefix.  A pair of nodes is also dropped when
    all their rows are in one component already; small budgets go first, which
    keeps dense clusters near linear.
    """
    rows = len(prints)
    labels = np.arange(rows)
    if not rows:
        return labels
    ones = np.zeros(rows + 1, np.int64)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.r_[starts[1:], rows]
    for budget in range(1, max_bits + 1):
        changes = np.r_[0, 0, np.cumsum(labels[1:] != labels[:-1])]
        several = ends - starts > 1
        todo = [(BITS - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, several])]
        while todo:
            bit, pairs = todo.pop()
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                todo += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
                continue
            a, a_end, b, b_end, differing = pairs
            single = (a_end - a == 1) & (b_end - b == 1)
            if single.any():
                i, j = a[single], b[single]
                near = np.bitwise_count(prints[i] ^ prints[j]) <= budget
                labels = merge_labels(labels, i[near], j[near])
                a, a_end, b, b_end, differing = pairs[:, ~single]
            if bit < 0 or not len(a):
                continue
            np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), out=ones[1:], dtype=np.int64)
            a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
            same = a == b
            children = np.concatenate(
                [
                    np.stack([a, a_mid, b, b_mid, differing]),
                    np.stack([a_mid, a_end, b_mid, b_end, differing]),
                    np.stack([a, a_mid, b_mid, b_end, differing + 1]),
                    np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, ~same],
                ],
                axis=1,
            )
            a, a_end, b, b_end, differing = children
            keep = (a < a_end) & (b < b_end) & (differing <= budget) & ~((a == b) & (a_end - a == 1))
            children = children[:, keep]
            a, a_end, b, b_end, _ = children
            joined = (changes[a_end] == changes[a + 1]) & (changes[b_end] == changes[b + 1])
            joined &= labels[a] == labels[b]
            if (~joined).any():
                todo.append((bit - 1, children[:, ~joined]))
    return labels


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one long column, ``fingerprint``, without repeats.  A group
    that is larger than one task's even share is cut into parts and every two
    parts meet in a task of their own.
    """
    spark = prints.sparkSession
    blocks = max_bits + 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    grouped = prints.select(
        "fingerprint",
        F.posexplode(F.array(*(F.shiftrightunsigned(F.shiftleft("fingerprint", BITS - hi), BITS - hi + lo) for lo, hi in zip(cuts, cuts[1:], strict=False)))).alias("block", "bits"),
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(-(-prints.count() * blocks // tasks), 16)
    sizes = grouped.groupBy("block", "bits").agg(F.count("*").alias("size"))
    # At most blocks * fingerprints / share groups are this large: no more than there are tasks.
    hot = stored(
        sizes.where(F.col("size") > share).select(
            "block", "bits",
            F.greatest(F.least(F.ceil(F.col("size") / share), F.lit(HOT_PARTS)), F.ceil(F.col("size") / (TASK_FINGERPRINTS // 2))).alias("parts"),
        ),
        "hot-groups",
    )
    own = F.pmod(F.xxhash64("fingerprint"), "parts")
    meeting = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, own).alias("low"), F.greatest(i, own).alias("high"))))
    placed = (
        grouped.join(F.broadcast(hot), ["block", "bits"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
        .select("fingerprint", F.col("block"), F.col("bits"), meeting.alias("pair"))
        .select("fingerprint", F.xxhash64("block", "bits", "pair.low", "pair.high").alias("place"), "block", "bits", "pair")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            keys = np.stack([rows.column(c).to_numpy().astype(np.int64) for c in range(1, 5)])
            found = rows.column(0).to_numpy().view(np.uint64)
            group = np.r_[0, np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))]
            order = np.lexsort((found, group))
            found, group = found[order], group[order]
            labels = trie_components(group, found, max_bits)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            ends = found.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[linked]), pa.array(ends[labels[linked]])], names=["a", "b"])

        held: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(pa.Table.from_batches([batch]))
            rows = pa.concat_tables(held)
            if rows.num_rows < TASK_FINGERPRINTS:
                continue
            last = np.stack([rows.column(c).to_numpy() for c in range(1, 5)])
            whole = np.flatnonzero((last != last[:, -1:]).any(axis=0))
            if len(whole):
                cut = int(whole[-1]) + 1
                yield links(rows.slice(0, cut))
                held = [rows.slice(cut)]
        if held:
            yield links(pa.concat_tables(held))

    return (
        placed.select("fingerprint", "block", "bits", F.col("pair.low").alias("low"), F.col("pair.high").alias("high"))
        .repartition("block", "bits", "low", "high")
        .sortWithinPartitions("block", "bits", "low", "high")
        .mapInArrow(join, "a long, b long")
    )


def near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(key, ``fingerprint``, ``component_id``) per document.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest key reachable over
    links, the document's own included.  Null texts count as empty; empty
    documents share fingerprint 0.  A null key is kept and never is a
    component's name unless all its keys are null.  Repeated rows stay.
    """
    marked = stored(documents.select(F.col(key), fingerprints(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = stored(rooted, "rooted-fingerprints")
    names = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "component-names")
    named = stored(rooted.join(names, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")
