"""Exact top-k inner-product search by the threshold algorithm.

Each block of vectors keeps one sorted list per dimension.  For a query the
lists are read in step, from the end that its component favours; every vector
met on the way is scored in full.  No vector beyond the current depth can beat
the sum of the list values there, so reading stops once that bound falls below
the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.storage import stored


BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048
FIRST_DEPTH = 1 / 64
EXACT = 1 << 53


def block_top_k(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of each query's k best vectors of one block, ties to smaller ids.

    Components are whole numbers.  Vectors with the query's own id are left out.
    """
    # Sums of products stay exact in floating point up to 2**53; larger ones use whole numbers.
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(vectors.shape[1], 1)
    kind = np.float64 if largest < EXACT else np.int64
    order = np.argsort(ids, kind="stable")
    ids, vectors, queries = ids[order], vectors[order].astype(kind), queries.astype(kind)
    rows = len(vectors)
    lists = np.argsort(-vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, lists, axis=0)
    depths = sorted({min(rows, max(k, int(rows * FIRST_DEPTH * 2**i))) for i in range(8)} | {rows})
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = {d: positive @ values[d - 1] + negative @ values[rows - d] for d in depths}
    found = []
    for number, query in enumerate(queries):
        seen = np.zeros(rows, bool)
        own = ids == query_ids[number]
        scores = np.empty(0, kind)
        at = np.empty(0, np.int64)
        for depth in depths:
            new = np.zeros(rows, bool)
            new[lists[:depth, query > 0]] = True
            new[lists[rows - depth :, query < 0]] = True
            if depth == rows:
                new[:] = True
            new &= ~seen & ~own
            seen |= new
            fresh = np.flatnonzero(new)
            at, scores = np.r_[at, fresh], np.r_[scores, vectors[fresh] @ query]
            best = np.lexsort((at, -scores))[:k]
            at, scores = at[best], scores[best]
            # An unseen vector that only equals the bound could still win a tie by its id.
            if len(at) == k and scores[-1] > bounds[depth][number]:
                break
        found += [(int(query_ids[number]), int(ids[i]), int(s)) for i, s in zip(at, scores, strict=True)]

    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, *, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products with ``vectors``.

    Both tables hold a long key and an array of whole numbers.  A query finds
    only arrays of its own length, as others have no inner product with it, and
    never rows of its own key.  Ties go to the
    smaller key; fewer than k other vectors give fewer rows.  Null keys and
    null arrays take no part.  Identical rows of ``queries`` ask once;
    repeated rows of ``vectors`` are each found.
    """
    # Both sides are dealt into blocks of bounded size and every two blocks meet in one group.
    have = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("x"))
    ask = queries.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("x"))
    have, ask = stored(have, "vectors"), stored(ask.distinct(), "queries")
    vector_blocks = max(-(-have.count() // BLOCK_VECTORS), 1)
    query_blocks = max(-(-ask.count() // BLOCK_QUERIES), 1)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "x"), F.lit(blocks)).cast("int").alias(own)
        return rows.select("id", "x", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(key_: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        sizes = [pc.list_value_length(side.column("x")) for side in (left, right)]
        found = []
        for length in set(sizes[0].unique().to_pylist()) & set(sizes[1].unique().to_pylist()):
            own, asked = (side.filter(pc.equal(size, length)) for side, size in zip((left, right), sizes, strict=True))
            found += block_top_k(*_matrix(own, length), *_matrix(asked, length), k)
        columns = list(zip(*found, strict=True)) or [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    places = ["vector_block", "query_block"]
    best = (
        dealt(have, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*places)
        .cogroup(dealt(ask, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*places))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    flat = rows.column("x").combine_chunks().flatten().to_numpy()
    return rows.column("id").to_numpy(), flat.reshape(rows.num_rows, length)


def whole_components(embedding: str, scale: int = 1024) -> Column:
    """Array of floor(scale * x) for a float array; null if the array or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))
