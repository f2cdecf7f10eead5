"""Token ids of a corpus as compact binary segments.

A token file is a Parquet folder with one row per segment.  A segment holds
whole documents in key order, at least one and about ``segment_ids`` ids:

* ``part``, ``segment``: their order is the order of the ids;
* ``first_id``: ids before the segment within its part;
* ``doc_ids``, ``n_tokens``: its documents;
* ``payload``: the ids in patched frame-of-reference blocks.

A payload packs blocks of 128 ids.  Each block stores its ids minus the
block's smallest, in the bit width that 90 % of them need; the others are
listed whole as exceptions.  Layout, little-endian: number of ids, number
of blocks, number of exceptions (u32 each); per block its minimum (u32),
its start in the packed area (u32), its number of exceptions (u8) and its
width (u8); positions (u8) and values (u32) of the exceptions; packed area.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.common import spans_of, texts_of
from termweave.llm.tokens import ID_TYPE, encoder, share_tokenizer

BLOCK = 128
WIDTH_PERCENTILE = 0.9
SEGMENT_IDS = 1 << 18

FILE_SCHEMA = (
    "part int, segment int, first_id long, doc_ids array<long>, n_tokens array<long>, payload binary"
)


def _low_bits(values: np.ndarray, width: int) -> bytes:
    """Rows of unsigned values, each cut to its lowest ``width`` bits, without gaps."""
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(*values.shape, 4), axis=2, bitorder="little")
    return np.packbits(bits[:, :, :width].reshape(len(values), -1), axis=1, bitorder="little")


def pack_ids(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids into patched frame-of-reference blocks."""
    n_blocks = -(-len(ids) // BLOCK)
    blocks = np.resize(ids[-1:], n_blocks * BLOCK).astype(np.uint32) if n_blocks else np.zeros(0, np.uint32)
    blocks[: len(ids)] = ids
    blocks = blocks.reshape(n_blocks, BLOCK)
    low = blocks.min(axis=1) if n_blocks else np.zeros(0, np.uint32)
    above = blocks - low[:, None]
    at = int(np.ceil(WIDTH_PERCENTILE * BLOCK)) - 1
    typical = np.partition(above, at, axis=1)[:, at].astype(np.float64)
    width = np.frexp(typical)[1].astype(np.uint8)
    outlier = (above.astype(np.uint64) >> width[:, None].astype(np.uint64)) > 0
    row, position = np.nonzero(outlier)
    sizes = width.astype(np.int64) * (BLOCK // 8)
    starts = spans_of(sizes)
    packed = np.zeros(starts[-1], np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        packed[starts[rows][:, None] + np.arange(w * (BLOCK // 8), dtype=np.int64)] = _low_bits(above[rows], w)
    return b"".join(
        (
            np.array([len(ids), n_blocks, len(row)], "<u4").tobytes(),
            low.astype("<u4").tobytes(),
            starts[:-1].astype("<u4").tobytes(),
            outlier.sum(axis=1).astype(np.uint8).tobytes(),
            width.tobytes(),
            position.astype(np.uint8).tobytes(),
            above[row, position].astype("<u4").tobytes(),
            packed.tobytes(),
        )
    )


def unpack_ids(payload: bytes) -> np.ndarray:
    """The ids that ``pack_ids`` packed."""
    n_ids, n_blocks, n_exceptions = (int(x) for x in np.frombuffer(payload, "<u4", 3))
    at = 12

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        got = np.frombuffer(payload, kind, count, at)
        at += got.nbytes
        return got

    low, starts = take("<u4", n_blocks), take("<u4", n_blocks)
    exceptions, width = take("u1", n_blocks), take("u1", n_blocks)
    position, value = take("u1", n_exceptions), take("<u4", n_exceptions)
    packed = np.frombuffer(payload, np.uint8, offset=at)
    above = np.zeros((n_blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        cells = packed[starts[rows].astype(np.int64)[:, None] + np.arange(w * (BLOCK // 8), dtype=np.int64)]
        bits = np.unpackbits(cells, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        whole = np.zeros((len(rows), BLOCK, 32), np.uint8)
        whole[:, :, : w] = bits
        above[rows] = np.packbits(whole, axis=2, bitorder="little").view("<u4")[:, :, 0]
    above[np.repeat(np.arange(n_blocks), exceptions), position] = value
    return (above + low[:, None]).reshape(-1)[:n_ids]


def write_token_file(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    segment_ids: int = SEGMENT_IDS,
) -> None:
    """Encode every text and write all ids, documents in ascending key order, to a new folder.

    Keys are whole numbers; a null key sorts first and is kept as null.  A
    null text is empty and leaves only its end id; rows with equal keys stay
    separate documents, ordered by text.  Other columns are ignored; an empty
    table gives an empty file.
    """
    tokenizer = share_tokenizer(documents.sparkSession, tokenizer_file)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, end_id).encode
        part, number, first = TaskContext.get().partitionId(), 0, 0
        docs: list[int | None] = []
        ids: list[bytes] = []

        def flush() -> pa.RecordBatch:
            nonlocal number, first
            lengths = [len(x) // ID_TYPE.itemsize for x in ids]
            row = {
                "part": part, "segment": number, "first_id": first, "doc_ids": list(docs), "n_tokens": lengths,
                "payload": pack_ids(np.frombuffer(b"".join(ids), ID_TYPE)),
            }
            number, first = number + 1, first + sum(lengths)
            docs.clear()
            ids.clear()
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        size = 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                docs.append(doc)
                ids.append(encode(value))
                size += len(ids[-1]) // ID_TYPE.itemsize
                if size >= segment_ids:
                    yield flush()
                    size = 0
        if docs:
            yield flush()

    arrow = pa.schema(
        [("part", pa.int32()), ("segment", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
         ("n_tokens", pa.list_(pa.int64())), ("payload", pa.binary())]
    )
    (
        documents.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
        .repartitionByRange("k")
        .sortWithinPartitions("k", "t")
        .mapInArrow(segments, FILE_SCHEMA)
        .write.parquet(path)
    )


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit ids, end id included)."""
    segments = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per written part, so its size follows the number of tasks, not of documents.
    ends = segments.groupBy("part").agg(F.max(F.col("first_id") + F.expr("aggregate(n_tokens, 0L, (a, x) -> a + x)")).alias("ids"))
    totals = {r.part: r.ids for r in ends.collect()}
    parts = sorted(totals)
    before = dict(zip(parts, spans_of(np.array([totals[p] for p in parts], np.int64)).tolist(), strict=False))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, docs, lengths, payload = (batch.column(c)[row].as_py() for c in range(5))
                data = unpack_ids(payload).astype(ID_TYPE, copy=False).tobytes()
                cuts = spans_of(np.array(lengths, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, pa.int64()),
                        pa.array(cuts[:-1] + before[part] + first),
                        pa.array(lengths, pa.int64()),
                        pa.array([data[a * 4 : b * 4] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return segments.select("part", "first_id", "doc_ids", "n_tokens", "payload").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
