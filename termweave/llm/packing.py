"""Packing documents into fixed-length training sequences with little padding.

Hierarchical best fit: every partition packs its items best-fit, largest
first, and emits the sequences that are nearly full.  The underfull ones go on
as single items to fewer, merged partitions, round after round, until one
partition holds the rest or merging no longer saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.common import spans_of, texts_of
from termweave.llm.tokens import ID_TYPE, KEPT_WORDS, encoder, share_tokenizer
from termweave.storage import stored

SEQUENCE_TOKENS = 4096
SPARE_TOKENS = 4
MERGE_ITEMS = 50_000
ROUND_ITEMS = 500_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    sequence_tokens: int = SEQUENCE_TOKENS,
    kept_words: int = KEPT_WORDS,
) -> DataFrame:
    """Token counts and checksums of every document, cut only where it exceeds a sequence.

    A null text is empty and has its end id alone.  Rows with equal keys are
    separate documents.  Other columns are ignored.

    The pieces are stored, so texts are encoded once, by workers that do nothing
    else: a packing step in the same tasks would double the workers, and each
    keeps its own store of up to ``kept_words`` encoded words.
    """
    tokenizer = share_tokenizer(documents.sparkSession, tokenizer_file)
    step = sequence_tokens * ID_TYPE.itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, end_id, kept_words).encode
        for batch in batches:
            rows: list[tuple] = []
            for doc, value in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                ids = encode(value)
                for i, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc, i, at // ID_TYPE.itemsize, len(part) // ID_TYPE.itemsize, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return stored(documents.select(F.col(key).cast("long"), F.col(text)).mapInArrow(cut, PIECES), "pieces")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item, largest items first, each into the fullest bin that has room."""
    bins = np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r more tokens
    opened = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            place, room, opened = opened, capacity, opened + 1
        bins[item] = place
        if room > size:
            with_room[room - size].append(place)
            rooms |= 1 << (room - size)
    return bins


def pack_best_fit(
    items: DataFrame,
    *,
    length: str = "length",
    capacity: int = SEQUENCE_TOKENS,
    spare: int = SPARE_TOKENS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every item, packing them into few sequences.

    Items hold 1 to ``capacity`` tokens.  Offsets are gapless from 0 within a
    sequence.  ``items`` must not have columns of those two names, nor
    ``_used`` and ``_open``.  An empty table gives an empty result.
    """
    taken = {"sequence_id", "offset", "_used", "_open"} & {c.lower() for c in items.columns}
    if taken:
        raise ValueError(f"items already have the columns {sorted(taken)}")
    columns = items.columns
    at_length = [c.lower() for c in columns].index(length.lower())

    def packer(number: int, last: bool):
        def pack(held: pa.Table, first: int) -> tuple[pa.Table, int]:
            """Pack whole bins (or single items at first) of one task together."""
            sizes = held.column(at_length).to_numpy().astype(np.int64)
            if number == 0:
                bins, inside, used = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), sizes
            else:
                _, bins = np.unique(held.column("sequence_id").to_numpy(), return_inverse=True)
                inside = held.column("offset").to_numpy()
                used = np.bincount(bins, sizes).astype(np.int64)
            place = best_fit(used, capacity)
            order = np.argsort(place, kind="stable")
            before = spans_of(used[order])[:-1]
            starts = np.flatnonzero(np.r_[True, place[order][1:] != place[order][:-1]])
            base = np.empty(len(used), np.int64)
            base[order] = before - np.repeat(before[starts], np.diff(np.r_[starts, len(order)]))
            full = np.bincount(place, used).astype(np.int64)
            names = (number << 56) + (TaskContext.get().partitionId() << 32) + first
            out = [held.column(i) for i in range(len(columns))] + [
                pa.array(place[bins] + names),
                pa.array(inside + base[bins]),
                pa.array(np.full(len(sizes), not last) & (full[place[bins]] < capacity - spare)),
            ]
            return pa.table(out, names=[*columns, "sequence_id", "offset", "_open"]), len(full)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting: list[pa.RecordBatch] = []
            first = 0
            for batch in batches:
                if batch.num_rows:
                    waiting.append(batch)
                # Only single items may be cut into several goes; bins come whole.
                if number == 0 and sum(b.num_rows for b in waiting) >= ROUND_ITEMS:
                    packed, opened = pack(pa.Table.from_batches(waiting), first)
                    first, waiting = first + opened, []
                    yield from packed.to_batches()
            if waiting:
                yield from pack(pa.Table.from_batches(waiting), first)[0].to_batches()

        return run

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema.fields)
    result_schema = f"{fields}, sequence_id long, offset long, _open boolean"
    packed = stored(items.mapInArrow(packer(0, False), result_schema), "packed-0")
    done = [packed.where(~F.col("_open"))]
    number, before = 0, None
    while True:
        rest = packed.where("_open")
        state = rest.agg(F.count_distinct("sequence_id").alias("bins"), F.count("*").alias("items")).first()
        if not state.bins:
            break
        number += 1
        tasks = -(-state.items // MERGE_ITEMS)
        last = tasks == 1 or before is not None and state.bins > 0.999 * before
        before = state.bins
        merged = rest.drop("_open").repartition(tasks, "sequence_id").mapInArrow(packer(number, last), result_schema)
        packed = stored(merged, f"packed-{number}")
        done.append(packed.where(~F.col("_open")))
        if last:
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.drop("_open")
