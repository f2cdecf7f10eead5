"""N-best piece segmentations of texts with a SentencePiece model file, and their decoding.

The forward pass (Viterbi) gives the best score from a text's start to every
position of the piece lattice.  Those scores are exact heuristics for an A*
search from the end back to the start, so segmentations come out best first and
little else is explored.

No piece reaches from letters into other characters or over a space, so a
text's lattice is a chain of small ones.  Each chunk's n best paths are found
once per worker process.
"""

from __future__ import annotations

import heapq
import re
import zlib
from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from termweave.llm.common import texts_of

BEST = 3
# About 330 bytes each, in every worker process.
KEPT_CHUNKS = 150_000
KEPT_CHARS = 48
OUTPUT_BYTES = 1 << 23
BYTE_PENALTY = 10.0
ID_TYPE = np.dtype("<u4")
NEVER = float("inf")
#: Runs of letters, of other characters, and of spaces; only line ends stand alone.
_CHUNKS = re.compile(r"\n| *[^\W\d_²]+| *(?:[\W\d_²](?<![ \n]))+| +").findall

Path = tuple[float, bytes]


@dataclass(frozen=True)
class PieceTable:
    """``ids`` and ``scores`` by piece text (with plain spaces), and the ids of the 256 single bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]

    @classmethod
    def load(cls, model_file: str) -> PieceTable:
        """Read a model that has byte pieces.

        Models trained by merging rank their pieces instead of weighing them;
        a piece of rank r then counts as having a probability in proportion to
        1 / r, as word frequencies do.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        texts = {i: model.id_to_piece(i).replace("▁", " ") for i in normal}
        if any(len(_CHUNKS(t)) > 1 for t in texts.values()):
            raise ValueError("pieces that join letters with other characters are not supported")
        own = {i: model.get_score(i) for i in normal}
        ranked = all(s == int(s) for s in own.values())
        scores = {texts[i]: -float(np.log(rank)) if ranked else own[i] for rank, i in enumerate(normal, 1)}
        return cls({texts[i]: i for i in normal}, scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


class PieceEncoder:
    """Finds and keeps the ``best`` segmentations of text chunks."""

    def __init__(self, pieces: PieceTable, best: int):
        self.best = best
        # (cost, id) by piece; None for texts that only begin a piece
        self._pieces = dict.fromkeys([t[:n] for t in pieces.ids for n in range(1, len(t))])
        self._pieces |= {t: (-pieces.scores[t], np.array([i], ID_TYPE).tobytes()) for t, i in pieces.ids.items()}
        self._byte_cost = BYTE_PENALTY - min(pieces.scores.values())
        self._bytes = [np.array([i], ID_TYPE).tobytes() for i in pieces.byte_ids]
        self._kept = _Chunks(self.best_path)

    def _raw(self, char: str) -> tuple[float, bytes]:
        """Cost and ids of a character that no piece spells."""
        raw = [self._bytes[b] for b in char.encode()]
        return self._byte_cost * len(raw), b"".join(raw)

    def best_path(self, chunk: str) -> tuple[float, bytes, float]:
        """Cost and ids of the chunk's best segmentation, and how much more the second best costs."""
        pieces, size = self._pieces, len(chunk)
        first, second = [0.0] + [NEVER] * size, [NEVER] * (size + 1)
        back: list[tuple[int, bytes]] = [(0, b"")] * (size + 1)
        for start in range(size):
            low, high = first[start], second[start]
            end = start
            if not pieces.get(chunk[start]):
                more, ids = self._raw(chunk[start])
                cost, after = low + more, start + 1
                if cost < first[after]:
                    first[after], second[after], back[after] = cost, min(first[after], high + more), (start, ids)
                elif cost < second[after]:
                    second[after] = cost
            while end < size:
                end += 1
                piece = pieces.get(chunk[start:end], 0)
                if piece:
                    cost = low + piece[0]
                    if cost < first[end]:
                        second[end] = min(first[end], high + piece[0])
                        first[end] = cost
                        back[end] = start, piece[1]
                    elif cost < second[end]:
                        second[end] = cost
                elif piece == 0:
                    break
        at, ids = size, []
        while at:
            at, piece = back[at]
            ids.append(piece)
        return first[size], b"".join(reversed(ids)), second[size] - first[size]

    def _lattice(self, chunk: str) -> list[list[tuple[int, float, bytes]]]:
        """For each position the pieces that end there: (start, cost, id)."""
        pieces, size = self._pieces, len(chunk)
        into: list[list[tuple[int, float, bytes]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            for end in range(start + 1, size + 1):
                piece = pieces.get(chunk[start:end], 0)
                if piece:
                    into[end].append((start, *piece))
                elif piece == 0:
                    break
            if not pieces.get(chunk[start]):
                into[start + 1].append((start, *self._raw(chunk[start])))
        return into

    def chunk_paths(self, chunk: str) -> list[Path]:
        """The chunk's best segmentations as (cost, ids), cheapest first."""
        into = self._lattice(chunk)
        forward, back = [0.0], [None]
        for edges in into[1:]:
            cost, edge = min([(forward[e[0]] + e[1], e) for e in edges])
            forward.append(cost)
            back.append(edge)
        found: list[Path] = []
        # Tails are linked pieces, so that paths share them; the number settles ties between entries.
        heap: list[tuple[float, int, int, float, tuple]] = [(forward[-1], 0, len(chunk), 0.0, ())]
        number = count(1)
        leaving: list[float] = []  # the cheapest ways found so far to leave the paths already taken
        while heap and len(found) < self.best:
            total, _, at, behind, tail = heapq.heappop(heap)
            # Going on along the forward pass costs exactly what the heuristic said, so nothing can come before it.
            while at:
                onward = back[at]
                for edge in into[at]:
                    if edge is not onward:
                        through = forward[edge[0]] + edge[1] + behind
                        if len(leaving) < self.best - 1 or through < leaving[-1]:
                            insort(leaving, through)
                            del leaving[self.best - 1 :]
                            heapq.heappush(heap, (through, next(number), edge[0], edge[1] + behind, (edge[2], tail)))
                at, cost, piece = onward
                behind += cost
                tail = piece, tail
            ids = []
            while tail:
                piece, tail = tail
                ids.append(piece)
            found.append((total, b"".join(ids)))
        return found

    def encode(self, text: str) -> list[Path]:
        """The text's best segmentations as (score, ids), best first.

        A space is put before the text, as SentencePiece does.
        """
        chunks = _CHUNKS(" " + text)
        costs, ids, gaps = map(list, zip(*map(self._kept.__getitem__, chunks), strict=True))
        paths: dict[int, list[Path]] = {}
        # Leaving the best path is cheapest in best - 1 of the chunks; the n best need no other.
        options: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for _ in range(self.best - 1):
            gap = min(gaps)
            if gap == NEVER:
                break
            i = gaps.index(gap)
            gaps[i] = NEVER
            paths[i] = self.chunk_paths(chunks[i])
            options = heapq.nsmallest(
                self.best,
                [(more + cost - paths[i][0][0], changed + ((i, k),) * (k > 0)) for more, changed in options for k, (cost, _) in enumerate(paths[i])],
            )
        total = sum(costs)
        out = []
        for more, changed in options:
            chosen = ids.copy() if changed else ids
            for i, k in changed:
                chosen[i] = paths[i][k][1]
            out.append((-total - more, b"".join(chosen)))
        return out


class _Chunks(dict):
    """What ``find`` returns for a chunk, found when first asked for; a full store starts anew."""

    def __init__(self, find):
        super().__init__()
        self._find = find

    def __missing__(self, chunk: str) -> tuple[float, bytes, float]:
        value = self._find(chunk)
        if len(chunk) <= KEPT_CHARS:
            if len(self) >= KEPT_CHUNKS:
                self.clear()
            self[chunk] = value
        return value


_encoders: dict[int, PieceEncoder] = {}


def share_pieces(spark: SparkSession, model_file: str) -> Broadcast:
    """Read a model once and send its piece table (a few MB) to every executor."""
    return spark.sparkContext.broadcast(PieceTable.load(model_file))


def _encoder(pieces: PieceTable, best: int) -> PieceEncoder:
    key = zlib.crc32(repr((best, list(pieces.scores.items()))).encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(pieces, best)
    return _encoders[key]


def encode_pieces(documents: DataFrame, pieces: Broadcast, *, key: str = "doc_id", text: str = "text", best: int = BEST) -> DataFrame:
    """(key, ``rank``, ``score``, ``ids``): each text's best segmentations, rank 1 first.

    ``score`` is the sum of piece scores; ``ids`` are little-endian unsigned
    32-bit numbers.  A null text counts as empty, which is a single space
    piece.  Short texts may have fewer segmentations.  Repeated rows stay; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(pieces.value, best).encode
        for batch in batches:
            rows: list[tuple[int, int, float, bytes]] = []
            size = 0
            for i, value in enumerate(texts_of(batch.column(1))):
                rows += [(i, rank, score, ids) for rank, (score, ids) in enumerate(encode(value), 1)]
                size += len(rows[-1][3]) * best
                if size >= OUTPUT_BYTES or i == batch.num_rows - 1:
                    at, ranks, scores, ids = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(ranks, pa.int32()), pa.array(scores, pa.float64()), pa.array(ids, pa.binary())],
                        names=[key, "rank", "score", "ids"],
                    )
                    rows, size = [], 0

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(run, f"`{key}` {kind}, rank int, score double, ids binary")


def decode_pieces(ids: str | Column, pieces: Broadcast) -> Column:
    """The texts of encoded ids, exactly as they were; null for null."""

    @arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        table = pieces.value
        known = {i: t.encode() for t, i in table.ids.items()} | {i: bytes([b]) for b, i in enumerate(table.byte_ids)}
        texts = (None if x is None else b"".join(map(known.__getitem__, np.frombuffer(x, ID_TYPE).tolist()))[1:] for x in (v.as_py() for v in column))
        return pa.array([None if t is None else t.decode() for t in texts], pa.string())

    return decode(ids)
