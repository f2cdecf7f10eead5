"""Merkle-tree fingerprints of texts.

A text is cut into paragraphs (lines) and these into sentences; neighbouring
paragraphs form sections.  Every node's digest covers those of its children, so
equal roots mean equal texts, and two trees differ only below nodes whose
digests differ: following those branches leads to the edited sentences.

A fingerprint is the tree as a string, ``root`` and then ``/section``,
``;paragraph`` and ``,sentence`` in the order of the text, each a digest in
hexadecimal.  Only the root is written at full length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROOT_BYTES, NODE_BYTES = 16, 4
#: A section ends after a paragraph whose digest is divisible by this, so an inserted paragraph moves few sections.
SECTION_PARAGRAPHS = 8
_PARAGRAPHS = re.compile(r"[^\n]*\n|[^\n]+").findall
# Text without sentence ends is cut after 256 characters.
_SENTENCES = re.compile(r"[^.!?]{1,256}[.!?]*\s*|[.!?]+\s*").findall


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=ROOT_BYTES).digest()


def _short(digest: bytes) -> str:
    return digest[:NODE_BYTES].hex()


@dataclass(frozen=True)
class MerkleTree:
    """Digests of a text: ``sections`` of (digest, ``paragraphs`` of (digest, sentence digests))."""

    root: str
    sections: tuple[tuple[str, tuple[tuple[str, tuple[str, ...]], ...]], ...]

    @classmethod
    def of(cls, text: str) -> MerkleTree:
        sections, section_digests, open_paragraphs, open_digests = [], [], [], []

        def close() -> None:
            section_digests.append(_digest(b"".join(open_digests)))
            sections.append((_short(section_digests[-1]), tuple(open_paragraphs)))
            open_paragraphs.clear()
            open_digests.clear()

        for paragraph in _PARAGRAPHS(text):
            sentences = [_digest(s.encode()) for s in _SENTENCES(paragraph)]
            digest = _digest(b"".join(sentences))
            open_digests.append(digest)
            open_paragraphs.append((_short(digest), tuple(map(_short, sentences))))
            if digest[-1] % SECTION_PARAGRAPHS == 0:
                close()
        if open_paragraphs:
            close()
        return cls(_digest(b"".join(section_digests)).hex(), tuple(sections))

    @classmethod
    def parse(cls, fingerprint: str) -> MerkleTree:
        root, *sections = fingerprint.split("/")
        cut = [[p.split(",") for p in s.split(";")] for s in sections]
        return cls(root, tuple((s[0][0], tuple((p[0], tuple(p[1:])) for p in s[1:])) for s in cut))

    def __str__(self) -> str:
        return "/".join((self.root, *(";".join((s, *(",".join((p, *leaves)) for p, leaves in inner))) for s, inner in self.sections)))

    def sentences(self) -> int:
        return sum(len(leaves) for _, inner in self.sections for _, leaves in inner)

    def edits(self, other: MerkleTree) -> list[tuple[int, int]]:
        """(paragraph, sentence) numbers, from 0, of this tree's sentences that ``other`` lacks.

        Only branches whose digests ``other`` lacks are followed.  A branch that
        ``other`` holds fewer times than this tree counts as edited in its last places.
        """
        if self.root == other.root:
            return []
        have_sections = Counter(s for s, _ in other.sections)
        own, number = [], 0
        for section, paragraphs in self.sections:
            if have_sections[section]:
                have_sections[section] -= 1
            else:
                own += [(number + i, p) for i, p in enumerate(paragraphs)]
            number += len(paragraphs)
        rest = []
        for section, paragraphs in other.sections:
            if have_sections[section]:
                have_sections[section] -= 1
                rest += paragraphs
        have_paragraphs = Counter(p for p, _ in rest)
        open_own = []
        for number, (paragraph, leaves) in own:
            if have_paragraphs[paragraph]:
                have_paragraphs[paragraph] -= 1
            else:
                open_own.append((number, leaves))
        have_sentences: Counter[str] = Counter()
        for paragraph, leaves in rest:
            if have_paragraphs[paragraph]:
                have_paragraphs[paragraph] -= 1
                have_sentences.update(leaves)
        edited = []
        for number, leaves in open_own:
            for place, leaf in enumerate(leaves):
                if have_sentences[leaf]:
                    have_sentences[leaf] -= 1
                else:
                    edited.append((number, place))
        return edited

    def likeness(self, other: MerkleTree) -> float:
        """Share of both texts' sentences that the other one holds too: 1 for equal texts, 0 without a common one."""
        if self.root == other.root:
            return 1.0
        total = self.sentences() + other.sentences()
        return (total - len(self.edits(other)) - len(other.edits(self))) / total


def half_replaced(text: str, following: str) -> str:
    """The text with its last half (rounded down) replaced by as many first characters of ``following``, or all of them."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def edited_fingerprints(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, the text with its last half replaced by the next document's start, and compare.

    Returns the key, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited text and to the next document) and ``edited_from``, the first
    paragraph that the edit changed (null: none).

    The next document is the one with the next larger key; the first follows the
    last.  Rows that share a key follow one another in the order of their texts'
    hashes, rows without a key come first.  Null texts are empty; a single row
    follows itself.  Other columns are ignored, an empty table gives no rows.
    """
    rows = documents.select(F.col(key).cast("long").alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t")).withColumn(
        "h", F.shiftrightunsigned(F.xxhash64("t"), 1)
    )
    # Places on a line in the order of (k, h), so that even rows of one key can be cut into several ranges.
    rows = rows.withColumn("at", F.coalesce(F.col("k").cast("double"), F.lit(-(2.0**64))) + F.col("h") / 2.0**63)
    ranges = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
    cuts = rows.agg(F.percentile_approx("at", [i / ranges for i in range(1, ranges)], 50 * ranges)).first()[0] or [0.0]
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(rows).withColumn("range", F.col("range").cast("int"))
    # The first row of every range also goes to the range before, as the successor of that one's last row.
    firsts = placed.groupBy("range").agg(F.min(F.struct("k", "h")).alias("first")).orderBy("range").collect()
    before = [(r["range"], *r["first"], firsts[i - 1]["range"]) for i, r in enumerate(firsts)]
    opening = F.broadcast(documents.sparkSession.createDataFrame(before, "r int, rk long, rh long, previous int"))  # a row per range
    sent = placed.join(opening, F.expr("range = r and k <=> rk and h = rh"), "left").select(
        "k", "t", "h", F.posexplode(F.expr("if(previous is null, array(range), array(range, previous))")).alias("follows", "range")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for k, value, follows in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                if follows and last is None:  # equal rows may open the next range together; one is enough
                    continue
                t = value.as_py()
                tree = last[2] if last and last[1] == t else MerkleTree.of(t)
                if last:
                    out.append(_compared(*last, t, tree))
                last = None if follows else (k, t, tree)
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    fields = {"id": "long", "n_chars": "long", "edited_sha256": "string", "fingerprint": "string", "edited_fingerprint": "string",
              "near_edited": "double", "near_next": "double", "edited_from": "int"}
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}
    arrow = pa.schema([(n, kinds[t]) for n, t in fields.items()])
    return (
        sent.repartitionById(ranges, F.col("range"))
        .sortWithinPartitions("follows", "k", "h")
        .select("k", "t", "follows")
        .mapInArrow(compare, ", ".join(f"{n} {t}" for n, t in fields.items()))
        .withColumnRenamed("id", key)
    )


def _compared(key: int | None, text: str, tree: MerkleTree, following: str, next_tree: MerkleTree) -> dict:
    edited = half_replaced(text, following)
    edited_tree = MerkleTree.of(edited)
    return {
        "id": key,
        "n_chars": len(text),
        "edited_sha256": sha256(edited.encode()).hexdigest(),
        "fingerprint": str(tree),
        "edited_fingerprint": str(edited_tree),
        "near_edited": tree.likeness(edited_tree),
        "near_next": tree.likeness(next_tree),
        "edited_from": min((p for p, _ in tree.edits(edited_tree)), default=None),
    }
