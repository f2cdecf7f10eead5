"""An index kept in segments, so that a small batch of file changes writes little.

A segment holds the term frequencies of the files that one batch of changes
wrote (``tf``), and every file that it wrote or deleted with the time of the
change (``files``).  The newest change of a file decides which segment speaks
for it, also when batches arrive out of order; older rows stay where they are
until segments are merged.  N and df are counted over the living files when
the index is read, so no stored weight ever has to be corrected.

Whenever MERGE_WIDTH segments of one level lie next to each other, they become
one of the next level; a posting is rewritten once per level.  Marker
``state-<n>`` lists the segments of the n-th state and publishes it at once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import storage
from termweave.functions.text import split_text_lines
from termweave.operators import changes
from termweave.operators.counting import term_frequency, tfidf_weights
from termweave.operators.search import parse_query
from termweave.plans.jobs import search_index, with_file_names
from termweave.sources.corpus import Corpus, is_hidden

MERGE_WIDTH = 4
# The segment that the corpus starts with is merged with none that changes write.
FIRST_LEVEL = 1_000

_FILES = ["file_id", "file_name", "alive", "changed_at", "change_id"]
_TF = ["term", "file_id", "file_name", "tf"]


@dataclass(frozen=True)
class Segment:
    name: str
    level: int


def _state(spark: SparkSession, out_dir: str) -> tuple[int, list[Segment]]:
    """Number of published states and the segments of the last, oldest first."""
    number, text = 0, None
    while found := storage.read_marker(spark, f"{out_dir}/state-{number + 1}"):
        number, text = number + 1, found
    if text is None:
        raise FileNotFoundError(f"no segments under {out_dir}")
    return number, [Segment(name, int(level)) for name, level in (s.split(":") for s in text.split(","))]


def _publish(spark: SparkSession, out_dir: str, number: int, segments: list[Segment]) -> None:
    storage.write_marker(spark, f"{out_dir}/state-{number}", ",".join(f"{s.name}:{s.level}" for s in segments))


def _write(out_dir: str, level: int, files: DataFrame, tf: DataFrame) -> Segment:
    segment = Segment(f"segment-{uuid.uuid4().hex}", level)
    files.select(_FILES).write.parquet(f"{out_dir}/{segment.name}/files")
    tf.select(_TF).orderBy("term", "file_id").write.parquet(f"{out_dir}/{segment.name}/tf")
    return segment


def _deciding(spark: SparkSession, out_dir: str, segments: list[Segment]) -> DataFrame:
    """Every file once, by its newest change, with the ``place`` of its segment among ``segments``."""
    rows = None
    for place, segment in enumerate(segments):
        files = spark.read.parquet(f"{out_dir}/{segment.name}/files").withColumn("place", F.lit(place))
        rows = files if rows is None else rows.unionByName(files)
    # Files without a change are those the corpus started with; structs of nulls sort first.
    order = F.struct("changed_at", "change_id", "place")
    return rows.groupBy("file_id").agg(F.max_by(F.struct(*_FILES[1:], "place"), order).alias("f")).select("file_id", "f.*")


def _living_tf(spark: SparkSession, out_dir: str, segments: list[Segment], deciding: DataFrame, terms: list[str] | None = None) -> DataFrame:
    rows = None
    for place, segment in enumerate(segments):
        tf = spark.read.parquet(f"{out_dir}/{segment.name}/tf").withColumn("place", F.lit(place))
        rows = tf if rows is None else rows.unionByName(tf)
    if terms is not None:
        rows = rows.where(F.col("term").isin(terms))
    return rows.join(deciding.where("alive").select("file_id", "place"), ["file_id", "place"], "left_semi").select(_TF)


def create_segments(spark: SparkSession, corpus: Corpus, out_dir: str) -> None:
    """Start a segmented index of a file corpus in a new folder."""
    if storage.exists(spark, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")
    unchanged = {"alive": F.lit(True), "changed_at": F.lit(None).cast("timestamp"), "change_id": F.lit(None).cast("long")}
    first = _write(out_dir, FIRST_LEVEL, corpus.docs.withColumns(unchanged), with_file_names(term_frequency(corpus), corpus))
    _publish(spark, out_dir, 1, [first])


def apply_changes(spark: SparkSession, out_dir: str, feed: DataFrame) -> None:
    """Add one batch of file changes as a segment and merge segments that have piled up.

    Batches may overlap and come in any order.  Of two batches applied at the
    same time, the one that publishes second fails and can be applied again.
    """
    number, segments = _state(spark, out_dir)
    order = F.struct("changed_at", "change_id")
    event = F.struct("file_name", "kind", "changed_at", "change_id", "new_text")
    last = changes.valid_events(feed).groupBy("file_id").agg(F.max_by(event, order).alias("e")).select("file_id", "e.*")
    last = storage.stored(last.withColumn("alive", (F.col("kind") != "delete") & ~is_hidden(F.col("file_name"))), "changed-files")
    written = last.where("alive")
    lines = written.select("file_id", F.explode(split_text_lines(changes.changed_text(F.col("new_text")))).alias("line"))
    corpus = Corpus(docs=written.select("file_id", "file_name"), lines=lines)
    segments = [*segments, _write(out_dir, 0, last, with_file_names(term_frequency(corpus), corpus))]
    while len({s.level for s in segments[-MERGE_WIDTH:]}) == 1 and len(segments) > MERGE_WIDTH:
        piled = segments[-MERGE_WIDTH:]
        # Deletions stay on record: they also hold for segments outside the merged ones.
        deciding = storage.stored(_deciding(spark, out_dir, piled), "deciding-changes")
        merged = _write(out_dir, piled[0].level + 1, deciding, _living_tf(spark, out_dir, piled, deciding))
        segments = [*segments[:-MERGE_WIDTH], merged]
    _publish(spark, out_dir, number + 1, segments)


def read_segments(spark: SparkSession, out_dir: str, terms: list[str] | None = None) -> DataFrame:
    """``term, file_id, file_name, tfidf`` of the newest state, of all terms or of those given.

    Given terms reach the scans of the term-sorted segments.
    """
    _, segments = _state(spark, out_dir)
    deciding = storage.stored(_deciding(spark, out_dir, segments), "deciding-changes")
    n_docs = deciding.where("alive").count()
    return tfidf_weights(_living_tf(spark, out_dir, segments, deciding, terms), n_docs).select("term", "file_id", "file_name", "tfidf")


def search_segments(spark: SparkSession, out_dir: str, query: str | None) -> DataFrame:
    """``file_id, file_name, score`` of one query over the newest state."""
    return search_index(spark, read_segments(spark, out_dir, [t for t, _ in parse_query(spark, query)]), query)
