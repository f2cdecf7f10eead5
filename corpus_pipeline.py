"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns a
DataFrame; all but the last return the columns of ``documents``.  ``run`` writes
every stage's result as Parquet and reads it back, so a stage never repeats the
work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.common import free_name, table
from termweave.llm.packing import document_pieces, pack_best_fit
from termweave.llm.queries import toxicity_model
from termweave.llm.repetition import quality_rules
from termweave.llm.simhash import near_duplicates
from termweave.llm.tokens import default_tokenizer
from termweave.llm.toxicity import THRESHOLD, toxicity
from termweave.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, by a model learned from the labelled ones.

    Null and empty texts hold no term and stay; rows without an id are scored like others.
    """
    model = toxicity_model(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity("text", model) < THRESHOLD)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts don't."""
    return docs.where(quality_rules("text")["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, also among rows that share an id.

    Rows without an id can't be told apart by others and stay.
    """
    # An id may be repeated with another text; both together name a row, and copies of it are near duplicates.
    row = free_name(docs)
    rows = docs.where("doc_id is not null").withColumn(row, F.struct("doc_id", F.xxhash64("text").alias("text")))
    first = near_duplicates(rows, key=row).where(F.col(row) == F.col("component_id")).select(row).distinct()
    kept = rows.join(first, row, "left_semi").dropDuplicates([row]).drop(row)
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


#: Encoded words that a worker keeps while packing: few, as executors still hold memory of the stages before.
KEPT_WORDS = 150_000


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of at most 4096 tokens.

    A null or empty text is one piece, its end token.
    """
    return pack_best_fit(document_pieces(docs, default_tokenizer(), kept_words=KEPT_WORDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
