"""The operators of this package applied to whole tables, with production parameters.

Each function takes the session and the folder of the tables and returns one
row per document (or query and rank) with short digests of the real outputs.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm import quality as quality_model
from termweave.llm.clustering import cluster_vectors
from termweave.llm.common import bounded_sample_each, fold, table
from termweave.llm.labelled import labelled_texts
from termweave.llm.language import TRAINING_ROWS as LANGUAGE_ROWS
from termweave.llm.language import fit_languages, language
from termweave.llm.merkle import edited_fingerprints
from termweave.llm.packing import document_pieces, pack_best_fit
from termweave.llm.pieces import decode_pieces, encode_pieces, share_pieces
from termweave.llm.quality import fit_quality
from termweave.llm.repetition import quality_rules
from termweave.llm.resampling import resample
from termweave.llm.simhash import near_duplicates
from termweave.llm.token_files import read_token_file, write_token_file
from termweave.llm.tokens import default_tokenizer
from termweave.llm.topk import top_k, whole_components
from termweave.llm.toxicity import THRESHOLD as TOXIC
from termweave.llm.toxicity import TRAINING_ROWS as TOXICITY_ROWS
from termweave.llm.toxicity import FactorizationMachine, fit_toxicity, toxicity
from termweave.storage import new_output_dir


def token_file_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to a binary file; describe each document as read back."""
    path = new_output_dir(spark, "token-file")
    write_token_file(table(spark, tables, "documents"), path, default_tokenizer())
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row per placed piece."""
    return pack_best_fit(document_pieces(table(spark, tables, "documents"), default_tokenizer()))


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(table(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fold (one key in five)."""
    documents, held_out = table(spark, tables, "documents"), fold("doc_id", 5) == 0
    model = fit_quality(
        labelled_texts(documents, table(spark, tables, "labels"), "quality", rows=~held_out, max_rows=quality_model.TRAINING_ROWS)
    )
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_model.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_model.THRESHOLD).cast("int"))


def text_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word, line and repetition counts of every document, and whether it passes the quality rules."""
    rules = table(spark, tables, "documents").select("doc_id", quality_rules("text").alias("rules"))
    return rules.select(
        "doc_id",
        *(f"rules.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "covered_words", "longest_repeat")),
    )


def text_language(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out fold (one key in three)."""
    documents, held_out = table(spark, tables, "documents"), fold("doc_id", 3) == 1
    profiles = fit_languages(bounded_sample_each(documents.where(~held_out & F.col("lang").isNotNull()), "doc_id", "lang", LANGUAGE_ROWS))
    found = documents.select("doc_id", held_out.alias("held_out"), language("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def text_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out fold (one key in three)."""
    documents, held_out = table(spark, tables, "documents"), fold("doc_id", 3) == 1
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity("text", toxicity_model(documents, table(spark, tables, "labels"))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """The toxicity model fitted outside its held-out fold."""
    return fit_toxicity(labelled_texts(documents, labels, "toxic", rows=fold("doc_id", 3) != 1, max_rows=TOXICITY_ROWS))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, in whole numbers."""
    vectors = table(spark, tables, "embeddings").select("vec_id", whole_components("embedding").alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def piece_segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """The three best piece segmentations of every document, with checksums of their ids and, for the best, of the text they decode to."""
    pieces = share_pieces(spark, default_tokenizer("piece_bpe_32k.model"))
    return encode_pieces(table(spark, tables, "documents"), pieces).select(
        "doc_id", "rank", "score",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        F.crc32(decode_pieces(F.when(F.col("rank") == 1, F.col("ids")), pieces)).alias("text_crc32"),
    )


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of every 64-dimensional embedding, with the spread of the cluster and a checksum of its centroid."""
    vectors = table(spark, tables, "embeddings").select("vec_id", whole_components("embedding", 64).alias("vector"))
    found = cluster_vectors(vectors, 64)
    spread = {r.cluster: r.inertia for r in found.assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    sums = [
        (number, inertia, sum(spread.values()), sha256(",".join(map(str, found.centroids[number])).encode()).hexdigest())
        for number, inertia in spread.items()
    ]
    described = spark.createDataFrame(sums, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Weight of every document towards the benchmark's wording, and the rank of the quarter that is drawn."""
    return resample(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Merkle fingerprint of every document, of an edited copy, and how near it is to that copy and to the next document."""
    return edited_fingerprints(table(spark, tables, "documents"))
