"""Named analyses over a folder of tables, each a function of (spark, tables_dir).

Every function reads the tables it needs from ``tables_dir`` and returns
a DataFrame.  Functions that store results write into a fresh folder
below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import tokens
from termweave.operators import approx, querylog
from termweave.operators.counting import (
    corpus_size as corpus_size_of,
    document_count,
    doc_word_count,
    document_frequency as document_frequency_of,
    inverse_document_frequency as idf_of,
    posting_lists as posting_lists_of,
    reshuffled,
    term_frequency,
    tfidf_index,
    tfidf_weights as tfidf_weights_of,
    with_tf,
)
from termweave.operators.search import (
    QUERY_TERMS_SCHEMA,
    batch_top_documents,
    parse_query,
    match_terms,
    search,
    sum_scores,
    top_k,
)
from termweave.plans import jobs
from termweave.sources.corpus import (
    attach_documents,
    listed_documents,
    numbered_document_lines,
    read_file_corpus,
    text_corpus,
)
from termweave.sources.tables import read_table

DEFAULT_QUERY = "index report"
DOCUMENTS_QUERY = "the license"


def _corpus(spark, tables_dir):
    return read_file_corpus(spark, tables_dir)


def _index_with_names(spark, tables_dir):
    corpus = _corpus(spark, tables_dir)
    return corpus, jobs.with_file_names(tfidf_index(corpus), corpus)


# ------------------------------------------------------------------ jobs


def doc_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every term of every document; stored as a table and as sorted packed text."""
    return jobs.doc_word_count_job(spark, tables_dir)


def term_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-scaled term frequency of every (term, document); stored as a table and as sorted packed text."""
    return jobs.term_frequency_job(spark, tables_dir)


def tfidf_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the TF-IDF index of the whole corpus (TF stage, index stage, text stage)."""
    return jobs.tfidf_index_job(spark, tables_dir)


def corpus_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated document-line table, empty documents included; other lines quarantined."""
    return jobs.corpus_ingest_job(spark, tables_dir)


def search_corpus_job(spark: SparkSession, tables_dir: str, query: str | None = DEFAULT_QUERY) -> DataFrame:
    """Score every document against one query straight from the files; scores stored as table and text."""
    return jobs.search_corpus_job(spark, tables_dir, query)


def search_job(spark: SparkSession, tables_dir: str, query: str | None = DEFAULT_QUERY) -> DataFrame:
    """Score file names against one query from the stored text index, every part file read."""
    return jobs.search_job(spark, tables_dir, query)


def stored_postings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the stored index lines into typed rows; unparsable lines quarantined."""
    return jobs.stored_postings_ingest_job(spark, tables_dir)


def index_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the index as packed text and return it as read back, checked against what was written."""
    return jobs.index_text_export(spark, tables_dir)


def batch_search_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-k documents of every logged request, stored keyed by request_id."""
    corpus, index = _index_with_names(spark, tables_dir)
    log = read_table(spark, tables_dir, "query_log")
    results = batch_top_documents(log, index, corpus.docs, k, docs_rows=corpus.n_docs)
    out = jobs.storage.new_output_dir(spark, "batch_search")
    results.repartition("request_id").sortWithinPartitions("request_id", "rank").write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ stages


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, line_no, pos, term`` for every token of every document line."""
    files = read_table(spark, tables_dir, "corpus_files")
    docs = listed_documents(read_table(spark, tables_dir, "collections"), files)
    lines = numbered_document_lines(read_table(spark, tables_dir, "corpus_lines", spread=True), docs)
    return lines.where(F.col("line").isNotNull()).select(
        "file_id", "line_no", F.posexplode(tokens(F.col("line"))).alias("pos", "token")
    ).select("file_id", "line_no", F.col("pos").cast("int").alias("pos"), F.lower("token").alias("term"))


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N: the number of documents, empty ones included."""
    return corpus_size_of(_corpus(spark, tables_dir))


def posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term with its (file_id, tf) postings, ordered by file_id."""
    return posting_lists_of(term_frequency(_corpus(spark, tables_dir)))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents containing each term."""
    return document_frequency_of(term_frequency(_corpus(spark, tables_dir)))


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term's df and idf = log10(1 + N / df)."""
    corpus = _corpus(spark, tables_dir)
    return idf_of(term_frequency(corpus), document_count(corpus))


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (term, document) weight with its parts n, tf, df and idf."""
    corpus = _corpus(spark, tables_dir)
    tf = with_tf(doc_word_count(corpus))
    return tfidf_weights_of(tf, document_count(corpus)).select(
        "term", "file_id", "n", "tf", "df", "idf", "tfidf"
    )


def match_query_terms(spark: SparkSession, tables_dir: str, query: str | None = DEFAULT_QUERY) -> DataFrame:
    """Index rows matching the pieces of one query, with the pieces' repeat counts."""
    return match_terms(spark, tfidf_index(_corpus(spark, tables_dir)), query)


def top_documents(spark: SparkSession, tables_dir: str, query: str | None = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """The k best documents for one query, ranked by rounded score then file_id."""
    corpus = _corpus(spark, tables_dir)
    scores = jobs.with_file_names(search(spark, tfidf_index(corpus), query), corpus)
    return top_k(scores, k).select("rank", "file_id", "file_name", "score")


def query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged request's distinct query pieces and their repeat counts."""
    return querylog.query_terms(read_table(spark, tables_dir, "query_log"))


# ------------------------------------------------------------------ vocabulary


# ------------------------------------------------------------------ per collection


def _per_collection_weights(corpus):
    """tfidf with N and df counted within each collection."""
    counts = attach_documents(doc_word_count(corpus), corpus, ["collection_id"])
    tf = with_tf(counts).where("term is not null and collection_id is not null")
    n = corpus.docs.groupBy("collection_id").agg(F.count("*").alias("n_docs"))
    df = tf.groupBy("collection_id", "term").agg(F.count("tf").alias("df"))
    stats_ = df.join(F.broadcast(n), "collection_id").select(  # one row per collection
        "collection_id",
        reshuffled("term").alias("term"),
        F.log10(F.lit(1.0) + F.col("n_docs").cast("double") / F.col("df").cast("double")).alias("idf"),
    )
    return tf.join(stats_, ["collection_id", "term"]).select(
        "collection_id", "term", "file_id", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def per_collection_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate indexes per collection, written partitioned by collection."""
    weights = _per_collection_weights(_corpus(spark, tables_dir))
    out = jobs.storage.new_output_dir(spark, "per_collection_index")
    # By range, so that a common term's postings are spread over several writers.
    spread_out = weights.repartitionByRange("collection_id", "term", "file_id")
    spread_out.write.partitionBy("collection_id").parquet(out)
    return spark.read.schema(weights.schema).parquet(out).select("collection_id", "term", "file_id", "tfidf")


def per_collection_search(spark: SparkSession, tables_dir: str, query: str | None = DEFAULT_QUERY) -> DataFrame:
    """Scores of one query against each collection's own index."""
    weights = _per_collection_weights(_corpus(spark, tables_dir))
    pieces = parse_query(spark, query)
    q = spark.createDataFrame(pieces, QUERY_TERMS_SCHEMA)
    matched = weights.where(F.col("term").isin([t for t, _ in pieces])).join(F.broadcast(q), "term")
    return sum_scores(matched, ["collection_id", "file_id"])


# ------------------------------------------------------------------ query log


def _requests(spark, tables_dir):
    return querylog.clean_requests(read_table(spark, tables_dir, "query_log"))


def query_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned request table; requests without pieces are also quarantined."""
    requests = _requests(spark, tables_dir)
    out = jobs.storage.new_output_dir(spark, "query_log")
    requests.write.parquet(f"{out}/requests")
    stored = spark.read.parquet(f"{out}/requests")
    stored.where(F.col("normalized_query").isNull()).write.parquet(f"{out}/quarantine")
    return stored


def popular_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent normalized queries of the log."""
    return querylog.popular_queries(_requests(spark, tables_dir), 50)


def query_term_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests ask for each query piece, and how often in total."""
    return querylog.query_term_popularity(query_terms(spark, tables_dir))


def hourly_query_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct normalized queries per UTC hour of submission."""
    return querylog.hourly_query_volume(_requests(spark, tables_dir))


def late_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests logged more than an hour after they were submitted."""
    return querylog.late_requests(_requests(spark, tables_dir))


def zero_hit_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized queries that no index term matches, with their request counts."""
    terms = doc_word_count(_corpus(spark, tables_dir)).select("term").distinct()
    return querylog.zero_hit_queries(_requests(spark, tables_dir), terms)


# ------------------------------------------------------------------ changes


def _start_state(spark, tables_dir):
    collections = read_table(spark, tables_dir, "collections")
    files = read_table(spark, tables_dir, "corpus_files")
    docs = listed_documents(collections, files)
    return docs


def corpus_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed file: document or not, and what is wrong with its lines."""
    from termweave.plans.validation import validation_report

    return validation_report(
        read_table(spark, tables_dir, "collections"),
        read_table(spark, tables_dir, "corpus_files"),
        read_table(spark, tables_dir, "corpus_lines", spread=True),
    )


def orphan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read for file_ids the listing does not contain."""
    from termweave.plans.validation import orphan_lines as orphans

    return orphans(
        read_table(spark, tables_dir, "corpus_files"),
        read_table(spark, tables_dir, "corpus_lines", spread=True),
    )


# ------------------------------------------------------------------ stored index


def _stored(spark, tables_dir):
    return read_table(spark, tables_dir, "stored_postings")


# ------------------------------------------------------------------ relevance


def _judgments(spark, tables_dir):
    return read_table(spark, tables_dir, "relevance_judgments")


# ------------------------------------------------------------------ vectors


def _index(spark, tables_dir):
    corpus = _corpus(spark, tables_dir)
    return corpus, tfidf_index(corpus)


# ------------------------------------------------------------------ approximate


def approx_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency of every term estimated with HyperLogLog sketches."""
    return approx.approx_document_frequency(_corpus(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms per collection and overall, estimated with HyperLogLog."""
    return approx.approx_vocabulary_size(_corpus(spark, tables_dir), read_table(spark, tables_dir, "collections"))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent terms from a one-pass frequent-items sketch."""
    return approx.approx_top_terms(_corpus(spark, tables_dir), 100)


def approx_distinct_queries_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalized queries per UTC day, estimated with HyperLogLog."""
    return approx.approx_distinct_queries_per_day(
        _requests(spark, tables_dir), querylog.utc_day(F.col("submitted_at"))
    )


# ------------------------------------------------------------------ other tables


def _documents_corpus(spark, tables_dir):
    return text_corpus(read_table(spark, tables_dir, "documents", spread=True), "doc_id")


def index_documents_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF index of the documents table, each row's text one document."""
    return tfidf_index(_documents_corpus(spark, tables_dir))


def search_documents_table(spark: SparkSession, tables_dir: str, query: str | None = DOCUMENTS_QUERY) -> DataFrame:
    """Scores of one query against the documents table."""
    return search(spark, tfidf_index(_documents_corpus(spark, tables_dir)), query, key="doc_id")


def index_pages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF index of raw web pages, markup included."""
    pages = read_table(spark, tables_dir, "pages", spread=True)
    return tfidf_index(text_corpus(pages, "page_id", "html"))


def index_conversations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF index of conversations, all turns of a conversation one document."""
    conv = read_table(spark, tables_dir, "conversations", spread=True).dropDuplicates()
    return tfidf_index(text_corpus(conv, "conv_id"))


# ------------------------------------------------------------------ learning


def search_stored_index(spark: SparkSession, tables_dir: str, query: str | None = DEFAULT_QUERY) -> DataFrame:
    """Build the index once, then score one query from the stored build (terms pushed into the scan)."""
    build = jobs.storage.new_output_dir(spark, "tfidf_index")
    jobs.build_index(spark, _corpus(spark, tables_dir), build, text=False)
    return jobs.search_stored_index(spark, build, query)


def search_results_with_lines(spark: SparkSession, tables_dir: str, query: str | None = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """The k best documents for one query, each with its first line that holds the most query pieces."""
    best = F.broadcast(top_documents(spark, tables_dir, query, k).checkpoint())  # k rows
    raw = read_table(spark, tables_dir, "corpus_lines", spread=True).join(best.select("file_id"), "file_id", "left_semi")
    docs = _start_state(spark, tables_dir).join(best.select("file_id"), "file_id", "left_semi")
    pieces = F.array(*(F.lit(t) for t, _ in parse_query(spark, query))).cast("array<string>")
    found = F.array_intersect(F.transform(tokens(F.col("line")), F.lower), pieces)
    lines = numbered_document_lines(raw, docs).select("file_id", "line_no", "line", F.size(found).alias("n_terms"))
    shown = F.max_by(F.struct("line_no", "line", "n_terms"), F.struct("n_terms", -F.col("line_no")))
    per_document = lines.where("n_terms > 0").groupBy("file_id").agg(shown.alias("shown"))
    return per_document.join(best, "file_id").select("rank", "file_id", "file_name", "shown.*")


def query_term_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every logged query piece that no document holds, the most common index term one edit away."""
    vocabulary = document_frequency(spark, tables_dir).checkpoint()
    asked = query_terms(spark, tables_dir).groupBy("term").agg(F.count_distinct("request_id").alias("n_requests"))
    return querylog.term_suggestions(asked, vocabulary)


def text_tables_search_job(
    spark: SparkSession, tables_dir: str, query: str | None = DOCUMENTS_QUERY, out_dir: str | None = None
) -> DataFrame:
    """Store one index each for documents, pages and conversations; score a query from the stored indexes.

    An existing ``out_dir`` is refused; ``jobs.search_text_tables`` answers more queries from it.
    """
    sources = {
        "documents": _documents_corpus(spark, tables_dir),
        "pages": text_corpus(read_table(spark, tables_dir, "pages", spread=True), "page_id", "html"),
        "conversations": text_corpus(read_table(spark, tables_dir, "conversations", spread=True).dropDuplicates(), "conv_id"),
    }
    return jobs.search_text_tables(spark, jobs.index_text_tables(spark, sources, out_dir), query)
