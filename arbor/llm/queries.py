"""The operators of this subpackage applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm import (filter_audit, labelled, line_dedup, near_duplicates, packing, passage_dedup, quality, secret_scan,
                       token_store, toxicity, vector_duplicates)
from arbor.llm.encoding import tokenizer_file
from arbor.llm.storage import table
from arbor.session import configure, work_dir

# The fold of documents whose labels are never learned from.
HELD_OUT = 2


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to indexed shards and read each document's back."""
    path = f"{work_dir(configure(spark), 'token-store')}/shards"
    token_store.write_store(table(spark, folder, "documents"), path, tokenizer_file(), end_id=1)
    return token_store.document_positions(token_store.read_store(spark, path)).withColumnRenamed("key", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs = table(configure(spark), folder, "documents")
    known = labelled.with_labels(docs, table(spark, folder, "labels").where(labelled.fold() != HELD_OUT), "quality", most=quality.LABELLED_ROWS)
    return _predicted(quality.score_quality(docs, quality.fit_quality(docs, known)), 0.7)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = table(configure(spark), folder, "documents")
    known = labelled.with_labels(docs, table(spark, folder, "labels").where(labelled.fold() != HELD_OUT), "toxic", most=toxicity.LABELLED_ROWS)
    return _predicted(toxicity.score_toxicity(docs, toxicity.fit_toxicity(known)), 0.3)


def _predicted(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", (labelled.fold() == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(table(configure(spark), folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.pack(table(configure(spark), folder, "documents"), tokenizer_file(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document; each document counts as a repository of its source."""
    spans = secret_scan.scan_secrets(table(configure(spark), folder, "documents"), "doc_id", "source")
    return spans.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"),
                        "spans", "n_live", "n_example")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every vector among those of its label."""
    return vector_duplicates.near_duplicate_vectors(table(configure(spark), folder, "embeddings"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the numbers of the lines that repeat an earlier line of the corpus."""
    return line_dedup.repeated_lines(table(configure(spark), folder, "documents")).withColumnRenamed("lines", "removed_lines")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language in every order in which they may run."""
    docs = table(configure(spark), folder, "documents")
    return filter_audit.audit(filter_audit.with_flags(filter_audit.failed_filters(docs), table(spark, folder, "labels")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that repeat an earlier place of the corpus."""
    found = passage_dedup.without_repeated_passages(table(configure(spark), folder, "documents"))
    removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
