"""The corpus jobs by folder: each takes (spark, root) and returns a DataFrame.

root holds documents, embeddings, labels and benchmark as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    bpe, exact_copies, filter_audit, language_model, licenses, mixing, neighbours, packing, quality, repeated_passages,
    resampling, secrets, similar_texts,
)
from cohortlens.llm.common import table


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 of every document."""
    return exact_copies.copy_groups(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, size, source_size, target, taken, source of every document."""
    return mixing.mix_plan(table(spark, root, "documents"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score of every document."""
    return licenses.license_report(table(spark, root, "documents")).drop("detections")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256, spans of every document."""
    return secrets.find_secrets(table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256 of every document.

    tokenizer is the file of a word-level byte-pair vocabulary, by default the
    49k one in the folder that TOKENIZER_DIR names.
    """
    return bpe.round_trips(table(spark, root, "documents"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, score, predicted of every document."""
    return quality.quality_report(table(spark, root, "documents"), table(spark, root, "labels"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """query_id, rank, vec_id, score: the five nearest vectors of every vector whose id is divisible by 50."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_words, target_loss, background_loss, score of every document, the benchmark texts being the target."""
    return language_model.cross_entropy_difference(table(spark, root, "documents"), table(spark, root, "benchmark"))


def similar_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_shingles, component_id of every document."""
    return similar_texts.similar_groups(table(spark, root, "documents"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 of every document."""
    return repeated_passages.remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def target_resampling(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_features, weight, score, rank of every document: which to draw so that the corpus resembles the benchmark texts."""
    return resampling.resampling_ranks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def filter_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes from each source, at every step of all 120 orders."""
    return filter_audit.audit_filters(table(spark, root, "documents"), table(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset of every piece of a document in a training sequence."""
    return packing.pack(table(spark, root, "documents"), tokenizer or default_tokenizer()).drop("tokens")
