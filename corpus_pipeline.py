"""Prepare a training corpus: from raw documents to a clean, mixed and tokenised one.

Every stage takes (spark, docs, folder of tables) and works on all documents
that the one before it kept. Each result is written as Parquet and read again,
so a lost executor never costs more than the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import bpe, exact_copies, mixing, quality, similar_texts
from cohortlens.llm.common import stored, table
from cohortlens.llm.queries import default_tokenizer


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on the folder's labels, rejects."""
    return quality.keep_good(docs, table(spark, root, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of texts that differ in white space at most."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that similar texts link."""
    return similar_texts.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace the texts by their tokens."""
    return bpe.encode_texts(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokenised corpus: the columns of documents with n_tokens and tokens in place of text."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
