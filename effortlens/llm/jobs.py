"""Runnable jobs over a folder of corpus tables; each takes (spark, folder) and returns a DataFrame.

The folder holds documents.parquet (doc_id, text, lang, source, n_chars), labels.parquet (doc_id,
quality, toxic), embeddings.parquet (vec_id, embedding) and conversations.parquet (conv_id, turn,
role, text). Tokenizer files are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from effortlens.llm import (
    chat_repair, curriculum, divergence, exact_duplicates, near_duplicates, packing, quality, repeated_passages, token_files, vector_search,
    whitening,
)

PACKING_TOKENIZER, PACKING_END_ID = "word_bpe_49k.json", 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out_labels() -> Column:
    """A quarter of the documents, by doc_id, whose labels only serve to measure the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def repair_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with legal roles, rendered for training."""
    return chat_repair.repaired_conversations(_table(spark, folder, "conversations"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read them back: place, length and checksum of each document."""
    return token_files.token_file_digests(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, and where in training."""
    plan = curriculum.mixing_plan(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "positions")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses as repeats of earlier passages, and a digest of the rest."""
    return repeated_passages.passage_digests(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, searched among all."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of each document in sequences of at most 2,048 tokens, with a checksum of their ids."""
    return packing.pack_documents(
        _table(spark, folder, "documents"),
        tokenizer_file(PACKING_TOKENIZER),
        PACKING_END_ID,
        value=("ids_crc32 long", token_files.ids_crc32, pa.int64()),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labels."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out_labels())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more on two-word shingles."""
    return near_duplicates.near_duplicate_components(_table(spark, folder, "documents"), words=2, percent=80)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one of each that stays."""
    return exact_duplicates.duplicate_groups(_table(spark, folder, "documents"))


def language_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, its distance from its language, and whether it is kept."""
    return divergence.language_verdicts(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the eight directions of greatest variance, scaled to variance 1."""
    return whitening.whitened_vectors(_table(spark, folder, "embeddings"))
