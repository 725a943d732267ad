"""Corpus jobs over a folder of Parquet tables: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake.llm import (
    chat_format, language_id, licenses, mixing, near_duplicates, packing, personal_data, piece_encoding, quality,
    vector_duplicates,
)
from dinerlake.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one to keep marked."""
    return near_duplicates.near_duplicate_groups(read(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with the one to keep marked."""
    return vector_duplicates.near_duplicate_vectors(read(spark, root, "embeddings"))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data_report(read(spark, root, "documents"))


def conversations_as_text(spark: SparkSession, root: str) -> DataFrame:
    """Training text of every conversation that no longer one contains."""
    return chat_format.chat_texts(read(spark, root, "conversations"))


def documents_in_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix to target weights takes."""
    return mixing.mix_documents(read(spark, root, "documents"))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that people found good and harmless."""
    return read(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document and whether it is good enough to keep."""
    return quality.quality_report(read(spark, root, "documents"), trusted_documents(spark, root))


def licenses_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_report(read(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document. The model defaults to the SentencePiece file in the folder ``TOKENIZER_DIR`` names."""
    return piece_encoding.encode_documents(read(spark, root, "documents"), model_path or default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs = read(spark, root, "documents")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    return language_id.identify_languages(docs.withColumn("held_out", part == 2))


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where the pieces of every document lie in training sequences of 1,024 tokens, with a checksum of their ids.

    The vocabulary defaults to the byte-level BPE file in the folder ``TOKENIZER_DIR`` names.
    """
    pieces = packing.token_pieces(read(spark, root, "documents"), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).withColumn("length", F.col("length").cast("long"))
