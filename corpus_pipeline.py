"""From raw documents to token ids: filter, deduplicate, redact, mix, encode.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame. It is written as
Parquet and read again before the next stage, so a lost executor costs part of one
stage. All stages but the last return the columns of ``docs``.

A ``doc_id`` names one document: of rows that repeat it, deduplication keeps the one with the
largest text. Rows without a ``doc_id`` are documents too, told apart by their content, and stay without one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake.llm import jobs, mixing, near_duplicates, personal_data, piece_encoding, quality
from dinerlake.session import shared_folder


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_row_keys(stage: Stage) -> Stage:
    """The stage with a key from their content in place of null ids, which are null again in what it returns."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        # Beyond all usual ids, so that a document with an id stands for its group.
        key = F.xxhash64("text", "lang", "source").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
        keyed = docs.withColumn("_unnamed", F.col("doc_id").isNull()).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), key))
        done = stage(spark, keyed, root)
        return done.withColumn("doc_id", F.when(~F.col("_unnamed"), F.col("doc_id")).cast(docs.schema["doc_id"].dataType)).select(*docs.columns)
    return run_stage


@_with_row_keys
def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text the language model of trusted documents finds ordinary."""
    report = quality.quality_report(docs, jobs.trusted_documents(spark, root))
    return docs.join(report.where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


@_with_row_keys
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return kept.groupBy("doc_id").agg(F.max(F.struct("text", *others)).alias("row")).select("doc_id", "row.*").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = docs.withColumn("text", personal_data.mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@_with_row_keys
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix to target weights takes them."""
    return mixing.mixed_corpus(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return piece_encoding.encode_documents(docs, jobs.default_model())


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; what each returns is kept in the shared folder."""
    docs, folder = jobs.read(spark, root, "documents"), shared_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
