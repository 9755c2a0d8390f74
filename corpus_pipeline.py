"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns what it keeps. Its result is
written and read again before the next stage begins, so a lost executor costs
no more than its own part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import decontamination, near_duplicates, packing, private, quality
from reelpulse.operators.joins import broadcast_if_small
from reelpulse.sources.store import fresh_folder
from reelpulse.sources.tables import read_table


def with_text(docs: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The given columns, with another column as text and its length."""
    return docs.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that their host repeats."""
    return with_text(quality.apply_rules(docs).where("kept"), docs.columns, "cleaned")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    others = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(broadcast_if_small(others, pin=True), "doc_id", "left_anti").select(*docs.columns)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't benchmark text for a twentieth or more, without what they hold of it."""
    return with_text(decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark")), docs.columns, "text")


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced."""
    return with_text(private.sanitize(docs), docs.columns, "sanitized")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("personal data", no_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; their results stay in a new folder under the checkpoint folder."""
    folder, docs = fresh_folder(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
