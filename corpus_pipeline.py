"""Turn a table of documents into training data, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result as Parquet to the shared working folder and reads it again, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import contamination, exact, mixing, overlap, perplexity
from starmart.llm.tables import table
from starmart.session import work_path


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the trusted texts of their language."""
    return perplexity.keep_good_documents(docs, table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near duplicates, copies with an added header or a few edits included."""
    return overlap.drop_near_duplicates(docs, words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages."""
    return contamination.without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("reject poor text", reject_poor_text),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("drop contaminated", drop_contaminated),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = table(spark, sf_dir, "documents"), work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
