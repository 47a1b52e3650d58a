"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read again by the next one.  All but the last return
documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsmith.llm import bpe, jobs, mixing, near, private, quality
from logsmith.sources.kept import keep
from logsmith.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").withColumnRenamed("quality", "label")
    scored = quality.score(docs, quality.train(docs, labels))
    return scored.where(scored.score >= jobs.GOOD_FROM).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near.one_of_each(docs)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return private.masked_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id, source, ids``."""
    encoded = bpe.encode(docs, bpe.read_ranks(jobs.vocabulary_path()))
    return encoded.select("row.doc_id", "row.source", "ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_private),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
