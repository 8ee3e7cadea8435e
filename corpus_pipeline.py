"""Corpus preparation: from raw documents to packed token sequences.

Documents that are toxic go first, then those that break the quality rules,
then all but one of each group of near copies. What remains is packed into
sequences of 4096 tokens. Each stage works on what the one before it kept and
has written, so a run can be continued from any stage's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import near_duplicates, packing, quality, queries, toxicity
from ledgerspark.plans.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half. Learns from the folder's labels."""
    grammar = toxicity.learn(docs, queries.table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score("text", grammar) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every rule of the corpus policy. Null and empty texts don't."""
    failures = "__quality"
    return quality.ledger(docs, into=failures).where(quality.passes("corpus-1", F.col(failures)["failures"])).drop(failures)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id. Rows with a null doc_id stay."""
    copies = near_duplicates.groups(docs, similarity=80).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packing.pack_documents(docs, queries.vocabulary())


STAGES = [("toxicity", drop_toxic), ("quality", drop_low_quality), ("near_duplicates", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of the folder; returns the packed pieces."""
    docs, folder = queries.table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
