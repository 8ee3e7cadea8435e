"""The text operations over a folder of tables, with their production settings.

Each function takes ``(spark, folder)`` and returns a DataFrame. The folder
holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label) as
Parquet. Vocabulary files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import bpe, contamination, language, language_model, near_duplicates, packing, quality, sharding, toxicity, vector_codes
from ledgerspark.plans.workspace import new_run_dir


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int, remainder: int):
    """Whether a document is kept from training: the CRC-32 of its doc_id as text has this remainder."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == remainder


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: number of ids and digests of ids and decoded text."""
    encoded = table(spark, folder, "documents").select("doc_id", bpe.round_trip("text", vocabulary()).alias("x")).select("doc_id", "x.*")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each document ended by id 2."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary())


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    judged = quality.ledger(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "ledger.*")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~quality.passes("base-1", F.col("failures"))).alias("base_failed"),
                         quality.passes("corpus-1", F.col("failures")).alias("kept"), "failures")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    documents = table(spark, folder, "documents")
    dictionaries = language.learn(documents.where(~held_out(4, 2)))
    found = documents.select("doc_id", held_out(4, 2).alias("held_out"), language.identify("text", dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.certain")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written in shards of at most 32 MiB of text; returns what the shards hold."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    assigned, path = sharding.assign(table(spark, folder, "documents"), ["doc_id"], n_bytes, 32 << 20), f"{new_run_dir(spark, 'shards')}/documents"
    sharding.write(assigned, path)
    held = sharding.read(spark, path, assigned.schema).select("doc_id", n_bytes.alias("n_bytes"), "shard")
    return held.join(F.broadcast(held.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))), "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labels."""
    documents = table(spark, folder, "documents")
    grammar = toxicity.learn(documents, table(spark, folder, "labels").where(~held_out(5, 0)))
    scored = documents.select("doc_id", held_out(5, 0).alias("held_out"), toxicity.score("text", grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, learnt from nine tenths of them."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = language_model.score(documents, ~held_out(10, 0))
    return scored.select("doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document, linked where 85 % of the shingles are shared."""
    return near_duplicates.groups(table(spark, folder, "documents"), similarity=85)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of ten words that ``benchmark`` has too, and of which items."""
    found = contamination.find(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def encode_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The codes of all vectors of ``embeddings`` and how far they are from what their codes stand for."""
    codes = vector_codes.with_label_errors(vector_codes.encode(table(spark, folder, "embeddings")))
    return codes.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", "codebooks_sha256")
