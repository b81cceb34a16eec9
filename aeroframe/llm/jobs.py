"""The text operations run over a dataset folder holding ``documents``, ``labels`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.llm import (
    decision_lists,
    jaccard_join,
    language_spans,
    line_runs,
    packing,
    repeated_windows,
    source_schedule,
    suffix_arrays,
    suffix_tree,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by fixed limits and by rules learned from ``labels``."""
    judged = decision_lists.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    documents, mix = source_schedule.mix_sources(_table(spark, data_dir, "documents"))
    taken = mix.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return documents.join(taken, "doc_id", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"))
    return packed.withColumn("piece", F.col("piece").cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that never saw a quarter of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_spans.train_languages(docs.where(~held_out))
    return language_spans.language_spans(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages of 35 words or more that occur again in the corpus."""
    kept = repeated_windows.remove_repeated(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a language model that never saw a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = suffix_tree.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without runs of lines that an earlier document already has."""
    return line_runs.drop_repeated_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the strings of 400 bytes that begin anywhere else in the corpus too."""
    kept = suffix_arrays.remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return kept.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed"
    )
