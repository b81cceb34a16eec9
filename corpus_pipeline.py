"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents again; the last
returns the places of their pieces in training sequences.  ``run`` stores the result of every
stage, so a later stage starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.llm.columns import WORD
from aeroframe.llm.decision_lists import judge_quality
from aeroframe.llm.jaccard_join import near_duplicates
from aeroframe.llm.line_runs import drop_repeated_lines
from aeroframe.llm.packing import pack_documents
from aeroframe.llm.source_schedule import mix_sources
from aeroframe.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a rule learned from ``labels``."""
    judged = judge_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has; documents that are left empty go."""
    kept = drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(WORD))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    firsts = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their weights.

    Documents stay whole: one enters as often as the mix takes at least half of it.
    """
    sizes, mix = mix_sources(docs)
    uses = mix.groupBy("doc_id", "pass").agg(F.sum("length").alias("taken")).join(sizes, "doc_id")
    return docs.join(uses.where("2 * taken >= size").select("doc_id"), "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a dataset folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
