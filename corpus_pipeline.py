"""Preparing the documents table for training: a chain of stages, each stored before the next one reads it.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns it got; the last one adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import stored
from lexicount.llm.decontamination import benchmark_items, decontaminate
from lexicount.llm.mixing import mix_sources, tempered_weights
from lexicount.llm.near_duplicates import drop_near_duplicates
from lexicount.llm.sharding import shard_by_size, text_size
from lexicount.llm.toxicity import labelled_documents, learn_toxicity, score_toxicity
from lexicount.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents scored as toxic by a model learned from the labelled ones."""
    model = learn_toxicity(labelled_documents(docs, read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, "text", model).where("score < 0.5").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of every group of near duplicates."""
    return drop_near_duplicates(docs, "doc_id", "text")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents made of benchmark items to a twentieth or more, and cut smaller passages from the others."""
    clean = decontaminate(docs, "text", benchmark_items(spark, tables_dir))
    length = F.length("text").cast("long")
    return clean.withColumn("n_chars", F.when(F.col("n_chars") > length, length).otherwise(F.col("n_chars")))  # a cut text is shorter


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that small sources gain weight, in random order."""
    mixed = mix_sources(docs, "source", ["doc_id", "text"], tempered_weights(docs, "source", 0.7), seed=20260101)
    return mixed.select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents to 24 shards of nearly equal size."""
    return shard_by_size(docs, "doc_id", text_size(), 24)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
