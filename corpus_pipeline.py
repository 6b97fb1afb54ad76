"""From raw documents to training shards.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``,
where ``docs`` is all that the step before kept and ``folder`` holds the other
tables, and returns a DataFrame. ``run`` applies them to the folder's
documents and writes each result as Parquet before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.decontamination import decontaminate
from paddock.llm.jobs import table
from paddock.llm.mixture import mix_documents
from paddock.llm.quality_rules import keep_good
from paddock.llm.shards import shard_documents
from paddock.llm.simhash import drop_near_duplicates
from paddock.llm.stored import Steps


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, table(spark, folder, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target sizes."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", remove_benchmark),
    ("source mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sharded training documents made from the documents in ``folder``."""
    steps = Steps(spark, "corpus")
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = steps.keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
