"""Ready-to-run text jobs over a folder with one Parquet table per subject.

Each job takes ``(spark, folder)``, reads whole tables and returns one row per
document or page, or per finding. The operators' own modules describe results
and defined behaviour for nulls, repeated rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontamination, language, lexical, main_text, mixture, nearest, quality_model, quality_rules, shards, simhash, url_rules, warc


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return decontamination.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that a mix of the sources by weight takes."""
    return mixture.mixed_sizes(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, likelihood ratio and verdict for every document."""
    return quality_rules.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it for every document."""
    placed = shards.shard_documents(table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Most likely language of every document and page, by text, markup and address."""
    return language.text_languages(table(spark, folder, "documents"), table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of good quality for every document, learnt from the labels."""
    return quality_model.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


#: Host, beginning of the path, and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the address of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_texts(table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from web archives that were written with all pages."""
    return warc.archive_pages(table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth, by cosine."""
    return nearest.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
