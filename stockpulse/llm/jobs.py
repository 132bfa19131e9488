"""Ready-made corpus jobs: ``(spark, base_dir) -> DataFrame`` over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import (embedding_links, exact_dedup, fill_middle, html_text, language, mixing, pieces, private, quality,
                            repeats, resampling, simhash, url_filter)

# The longest rule that fits a url decides.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/pages.parquet")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, base_dir))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its quality measures and verdict; its source is taken as the host."""
    return quality.judge_documents(documents(spark, base_dir))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's url with the rule that decides on it."""
    listed = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in URL_RULES])
    rules = spark.range(1).select(F.inline(listed))
    return url_filter.judge_urls(pages(spark, base_dir), rules)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that the mix takes of every document, next to its source's target."""
    return mixing.mix_report(documents(spark, base_dir))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(documents(spark, base_dir))


def token_digests(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    return pieces.token_digests(documents(spark, base_dir), pieces.read_model(model_path))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's size and what is left once passages of earlier documents are removed."""
    return repeats.remove_repeats(documents(spark, base_dir))


def private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, and where it stands."""
    return private.find_private_data(documents(spark, base_dir))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's main text."""
    return html_text.extract_text(pages(spark, base_dir))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language as its words tell it."""
    return language.identify_languages(documents(spark, base_dir))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates under its label, and their group."""
    return embedding_links.near_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle example: its form, its cuts and its digests."""
    return fill_middle.example_digests(documents(spark, base_dir))


def benchmark_like(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's score for being like the benchmark texts, and its rank if it is drawn."""
    return resampling.score_documents(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
