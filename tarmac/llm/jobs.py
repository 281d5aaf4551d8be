"""Corpus jobs: each reads its tables from a folder and returns a full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.decontamination import contamination
from tarmac.llm.line_dedup import deduplicated_lines
from tarmac.llm.packing import pack_documents
from tarmac.llm.quality import rated_documents
from tarmac.llm.secrets import secret_scan
from tarmac.llm.sharding import shard_documents
from tarmac.llm.simhash import simhash_groups
from tarmac.llm.suffix_tree import scored_documents
from tarmac.llm.token_counts import count_tokens


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, and whether others hold the same ones."""
    return secret_scan(_table(spark, source_dir, "documents"))


def shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """A shard and slot for every document."""
    return shard_documents(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences with the pieces of all documents."""
    return pack_documents(_table(spark, source_dir, "documents"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much benchmark text every document holds."""
    return contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and verdict of the quality classifier for every document."""
    return rated_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    return deduplicated_lines(_table(spark, source_dir, "documents"))


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return scored_documents(_table(spark, source_dir, "documents"))
