"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``benchmark``.  Each takes the session and
the folder and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from innkeep.llm import convnet, importance, jaccard_join, line_rules, mixing, passages, private_data, secrets, tokens


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by similar sets of five-word shingles."""
    return jaccard_join.similar_groups(_table(spark, tables_dir, "documents"))


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return private_data.private_data_report(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality as a network trained on labelled ones sees it."""
    return convnet.quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, repetition and lines repeated by the host, with a verdict on every document."""
    return line_rules.judge(_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return tokens.token_report(_table(spark, tables_dir, "documents"), rank_file())


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_report(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when passages that stand elsewhere too are removed."""
    return passages.repeat_report(_table(spark, tables_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    return importance.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
