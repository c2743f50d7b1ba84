"""Readers for the input tables in a corpus directory, each a Parquet file or dataset."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``documents.parquet``: ``doc_id``, ``text``, ``lang`` for labelled documents, and any other columns."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``benchmark.parquet``: the ``item_id`` and ``text`` of each model evaluation item."""
    return spark.read.parquet(f"{corpus_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """``embeddings.parquet``: an integer ``vec_id`` and its ``embedding``, an array of numbers."""
    return spark.read.parquet(f"{corpus_dir}/embeddings.parquet")


def read_captures(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``captures.parquet``: the ``page_id``, ``url`` and ``fetched_at`` time of each crawled page."""
    return spark.read.parquet(f"{corpus_dir}/captures.parquet")


def read_blocklist_history(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """``list_history.parquet``: the dated changes to block lists that ``url_filter`` describes."""
    return spark.read.parquet(f"{corpus_dir}/list_history.parquet")
