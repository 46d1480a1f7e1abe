"""A training corpus from raw documents: good texts, each once, free of test questions, in the
wanted mixture, as token ids.

STAGES names the steps in order. Each takes (spark, docs, sf_dir) with the rows that the one
before kept, and returns documents with all their columns; the last returns what its token files
hold. Between stages the documents are written as Parquet, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relgate.llm import decontamination, jaccard_join, mixture, quality_neighbours, token_files
from relgate.session import scratch_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the folder's labels, rejects."""
    model = quality_neighbours.train(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return quality_neighbours.good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.one_per_component(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark."""
    return decontamination.without_benchmark(docs, _table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents until each source has its share of the token budget."""
    return mixture.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and report each document's place in them."""
    return token_files.encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("mixture", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
