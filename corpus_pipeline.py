"""A training corpus from raw documents, stage by stage.

Each stage takes the documents its predecessor kept, written as Parquet in
between, and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.llm import decontamination, quality_classifier, similarity_join, source_mix, substring_dedup
from newslens.staging import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality_classifier.keep_good(docs, quality_classifier.train(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares at least 80 per cent of its five-word shingles."""
    return similarity_join.keep_first_of_groups(docs, shingle=5, percent=80)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that repeat an earlier one."""
    return substring_dedup.remove_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mixes the sources to their target weights."""
    return source_mix.mixed_texts(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark", without_benchmark),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus from the documents in ``folder``; stages are staged in the shared work folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
