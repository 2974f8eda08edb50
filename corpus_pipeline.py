"""Prepare the documents for training: filter, deduplicate, decontaminate, mix and write as token records.

``run(spark, base)`` applies the stages in order to the ``documents`` table stored
under ``base``.  Each stage takes the session, what its predecessor kept and ``base``, and
its result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.decontamination import without_benchmark
from ledgerlake.llm.mixing import mixed_documents
from ledgerlake.llm.near_duplicates import one_of_each_group
from ledgerlake.llm.quality import good_documents
from ledgerlake.llm.scratch import scratch_dir, stored
from ledgerlake.llm.token_records import tokenized
from ledgerlake.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled by their resemblance to texts labelled good."""
    return good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the benchmark's passages."""
    return without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents dropped or repeated so that sources reach their weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token record files, summarised by document."""
    return tokenized(docs)


STAGES = [
    ("quality classifier", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("source mix", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over all documents."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), scratch_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
