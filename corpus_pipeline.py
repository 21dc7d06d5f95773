"""From raw documents to sharded training data, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)``, with the rows that its predecessor kept and the folder
of the other tables, and returns documents. All but the last return the columns they were given.
Null and empty texts are documents like any others until a stage rejects them; columns that a stage
doesn't use pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.llm import decontamination, mixing, quality, sharding, simhash
from fleetstream.llm.tables import stored
from fleetstream.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic and poor documents, as graded by a model fitted on the labelled ones."""
    graded = quality.grades(read_table(spark, sf_dir, "labels"))
    return quality.only_good(docs, quality.train(docs, graded))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints differ in few bits."""
    return simhash.one_per_group(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark, also if some words were changed."""
    return decontamination.without_benchmarks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents as often as their source's target weight asks for."""
    return mixing.mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the training shard of each document."""
    return sharding.with_shard(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmarks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table of documents; each reads what the one before it has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
