"""Turn raw documents into training data: drop what must not be learned, balance the sources, write token ids.

Each stage takes (spark, docs, data_dir), works on every document that the stage before it kept, and
returns a DataFrame; all but the last return the columns of `documents`, whatever they are called. Null and
empty texts are neither toxic nor leaks and count as copies of each other; whole repeated rows stay or go
together; an empty table gives an empty table. `run` writes each result to
the shared checkpoint folder and reads it again, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumflow.llm import decontamination, mixing, simhash, token_shards, toxicity
from forumflow.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the labelled ones show to be toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark text."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources and thin out large ones."""
    return mixing.balanced_mix(docs, copy_column=None)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids in training order and return the sequences."""
    return token_shards.token_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", balance_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`; the result holds the token sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
