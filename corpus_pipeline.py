"""Prepare a training corpus: identify, deduplicate, decontaminate, mix and shard documents.

Each stage takes the documents that the one before kept and returns those it keeps, with the
same columns; the last adds each document's shard and place. A stage's result is written as
Parquet and read again by the next, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reachwise.llm import decontamination, language, mixing, sharding, simhash


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told; learned from the labels among them."""
    return language.keep_identified(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.keep_first(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in training order."""
    return mixing.training_order(mixing.mix(docs))


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Assign every document its shard and its slot there; slots keep the training order."""
    return sharding.sharded(docs, order=sharding.written_order())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents; results are kept under the warehouse folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/corpus/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
