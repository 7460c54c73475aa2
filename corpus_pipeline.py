"""Prepare a text corpus for training: from raw documents to packed token sequences.

Every stage takes (spark, docs, root), where ``docs`` is what the stage before
it kept and ``root`` the folder of the warehouse tables.  All but the last
return rows with the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnwise.llm import language, mixing, packing, rules, simhash
from churnwise.session import work_dir
from churnwise.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is one of those the labelled documents teach."""
    return language.keep_identified(docs, language.fit(docs, floors=True))


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the base rule and the rules learned from the quality labels."""
    return rules.keep_good(docs, rules.fit(docs, read_table(spark, root, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.keep_one(docs, distance=2, shingle=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents with their token ids and their place in sequences of 1024 tokens."""
    return packing.pack(docs, packing.read_ranks(), keep_ids=True)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the documents table, each stored as Parquet in the work folder and read again."""
    docs = read_table(spark, root, "documents")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for step, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{step}-{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
