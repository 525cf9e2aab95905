"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes what the one before it kept, with the columns of ``documents``, and is written
before the next one reads it. ``run(spark, folder)`` applies all of them to the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlekeep.llm import exact_dedup, mixing, near_dedup, quality, tokens
from candlekeep.llm.texts import materialize, read_documents


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the fixed rules or the isolation forest reject."""
    return quality.keep_good(docs, quality.fit_rules(docs, quality.read_labels(spark, sf_dir)))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some more than once, until each source gives its share of words."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return tokens.encode_documents(docs, tokens.load_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mix of sources", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a folder after all stages."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
