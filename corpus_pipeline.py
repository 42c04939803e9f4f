"""From raw documents to packed training sequences.

Poor texts go first, then exact copies, then near copies. What is left is mixed from its sources to
target shares and packed. Each stage gets the table that the one before it wrote, so a run that is
interrupted can go on from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftnet.llm import exact_dedup, mixing, ngram_join, packing, quality
from driftnet.llm.tables import documents, stored, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Empty ones have a neutral score and stay."""
    score = quality.score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score >= quality.GOOD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is linked by similar word n-grams."""
    return ngram_join.drop_alike(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources don't drown small ones."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file(packing.TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
