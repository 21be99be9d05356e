"""Corpus pipeline: from raw documents to the tokens of a training mix.

Every stage takes all documents that the one before it kept, and is written as a
table before the next one reads it, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.bpe import encode_documents
from paddock.llm.line_dedup import drop_shared_lines
from paddock.llm.mixing import mix_sources
from paddock.llm.quality import keep_good
from paddock.llm.scratch import Scratch, passing
from paddock.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without long lines that many of them share."""
    return drop_shared_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids and decoded text of each document of the mix."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("BPE tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; only the last stage's table stays stored."""
    docs, last = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for _, stage in STAGES:
        scratch = Scratch(spark, "corpus")
        with passing():
            docs = scratch.save(stage(spark, docs, tables_dir))
        if last:
            last.remove()
        last = scratch
    return docs
