"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketframe.llm import disclosure, language, line_dedup, packing, shingle_join
from marketframe.llm.queries import tokenizer_file
from marketframe.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return language.in_known_language(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document or line already holds; whole copies are left to the next stage."""
    return line_dedup.without_repeated_lines(docs, keep_copies=True)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return shingle_join.one_per_class(docs, words=5, percent=80)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and the terms that reveal it."""
    return disclosure.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table is written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return reduce(lambda kept, stage: staged(stage[1](spark, kept, folder), "pipeline"), STAGES, docs)
