"""Ready-to-run corpus jobs over the tables of a folder; each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import byte_pair_codec, disclosure, divergence, language, licenses, nearest, packing, quality, ranked_search, shingle_join, token_shards, word_pieces
from marketframe.llm.staging import staged


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """Content of a file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of up to 1024 tokens; per piece its place and a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return nearest.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def license_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents quote known licence notices."""
    return licenses.license_spans(_table(spark, folder, "documents"))


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many greedy word pieces each document has."""
    return word_pieces.piece_counts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data per document, terms that reveal it included."""
    found = disclosure.find_personal_data(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as bigint) n_{k}") for k in disclosure.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.concat("base", F.sort_array("added"))).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, by three-word shingles at a similarity of 0.9."""
    return shingle_join.near_duplicate_classes(_table(spark, folder, "documents"), words=3, percent=90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language.learn(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_pair_codec.decode(byte_pair_codec.encode(_table(spark, folder, "documents"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules, and the verdict that weighs the rules' votes."""
    return quality.quality(_table(spark, folder, "documents")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return divergence.divergence(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in searchable token files written from all documents."""
    written = staged(token_shards.shards(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")), "token-shards")
    return token_shards.documents(written)
