"""Ready-to-run jobs over a folder of tables, with production settings.

Each takes a session and the folder that holds ``documents.parquet`` and the
other tables, applies one operator to the whole table and returns its result as
ids, counts and digests.  Tokenizer files are looked for in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.exact_duplicates import exact_duplicates
from citypulse.llm.language import predicted_language, train_on
from citypulse.llm.licenses import license_notices
from citypulse.llm.licenses import train_on as train_licenses
from citypulse.llm.near_duplicates import near_duplicates
from citypulse.llm.nearest import nearest_vectors
from citypulse.llm.packing import pack_documents
from citypulse.llm.passages import without_repeated_passages
from citypulse.llm.pieces import decoded, encode_pieces
from citypulse.llm.shared_strings import without_repeated_strings
from citypulse.llm.source_divergence import source_divergence
from citypulse.llm.token_counts import token_count
from citypulse.llm.token_files import read_token_files, write_token_files
from citypulse.plans.scratch import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens."""
    documents = _table(spark, tables_dir, "documents")
    return pack_documents(documents, _tokenizer("byte_bpe_50k.json"), end_id=2, capacity=1024)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read those back and list what they hold."""

    @F.pandas_udf("bigint")
    def crc32(ids: pd.Series) -> pd.Series:
        return ids.map(zlib.crc32)

    folder = run_folder(spark, "token-files")
    documents = _table(spark, tables_dir, "documents")
    files = write_token_files(documents, folder, _tokenizer("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, folder, files).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of those with the same text; the latest one does."""
    found = exact_duplicates(_table(spark, tables_dir, "documents"), keep_largest=True)
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    left = without_repeated_passages(documents).select("doc_id", "cut.*")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D ]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share at least 85 % of their five-word shingles, as groups."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a label."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_on(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), predicted_language(model, "text").alias("found")
    ).selectExpr("doc_id", "held_out", "found.lang AS lang_pred", "found.score AS score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into pieces and decode them again: the number of ids, their
    digest, and the digest of the text that they give back."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = encode_pieces(_table(spark, tables_dir, "documents"), model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_ids"),
        F.xxhash64("ids").alias("ids_xxhash64"),
        F.sha2(decoded("ids", model), 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licence families that its notices name, in order."""
    documents = _table(spark, tables_dir, "documents")
    found = license_notices(documents, train_licenses(documents)).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("family")).alias("families"), F.max("score").alias("score")
    )
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"), "score"
    )


def strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that start anywhere else."""
    left = without_repeated_strings(_table(spark, tables_dir, "documents"), width=400)
    digest = F.sha2(F.coalesce("kept", F.lit("").cast("binary")), 256).alias("kept_sha256")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and which words set each apart."""
    return source_divergence(_table(spark, tables_dir, "documents"), min_documents=30, top_terms=50)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it is too long for 2048 of them."""
    tokens = token_count("text", _tokenizer("word_bpe_49k.json")).alias("n_tokens")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes")
    counted = _table(spark, tables_dir, "documents").select("doc_id", size, tokens)
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)
