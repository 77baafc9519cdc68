"""Turn a table of documents into packed training sequences.

The stages, in order: drop documents in none of the languages, drop exact copies, keep one
document of each group of near duplicates, cut passages that an earlier document holds, and
pack what is left into sequences.  Each stage works on what the one before it kept; all but
the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.exact_duplicates import exact_duplicates
from citypulse.llm.language import UNKNOWN, predicted_language, train_on
from citypulse.llm.near_duplicates import near_duplicates
from citypulse.llm.packing import pack_documents
from citypulse.llm.passages import without_repeated_passages
from citypulse.llm.settled import settled
from citypulse.operators.joins import broadcast_if_small
from citypulse.plans.scratch import run_folder


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``."""
    return docs.join(broadcast_if_small(settled(dropped.select("doc_id"))), "doc_id", "left_anti").select(
        *docs.columns
    )


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled ones are in; all, if
    none has a label."""
    model = train_on(docs)
    if model is None:
        return docs
    found = predicted_language(model, "text")
    return (
        docs.withColumn("__language", found)
        .where((F.col("__language.lang") != UNKNOWN) & (F.col("__language.fit") >= model.reject_below))
        .drop("__language")
    )


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return _without(docs, exact_duplicates(docs).where("doc_id != keep_id"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return _without(docs, near_duplicates(docs, percent=80).where("doc_id != component_id"))


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one holds."""
    cut = without_repeated_passages(docs, result="__cut")
    changed = F.col("__cut.n_removed") > 0
    new = {
        "text": F.col("__cut.text"),
        "n_chars": F.when(changed, F.length("__cut.text").cast("bigint")).otherwise(F.col("n_chars")),
    }
    return cut.select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, end_id=2, capacity=1024)


STAGES = [
    ("language ID", in_known_language),
    ("exact dedup", without_copies),
    ("MinHash near-dedup", without_near_copies),
    ("substring dedup", without_shared_passages),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each reading what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
