"""Cut the lineage of a table that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citypulse.plans.scratch import shared_dir


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder.

    The rows outlive any executor.  Spark removes them when nothing refers to
    them any more, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def identified(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, whatever else the table holds.  Rows without
    an id are left out, as no result could name them."""
    return documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").where(
        "doc_id IS NOT NULL"
    )


def text_bytes(documents: DataFrame) -> int:
    """UTF-8 bytes of all texts, from which jobs derive how finely they divide their work."""
    return documents.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
