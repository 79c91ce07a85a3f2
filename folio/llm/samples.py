"""Bounded labelled samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def remainder(key: Column | str, modulus: int) -> Column:
    """crc32 of the key written as text, modulo `modulus`: a stable fold number."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % modulus


def bounded(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All rows, or about `max_rows` of them chosen by a hash of the key when
    there are more. The choice does not depend on partitioning."""
    total = rows.count()
    if total <= max_rows:
        return rows
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(_SLOTS)) < int(_SLOTS * max_rows / total))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, fitting: Column,
                   max_rows: int) -> DataFrame:
    """(doc_id, text, label) of about `max_rows` labelled documents at most.

    `fitting` selects, on doc_id, the rows that may be learned from. The
    chosen labels are bounded by `max_rows`, so they are broadcast and the
    texts of the other documents are never shuffled.
    """
    chosen = bounded(labels.filter(fitting & F.col(label).isNotNull())
                     .select("doc_id", F.col(label).cast("int").alias("label")), "doc_id", max_rows)
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))
