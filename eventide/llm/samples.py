"""Bounded samples of labelled documents for fitting the classifiers.

Only fitting uses a sample. It is chosen by a hash of the document id, so the same
tables give the same sample and the same model on every run, and its size is a
parameter, so the driver never holds more than that many texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """A stable fold number per document: crc32 of the id as text, modulo ``folds``.

    A null id counts as the empty text.
    """
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit(""))) % folds


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, use: Column, limit: int, seen: Callable[[str], Column] = F.col
) -> tuple[pa.Array, np.ndarray]:
    """At most ``limit`` texts with a known 0/1 label where ``use`` holds on the label row.

    Repeated label rows count once (as 1 if any says so); of repeated documents, one text
    is kept. Rows with null ids, texts or labels are left out. With ``seen``, only what it
    makes of each text is returned, so the texts stay where they are.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & use)
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    rows = (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct("text", "y")).alias("r"))
        .select("doc_id", seen("r.text").alias("text"), "r.y")
        .toArrow()
        .sort_by("doc_id")
    )
    texts = rows["text"].combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks or [pa.array([], pa.string())])
    return texts, rows["y"].to_numpy().astype(np.int64)
