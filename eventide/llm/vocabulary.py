"""Public tokenizer vocabularies: tokens as bytes, ranked by the order of their merges."""

from __future__ import annotations

import base64

from pyspark.sql import SparkSession


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Tokens of a rank file (``base64 rank`` lines), where token ``i`` has rank ``i``.

    A path without a scheme is a file on the driver's machine.
    """
    if "://" in path:
        content = spark.read.format("binaryFile").load(path).first().content
    else:
        with open(path, "rb") as file:
            content = file.read()
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, content.splitlines()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks are not 0, 1, 2, ...")
    return [token for _, token in ranked]
