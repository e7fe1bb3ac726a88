"""Short codes for vectors: each part of a vector becomes the number of its nearest entry.

The distinct parts are sorted, so they form a trie with one component per level. A
depth-first walk carries the distances to all entries of a codebook: parts that begin alike
share the sums of their common components, and every leaf picks its nearest entry and adds
its part, weighted by how often it occurs, to that entry's next mean. All arithmetic is on
integers, so results do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Scaled components stop here, so that a vector's distance always fits 64 bits.
LIMIT = 1 << 27


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor has null, infinite or undefined components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(F.coalesce(vector, F.array().cast("array<double>")), bad)


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Each vector as ``width`` scaled integers; shorter vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(np.float64(SCALE) * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(vectors), width), np.int32)
    out[np.arange(width) < lengths[:, None]] = np.clip(values, -LIMIT, LIMIT)
    return out


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` and its squared distance for each of the distinct, sorted ``parts``."""
    entry, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    depth = parts.shape[1]

    def settle(rows: np.ndarray, sums: np.ndarray) -> None:
        entry[rows] = sums.argmin(axis=1)
        error[rows] = sums.min(axis=1)

    # A node: its rows (first, end), its level, and the distances of the components above it.
    open_nodes = [(0, len(parts), 0, np.zeros(len(book), np.int64))] if len(parts) else []
    while open_nodes:
        first, end, level, above = open_nodes.pop()
        if level == depth:
            settle(np.arange(first, end), above[None])
            continue
        values = parts[first:end, level]
        starts = np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1))
        ends = np.append(starts[1:], len(values))
        sums = above + (values[starts, None] - book[:, level]) ** 2
        alone = ends - starts == 1
        rows = first + starts[alone]
        tails = sums[alone]
        for below in range(level + 1, depth):
            tails += (parts[rows, below, None] - book[:, below]) ** 2
        settle(rows, tails)
        for child in np.flatnonzero(~alone)[::-1]:
            open_nodes.append((first + starts[child], first + ends[child], level + 1, sums[child]))
    return entry, error


def sorted_parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and the place of each row among them."""
    order = np.lexsort(rows.T[::-1]) if rows.shape[1] else np.arange(len(rows))
    new = np.ones(len(rows), bool)
    new[1:] = (rows[order[1:]] != rows[order[:-1]]).any(axis=1)
    place = np.empty(len(rows), np.int64)
    place[order] = np.cumsum(new) - 1
    return rows[order[new]].astype(np.int64), place


def cut(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn vectors into rows (part, value, count): the distinct values of each part in the batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch["vector"], width)
            for part, rows in enumerate(np.split(numbers, PARTS, axis=1)):
                distinct, place = sorted_parts(rows)
                # Big-endian with the sign bit flipped: bytes sort as the numbers do.
                keys = (distinct.astype(np.int32).view(np.uint32) ^ np.uint32(1 << 31)).astype(">u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), part, np.int32)), pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(np.bincount(place))],
                    ["part", "value", "count"],
                )

    return run


def entry_sums(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per part, entry and component: the sum over the parts nearest to the entry; component -1 has their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, entries, depth = books.shape
        sums = np.zeros((n_parts, entries, depth + 1), np.int64)
        for batch in batches:
            which = batch["part"].to_numpy()
            values = np.frombuffer(b"".join(batch["value"].to_pylist()), ">u4").reshape(len(which), depth)
            values = (values.astype(np.uint32) ^ np.uint32(1 << 31)).view(np.int32).astype(np.int64)
            counts = batch["count"].to_numpy()
            for part in np.unique(which):
                rows = which == part
                entry, _ = nearest(values[rows], books[part])
                weighted = np.column_stack((counts[rows], values[rows] * counts[rows, None]))
                np.add.at(sums[part], entry, weighted)
        part, entry, component = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(component - 1), pa.array(sums[part, entry, component])],
            ["part", "entry", "component", "total"],
        )

    return run


def coded(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add each vector's code and its squared distance from what the code stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch["vector"], books.shape[0] * books.shape[2])
            codes, errors = [], np.zeros(len(numbers), np.int64)
            for rows, book in zip(np.split(numbers, PARTS, axis=1), books):
                distinct, place = sorted_parts(rows)
                entry, error = nearest(distinct, book)
                codes.append(entry[place].astype(np.uint8))
                errors += error[place]
            codes = np.column_stack(codes)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                ["vec_id", "label", "code", "error"],
            )

    return run


def first_entries(kept: DataFrame, width: int) -> np.ndarray:
    """The vectors of the smallest ids, as the codebooks' first entries."""
    ids = [r.vec_id for r in kept.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(ENTRIES).collect()]
    chosen = kept.where(F.col("vec_id").isin([i for i in ids if i is not None]) | (F.col("vec_id").isNull() if None in ids else F.lit(False)))
    rows = chosen.groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(F.asc_nulls_last("vec_id")).toArrow()
    return whole_numbers(rows["vector"].combine_chunks(), width).astype(np.int64)


def codebooks(kept: DataFrame, width: int) -> np.ndarray:
    """Entries of each part's codebook (parts x entries x components) after all rounds.

    Only the codebooks and their next sums reach the driver, whatever the number of vectors.
    """
    books = np.stack(np.split(first_entries(kept, width), PARTS, axis=1))
    parts = kept.select("vector").mapInArrow(cut(width), "part int, value binary, count long")
    parts = parts.groupBy("part", "value").agg(F.sum("count").alias("count"))
    # Ranges of sorted values keep parts that begin alike in one task.
    parts = stored(parts.repartitionByRange("part", "value").sortWithinPartitions("part", "value"), "vector-parts")
    for _ in range(ROUNDS):
        sums = parts.mapInArrow(entry_sums(books), "part long, entry long, component long, total long")
        sums = sums.groupBy("part", "entry", "component").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        totals[sums["part"].to_numpy(), sums["entry"].to_numpy(), sums["component"].to_numpy() + 1] = sums["total"].to_numpy()
        counts = totals[..., :1]
        books = np.where(counts > 0, totals[..., 1:] // np.maximum(counts, 1), books)
    return books


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (vec_id, label, code, error), and the codebooks.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns do not matter. Rows
    whose vector is null or has a null or non-finite component are left out. Vectors are cut
    into eight parts of one length; shorter ones count as if filled up with zeros, and
    components beyond 32,768 count as that. Repeated rows are coded each on its own and weigh
    as often as they occur. With fewer than 16 different ids there are fewer entries. A table
    without usable vectors gives no rows and empty codebooks.
    """
    kept = vectors.where(usable(F.col("embedding"))).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0]
    kind = "vec_id long, label int, code string, error long"
    if longest is None:
        return vectors.sparkSession.createDataFrame([], kind), np.zeros((PARTS, 0, 0), np.int64)
    books = codebooks(kept, -(-longest // PARTS) * PARTS)
    plain = kept.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "vector")
    return plain.mapInArrow(coded(books), kind), books


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes of all embeddings with their errors, per vector and per label, and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{base}/embeddings.parquet"))
    codes = stored(codes, "codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # Labels may be null, so they meet on a pair of columns without nulls.
    keys = [F.col("label").isNull().alias("unlabelled"), F.coalesce("label", F.lit(0)).alias("mark")]
    by_label = codes.groupBy(*keys).agg(F.try_sum("error").alias("label_error"))
    return codes.select("*", *keys).join(by_label, ["unlabelled", "mark"]).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
