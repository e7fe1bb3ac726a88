"""Helpers for shuffling large sets of hashes as a few binary blocks instead of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_FULL = 0xFFFF


def part_count(spark: SparkSession) -> int:
    """Ranges into which hashes are dealt: one per shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_batches(spark: SparkSession, rows: int = 500) -> None:
    """Have Spark hand at most so many rows to Python at once: they hold whole texts or sets."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key))
    if not 0 < now <= rows:
        spark.conf.set(key, rows)


def cuts(sorted_hashes: np.ndarray, parts: int) -> np.ndarray:
    """Bounds of ``parts`` equal ranges of the hash space in sorted unsigned hashes."""
    bits = 8 * sorted_hashes.dtype.itemsize
    inner = np.array([(i << bits) // parts for i in range(1, parts)], sorted_hashes.dtype)
    return np.concatenate(([0], np.searchsorted(sorted_hashes, inner), [len(sorted_hashes)]))


def pack(sorted_values: np.ndarray) -> bytes:
    """Sorted 32-bit values as 16-bit gaps; a gap's every whole 65535 is a unit of its own."""
    gaps = np.diff(sorted_values.astype(np.int64), prepend=0)
    at = np.cumsum(gaps // _FULL + 1) - 1
    out = np.full(at[-1] + 1 if len(at) else 0, _FULL, np.uint16)
    out[at] = gaps % _FULL
    return out.tobytes()


def unpack(data: bytes | memoryview) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint16)
    return np.cumsum(gaps, dtype=np.int64)[gaps != _FULL]


def blocks(column: pa.ChunkedArray | pa.Array, dtype: type) -> list[np.ndarray]:
    """The values of each binary cell."""
    return [np.frombuffer(cell.as_buffer(), dtype) for cell in column]


def squash(data: bytes) -> bytes:
    """Compressed bytes behind their plain length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unsquash(cell: pa.BinaryScalar) -> pa.Buffer:
    data = cell.as_buffer()
    return pa.decompress(data.slice(8), int.from_bytes(data.slice(0, 8), "little"), "zstd")


def planes(values: np.ndarray) -> bytes:
    """Values as all their first bytes, then all second ones and so on, compressed."""
    return squash(values.view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes())


def from_planes(cell: pa.BinaryScalar, dtype: type) -> np.ndarray:
    """The values that ``planes`` has written."""
    rows = np.frombuffer(unsquash(cell), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(rows.T).view(dtype).ravel()
