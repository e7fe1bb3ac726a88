"""Words, lines and their hashes for whole Arrow batches of texts at once.

A batch of texts is one run of UTF-8 bytes with an offset per document. Units of text
(words, lines, byte ranges) are found with array operations on that run, and each gets a
64-bit hash from differences of one running sum, so no text is ever split into Python
strings. A word is a run of bytes other than space and ``\\x09``-``\\x0D``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: Bytes handled in one go; a longer text is still handled whole.
SLICE_BYTES = 1 << 20

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_KEYS = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_powers: dict[int, np.ndarray] = {}
#: Bytes whose keys are summed up in one go, a power of two.
_HASHED = 1 << 16


@dataclass
class Texts:
    """Texts of one slice: document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in order; document ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept between calls."""
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        _powers[base] = np.cumprod(out, dtype=np.uint64)
    return _powers[base][:n]


def load(column: pa.Array) -> Texts:
    """The bytes of a string or binary array; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32, len(column) + 1, column.offset * (8 if wide else 4))
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of an array of texts with at most ``max_bytes`` each, or one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(column):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield column.slice(at, to - at)
        at = to


def by_slice(column: pa.Array, score: Callable[[Texts], pa.Array], kind: pa.DataType) -> pa.Array:
    """Apply ``score`` to each slice of a column and join the results."""
    parts = [score(load(part)).cast(kind) for part in slices(column)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds; runs stop at document ends."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


def words(texts: Texts) -> Words:
    starts, ends = runs(~BLANK[texts.data], texts.offsets)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from byte ranges of ``data`` to 64-bit hashes; equal bytes, equal hash.

    The running sum is made in blocks, so that it is the only array as long as the data.
    """
    total = np.zeros(len(data) + 1, np.uint64)
    scale, shift = powers(_BASE, _HASHED), powers(pow(_BASE, _HASHED, 2**64), len(data) // _HASHED + 1)
    for i, at in enumerate(range(0, len(data), _HASHED)):
        part = _BYTE_KEYS[data[at : at + _HASHED]]
        part *= scale[: len(part)]
        part *= shift[i]
        part[:1] += total[at : at + 1]
        np.cumsum(part, out=total[at + 1 : at + 1 + len(part)])
    inverse = pow(_BASE, -1, 2**64)
    back, far_back = powers(inverse, _HASHED), powers(pow(inverse, _HASHED, 2**64), len(data) // _HASHED + 1)
    bits = _HASHED.bit_length() - 1
    return lambda starts, ends: mix((total[ends] - total[starts]) * back[starts & (_HASHED - 1)] * far_back[starts >> bits])


#: From this length on, different texts with one sum can be built on purpose.
LONG_BYTES = 512


def sure_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """As ``hasher``, but long ranges get a cryptographic hash, so no texts can be made to collide."""
    quick = hasher(data)

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = quick(starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG_BYTES):
            out[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
        return out

    return hashes


def ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one document.

    Returns the hashes, the index of each run's first word, and the bounds of each
    document's runs.
    """
    counts = np.maximum(np.diff(bounds) - (n - 1), 0)
    out_bounds = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], counts)
    out = np.zeros(len(starts), np.uint64)
    for k in range(n):
        out = mix(out * U64(_BASE) + hashes[starts + k])
    return out, starts, out_bounds


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each ``i``."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def within(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashes made distinct between documents, so equal values are repeats in one document."""
    doc = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    return mix(hashes + doc * U64(_BASE))
