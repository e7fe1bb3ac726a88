"""A byte-level convolutional network that scores the quality of whole texts, in numpy.

The bytes of a text are cut into overlapping chunks that cover it to its end. Each byte
has a small learned vector; learned filters slide over a chunk, and each filter keeps its
highest response there. A document is the average of its chunks' responses, weighted by
one linear layer into a single probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import samples, text

CHUNK, OVERLAP = 512, 32
WIDTH, STRIDE = 12, 4
BYTE_DIMS, FILTERS = 6, 32
BATCH = 1024
THRESHOLD = 0.3


@dataclass
class Network:
    vectors: np.ndarray  # byte -> BYTE_DIMS
    filters: np.ndarray  # WIDTH * BYTE_DIMS -> FILTERS
    shift: np.ndarray
    weight: np.ndarray
    bias: np.ndarray


def chunks(texts: text.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where each chunk starts and the bounds of each text's chunks.

    A text has a chunk every ``CHUNK - OVERLAP`` bytes until one reaches its end; an empty
    text has one empty chunk.
    """
    lengths = np.diff(texts.offsets)
    counts = np.maximum(1, 1 + -(-(lengths - CHUNK) // (CHUNK - OVERLAP)))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    nth = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    return np.repeat(texts.offsets[:-1], counts) + nth * (CHUNK - OVERLAP), bounds


def cut(texts: text.Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Chunks as rows of CHUNK bytes, filled up with zeros behind the text's end."""
    at = starts[:, None] + np.arange(CHUNK)
    rows = texts.data.take(at, mode="clip") if len(texts.data) else np.zeros(at.shape, np.uint8)
    rows[at >= ends[:, None]] = 0
    return rows


def patches(net: Network, rows: np.ndarray) -> np.ndarray:
    """The byte vectors under each filter position: chunk x position x (WIDTH * BYTE_DIMS)."""
    seen = net.vectors[rows]
    view = np.lib.stride_tricks.sliding_window_view(seen, WIDTH, 1)[:, ::STRIDE]
    return view.transpose(0, 1, 3, 2).reshape(len(rows), -1, WIDTH * BYTE_DIMS)


def responses(net: Network, rows: np.ndarray) -> np.ndarray:
    """Highest response of each filter in each chunk, 0 at least."""
    return np.maximum((patches(net, rows) @ net.filters).max(1) + net.shift, 0)


def fit(texts: pa.Array, good: np.ndarray, steps: int = 1200, per_text: int = 3, rate: float = 0.005) -> Network:
    """Adam on batches of texts, each seen through ``per_text`` of its chunks at a time.

    With one class only (or no texts) every text gets that class.
    """
    rng = np.random.default_rng(11)
    normal = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
    net = Network(
        normal(256, BYTE_DIMS), normal(WIDTH * BYTE_DIMS, FILTERS) / 8, np.zeros(FILTERS, np.float32),
        normal(FILTERS) / 8, np.ones(1, np.float32),
    )
    if len(np.unique(good)) < 2:
        net.weight[:] = 0
        net.bias[:] = 5 if not len(good) or good[0] else -5
        return net
    whole = text.load(texts)
    starts, bounds = chunks(whole)
    params = [net.vectors, net.filters, net.shift, net.weight, net.bias]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    order = np.concatenate([rng.permutation(len(good)) for _ in range(1 + 64 * steps // len(good))])
    for step in range(1, steps + 1):
        part = order[64 * (step - 1) : 64 * step]
        n = len(part)
        low, high = np.repeat(bounds[part], per_text), np.repeat(bounds[part + 1], per_text)
        chosen = low + (rng.random(len(low)) * (high - low)).astype(np.int64)
        rows = cut(whole, starts[chosen], np.repeat(whole.offsets[part + 1], per_text))
        seen = patches(net, rows)
        raw = seen @ net.filters
        best = raw.argmax(1)
        top = np.take_along_axis(raw, best[:, None], 1)[:, 0] + net.shift
        live = np.maximum(top, 0)
        pooled = live.reshape(n, per_text, FILTERS).mean(1)
        error = (1 / (1 + np.exp(-(pooled @ net.weight + net.bias))) - good[part]).astype(np.float32) / n
        back = np.repeat(error[:, None] * net.weight / per_text, per_text, 0) * (top > 0)
        picked = seen[np.arange(len(rows))[:, None], best]  # chunk x filter x patch
        filters_grad = np.einsum("cf,cfp->pf", back, picked)
        patch_grad = (back[:, :, None] * net.filters.T).reshape(-1, WIDTH, BYTE_DIMS)
        under = rows[np.arange(len(rows))[:, None, None], best[:, :, None] * STRIDE + np.arange(WIDTH)]
        vectors_grad = np.zeros_like(net.vectors)
        np.add.at(vectors_grad, under.reshape(-1), patch_grad.reshape(-1, BYTE_DIMS))
        grads = [vectors_grad, filters_grad, back.sum(0), pooled.T @ error, error.sum(keepdims=True)]
        for p, g, (m, v) in zip(params, grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def probabilities(texts: text.Texts, net: Network) -> np.ndarray:
    starts, bounds = chunks(texts)
    ends = np.repeat(texts.offsets[1:], np.diff(bounds))
    found = [
        responses(net, cut(texts, starts[at : at + BATCH], ends[at : at + BATCH])) @ net.weight
        for at in range(0, len(starts), BATCH)
    ]
    mean = text.totals(np.concatenate(found).astype(np.float64), bounds) / np.diff(bounds)
    return 1 / (1 + np.exp(-(mean + net.bias[0])))


def quality(column: Column | str, net: Network) -> Column:
    """The chance that a text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return text.by_slice(texts, lambda t: pa.array(probabilities(t, net)), pa.float64())

    return score.asNondeterministic()(column)


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> Network:
    """Fit to at most ``sample`` labelled documents outside the test fold (0 of 5)."""
    return fit(*samples.labelled_texts(docs, labels, "quality", samples.fold("doc_id", 5) != 0, sample))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score and 0/1 prediction for every document; ``held_out`` marks the test fold."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    net = fit_on(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return docs.select(
        "doc_id", (samples.fold("doc_id", 5) == 0).alias("held_out"), quality("text", net).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
