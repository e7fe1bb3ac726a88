"""Toxicity from bags of subwords, so that unseen misspellings of a word still count.

Every word is the average of vectors for itself and its character n-grams. A short window
of words is the average of its words, and a two-class linear softmax turns that average
into an odds for the window. A document is as toxic as its windows together say: their
odds add up, so one insult in a long text is enough. Vectors and softmax are trained
jointly, in numpy, on labelled documents.

As the softmax is linear, each subword's vector counts only through its product with the
softmax weights. The fitted model therefore keeps one number per subword slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import samples, text

SLOTS = 1 << 19
SIZES = (3, 4, 5)
WINDOW = 4
THRESHOLD = 0.7


@dataclass
class Model:
    weight: np.ndarray  # per subword slot
    bias: float


@dataclass
class Bags:
    """Distinct words of a slice as runs of subword slots, and the words in text order."""

    slots: np.ndarray
    slot_bounds: np.ndarray
    word: np.ndarray  # index of the distinct word at each place
    bounds: np.ndarray  # of each document's places


def bags(texts: text.Texts) -> Bags:
    lowered = text.LOWER[texts.data]
    found = text.words(texts)
    hashes = text.hasher(lowered)(found.starts, found.ends)
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    starts, lengths = found.starts[first], found.ends[first] - found.starts[first]
    # The distinct words, each between two markers, end to end.
    ends = np.cumsum(lengths + 2)
    begins = ends - lengths - 2
    marked = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
    inner = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    marked[np.repeat(begins + 1, lengths) + inner] = lowered[np.repeat(starts, lengths) + inner]
    hashed = text.hasher(marked)
    slots, owners = [hashed(begins, ends)], [np.arange(len(begins))]
    for size in SIZES:
        counts = np.maximum(lengths + 3 - size, 0)
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(begins, counts)
        slots.append(hashed(at, at + size))
        owners.append(np.repeat(np.arange(len(begins)), counts))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    slots = (np.concatenate(slots)[order] % text.U64(SLOTS)).astype(np.int64)
    return Bags(slots, np.searchsorted(owner[order], np.arange(len(begins) + 1)), word, found.bounds)


def window_bounds(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of all windows in word places, and of each document's windows."""
    counts = -(-np.diff(bounds) // WINDOW)
    docs = np.concatenate(([0], np.cumsum(counts)))
    starts = (np.arange(docs[-1]) - np.repeat(docs[:-1], counts)) * WINDOW + np.repeat(bounds[:-1], counts)
    return np.append(starts, bounds[-1]), docs


def pooled(odds: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Log of each document's summed odds; -30 for a document without words."""
    summed = np.full(len(docs) - 1, -30.0)
    full = np.flatnonzero(np.diff(docs))
    if len(full):
        top = np.maximum.reduceat(odds, docs[full])
        shifted = np.exp(odds - np.repeat(top, np.diff(docs)[full]))
        summed[full] = top + np.log(np.add.reduceat(shifted, docs[full]))
    return summed


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 40, dims: int = 8) -> Model:
    """Full-batch descent with momentum on the logistic loss of whole documents.

    Steps grow with a slot's own gradient, so what many documents share is learned before
    what one document happens to contain.

    With one class only (or no texts) the model gives every document that class's rate.
    """
    if len(np.unique(toxic)) < 2:
        return Model(np.zeros(SLOTS), 5.0 if len(toxic) and toxic[0] else -12.0)
    parts = [bags(text.load(p)) for p in text.slices(texts)]
    rng = np.random.default_rng(7)
    params = [rng.normal(0, 0.1, (SLOTS, dims)), rng.normal(0, 0.5, (dims, 2)), np.array([8.0, 0.0])]
    moments = [np.zeros_like(p) for p in params]
    for step in range(1, rounds + 1):
        vectors, softmax, bias = params
        along = softmax[:, 1] - softmax[:, 0]
        weight = vectors @ along
        slot_grad, bias_grad, at = np.zeros(SLOTS), 0.0, 0
        for b in parts:
            share = np.diff(b.slot_bounds)
            per_word = text.totals(weight[b.slots], b.slot_bounds) / share
            windows, docs = window_bounds(b.bounds)
            size = np.diff(windows)
            odds = text.totals(per_word[b.word], windows) / size + bias[1] - bias[0]
            score = pooled(odds, docs)
            y = toxic[at : at + len(score)]
            at += len(score)
            error = (1 / (1 + np.exp(-score)) - y) / len(toxic)
            counts = np.diff(docs)
            pull = np.repeat(error, counts) * np.exp(odds - np.repeat(score, counts))
            bias_grad += pull.sum()
            word_grad = np.bincount(b.word, np.repeat(pull / size, size), len(share)) / share
            slot_grad += np.bincount(b.slots, np.repeat(word_grad, share), SLOTS)
        turn = vectors.T @ slot_grad
        grads = [np.outer(slot_grad, along), np.stack([-turn, turn], 1), np.array([-bias_grad, bias_grad])]
        slower = min(1, 2 - 2 * step / rounds)
        for p, g, m, rate in zip(params, grads, moments, (2.0, 0.02, 0.1)):
            m += 0.3 * (g - m)
            p -= rate * slower * np.sign(m) * (np.abs(m) / (np.abs(m).max() + 1e-12)) ** 0.7
    vectors, softmax, bias = params
    return Model(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def probabilities(texts: text.Texts, model: Model) -> np.ndarray:
    b = bags(texts)
    per_word = text.totals(model.weight[b.slots], b.slot_bounds) / np.maximum(np.diff(b.slot_bounds), 1)
    windows, docs = window_bounds(b.bounds)
    odds = text.totals(per_word[b.word], windows) / np.diff(windows) + model.bias
    return 1 / (1 + np.exp(-pooled(odds, docs)))


def toxicity(column: Column | str, model: Model) -> Column:
    """The chance that a text is toxic; near 0 for null, empty and blank texts."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return text.by_slice(texts, lambda t: pa.array(probabilities(t, model)), pa.float64())

    return score.asNondeterministic()(column)


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> Model:
    """Fit to at most ``sample`` labelled documents outside the test fold (1 of 3)."""
    return fit(*samples.labelled_texts(docs, labels, "toxic", samples.fold("doc_id", 3) != 1, sample))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score and 0/1 prediction for every document; ``held_out`` marks the test fold."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = fit_on(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return docs.select(
        "doc_id", (samples.fold("doc_id", 3) == 1).alias("held_out"), toxicity("text", model).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
