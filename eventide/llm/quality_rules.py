"""Quality rules: fixed limits on document statistics, then boosted trees over them.

The statistics of a text (word and line counts, symbols, repeated passages) feed two
checks. Fixed limits reject texts that are too short or repeat themselves. The others are
judged by gradient-boosted trees fitted to labelled documents; more symbols, repeated
lines or repeated words can only lower a document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import boosting, samples, text

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LEADS = (np.arange(256) & 0xC0) != 0x80  # first bytes of UTF-8 characters
UPPER = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
DIGIT = np.isin(np.arange(256), list(b"0123456789"))
MARKS = np.isin(np.arange(256), list(b".,;:!?\"'()[]{}-_=+/\\~^`@"))

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_PROBABILITY = 0.3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "log_words", "word_length", "symbols", "dup_lines", "repeat_words",
    "upper", "digits", "marks", "distinct_words", "words_per_line",
)
#: The score never rises with these.
FALLING = {FEATURES.index(name): -1 for name in ("symbols", "dup_lines", "repeat_words")}


def repeated_words(hashes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Marks each word that lies in a run of ``window`` words found again in its document."""
    runs, starts, run_bounds = text.ngrams(hashes, bounds, window)
    keys = text.within(runs, run_bounds)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, starts[again], 1)
    np.add.at(change, starts[again] + window, -1)
    return np.cumsum(change)[:-1] > 0


def statistics(texts: text.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Counts and model features of each text, a column for each of COUNTS and FEATURES."""
    data, offsets = texts.data, texts.offsets
    found = text.words(texts)
    hashed = text.hasher(data)
    hashes = hashed(found.starts, found.ends)
    n_words = found.counts

    lines, line_ends = text.runs(data != 0x0A, offsets)
    full = np.searchsorted(found.starts, lines) < np.searchsorted(found.starts, line_ends)
    lines, line_ends = lines[full], line_ends[full]
    line_bounds = np.searchsorted(lines, offsets)
    line_keys = np.sort(text.within(hashed(lines, line_ends), line_bounds))
    repeats = line_keys[1:][line_keys[1:] == line_keys[:-1]]
    line_doc = np.repeat(np.arange(len(texts)), np.diff(line_bounds))
    keys = text.within(hashed(lines, line_ends), line_bounds)
    order = np.argsort(keys, kind="stable")
    later = order[1:][keys[order[1:]] == keys[order[:-1]]] if len(repeats) else order[:0]
    dup_lines = np.bincount(line_doc[later], minlength=len(texts))

    word_keys = text.within(hashes, found.bounds)
    order = np.argsort(word_keys)
    first = np.ones(len(order), bool)
    first[1:] = word_keys[order[1:]] != word_keys[order[:-1]]
    distinct = np.bincount(found.doc[order[first]], minlength=len(texts))

    per_doc = lambda table: text.totals(table[data], offsets)
    chars = per_doc(LEADS & ~text.BLANK)
    symbols = per_doc(SYMBOLS)
    repeated = text.totals(repeated_words(hashes, found.bounds, REPEAT_WINDOW), found.bounds)
    n_lines = np.diff(line_bounds)
    words, letters = np.maximum(n_words, 1), np.maximum(chars, 1)
    counts = np.stack([n_words, chars, symbols, dup_lines, repeated], 1)
    features = np.stack(
        [
            np.log1p(n_words), chars / words, symbols / letters, dup_lines / np.maximum(n_lines, 1),
            repeated / words, per_doc(UPPER) / letters, per_doc(DIGIT) / letters, per_doc(MARKS) / letters,
            distinct / words, n_words / np.maximum(n_lines, 1),
        ],
        1,
    )
    return counts, features


def features(column: str) -> Column:
    """The features of each text, as an array."""
    kind = pa.list_(pa.float64())

    def listed(texts: text.Texts) -> pa.Array:
        return pa.array(list(statistics(texts)[1]), kind)

    @F.arrow_udf("array<double>")
    def found(texts: pa.Array) -> pa.Array:
        return text.by_slice(texts, listed, kind)

    return found(column)


def judge(column: Column | str, model: boosting.Trees) -> Column:
    """A struct per text: its counts, the limits' verdict, the model's score, and ``kept``.

    A null or empty text has no words, so the limits reject it.
    """
    kind = pa.struct(
        [(n, pa.int64()) for n in COUNTS] + [("base_failed", pa.bool_()), ("probability", pa.float64()), ("kept", pa.bool_())]
    )

    def score(texts: text.Texts) -> pa.Array:
        counts, features = statistics(texts)
        n_words, repeated = counts[:, 0], counts[:, 4]
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        probability = model.probability(features)
        parts = [*counts.T.copy(), failed, probability, ~failed & (probability >= MIN_PROBABILITY)]
        return pa.StructArray.from_arrays([pa.array(p) for p in parts], fields=list(kind))

    fields = ", ".join(f"{n}: bigint" for n in COUNTS)

    @F.arrow_udf(f"struct<{fields}, base_failed: boolean, probability: double, kept: boolean>")
    def judged(texts: pa.Array) -> pa.Array:
        return text.by_slice(texts, score, kind)

    return judged.asNondeterministic()(column)  # evaluated once, not again in a pushed-down filter


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> boosting.Trees:
    """Trees for the chance that a text is of good quality.

    They are fitted to at most ``sample`` labelled documents; every fifth fold is left for testing.
    """
    use = samples.fold("doc_id", 5) != 0
    found, good = samples.labelled_texts(docs, labels, "quality", use, sample, features)
    return boosting.fit(found.flatten().to_numpy().reshape(-1, len(FEATURES)), good, FALLING)


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = fit_on(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return docs.select("doc_id", judge("text", model).alias("r")).select("doc_id", "r.*")
