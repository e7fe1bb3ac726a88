"""Scores documents with language models learned from the same table.

Two scores per text, both log10 probabilities of its lower-cased words and its end. The
base score is that of smoothed word counts. The model's score looks at up to two words
before each word: the share of a word after its context is smoothed with its share after
the shorter context, which counts like ``PRIOR`` more occurrences of the context. To both,
all unseen words are one more word; the model gives it the share of words that the
training texts have once.

Words, pairs and triples of all training documents count, however many and however rare they
are. They never meet in one place: each portion of the documents sends its own counts to the
tasks that add them up, by ranges of the hash. For pairs and triples such a task builds a trie
from contexts to following words, and answers each portion from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import packed, samples, text
from eventide.llm.components import in_small_batches
from eventide.llm.context_trie import ContextTrie, share_of, total_of

ORDER = 3
PRIOR = 200.0
#: Text handled in one go: runs of words that repeat within it are sent once.
PORTION_BYTES = 4 << 20
#: Every portion asks every range. With so many ranges portions are twice as large, lest questions become small and many.
WIDE_RANGES = 512
HELD_KEYS = 3_000_000
END_HASH = text.U64(1)
#: Keys that one range of the hash may hold before there are more ranges.
RANGE_KEYS = 2_000_000
#: Keys that a trie looks up in one go; this bounds a task's memory.
LOOKED_UP = 1 << 18
#: A pair's or triple's key: the context's hash above so many bits of the last word's.
WORD_BITS = 20
WORDS, RUNS = 1, 2
NO_RUN = ~text.U64(0)
_STEP = text.U64(0xD6E8FEB86659FD93)


def tokens(texts: text.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and end, in order, and each text's bounds among them."""
    found = text.words(texts)
    hashes = text.sure_hasher(text.LOWER[texts.data])(found.starts, found.ends)
    return np.insert(hashes, found.bounds[1:], END_HASH), found.bounds + np.arange(len(found.bounds))


def counted(docs: DataFrame) -> DataFrame:
    """(key, n) of the hashes of all words in the texts.

    Tasks count on their own first and send ranges of sorted keys on.
    """
    parts = packed.part_count(docs.sparkSession)

    def send(distinct: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        spread = text.mix(distinct)
        order = np.argsort(spread)
        cut = packed.cuts(spread[order], parts)
        groups = [np.sort(order[cut[i] : cut[i + 1]]) for i in range(parts)]
        rows = [(i, distinct[g].tobytes(), counts[g].astype(np.int32).tobytes()) for i, g in enumerate(groups) if len(g)]
        columns = list(zip(*rows)) or [(), (), ()]
        kinds = (pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for part in text.slices(batch["text"]):
                new, n = np.unique(tokens(text.load(part))[0], return_counts=True)
                both, owner = np.unique(np.concatenate([distinct, new]), return_inverse=True)
                counts = np.bincount(owner, np.concatenate([counts, n]), len(both)).astype(np.int64)
                distinct = both
                if len(distinct) > HELD_KEYS:
                    yield send(distinct, counts)
                    distinct, counts = distinct[:0], counts[:0]
        yield send(distinct, counts)

    def total(rows: pa.Table) -> pa.Table:
        distinct, owner = np.unique(np.concatenate(packed.blocks(rows["keys"], np.uint64)), return_inverse=True)
        counts = np.bincount(owner, np.concatenate(packed.blocks(rows["counts"], np.int32)), len(distinct)).astype(np.int64)
        return pa.table({"key": distinct.view(np.int64), "n": counts})

    return docs.select("text").mapInArrow(count, "part int, keys binary, counts binary").groupBy("part").applyInArrow(total, "key long, n long")


def context_bits(tokens: int) -> int:
    """Bits of a context's hash: with so many words, one context in 256 at most shares its hash."""
    return min(tokens.bit_length() + 9, 64 - WORD_BITS)


def runs(found: np.ndarray, bounds: np.ndarray, bits: int) -> np.ndarray:
    """Keys of the pairs and triples that end at each word; the highest key where a text has none."""
    place = np.arange(len(found)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = np.full((ORDER - 1, len(found)), NO_RUN)
    last, context = found & text.U64((1 << WORD_BITS) - 1), np.zeros(len(found), np.uint64)
    for k in range(1, ORDER):
        context[1:] = text.mix(context[:-1] * _STEP + found[:-1] + text.U64(k))
        own = np.flatnonzero(place >= k)
        keys[k - 1, own] = (context[own] >> text.U64(64 - bits) << text.U64(WORD_BITS)) | last[own]
    return keys


def squeeze(keys: np.ndarray, bound: int) -> bytes:
    """Rising keys below ``bound`` as gaps: lower bytes as they are, the rest in single bytes that add up until one is below 255."""
    gaps = np.diff(keys, prepend=text.U64(0))
    low = max(-(-((bound // max(len(keys), 1)).bit_length() - 6) // 8), 0)
    high = (gaps >> text.U64(8 * low)).astype(np.int64) if low < 8 else np.zeros(len(gaps), np.int64)
    at = np.cumsum(high // 255 + 1) - 1
    units = np.full(at[-1] + 1 if len(at) else 0, 255, np.uint8)
    units[at] = high % 255
    lower = gaps.view(np.uint8).reshape(-1, 8)[:, :low].T
    return np.array([low, len(keys)], "<u4").tobytes() + lower.tobytes() + units.tobytes()


def expand(cell: pa.BinaryScalar) -> np.ndarray:
    """The keys that ``squeeze`` has written."""
    data = np.frombuffer(cell.as_buffer(), np.uint8)
    low, n = (int(x) for x in data[:8].view("<u4"))
    gaps = np.zeros((n, 8), np.uint8)
    gaps[:, :low] = data[8 : 8 + low * n].reshape(low, n).T
    units = data[8 + low * n :]
    high = np.cumsum(units, dtype=np.uint64)[units != 255]
    lower = np.cumsum(gaps.view(np.uint64).ravel(), dtype=np.uint64)
    return lower + (high << text.U64(8 * low)) if low < 8 else lower


@dataclass
class Totals:
    """Words and distinct words of the training texts, and the share left to unseen words."""

    tokens: int
    words: int
    unseen: float


def train(docs: DataFrame) -> Totals:
    """Totals of all texts where ``held_out`` is false."""
    words = in_small_batches(counted(docs.where(~F.col("held_out"))), "word-counts")
    n, v, once = words.agg(F.sum("n"), F.count("*"), F.count(F.when(F.col("n") == 1, 1))).first()
    return Totals(n or 0, v, min(max(once / max(n or 0, 1), 1e-6), 0.5))


def portion_bytes(parts: int) -> int:
    """Size of a portion's text where there are so many ranges."""
    return PORTION_BYTES * (2 if parts >= WIDE_RANGES else 1)


def portions(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a task in portions of about ``most`` bytes of text, each with its number."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        at = 0
        for part in text.slices(batch["text"]):
            held.append(batch.slice(at, len(part)))
            at += len(part)
            size += pc.sum(pc.binary_length(part)).as_py() or 0
            if size >= most:
                yield number, pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                number, held, size = number + 1, [], 0
    if held:
        yield number, pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def chances(words: np.ndarray, shares: np.ndarray, contexts: np.ndarray, totals: Totals) -> np.ndarray:
    """Probability of each word after those before it.

    ``words`` are counts, ``shares`` and ``contexts`` the trie's levels for pairs, then triples.
    """
    chance = np.where(words > 0, words * (1 - totals.unseen) / max(totals.tokens, 1), totals.unseen)
    for share, context in zip(shares, contexts):
        chance = share_of(share) + chance * PRIOR / (total_of(context) + PRIOR)
    return chance


def score(docs: DataFrame, totals: Totals) -> DataFrame:
    """Scores of all documents (doc_id, text, held_out) as doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score and score.

    A null or empty text is its end alone; repeated rows are counted and scored each on its own.
    The input is read twice and must give the same rows in the same order, as files do; an error
    is raised where it does not.
    """
    parts = max(packed.part_count(docs.sparkSession), ORDER * totals.tokens // RANGE_KEYS + 1)
    most = portion_bytes(parts)
    bits = context_bits(totals.tokens)
    # Where the ranges of contexts begin and end; a context and all its followers share a range.
    edges = np.array([(i << bits) // parts for i in range(parts + 1)], np.uint64) << text.U64(WORD_BITS)
    docs = docs.select("doc_id", "text", "held_out")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each portion and range: the keys, and how often the portion's training texts have them."""
        for number, rows in portions(batches, most):
            found, bounds = tokens(text.load(rows["text"]))
            trained = ~np.repeat(rows["held_out"].to_numpy(zero_copy_only=False).astype(bool), np.diff(bounds))
            out = []
            for kind, keys in ((WORDS, found), (RUNS, runs(found, bounds, bits).ravel())):
                distinct, place = np.unique(keys, return_inverse=True)
                counts = np.bincount(place, np.tile(trained, len(keys) // len(found)), len(distinct)).astype(np.int32)
                cut = packed.cuts(distinct, parts) if kind == WORDS else np.searchsorted(distinct, edges)
                for i in np.flatnonzero(np.diff(cut)):
                    own = distinct[cut[i] : cut[i + 1]]
                    cell = packed.planes(own) if kind == WORDS else squeeze(own - edges[i], int(edges[i + 1] - edges[i]))
                    out.append((i, number, kind, cell, packed.planes(counts[cut[i] : cut[i + 1]])))
            kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["part", "portion", "kind", "keys", "counts"])

    def word_sums(keys: list[np.ndarray], counts: np.ndarray) -> list[bytes]:
        """The sums over all portions, for each portion's words in their order."""
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, counts, len(distinct)).astype(np.int64)[place]
        return [packed.planes(s) for s in np.split(sums, np.cumsum([len(k) for k in keys])[:-1])]

    def run_levels(keys: list[np.ndarray], counts: np.ndarray, bound: int) -> list[bytes]:
        """The trie's levels for each portion's pairs and triples in their order.

        Portions share many keys, and each key is looked up once for all of them.
        """
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, counts, len(distinct)).astype(np.int64)
        trie = ContextTrie(distinct[sums > 0], sums[sums > 0], WORD_BITS, bound, PRIOR)
        levels = [trie.look_up(distinct[i : i + LOOKED_UP]) for i in range(0, len(distinct), LOOKED_UP)]
        levels = np.concatenate(levels, axis=1)[:, place]
        return [packed.squash(own.tobytes()) for own in np.split(levels, np.cumsum([len(k) for k in keys])[:-1], axis=1)]

    def answer(rows: pa.Table) -> pa.Table:
        part, out = rows["part"][0].as_py(), []
        for kind in (WORDS, RUNS):
            own = rows.filter(pc.equal(rows["kind"], kind))
            if own.num_rows:
                counts = np.concatenate([packed.from_planes(c, np.int32) for c in own["counts"]])
                if kind == WORDS:
                    cells = word_sums([packed.from_planes(k, np.uint64) for k in own["keys"]], counts)
                else:
                    cells = run_levels([expand(k) for k in own["keys"]], counts, int(edges[part + 1] - edges[part] >> text.U64(WORD_BITS)))
                out.append(own.select(["portion", "part", "kind"]).append_column("answers", pa.array(cells, pa.binary())))
        return pa.concat_tables(out)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of each portion, compressed."""
        for number, rows in portions(batches, most):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(rows)
            yield pa.RecordBatch.from_pydict(
                {"portion": pa.array([number], pa.int64()), "rows": pa.array([out.getvalue().to_pybytes()], pa.binary())}
            )

    def gather(sent: pa.Table, answers: pa.Table) -> pa.Table:
        """Score the documents of one portion with the answers to its keys."""
        own = pa.ipc.open_stream(sent["rows"][0].as_buffer()).read_all().to_batches()[0]
        found, bounds = tokens(text.load(own["text"]))
        answers = answers.sort_by("part")
        cells = {kind: answers.filter(pc.equal(answers["kind"], kind))["answers"] for kind in (WORDS, RUNS)}
        sums = np.concatenate([packed.from_planes(c, np.int64) for c in cells[WORDS]])
        levels = [np.frombuffer(packed.unsquash(c), np.uint8).reshape(2, -1) for c in cells[RUNS]]
        # One more column for words without a pair or triple, whose key comes last.
        levels = np.concatenate([*levels, np.zeros((2, 1), np.uint8)], axis=1)
        distinct, place = np.unique(found, return_inverse=True)
        asked, run = np.unique(np.append(runs(found, bounds, bits).ravel(), NO_RUN), return_inverse=True)
        if len(distinct) != len(sums) or len(asked) != levels.shape[1]:
            raise ValueError("the documents differ between two reads; write them to files first")
        words, (shares, contexts) = sums[place], levels[:, run[:-1]].reshape(2, ORDER - 1, -1)
        n, v, length = totals.tokens, totals.words, np.diff(bounds)
        return pa.table(
            {
                "doc_id": own["doc_id"].cast(pa.int64()),
                "held_out": own["held_out"],
                "n_tokens": length,
                "n_known": text.totals((words > 0).astype(np.int64), bounds),
                "train_tokens": np.full(len(length), n, np.int64),
                "base_score": text.totals(np.log10(words + 0.5), bounds) - length * np.log10(n + 0.5 * (v + 1)),
                "score": text.totals(np.log10(chances(words, shares, contexts, totals)), bounds),
            }
        )

    asked = docs.mapInArrow(ask, "part int, portion long, kind int, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(answer, "portion long, part int, kind int, answers binary")
    sent = docs.mapInArrow(send, "portion long, rows binary")
    scored = sent.groupBy("portion").cogroup(answers.groupBy("portion")).applyInArrow(
        gather,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return in_small_batches(scored, "likelihoods")


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Both scores of every document, learned from four of five folds of them."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    docs = docs.select("doc_id", "text", (samples.fold("doc_id", 5) == 1).alias("held_out"))
    return score(docs, train(docs))
