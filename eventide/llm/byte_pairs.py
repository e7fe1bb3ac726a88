"""Byte-level BPE encoding and decoding of whole columns of texts.

Texts are first cut into pieces: contractions, runs of letters, of digits or of other
marks (each with one space in front), and white space. The cuts are found without regular
expressions. Every character gets a class, every class is a function from the state before
it to the state after it, and such functions compose in any grouping. So blocks of text
are summarised side by side, the summaries are chained, and each block then reads off its
own cuts. Distinct pieces are merged pair by pair, lowest rank first, and remembered for
the next texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import text
from eventide.llm.components import in_small_batches
from eventide.llm.vocabulary import read_ranks

LETTER, DIGIT, MARK, SHORT, LONG, BLANKS, SPACE, BREAK = range(8)
"""Classes: SHORT and LONG are apostrophes before a contraction of one or two letters.
BLANKS is white space followed by more or by the text's end; SPACE and BREAK are the last
white space before something else, where only a space joins what follows."""

IN_LETTERS, IN_DIGITS, IN_MARKS, IN_BLANKS, JOINING, CLOSED, ONE_LEFT, TWO_LEFT = range(8)
"""States: what is open before a character. ONE_LEFT and TWO_LEFT are inside a contraction."""

SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BLOCK = 2048
NO_RANK = np.int32(2**31 - 1)
LONGEST_ROW = 32
CACHE_PIECES = 400_000


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """The state after each (class, state), and whether a piece begins there.

    Rows 8 to 15 are the same classes at the start of a text, where the state before does
    not matter.
    """
    after, begins = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    opened = {LETTER: IN_LETTERS, DIGIT: IN_DIGITS, MARK: IN_MARKS, SHORT: ONE_LEFT, LONG: TWO_LEFT,
              BLANKS: IN_BLANKS, SPACE: JOINING, BREAK: CLOSED}
    for kind, state in opened.items():
        after[kind] = after[kind + 8] = state
    for kind, state in ((LETTER, IN_LETTERS), (DIGIT, IN_DIGITS), (MARK, IN_MARKS)):
        begins[kind, [state, JOINING]] = False
    begins[BLANKS, IN_BLANKS] = False
    after[LETTER, TWO_LEFT], after[LETTER, ONE_LEFT] = ONE_LEFT, CLOSED
    begins[LETTER, [TWO_LEFT, ONE_LEFT]] = False
    for kind in (SHORT, LONG):  # an apostrophe behind marks or a space is a mark itself
        after[kind, [IN_MARKS, JOINING]] = IN_MARKS
        begins[kind, [IN_MARKS, JOINING]] = False
    return after, begins


AFTER, BEGINS = transitions()
_kinds: list[np.ndarray] = []


def kinds() -> np.ndarray:
    """LETTER, DIGIT, MARK or BLANKS for each code point."""
    if not _kinds:
        import unicodedata

        of = {"L": LETTER, "N": DIGIT}
        table = np.fromiter((of.get(unicodedata.category(chr(c))[0], MARK) for c in range(0x110000)), np.uint8, 0x110000)
        table[SPACES] = BLANKS
        _kinds.append(table)
    return _kinds[0]


def classes(points: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The class of each code point; ``first`` and ``last`` mark the ends of texts."""
    kind = kinds()[points]
    blank = kind == BLANKS
    follows = np.append(~blank[1:], False) & ~last  # something other than white space comes next
    out = kind.copy()
    out[blank & follows] = BREAK
    out[blank & follows & (points == 0x20)] = SPACE
    quotes = np.flatnonzero((points == 0x27) & ~last)
    one = points[quotes + 1]
    out[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    deeper = quotes[~last[quotes + 1]]
    pair = points[deeper + 1].astype(np.int64) << 32 | points[deeper + 2]
    out[deeper[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return out + np.uint8(8) * first


def piece_starts(kind: np.ndarray) -> np.ndarray:
    """Marks the characters at which a piece begins."""
    blocks = -(-len(kind) // BLOCK)
    padded = np.full(blocks * BLOCK, 8, np.uint8)
    padded[: len(kind)] = kind
    columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    flat, begins = AFTER.reshape(-1), BEGINS.reshape(-1)
    # Each block's effect on every state it may meet.
    effect = np.tile(np.arange(8, dtype=np.uint8), (blocks, 1))
    for column in columns:
        effect = flat[(column * np.uint8(8))[:, None] + effect]
    state = np.full(blocks, CLOSED, np.uint8)
    for i in range(1, blocks):
        state[i] = effect[i - 1, state[i - 1]]
    out = np.empty(columns.shape, bool)
    for i, column in enumerate(columns):
        at = column * np.uint8(8) + state
        out[i] = begins[at]
        state = flat[at]
    return out.T.reshape(-1)[: len(kind)]


def split(texts: text.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which pieces begin, and each text's bounds among them."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    edge = np.zeros(len(points) + 1, bool)
    edge[np.searchsorted(leads, offsets)] = True
    starts = leads[piece_starts(classes(points, edge[:-1], edge[1:]))]
    return starts, np.searchsorted(starts, offsets)


@dataclass
class Codec:
    """A ranked vocabulary with the lookups that merging and decoding need."""

    data: np.ndarray  # all tokens' bytes, end to end
    ends: np.ndarray
    whole: np.ndarray = field(init=False)  # sorted hashes of whole tokens
    whole_id: np.ndarray = field(init=False)
    pairs: np.ndarray = field(init=False)  # sorted (left id, right id) keys
    merged: np.ndarray = field(init=False)
    single: np.ndarray = field(init=False)  # id of each single byte

    @classmethod
    def of(cls, tokens: list[bytes]) -> Codec:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([len(t) for t in tokens]))

    def __post_init__(self) -> None:
        starts = np.concatenate(([0], self.ends[:-1]))
        lengths = self.ends - starts
        hashed = text.hasher(self.data)
        hashes = hashed(starts, self.ends)
        self.whole_id = np.argsort(hashes).astype(np.int32)
        self.whole = hashes[self.whole_id]
        self.single = np.zeros(256, np.int32)
        ones = np.flatnonzero(lengths == 1)
        self.single[self.data[starts[ones]]] = ones
        keys, ids = [], []
        for cut in range(1, int(lengths.max())):
            longer = np.flatnonzero(lengths > cut)
            left, has_left = self.find(hashed(starts[longer], starts[longer] + cut))
            right, has_right = self.find(hashed(starts[longer] + cut, self.ends[longer]))
            both = has_left & has_right
            keys.append(left[both].astype(np.int64) << 32 | right[both])
            ids.append(longer[both])
        keys, ids = np.concatenate(keys), np.concatenate(ids)
        order = np.argsort(keys)
        self.pairs, self.merged = keys[order], ids[order].astype(np.int32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.whole, hashes), len(self.whole) - 1)
        return self.whole_id[at], self.whole[at] == hashes

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that two neighbours merge into, or NO_RANK; a negative id is none."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (right >= 0), self.merged[at], NO_RANK)

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge each row (filled up with -1) until no pair has a rank, leftmost lowest first."""
        ids = np.concatenate([ids, np.full((len(ids), 2), -1, np.int32)], 1)
        ranks = np.full(ids.shape, NO_RANK, np.int32)
        ranks[:, :-1] = self.rank(ids[:, :-1], ids[:, 1:])
        done, live, columns = ids.copy(), np.arange(len(ids)), np.arange(ids.shape[1])
        while len(live):
            at = ranks.argmin(1)
            rows = np.arange(len(ids))
            best = ranks[rows, at]
            more = best < NO_RANK
            done[live[~more]] = ids[~more]
            live, ids, ranks, at, best = live[more], ids[more], ranks[more], at[more], best[more]
            rows = np.arange(len(ids))
            source = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[rows, at] = best
            ranks[rows, at] = self.rank(best, ids[rows, at + 1])
            left = np.flatnonzero(at)
            ranks[left, at[left] - 1] = self.rank(ids[left, at[left] - 1], best[left])
        return done[:, :-2]

    def merge_long(self, piece: np.ndarray) -> np.ndarray:
        """The same for one long piece, with a heap of ranked pairs over linked neighbours."""
        import heapq

        ids = self.single[piece].tolist()
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        ranks = self.rank(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32)).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r < NO_RANK]
        heapq.heapify(heap)
        lookup: dict[tuple[int, int], int] = {}

        def push(i: int, j: int) -> None:
            pair = ids[i], ids[j]
            if pair not in lookup:
                lookup[pair] = int(self.rank(np.array(pair[:1], np.int32), np.array(pair[1:], np.int32))[0])
            if lookup[pair] < NO_RANK:
                heapq.heappush(heap, (lookup[pair], i, *pair))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j] = rank, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
                push(i, after[i])
            if before[i] >= 0:
                push(before[i], i)
        return np.array([i for i in ids if i >= 0], np.int32)


class Encoder:
    """Encodes texts and remembers the ids of pieces that it has merged."""

    def __init__(self, codec: Codec) -> None:
        self.codec = codec
        self.forget()

    def forget(self) -> None:
        self.known, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Merge new distinct pieces and add them to the memory."""
        codec, lengths = self.codec, ends - starts
        token, whole = codec.find(hashes)
        flat, counts = [token[whole]], np.ones(len(hashes), np.int64)
        order = [np.flatnonzero(whole)]
        low = 0
        for width in (6, 10, 16, LONGEST_ROW):
            some = np.flatnonzero(~whole & (lengths > low) & (lengths <= width))
            low = width
            if len(some):
                at = np.arange(width)
                inside = at < lengths[some][:, None]
                rows = codec.single[data[np.minimum(starts[some][:, None] + at, len(data) - 1)]]
                merged = codec.merge_rows(np.where(inside, rows, -1).astype(np.int32))
                flat.append(merged[merged >= 0])
                counts[some] = (merged >= 0).sum(1)
                order.append(some)
        for i in np.flatnonzero(~whole & (lengths > LONGEST_ROW)):
            ids = codec.merge_long(data[starts[i] : ends[i]])
            flat.append(ids)
            counts[i] = len(ids)
            order.append(np.array([i]))
        order = np.concatenate(order)
        first = np.empty(len(hashes), np.int64)
        first[order] = len(self.ids) + np.cumsum(counts[order]) - counts[order]
        self.ids = np.concatenate([self.ids, *flat])
        known = np.concatenate([self.known, hashes])
        into = np.argsort(known)
        self.known = known[into]
        self.first = np.concatenate([self.first, first])[into]
        self.count = np.concatenate([self.count, counts])[into]

    def encode(self, texts: text.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and each text's bounds among them."""
        starts, bounds = split(texts)
        if not len(starts):
            return np.zeros(0, np.int32), bounds
        ends = np.append(starts[1:], len(texts.data))
        distinct, first, piece = np.unique(
            text.sure_hasher(texts.data)(starts, ends), return_index=True, return_inverse=True
        )
        if len(self.known) > CACHE_PIECES:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            self.learn(texts.data, distinct[new], starts[first[new]], ends[first[new]])
        at = np.searchsorted(self.known, distinct)[piece]
        counts = self.count[at]
        total = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.first[at] - total[:-1], counts)]
        return ids, total[bounds]


def decode_ids(codec: Codec, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of tokens end to end, and the offset of each token in them."""
    starts = np.concatenate(([0], codec.ends[:-1]))[ids]
    lengths = codec.ends[ids] - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    return codec.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)], offsets


def binary_rows(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def encode(column: Column | str, codec: Codec) -> Column:
    """Token ids of a text as little-endian unsigned 32-bit integers, end to end.

    Null and empty texts have no tokens.
    """
    encoders: list[Encoder] = []

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(codec))

        def rows(part: text.Texts) -> pa.Array:
            ids, bounds = encoders[0].encode(part)
            return binary_rows(np.ascontiguousarray(ids, "<u4").view(np.uint8), 4 * bounds)

        return text.by_slice(texts, rows, pa.binary())

    return encoded.asNondeterministic()(column)


def decode(column: Column | str, codec: Codec) -> Column:
    """The bytes that a column of encoded texts stands for; null counts as no tokens."""

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        def rows(part: text.Texts) -> pa.Array:
            data, offsets = decode_ids(codec, np.ascontiguousarray(part.data).view("<u4"))
            return binary_rows(data, offsets[part.offsets // 4])

        return text.by_slice(column, rows, pa.binary())

    return decoded.asNondeterministic()(column)


def vocabulary(spark: SparkSession, ranks: str | None = None) -> Codec:
    """The codec of a rank file; by default the English one in the tokenizer folder."""
    return Codec.of(read_ranks(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def digests(codec: Codec) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode each text, decode its ids again, and keep only the count and the SHA-256 of both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(codec)
        for batch in batches:
            at = 0
            for part in text.slices(batch["text"]):
                ids, bounds = encoder.encode(text.load(part))
                data, offsets = decode_ids(codec, ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(at, len(part)).cast(pa.int64()), pa.array(np.diff(bounds)),
                        sha256_rows(np.ascontiguousarray(ids, "<u4"), bounds), sha256_rows(data, offsets[bounds]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )
                at += len(part)

    return run


def sha256_rows(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The hexadecimal SHA-256 of each row ``data[bounds[i]:bounds[i + 1]]``."""
    return pa.array([sha256(data[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string())


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    kind = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return in_small_batches(docs.mapInArrow(digests(vocabulary(spark)), kind), "token-digests")
