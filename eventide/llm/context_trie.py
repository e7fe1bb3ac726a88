"""A compact trie from contexts to the words that follow them.

The first level holds the contexts, the second the followers of each context, smallest first.
Contexts and the pointers to their followers are rising sequences in Elias-Fano form: the
lower bits as they are, the upper ones as the gaps between set bits. Each follower has its
smoothed probability in eight bits. All levels lie in one unnamed file that is mapped into
memory, so the system may drop pages that are not in use.
"""

from __future__ import annotations

import mmap
import tempfile
from dataclasses import dataclass

import numpy as np

U64 = np.uint64
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
#: For each bit value, byte and rank: the place of the byte's bit with that value and rank.
SELECT = np.stack([np.argsort(BITS != bit, axis=1, kind="stable") for bit in (0, 1)])
ONES = BITS.sum(axis=1, dtype=np.int64)
#: Steps of a factor of two between two probabilities.
STEPS = 8


def successor(values: np.ndarray, first: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each wanted value, the first place in the sorted ``values[first:end]`` that is not smaller."""
    first, end = first.copy(), end.copy()
    while True:
        going = np.flatnonzero(first < end)
        if not len(going):
            return first
        middle = (first[going] + end[going]) // 2
        less = values[middle] < wanted[going]
        first[going[less]] = middle[less] + 1
        end[going[~less]] = middle[~less]


@dataclass
class Rising:
    """A rising sequence of integers below ``bound`` in Elias-Fano form."""

    shift: int
    low: np.ndarray
    high: np.ndarray
    before: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, values: np.ndarray, bound: int, keep) -> Rising:
        shift = max(bound // max(len(values), 1), 1).bit_length() - 1
        bits = np.zeros(len(values) + (bound >> shift) + 2, bool)
        bits[(values >> U64(shift)).astype(np.int64) + np.arange(len(values))] = True
        high = np.packbits(bits, bitorder="little")
        ones = np.cumsum(ONES[high])
        low = (values & U64((1 << shift) - 1)).astype(np.uint32 if shift <= 32 else U64)
        return cls(shift, keep(low), keep(high), (keep(8 * np.arange(1, len(high) + 1) - ones), keep(ones)))

    def select(self, bit: int, rank: np.ndarray) -> np.ndarray:
        """Place of the ``rank``-th bit (from 0) with this value."""
        before = self.before[bit]
        byte = np.searchsorted(before, rank, "right")
        inside = rank - np.where(byte > 0, before[byte - 1], 0)
        return 8 * byte + SELECT[bit, self.high[byte], inside]

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return (self.select(1, i) - i << self.shift) + self.low[i].astype(np.int64)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each wanted value, and whether it is there."""
        high = (wanted >> U64(self.shift)).astype(np.int64)
        first = np.where(high > 0, self.select(0, np.maximum(high - 1, 0)) + 1 - high, 0)
        end = self.select(0, high) - high
        low = wanted & U64((1 << self.shift) - 1)
        at = successor(self.low, first, end, low)
        there = at < end
        there[there] = self.low[at[there]] == low[there]
        return at, there


class ContextTrie:
    """Built from rising keys (context above ``word_bits``, word below) and their counts.

    A follower seen ``c`` times after a context seen ``n`` times has the probability
    ``c / (n + prior)``; the rest is left to shorter contexts.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, word_bits: int, bound: int, prior: float):
        self.file = tempfile.TemporaryFile()
        self.word_bits, self.prior = word_bits, prior
        contexts = keys >> U64(word_bits)
        starts = np.flatnonzero(np.diff(contexts, prepend=~contexts[:1]))
        self.size = len(starts)
        if not self.size:
            return
        totals = np.add.reduceat(counts, starts)
        share = counts / (np.repeat(totals, np.diff(starts, append=len(keys))) + prior)
        self.contexts = Rising.of(contexts[starts], bound, self.mapped)
        self.pointers = Rising.of(np.append(starts, len(keys)).astype(U64), len(keys) + 1, self.mapped)
        self.words = self.mapped((keys & U64((1 << word_bits) - 1)).astype(np.uint32))
        self.shares = self.mapped(np.clip(np.rint(-STEPS * np.log2(share)) + 1, 1, 255).astype(np.uint8))
        self.totals = self.mapped(np.clip(np.rint(STEPS * np.log2(1 + totals)), 0, 255).astype(np.uint8))

    def mapped(self, level: np.ndarray) -> np.ndarray:
        """Append a level to the file and map it."""
        start = -(-self.file.seek(0, 2) // mmap.ALLOCATIONGRANULARITY) * mmap.ALLOCATIONGRANULARITY
        self.file.seek(start)
        self.file.write(level.data)
        self.file.flush()
        return np.frombuffer(mmap.mmap(self.file.fileno(), level.nbytes, access=mmap.ACCESS_READ, offset=start), level.dtype)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key, the levels of its probability and of its context's total; 0 where unseen."""
        shares, totals = np.zeros(len(keys), np.uint8), np.zeros(len(keys), np.uint8)
        if self.size:
            # Rising keys ask for each context once.
            contexts = keys >> U64(self.word_bits)
            new = np.ones(len(keys), bool)
            new[1:] = contexts[1:] != contexts[:-1]
            place, there = self.contexts.find(contexts[new])
            own = np.cumsum(new) - 1
            asked = np.flatnonzero(there[own])
            place = np.where(there, place, 0)
            first, end = self.pointers[place][own[asked]], self.pointers[place + 1][own[asked]]
            totals[asked] = self.totals[place[own[asked]]]
            word = (keys[asked] & U64((1 << self.word_bits) - 1)).astype(np.uint32)
            at = successor(self.words, first, end, word)
            hit = at < end
            hit[hit] = self.words[at[hit]] == word[hit]
            shares[asked[hit]] = self.shares[at[hit]]
        return shares, totals


def share_of(levels: np.ndarray) -> np.ndarray:
    """The probabilities that levels stand for."""
    return np.where(levels > 0, np.exp2((1 - levels.astype(np.float64)) / STEPS), 0.0)


def total_of(levels: np.ndarray) -> np.ndarray:
    return np.exp2(levels / STEPS) - 1
