"""The context trie and its packed keys against plain dictionaries."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import language_model
from eventide.llm.context_trie import ContextTrie, Rising, share_of, total_of

BITS, BOUND, PRIOR = 6, 1 << 20, 20.0


@pytest.mark.parametrize("n", [1, 2, 50, 5000])
def test_rising_sequences_are_read_and_searched(n):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, BOUND, n).astype(np.uint64))
    rising = Rising.of(values, BOUND, lambda level: level)
    assert (rising[np.arange(len(values))] == values).all()
    wanted = np.concatenate((values, rng.integers(0, BOUND, 2000).astype(np.uint64)))
    at, there = rising.find(wanted)
    assert (there == np.isin(wanted, values)).all() and (values[at[there]] == wanted[there]).all()


def test_trie_equals_counting():
    rng = np.random.default_rng(1)
    pairs = Counter(zip((rng.zipf(1.3, 20_000) % BOUND).tolist(), (rng.zipf(1.5, 20_000) % 64).tolist()))
    keys = np.array(sorted((c << BITS) + w for c, w in pairs), np.uint64)
    counts = np.array([pairs[int(k) >> BITS, int(k) & 63] for k in keys])
    trie = ContextTrie(keys, counts, BITS, BOUND, PRIOR)
    asked = np.unique(np.concatenate((keys, rng.integers(0, BOUND << BITS, 5000).astype(np.uint64))))
    shares, totals = trie.look_up(asked)
    after = Counter()
    for (context, _), n in pairs.items():
        after[context] += n
    split = [(int(k) >> BITS, int(k) & 63) for k in asked]
    seen, context = np.array([pairs[s] for s in split]), np.array([after[c] for c, _ in split])
    assert ((shares > 0) == (seen > 0)).all() and ((totals > 0) == (context > 0)).all()
    assert np.allclose(share_of(shares), seen / (context + PRIOR), rtol=0.05)
    assert np.allclose(1 + total_of(totals), 1 + context, rtol=0.05)


def test_empty_trie_knows_nothing():
    none = np.zeros(0, np.uint64)
    shares, totals = ContextTrie(none, none.astype(np.int64), BITS, BOUND, PRIOR).look_up(np.arange(5, dtype=np.uint64))
    assert not shares.any() and not totals.any()


@pytest.mark.parametrize("keys", [[], [0], [2**63], range(1000), [5, 6, 2**40, 2**55], [1, 2**64 - 1]])
def test_squeezed_keys_come_back(keys):
    keys = np.array(keys, np.uint64)
    for bound in (int(keys.max(initial=0)) + 1, 1 << 64):
        assert (language_model.expand(pa.scalar(language_model.squeeze(keys, bound), pa.binary())) == keys).all()
