"""Counts greedy word pieces with a linear longest-match automaton.

A word, with a space in front, is split into pieces by taking the longest vocabulary token
again and again. The automaton is the trie of the vocabulary with two extras per node:
where to go on when no edge fits (failure link), and how many pieces are complete by then.
One pass over a word's bytes thus gives its number of pieces, without building any.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import text
from eventide.llm.vocabulary import read_ranks


@dataclass
class Automaton:
    """Edges sorted by ``node * 256 + byte``; node 0 is the root and has an edge for each byte."""

    edges: np.ndarray
    targets: np.ndarray
    failure: np.ndarray
    popped: np.ndarray  # pieces completed on the way to the failure node
    rest: np.ndarray  # pieces completed if the word ends here


def build(tokens: list[bytes]) -> Automaton:
    """The automaton of a vocabulary; single bytes missing from it count as tokens too."""
    vocabulary = {*tokens, *(bytes([b]) for b in range(256))}
    children: list[dict[int, int]] = [{}]
    is_token = [False]
    for token in sorted(vocabulary):
        node = 0
        for byte in token:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                is_token.append(False)
            node = children[node][byte]
        is_token[node] = node != 0
    failure, popped, rest = [0] * len(children), [0] * len(children), [0] * len(children)
    level = [0]
    while level:  # breadth first: failure nodes are less deep, so they are complete
        following = []
        for parent in level:
            for byte, node in children[parent].items():
                if is_token[node]:
                    failure[node], popped[node] = 0, 1
                else:
                    at, count = failure[parent], popped[parent]
                    while byte not in children[at]:
                        at, count = failure[at], count + popped[at]
                    failure[node], popped[node] = children[at][byte], count
                rest[node] = popped[node] + rest[failure[node]]
                following.append(node)
        level = following
    edges = sorted((node * 256 + byte, target) for node, out in enumerate(children) for byte, target in out.items())
    keys, targets = np.array(edges, np.int64).T
    return Automaton(keys, targets.copy(), np.array(failure), np.array(popped), np.array(rest))


def pieces(automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pieces of each word ``data[starts:ends]``; all words move on by a byte at a time."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    start, length = starts[order], lengths[order]
    node = np.full(len(order), automaton.targets[np.searchsorted(automaton.edges, 0x20)])
    count = np.zeros(len(order), np.int64)
    for k in range(length[0] if len(length) else 0):
        live = np.arange(np.searchsorted(-length, -k))  # words longer than k
        byte = data[start[live] + k].astype(np.int64)
        while len(live):
            keys = node[live] * 256 + byte
            at = np.minimum(np.searchsorted(automaton.edges, keys), len(automaton.edges) - 1)
            fits = automaton.edges[at] == keys
            node[live[fits]] = automaton.targets[at[fits]]
            live, byte = live[~fits], byte[~fits]
            count[live] += automaton.popped[node[live]]
            node[live] = automaton.failure[node[live]]
    out = np.empty_like(count)
    out[order] = count + automaton.rest[node]
    return out


def token_count(column: Column | str, automaton: Automaton) -> Column:
    """Number of pieces of a text's words; 0 for null, empty and blank texts."""

    def count(texts: text.Texts) -> pa.Array:
        found = text.words(texts)
        hashes = text.hasher(texts.data)(found.starts, found.ends)
        _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        each = pieces(automaton, texts.data, found.starts[first], found.ends[first])
        return pa.array(text.totals(each[word], found.bounds))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return text.by_slice(texts, count, pa.int64())

    return counted.asNondeterministic()(column)


def document_token_counts(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """Number of word pieces of every document."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    automaton = build(read_ranks(spark, ranks))
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return docs.select("doc_id", token_count("text", automaton).alias("n_tokens"))
