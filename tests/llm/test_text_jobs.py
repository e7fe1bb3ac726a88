"""Document jobs against plain Python versions, on made-up odd rows and the odd tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from eventide.llm import (
    boosting, byte_pairs, fingerprints, language_model, licences, mixing, quality_classifier,
    quality_rules, samples, text, token_counts, toxicity, vocabulary,
)
from tests.conftest import odd_dir, sf_dir
from tests.llm.conftest import TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def lower(t: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), t)


def rule_counts(t: str) -> tuple:
    words = WORD.findall(t)
    runs = defaultdict(list)
    for i in range(len(words) - 7):
        runs[tuple(words[i : i + 8])].append(i)
    repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [line for line in t.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated)


def test_rule_statistics():
    repeats = "a b c d e f g h i j " * 3 + "z | # <x>\nq\nq\n \n \nq"
    texts = [t or "" for t in TEXTS] + [repeats]
    counts, _ = quality_rules.statistics(text.load(pa.array(texts)))
    assert [tuple(c) for c in counts.tolist()] == [rule_counts(t) for t in texts]


def test_trees_are_monotone():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 3))
    y = (x[:, 0] + 0.3 * np.sin(20 * x[:, 1]) + 0.2 * rng.random(2000) < 0.7).astype(int)
    trees = boosting.fit(x, y, {0: -1, 1: -1})
    assert ((trees.probability(x) > 0.5) == y).mean() > 0.8
    for feature in (0, 1):
        grid = np.repeat(x[:50], 40, 0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (np.diff(trees.margin(grid).reshape(50, 40), axis=1) <= 1e-12).all()


@pytest.fixture(scope="module")
def tokens(spark):
    return vocabulary.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_byte_pairs_equal_the_public_library(tokens):
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = [t or "" for t in TEXTS] + ["%" * 300 + "ab" * 100, "don't 'S 're'ver", " \n  x\n y", "'", "x'l", "'r"]
    codec = byte_pairs.Codec.of(tokens)
    ids, bounds = byte_pairs.Encoder(codec).encode(text.load(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [known.encode_ordinary(t) for t in texts]
    assert byte_pairs.decode_ids(codec, ids)[0].tobytes().decode() == "".join(texts)


def test_token_counts_equal_greedy_matching(tokens):
    known, automaton = set(tokens), token_counts.build(tokens)

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in known) :]
            n += 1
        return n

    words = [w.encode() for t in TEXTS if t for w in WORD.findall(t)][:200] + [b"antidisestablishmentarianism"]
    ends = np.cumsum([len(w) for w in words])
    got = token_counts.pieces(automaton, np.frombuffer(b"".join(words), np.uint8), np.concatenate(([0], ends[:-1])), ends)
    assert got.tolist() == [greedy(b" " + w) for w in words]


def test_edited_texts_and_fingerprints(spark, docs, table):
    got = fingerprints.document_fingerprints(spark, table[0]).toPandas()
    rows = sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    want = []
    for i, (_, t) in enumerate(rows):
        third = len(t) // 3
        want.append(hashlib.sha256((t[: len(t) - third] + rows[(i + 1) % len(rows)][1][:third]).encode()).hexdigest())
    assert sorted(got.edited_sha256) == sorted(want)
    base = "some words of a longer text that is told again and again with care " * 20
    same = fingerprints.digests(text.load(pa.array([base, base, base.replace("longer", "lengthy", 2), "7 %% other" * 90])))
    near = fingerprints.likeness(same[[0, 0, 0]], same[1:])
    assert near[0] == 1 and near[1] > 0.8 > 0.3 > near[2]


def test_language_model_counts_and_gain(spark):
    got = language_model.document_likelihood(spark, odd_dir()).toPandas()
    rows = spark.read.parquet(f"{odd_dir()}/documents.parquet").select("doc_id", "text").collect()
    docs = [[*WORD.findall(lower(r.text or "")), 0] for r in rows]
    held = [zlib.crc32(str("" if r.doc_id is None else r.doc_id).encode()) % 5 == 1 for r in rows]
    count = Counter(w for d, h in zip(docs, held) if not h for w in d)
    n, v = sum(count.values()), len(count)
    base = [sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in d) for d in docs]
    assert set(got.train_tokens) == {n}
    assert sorted(got.n_known) == sorted(sum(count[w] > 0 for w in d) for d in docs)
    assert np.allclose(sorted(got.base_score), sorted(base))
    assert got[got.held_out].score.sum() > got[got.held_out].base_score.sum()


def test_language_model_keeps_rare_pairs_of_a_long_corpus(spark):
    # Made-up corpus: two million words, and a phrase that occurs three times among them.
    rows = [(i, "so on " * 5000 + "amber lantern harbour " * (i < 3), False) for i in range(200)]
    rows += [(1000, "amber lantern harbour", True), (1001, "harbour lantern amber", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r for r in language_model.score(docs, language_model.train(docs)).collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score)
    assert got[1000].score > got[1001].score + 1


def test_long_words_built_to_collide_are_told_apart(spark, tmp_path):
    """Made-up words of a's and b's whose letters follow the parity of set bits, and the opposite."""
    parity = [bin(i).count("1") % 2 for i in range(2048)]
    twins = ["".join("ab"[p] for p in parity), "".join("ba"[p] for p in parity)]
    spark.createDataFrame([(i, t, 0) for i, t in enumerate(twins)], "doc_id long, text string, n_tokens int").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    got = {r.doc_id: r.decoded_sha256 for r in byte_pairs.document_tokens(spark, str(tmp_path)).collect()}
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(twins)}
    docs = spark.createDataFrame([(0, twins[0], False), (1, twins[1], True)], "doc_id long, text string, held_out boolean")
    known = {r.doc_id: r.n_known for r in language_model.score(docs, language_model.train(docs)).collect()}
    assert known == {0: 2, 1: 1}


def plain_model_scores(docs: list[list], held: list[bool]) -> list[float]:
    """The smoothed log10 probabilities from plain counts of words, pairs and triples."""
    seen = [Counter(tuple(d[i - k : i + 1]) for d, h in zip(docs, held) if not h for i in range(k, len(d))) for k in range(3)]
    after = [Counter() for _ in range(3)]
    for k in (1, 2):
        for run, n in seen[k].items():
            after[k][run[:-1]] += n
    n = seen[0].total()
    unseen = min(max(sum(c == 1 for c in seen[0].values()) / n, 1e-6), 0.5)
    out = []
    for d in docs:
        score = 0.0
        for i in range(len(d)):
            p = seen[0][tuple(d[i : i + 1])] * (1 - unseen) / n or unseen
            for k in (1, 2):
                if i >= k:
                    run = tuple(d[i - k : i + 1])
                    p = (seen[k][run] + language_model.PRIOR * p) / (after[k][run[:-1]] + language_model.PRIOR)
            score += math.log10(p)
        out.append(score)
    return out


def test_language_model_equals_plain_counts(spark):
    """Up to the rounding of probabilities to eight bits, which evens out over a text."""
    rows = spark.read.parquet(f"{odd_dir()}/documents.parquet").select("doc_id", "text").collect()
    docs = [[*WORD.findall(lower(r.text or "")), 0] for r in rows]
    held = [zlib.crc32(str("" if r.doc_id is None else r.doc_id).encode()) % 5 == 1 for r in rows]
    got = language_model.document_likelihood(spark, odd_dir()).toPandas()
    want = sorted(plain_model_scores(docs, held))
    assert np.allclose(sorted(got.score), want, rtol=0.01, atol=0.05)


def test_language_model_asks_many_ranges_in_larger_portions(spark, monkeypatch):
    assert language_model.portion_bytes(2000) > language_model.portion_bytes(8)
    # Made-up texts that share many pairs and triples of words.
    words = "concat_ws(' ', transform(sequence(1, 40), i -> concat('w', (id * i) % 17)))"
    docs = spark.range(300).selectExpr("id doc_id", f"{words} text", "id % 5 = 1 held_out")
    totals = language_model.train(docs)
    few = language_model.score(docs, totals).toPandas().score
    monkeypatch.setattr(language_model, "RANGE_KEYS", 2000)
    monkeypatch.setattr(language_model, "LOOKED_UP", 10)
    many = language_model.score(docs, totals).toPandas().score
    assert np.allclose(sorted(few), sorted(many))


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), s) for s, n in (("a", 3000), ("b", 40), (None, 500)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.schedule(docs).selectExpr("row.source", "size", "source_size", "target", "size * size(times) taken").toPandas()
    by = got.groupby(got.source.fillna("-")).agg({"source_size": "first", "target": "first", "taken": "sum"})
    assert by.loc["b", "target"] == 3 * by.loc["b", "source_size"]
    assert by.target.sum() == pytest.approx(got["size"].sum())
    assert (abs(by.taken - by.target) <= 7).all() and (got.taken <= 3 * got["size"]).all()
    assert mixing.mix(docs).columns == docs.columns


def test_licences_are_found_and_prose_is_not(spark):
    prose = "They said that the license fee was high and that free software is better.\nA plain line of text."
    rows = [(1, f"{prose}\nReleased under the MIT License."), (2, prose), (3, "Licensed under CC BY-NC 4.0."), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = licences.scan(docs, licences.fit(docs.union(spark.read.parquet(f"{odd_dir()}/documents.parquet").select("doc_id", "text"))))
    assert {(r.doc_id, r.family) for r in got.collect()} == {(1, "mit"), (3, "cc-by-nc")}


def test_wrapped_and_embedded_licences_are_found(spark):
    # Made-up files with standard notices, wrapped as comments or within a longer line.
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = "// Copyright 2020 The Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."
    mit = "Copyright 2020 Jane Doe. Released under the MIT License. See the file LICENSE for details."
    grant = licences.NOTICES["mit"][3].replace(", ", ",\n")
    two = "Some words.\nReleased under the MIT License.\nLicensed under CC BY-SA 4.0.\nReleased under the MIT License."
    plain = "The film was released under the new license, and the software is free for any person to use and copy."
    docs = spark.createDataFrame(list(enumerate([gpl, bsd, mit, grant, two, plain])), "doc_id long, text string")
    odd = spark.read.parquet(f"{odd_dir()}/documents.parquet").select("doc_id", "text")
    got = licences.scan(docs, licences.fit(odd)).collect()
    want = [(0, "gpl"), (1, "bsd"), (2, "mit"), (3, "mit"), (4, "cc-by-sa"), (4, "mit"), (4, "mit")]
    assert sorted((r.doc_id, r.family) for r in got) == want


def test_related_and_unknown_licences_are_told_apart(spark):
    # Made-up files with real licence names; none of these sentences is among those that the classifier learns.
    texts = {
        "lgpl": """This library is free software; you can redistribute it and/or
 modify it under the terms of the GNU Lesser General Public
 License as published by the Free Software Foundation; either
 version 2.1 of the License, or (at your option) any later version.""",
        "agpl": "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU Affero "
        "General Public License as published\n * by the Free Software Foundation, either version 3 of the License. */",
        "gpl": "Title\n\nThis tool is licensed under the GNU General Public License, version 2.",
        "apache": "word " * 500 + "licensed under the Apache License, Version 2.0",
    }
    unknown = [
        "This program is made available under the terms of the Eclipse Public License 2.0, which is on the website.",
        "Licensed under the Open Software License version 3.0.",
        "This file is released under the CeCILL license, version 2.1.",
        "The package is licensed under the LaTeX Project Public License, version 1.3c.",
    ]
    ordinary = [
        "A teacher needs a license to work in a public school.", "The owner refused permission, and the warranty had ended.",
        "Her new license arrived by post.", "The museum owns the copyright of the photo.", "", "license", None,
    ]
    rows = [*texts.items(), *[("unknown", t) for t in unknown], *[("ordinary", t) for t in ordinary]]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    odd = spark.read.parquet(f"{odd_dir()}/documents.parquet").select("doc_id", "text")
    got = licences.scan(docs, licences.fit(odd)).collect()
    assert sorted((r.doc_id, r.family) for r in got) == sorted([(f, f) for f in texts] + [("unknown", "unknown")] * len(unknown))
    assert all(0.5 <= r.probability <= 1 for r in got)


@pytest.mark.parametrize("job,label,least", [(quality_classifier.document_quality, "quality", 0.9), (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, job, label, least):
    base = sf_dir("0.1")
    scored = job(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored[label]).mean() > least
    assert scored[scored[label] == 1].score.mean() > scored[scored[label] == 0].score.mean() + 0.3


def test_folds_follow_crc32(spark):
    got = spark.range(50).select("id", samples.fold("id", 5).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 5 for r in got)
