"""Benchmark passages, ranked search and vector codes against plain versions, on made-up odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from eventide.llm import contamination, ranked_search, vector_codes
from tests.conftest import odd_dir
from tests.llm.conftest import TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "One two three four five six seven eight nine ten eleven twelve"
ITEMS = [
    (1, PASSAGE), (2, "two THREE four five six seven eight nine ten eleven"), (3, "lazy dog"), (4, "word"), (5, None), (6, ""),
    (7, "É é naïve café 中文字符"), (1, PASSAGE), (None, "end"), (8, "word " * 40),
]
DOCS = [
    f"Before it. {PASSAGE.upper()}! one two three", f"{PASSAGE} {PASSAGE}", "two three four five six seven eight nine ten eleven",
    "one two three four five six seven eight nine", "É é naïve café 中文字符", "é é naïve café 中文字符",
]


def lower(t: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


@pytest.fixture
def tables(spark, tmp_path):
    texts = [*TEXTS, *DOCS]
    rows = [(None if i == 3 else i // 2, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int")
    items = spark.createDataFrame([(i, t, 0) for i, t in ITEMS], "item_id long, text string, row int")
    return docs.repartition(3), items


def hits(t: str | None, windows: dict[tuple, set]) -> tuple:
    words, inside, items = WORD.findall(lower(t)), set(), set()
    for n in {len(w) for w in windows}:
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                inside |= set(range(i, i + n))
                items |= windows[tuple(words[i : i + n])]
    return len(words), len(inside), sorted(str(i) for i in items if i is not None)


def test_contamination_equals_a_plain_search(tables):
    docs, items = tables
    windows = defaultdict(set)
    for item, t in ITEMS:
        words = WORD.findall(lower(t))
        n = min(len(words), contamination.WINDOW)
        for i in range(len(words) - n + 1 if words else 0):
            windows[tuple(words[i : i + n])].add(item)
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination.contamination(docs, items).collect()]
    want = [(r.doc_id, *hits(r.text, windows)) for r in docs.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(n > 0 for _, _, n, _ in got) > len(DOCS)


def test_contamination_without_documents_or_items(tables):
    docs, items = tables
    assert contamination.contamination(docs.limit(0), items).count() == 0
    clean = contamination.contamination(docs, items.limit(0)).collect()
    assert len(clean) == docs.count() and not any(r.n_hit for r in clean)


def plain_ranking(docs: list, items: list, k: int) -> list[tuple]:
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(d, Counter(term.findall(lower(t)))) for d, t in docs]
    counted = [(d, c) for d, c in counted if c]
    total, df = sum(c.total() for _, c in counted), Counter(t for _, c in counted for t in c)
    out = []
    for item, text in dict.fromkeys(items):
        scores = []
        for doc, c in counted:
            m = 50 + (50 * c.total() * len(counted)) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
                for t in set(term.findall(lower(text))) if c[t]
            )
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if no_id else doc, -s) for rank, (s, no_id, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("cells", [ranked_search.BLOCK_CELLS, 1])
def test_search_equals_a_plain_ranking(spark, tables, monkeypatch, cells):
    """Also with blocks of a few documents, so that many trees are searched."""
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", cells)
    docs, items = tables
    got = [tuple(r) for r in ranked_search.best_documents(docs, items, 4).collect()]
    assert sorted(got, key=str) == sorted(plain_ranking([(r.doc_id, r.text) for r in docs.collect()], ITEMS, 4), key=str)


def test_search_in_several_passes(tables, monkeypatch):
    docs, items = tables
    whole = ranked_search.best_documents(docs, items, 4).collect()
    monkeypatch.setattr(ranked_search, "PASS_BYTES", 100)
    assert sorted(map(str, ranked_search.best_documents(docs, items, 4).collect())) == sorted(map(str, whole))


def test_search_without_documents_or_items(tables):
    docs, items = tables
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


def test_benchmark_neighbours_equal_their_sql(spark):
    with duckdb.connect() as db:
        for name in ("documents", "benchmark"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{odd_dir()}/{name}.parquet'")
        want = db.execute(ranked_search.BENCHMARK_NEIGHBOURS_SQL).fetchall()
    assert sorted(map(tuple, ranked_search.benchmark_neighbours(spark, odd_dir()).collect())) == sorted(want)


def test_trie_distances_equal_direct_ones():
    rng = np.random.default_rng(5)
    parts = np.unique(rng.integers(-3, 3, (500, 4)), axis=0)
    book = rng.integers(-3, 3, (16, 4))
    direct = ((parts[:, None] - book) ** 2).sum(axis=2)
    entry, error = vector_codes.nearest(parts, book)
    assert (entry == direct.argmin(axis=1)).all() and (error == direct.min(axis=1)).all()


def plain_codes(vectors: list[tuple[int, list[int]]]) -> tuple[list[tuple], list]:
    """Codes by comparing every part with every entry; ``vectors`` are whole numbers by id."""
    firsts = dict(sorted(vectors, reverse=True))
    parts = lambda v, p: v[p * len(v) // 8 : (p + 1) * len(v) // 8]
    books = [[parts(firsts[i], p) for i in sorted(firsts)[:16]] for p in range(8)]
    dist = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    pick = lambda v, p: min((dist(parts(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(6):
        members = defaultdict(list)
        for _, v in vectors:
            for p in range(8):
                members[p, pick(v, p)[1]].append(parts(v, p))
        for (p, i), rows in members.items():
            books[p][i] = [sum(c) // len(rows) for c in zip(*rows)]
    picked = [(i, [pick(v, p) for p in range(8)]) for i, v in vectors]
    return [(i, "".join(f"{e:02x}" for _, e in row), sum(d for d, _ in row)) for i, row in picked], books


def test_vector_codes_equal_a_plain_version(spark):
    """Made-up vectors with repeated rows, many copies of one vector, short and unusable ones."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-4, 5, 16).tolist(), i % 3 or None) for i in range(60)]
    rows += [rows[7]] * 3 + [(100 + i, rows[9][1], 1) for i in range(40)] + [(200, rows[5][1][:11], 2)]
    odd = [(300, None, 1), (301, [None] * 16, 1), (302, [math.nan] * 16, 1), (303, [math.inf] + [0] * 15, None)]
    as_floats = [(i, v and [None if x is None else x / 4096 + 1e-5 for x in v], label, "x") for i, v, label in rows + odd]
    frame = spark.createDataFrame(as_floats, "vec_id long, embedding array<float>, label int, code string").repartition(4)
    codes, books = vector_codes.compress(frame)
    want, want_books = plain_codes([(i, v + [0] * (16 - len(v))) for i, v, _ in rows])
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == sorted(want)
    assert books.tolist() == want_books


def test_vector_codes_of_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>, label int"
    codes, books = vector_codes.compress(spark.createDataFrame([(1, None, 1)], kind))
    assert codes.count() == 0 and books.size == 0
    codes, _ = vector_codes.compress(spark.createDataFrame([(None, [0.5] * 8, None), (None, [0.5] * 8, None), (4, [], 1)], kind))
    assert sorted(r.error for r in codes.collect()) == [0, 0, 0]
