"""Recommendations against a plain loop, on small made-up ratings with repeats and re-ratings."""

from __future__ import annotations

import math
import random

import pytest

from eventide.plans import recommend

SCHEMA = "user_id long, product_id long, score double, rated_at long"


def _ratings(seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(u, rng.randrange(40), rng.choice([None, 1.0, 3.0, 3.5, 5.0]), rng.randrange(30)) for u in range(12) for _ in range(u * 4 + 1)]
    return rows + rows[::9]


def _similar(rows: list[tuple]) -> dict[int, dict[int, float]]:
    users = {}
    for u, p, _, _ in rows:
        users.setdefault(p, set()).add(u)
    return {
        a: {b: len(users[a] & users[b]) / math.sqrt(len(users[a]) * len(users[b])) for b in users if b != a and users[a] & users[b]}
        for a in users
    }


def _candidates(rows: list[tuple], sim: dict, user: int, product: int, at: int, n: int) -> list[int]:
    seen = {p for u, p, _, t in rows if u == user and t <= at}
    return sorted((b for b in sim[product] if b not in seen), key=lambda b: (-sim[product][b], b))[:n]


@pytest.mark.parametrize("n", [1, 10])
def test_candidates_are_the_nearest_products_not_yet_rated(spark, n):
    rows = _ratings()
    ratings, sim = spark.createDataFrame(rows, SCHEMA), _similar(rows)
    got = recommend.candidates_for(ratings, recommend.similarity_table(ratings), n)
    want = [(u, p, t, i + 1, c) for u, p, _, t in rows for i, c in enumerate(_candidates(rows, sim, u, p, t, n))]
    found = got.collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(want)
    assert all(r["similarity"] == pytest.approx(sim[r["product_id"]][r["candidate_id"]]) for r in found)
    # Neighbours are not joined with each user's past ratings.
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("weighed", [7, 1 << 20])
def test_scores_weigh_the_whole_past_without_joining_it(spark, monkeypatch, weighed):
    monkeypatch.setattr(recommend, "SCORED_RATINGS", 50)
    monkeypatch.setattr(recommend, "WEIGHED", weighed)
    rows = _ratings(6)
    ratings, sim = spark.createDataFrame(rows, SCHEMA), _similar(rows)
    want = []
    for u, p, _, t in rows:
        past = [(q, s) for v, q, s, at in rows if v == u and at <= t and s is not None]
        if not past:
            continue
        balance = math.log(1 + sum(s > 3 for _, s in past)) - math.log(1 + sum(s <= 3 for _, s in past))
        scores = {c: sum(s * sim[c].get(q, 0.0) for q, s in past) / len(past) + balance for c in _candidates(rows, sim, u, p, t, 10)}
        ranked = sorted(scores, key=lambda c: (-round(scores[c], 9), c))
        want += [(u, p, t, c, i + 1, round(scores[c], 7)) for i, c in enumerate(ranked)]
    got = recommend.rerank(ratings, recommend.similarity_table(ratings))
    assert sorted((*r[:4], r["new_rank"], round(r["score"], 7)) for r in got.collect()) == sorted(want)
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
