"""Content-based product similarity on made-up tags and against its SQL on the odd tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from eventide.plans import content
from tests.conftest import assert_matches_sql, odd_dir

#: Made-up products: tags with accents, case, repeats, null and empty texts, and one that stands alone.
TAGS = {1: "red shoe", 2: "red  shoe red", 3: "Red café", 4: "café", 5: None, 6: "", 7: "alone", 8: "shoe", 9: "red"}


@pytest.mark.parametrize("group", [2, content.GROUP])
def test_similarity_equals_a_plain_version(spark, monkeypatch, group):
    """Also when every common tag is cut into several groups."""
    monkeypatch.setattr(content, "GROUP", group)
    tf = {p: Counter(t for t in (tags or "").split(" ") if t) for p, tags in TAGS.items()}
    df = Counter(t for c in tf.values() for t in c)
    vectors = {p: {t: n * math.log((len(TAGS) + 1) / (df[t] + 1)) for t, n in c.items()} for p, c in tf.items()}
    norm = {p: math.sqrt(sum(w * w for w in v.values())) for p, v in vectors.items()}
    dot = lambda a, b: sum(w * vectors[b].get(t, 0) for t, w in vectors[a].items())
    want = {(a, b): dot(a, b) / norm[a] / norm[b] for a in TAGS for b in TAGS if a != b and dot(a, b) > 0}
    tagged = spark.createDataFrame(list(TAGS.items()), "product_id long, tag_text string")
    got = {(r.product_id, r.other_product_id): r.similarity for r in content.similar_products(content.tag_index(tagged)).collect()}
    assert got == pytest.approx(want)


def test_similar_products_equal_their_sql(spark):
    assert_matches_sql(content.content_similar_products(spark, odd_dir()), odd_dir(), content.CONTENT_SIMILAR_PRODUCTS_SQL)
