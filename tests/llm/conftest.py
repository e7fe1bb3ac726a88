from __future__ import annotations

import pytest


#: Made-up texts with the cases that a corpus holds: null, empty, blank, tied, repeated and long ones.
TEXTS = [
    "The quick brown fox jumps over the lazy dog near the old river bank today.",
    "the QUICK brown fox jumps over the lazy dog near the old river bank today.",
    "It's we're I'll 'tis ''s x's's !'s  'd\n\n'll\t tab  end  ",
    "naïve café — 123½ ٣٤ 中文字符 emoji 🙂🙂   x",
    "", "   \n\t ", None, "a", "a b", "a b", "word " * 3000, "x" * 5000, "one line\none line\n\none line\r\n",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Rows with a null id, a repeated id, a null source and a column whose name an operator uses too."""
    ids = [*range(len(TEXTS)), None, 0]
    rows = [(i, t, "en", None if k % 5 == 0 else f"s{k % 3}", 7) for k, (i, t) in enumerate(zip(ids, [*TEXTS, TEXTS[0], TEXTS[0]]))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int")


@pytest.fixture
def table(docs, tmp_path):
    """The rows as a documents table with labels, and the same without rows."""

    def write(name: str, frame) -> str:
        base = str(tmp_path / name)
        frame.write.parquet(f"{base}/documents.parquet")
        labels = frame.selectExpr("doc_id", "cast(doc_id % 2 as int) quality", "cast(doc_id % 3 = 0 as int) toxic")
        labels.write.parquet(f"{base}/labels.parquet")
        return base

    return write("full", docs), write("empty", docs.limit(0))
