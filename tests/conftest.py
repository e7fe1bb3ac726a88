"""Shared fixtures: one local Spark session, the test-table folders, and a comparison
of a job's output with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from eventide.session import build_session

TABLES = [
    "user_behavior", "category_dim", "transactions", "rule_changes", "ratings", "products",
    "machine_events", "sequence_events", "order_actions", "text_lines", "car_feed", "ad_impressions",
    "documents", "benchmark",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="eventide-test-ckpt-")
    s = build_session("local[4]", 4, **{"spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, bytes | bytearray):
        return bytes(v).hex()
    if isinstance(v, np.generic):
        return _norm(v.item())
    return v


def rows_of(frame: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in frame[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    out = [tuple(_norm(r[c]) for c in cols) for r in rows]
    return cols, sorted(out, key=repr)


def assert_matches_sql(df, base: str, sql: str) -> None:
    cols, got = spark_rows(df)
    want_df = duck(base, sql)
    want_df.columns = [c.lower() for c in want_df.columns]
    want = rows_of(want_df, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n duckdb {w}"
