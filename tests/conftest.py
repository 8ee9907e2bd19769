"""Shared fixtures: one local Spark session, DuckDB views over the same tables, and a
multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from markwell.session import local_session

TABLES = [
    "workload_usage", "notebook_files", "roster", "rubric_items", "judgements", "human_scores", "city_dim",
    "postal_responses", "trx_facts", "rental_listings", "series_points", "lineitem", "events", "documents",
    "labels",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root_dir() -> str:
    return data_root()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="markwell-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="markwell-test-ckpt-"))
    yield session
    session.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_rows, duck_rows, columns=None):
    """Compare two row multisets; floats within 1e-9 relative.  Returns (ok, message)."""
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i} differs ({columns}): spark {a} vs duckdb {b}"
    return True, ""


def assert_matches_sql(df, sql: str, base_dir: str):
    con = duck(base_dir)
    expected = con.sql(sql)
    exp_cols = [c.lower() for c in expected.columns]
    exp_rows = expected.fetchall()
    got_cols = [c.lower() for c in df.columns]
    assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    ok, msg = rows_equal(df.collect(), exp_rows, got_cols)
    assert ok, msg
