"""Shared fixtures: one local Spark session, the sample data folders, a DuckDB reader."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from storeflow import model
from storeflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", "storeflow-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="storeflow-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB over the store tables of ``data_dir`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for table in model.ALL_TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _sort_key(row: tuple):
    exact, approx = [], []
    for v in row:
        if isinstance(v, float):
            approx.append((v is None or math.isnan(v), 0.0 if v is None or math.isnan(v) else round(v, 4)))
        else:
            exact.append((v is None, "" if v is None else str(v)))
    return (tuple(exact), tuple(approx))


def values_close(a, b, rel: float = 1e-7, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    """Multiset equality of rows, floats compared with a relative tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(values_close(x, y) for x, y in zip(g, w)), f"{g} != {w}"
