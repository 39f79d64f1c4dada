"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from riskscreen.session import build_session

TABLES = (
    "patients", "screening_requests", "score_log", "followups", "runs", "run_metrics", "model_cards", "country_geo",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the test tables", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of a data folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    """A comparable form of a value: rounded floats, naive timestamps, tuples for nested values."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v), digits)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_key(r):
    return tuple((x is None, str(x)) for x in r)


def close(a, b) -> bool:
    """Equal values, with floats equal up to a relative 1e-9 (summation order may differ)."""
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, want) -> bool:
    """The same multiset of rows; rows are paired after sorting on coarsely rounded values."""
    g = sorted((norm(tuple(r), 15) for r in got), key=lambda r: rows_key(norm(r, 4)))
    w = sorted((norm(tuple(r), 15) for r in want), key=lambda r: rows_key(norm(r, 4)))
    return len(g) == len(w) and all(close(x, y) for x, y in zip(g, w))
