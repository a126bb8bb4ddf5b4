"""Shared fixtures: a local Spark session, the test tables and a DuckDB runner for the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

SQL_DIR = Path(__file__).resolve().parents[1] / "corank" / "plans" / "sql"
TABLES = (
    "corpus_lines", "stopword_lines", "compare_requests", "adjacency_lines", "rank_runs",
    "rank_snapshots", "count_lines", "documents", "customer", "orders", "lineitem",
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("corank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corank-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="corank-test-")


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _floats_close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_floats_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(actual: list, expected: list, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets, floats within ``rel``."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if len(a) != len(e):
        return False, f"row counts differ: {len(a)} != {len(e)}"
    if Counter(a) == Counter(e):
        return True, ""

    def key(r):
        return tuple("" if isinstance(v, float) else str(v) for v in r)

    for x, y in zip(sorted(a, key=key), sorted(e, key=key)):
        if not _floats_close(x, y, rel):
            return False, f"first difference: {x} != {y}"
    return True, ""
