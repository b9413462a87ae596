"""Shared fixtures: one local Spark session, the test-data folders, and a
comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tidewell.session import build_session

TABLES = ["order_feed", "customer_profiles", "book_catalog", "book_changes", "landing_lines",
          "device_readings"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewell-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            spark__checkpoint__dir=os.path.join(scratch, "checkpoints"),
                            spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_same(df, root: str, sql: str):
    got = rows_of(df)
    want = sorted((tuple(_norm(v) for v in r) for r in duck(root, sql)), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
