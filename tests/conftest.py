"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from verdure.session import build_session, checkpoint_dir

TABLES = ["boundaries", "tile_index", "scene_files", "band_headers", "band_blocks", "stats_snapshot", "ingest_requests"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="verdure-tests-")
    session = build_session(
        "local[4]",
        "verdure-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g", "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="verdure-run-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each input table of ``root`` as a view."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(df, con, sql, digits=9):
    got = rows_of(df, digits)
    want = duck_rows(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
