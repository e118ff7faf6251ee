"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from hourlens.session import build_session


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="hourlens-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    checkpoint = tempfile.mkdtemp(prefix="hourlens-tests-")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", checkpoint)
        session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request) -> str:
    """Table folders the restatements are checked on: a scale folder and the
    small copy with NULLs, repeated rows and repeated keys."""
    path = os.path.join(tables_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are not present")
    return path


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def as_multiset(rows) -> list:
    """Rows as a sorted list of normalised tuples (floats rounded, NaN as NULL)."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(tables_dir: str, sql: str, names=("station_lines", "gauge_rows", "camera_frames",
                                                    "cameras", "histogram_lines")):
    import duckdb
    con = duckdb.connect()
    for name in names:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con.sql(sql).fetchall()
