"""Shared fixtures: one local Spark session, the input folders, DuckDB views."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "order_headers", "order_lines", "staff", "staff_links", "number_lines", "car_specs",
    "passengers", "map_points", "rating_lines", "play_lines", "alias_lines", "cell_versions",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tabletrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    # Saved models and stream checkpoints from earlier test sessions are not reused.
    session.conf.set("spark.tabletrail.stateTag", f"test-{uuid.uuid4().hex}")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if v == v else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, rel=1e-9):
    """Order-insensitive multiset comparison with a relative float tolerance."""
    assert len(got) == len(want), (len(got), len(want))
    if Counter(got) == Counter(want):
        return
    key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 2)) for x in r)
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
