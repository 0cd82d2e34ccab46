"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from loadstar.session import build_session

TABLES = ["order_lines", "user_activity", "staged_lines", "product_dim", "sheet_cells", "entity_groups",
          "report_store", "scheduler_graph", "authors", "books", "product_dim_versions", "orders", "customer",
          "nation", "region", "events"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="loadstar-test-")
    session = build_session("local[4]", shuffle_partitions=8, **{"spark__checkpoint__dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def existing_scale(data_dir: str, name: str) -> str:
    """The folder of one scale; the test is skipped when the data set lacks it."""
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under {data_dir}")
    return path


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def scale_dir(request, data_dir) -> str:
    return existing_scale(data_dir, request.param)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{scale}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (order-insensitive comparison)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
