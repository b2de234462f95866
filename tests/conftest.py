"""Shared fixtures: one local Spark session, the test-data folder from
TEST_DATA_DIR, and DuckDB connections with the tables registered as views."""

from __future__ import annotations

import os

import duckdb
import pytest

from scour.session import build_session

TABLES = ["order_export", "store_daily", "upload_lines", "run_log", "saved_results", "saved_findings",
          "saved_stats", "saved_correlations", "saved_trends", "saved_segments"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


def duck_for(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{base_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
