"""Shared fixtures: one local session, the data folders, a DuckDB connection."""

from __future__ import annotations

import os
import tempfile

import pytest

from activetext.session import build_session

TABLES = ("tweets", "pool_tweets", "tweet_labels", "tweet_stream", "model_metrics", "pool_scores")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="activetext-test-")
    session = build_session(
        master="local[4]", shuffle_partitions=8, extra={"spark.checkpoint.dir": shared}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_over(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con
