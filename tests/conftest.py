"""Shared fixtures: one local Spark session and DuckDB over the same tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from labtally.session import build_session
from tests.compare import duck_connection


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="labtally-test-")
    conf = {"spark.sql.shuffle.partitions": "8", "spark.labtally.outputDir": f"{scratch}/out",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse"}
    session = build_session("labtally-tests", "local[*]", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_connection(odd)
