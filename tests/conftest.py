"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import pytest

from helpers import data_dir, duck_for, make_spark


@pytest.fixture(scope="session")
def spark():
    session = make_spark()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duck_for(sf001)
    yield con
    con.close()
