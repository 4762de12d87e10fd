"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` data sets.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from chemtab.schemas import TABLE_SCHEMAS
from chemtab.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[4]", app_name="chemtab-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for table in TABLE_SCHEMAS:
        con.execute(f"create view {table} as select * from "
                    f"read_parquet('{data_dir}/{table}.parquet')")
    return con.execute(sql).fetchall()


def norm(value):
    """Comparable form of a value from Spark or DuckDB (rows, structs, lists, floats)."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9) + 0.0
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def as_bag(rows) -> Counter:
    return Counter(norm(tuple(r)) for r in rows)


def assert_same_rows(got, expected) -> None:
    g, e = as_bag(got), as_bag(expected)
    assert g == e, (f"{sum(g.values())} rows vs {sum(e.values())}; only ours: "
                    f"{list((g - e).items())[:3]}; only expected: {list((e - g).items())[:3]}")
