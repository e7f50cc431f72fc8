"""Test helpers: a local Spark session, DuckDB views over the test tables, row comparison.

The folder holding the sf0.001, sf0.01 and sf0.1 extracts comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
from pyspark.sql import SparkSession

from finrec.sources.schemas import SOURCE_TABLES


HISTORY_TABLES = ["recommendation_history", "feature_history", "segment_tag_history", "membership_exits"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="finrec-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("finrec-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*SOURCE_TABLES, *HISTORY_TABLES]:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql, tol: float = 1e-6):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
