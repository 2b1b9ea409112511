"""Shared fixtures: one local Spark session, the table folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from newslens import schemas

TABLES = ["news_events", "news_mentions", "feed_lines", "country_codes", "code_labels", "watch_sources"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("newslens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="newslens-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(values) -> list[tuple]:
    """Rows normalised for comparison: rounded floats, naive times, sorted."""
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def assert_same(df, con, sql):
    got = rows(df.collect())
    want = rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


def raw_events(spark, records: list[dict]):
    """Raw event rows from a few given fields; every other field is NULL."""
    names = schemas.RAW_EVENTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schemas.RAW_EVENTS)


def raw_mentions(spark, records: list[dict]):
    """Raw mention rows from a few given fields; every other field is NULL."""
    names = schemas.RAW_MENTIONS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schemas.RAW_MENTIONS)
