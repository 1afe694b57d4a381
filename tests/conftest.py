"""Shared fixtures: one local session and the stored test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("page_clicks", "click_records", "landed_lines", "ip_blocks", "geo_locations", "people",
          "cookie_emails", "url_pairs", "urlcount", "gender", "birth_date", "continent", "country", "city")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]").appName("clickatlas-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # Use the cluster's checkpoint folder when one is configured; otherwise a fresh scratch folder.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def root() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple], ordered: bool = False) -> bool:
    return a == b if ordered else Counter(a) == Counter(b)


def counting_reads(df):
    """The same rows, and a counter that goes up whenever one of them is read."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(counted), df.schema), reads
