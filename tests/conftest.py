import math
import os
import time
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
PLANS = Path(__file__).resolve().parent.parent / "clickstat" / "plans"
TABLES = ["impressions", "ad_clicks", "campaigns", "impression_messages", "click_messages", "events"]


def tables_dir(sf: str) -> str:
    return str(DATA_ROOT / sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clickstat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for name in TABLES:
                path = Path(folder) / f"{name}.parquet"
                if path.exists():
                    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
            cache[folder] = con
        return cache[folder]

    return connect


def plan_sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, date):
        return ("d", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", round(value, 9))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if value is None:
        return ("n",)
    return ("v", value)


def rows_of(df):
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(con, sql: str):
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def assert_matches_sql(df, con, sql: str):
    got = rows_of(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want


def make_df(spark, rows, schema: T.StructType):
    return spark.createDataFrame(rows, schema)
