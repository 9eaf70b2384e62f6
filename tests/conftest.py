"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["behavior_msgs", "adclick_msgs", "login_msgs", "sensor_msgs", "adclick_docs",
          "audience_members", "audience_probes", "stored_rules"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    """A table folder under TEST_DATA_DIR; tests skip when it is absent."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("adpulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adpulse-test-ckpt-"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


class Expected:
    """Rows of a reference query, fetched as Python values (None for NULL,
    so NULL and NaN stay apart)."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows

    def __len__(self):
        return len(self.rows)


def run_sql(folder: str, sql: str) -> Expected:
    """Run reference SQL; dates come back as ISO text (they may lie beyond
    the years Python can represent)."""
    con = duck(folder)
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        quoted = '"' + name.replace('"', '""') + '"'
        cols.append(f"CAST({quoted} AS VARCHAR) AS {quoted}" if str(typ) == "DATE" else quoted)
    out = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})")
    return Expected(out.columns, out.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, expected: Expected):
    from pyspark.sql import functions as F
    columns = list(spark_df.columns)
    spark_df = spark_df.select([F.regexp_replace(F.col(f.name).cast("string"), r"^\+", "").alias(f.name)
                                if f.dataType.typeName() == "date" else F.col(f.name)
                                for f in spark_df.schema.fields])
    assert expected.columns == columns, (expected.columns, columns)
    g = normalized(tuple(r) for r in spark_df.collect())
    e = normalized(expected.rows)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
