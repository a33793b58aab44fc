"""Shared fixtures: one local Spark session, DuckDB views over the test tables, comparers."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fundwatch-tests-")
    session = (SparkSession.builder.master("local[4]").appName("fundwatch-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.maxMetadataStringLength", "10000")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("fundwatch.output.root", os.path.join(scratch, "outputs"))
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="fundwatch-case-")


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table under ``root`` as a view of its name."""
    if root not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for f in sorted(os.listdir(root)):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
        _DUCK[root] = con
    return _DUCK[root]


def assert_same_rows(df, sql: str, root: str) -> None:
    """The DataFrame and the SQL on DuckDB return the same multiset of rows.

    The Spark result travels as Arrow and is compared inside DuckDB with
    EXCEPT ALL in both directions; doubles are compared to 6 decimals.
    """
    con = duck(root)
    got = df.toArrow()
    con.register("got_rows", got)
    con.execute(f"CREATE OR REPLACE TEMP TABLE want_rows AS {sql}")
    names = [f'"{n}"' for n in got.schema.names]
    want_names = [r[0] for r in con.execute("DESCRIBE want_rows").fetchall()]
    assert len(want_names) == len(names), f"columns {got.schema.names} vs {want_names}"
    types = [str(t) for t in got.schema.types]

    def proj(cols):
        return ", ".join(f"round(CAST({c} AS DOUBLE), 6)" if t == "double" else c
                         for c, t in zip(cols, types))

    want_cols = [f'"{n}"' for n in want_names]
    n_got = con.execute("SELECT count(*) FROM got_rows").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want_rows").fetchone()[0]
    assert n_got == n_want, f"{n_got} rows, reference has {n_want}"
    extra = con.execute(f"SELECT {proj(names)} FROM got_rows EXCEPT ALL "
                        f"SELECT {proj(want_cols)} FROM want_rows LIMIT 3").fetchall()
    missing = con.execute(f"SELECT {proj(want_cols)} FROM want_rows EXCEPT ALL "
                          f"SELECT {proj(names)} FROM got_rows LIMIT 3").fetchall()
    con.unregister("got_rows")
    assert not extra and not missing, f"rows differ; missing {missing}; extra {extra}"
