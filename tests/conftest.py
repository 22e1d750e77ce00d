"""Shared fixtures: one local Spark session and DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile

import duckdb
import pytest

from ordermart.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="ordermart-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-tests-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", 0)
        return ("n", round(v, 6))
    if v is None:
        return ("", "")
    return ("s", v)


def normalize(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, folder: str, drop: tuple[str, ...] = ()):
    """The DataFrame and the SQL on DuckDB give the same multiset of rows."""
    cols = [c for c in df.columns if c not in drop]
    got = normalize(tuple(r) for r in df.select(*cols).collect())
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = normalize(tuple(r[i] for i in idx) for r in want_rows)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    assert got == want
