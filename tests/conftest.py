"""Shared fixtures: one local Spark session and the folder of the table sets.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from issuelab.session import build_session


# Made-up secret that signs the deliveries of the test tables.
os.environ.setdefault("WEBHOOK_SECRET", "fixture-webhook-secret")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", 8, extra={"spark.ui.showConsoleProgress": "false",
                                             "spark.checkpoint.dir": tempfile.mkdtemp(prefix="issuelab-test-ckpt-")})
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def duck(location: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB with every Parquet table of ``location`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(location):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(location, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return f"{v.isoformat()}T00:00:00"
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None):
    columns = columns or list(got.columns)
    assert set(columns) <= set(expected.columns), (columns, list(expected.columns))
    g, e = rows_of(got, columns), rows_of(expected, columns)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; only got: {sorted(gs - es, key=str)[:3]}; "
                             f"only expected: {sorted(es - gs, key=str)[:3]}")
