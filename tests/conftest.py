"""Shared fixtures: a local Spark session and DuckDB views over the stored tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from tidemark.session import build_session

TABLES = ("hits", "hit_lines", "text_lines", "checkouts", "app_payments", "provider_payments", "user_dim")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "tidemark-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tidemark-test-ckpt-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_over(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_over(sf_dir())


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 9) if not math.isnan(v) else "nan")
    if hasattr(v, "tzinfo") and hasattr(v, "year"):
        if v.tzinfo is not None:
            from datetime import timezone
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    return (1, v)


def rows_of(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str):
    got, want = rows_of(df), duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want


def assert_matches_sql(df, con, sql: str):
    """Diff a DataFrame with a DuckDB query as multisets, through a Parquet copy of the result."""
    out = tempfile.mkdtemp(prefix="tidemark-test-out-") + "/result"
    df.write.parquet(out)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    got = f"SELECT {cols} FROM read_parquet('{out}/*.parquet')"
    want = f"SELECT {cols} FROM ({sql})"
    extra = con.execute(f"SELECT * FROM ({got} EXCEPT ALL {want}) LIMIT 5").fetchall()
    missing = con.execute(f"SELECT * FROM ({want} EXCEPT ALL {got}) LIMIT 5").fetchall()
    assert (extra, missing) == ([], [])
