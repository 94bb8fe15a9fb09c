"""Compare a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("trades", "predictions", "security_master", "market_holidays")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if type(v).__name__ == "Decimal":
        return round(float(v), 9)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    return [tuple(_norm(x) for x in r) for r in con.sql(f"SELECT {cols} FROM ({sql})").fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_rows, duck_rows, tol=1e-6, name=""):
    assert len(spark_rows) == len(duck_rows), f"{name}: {len(spark_rows)} spark rows vs {len(duck_rows)} reference rows"
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    bad = []
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                if not math.isclose(u, v, rel_tol=tol, abs_tol=1e-9):
                    bad.append((x, y))
                    break
            elif u != v:
                bad.append((x, y))
                break
    assert not bad, f"{name}: {len(bad)} differing rows, first: {bad[:3]}"
