"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT {', '.join(_q(c) for c in columns)} FROM ({sql}) AS q")
    return rel.fetchall()


def _q(c: str) -> str:
    return '"' + c + '"'


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalize(rows, places: int = 6):
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def spark_rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def assert_same(df, folder: str, sql: str, columns=None, places: int = 6):
    columns = list(columns or df.columns)
    got = normalize(spark_rows(df, columns), places)
    want = normalize(duckdb_rows(folder, sql, columns), places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}")
