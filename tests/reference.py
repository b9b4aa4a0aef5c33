"""Running reference SQL in DuckDB over the landed tables and comparing rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["vendor_responses", "stock_returns", "concept_catalog", "concept_news"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canonical(rows) -> list[tuple]:
    """Rows with floats rounded to 1e-6, sorted with nulls in a fixed place."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    got = canonical(spark_df.collect())
    rel = con.sql(sql)
    want = canonical(rel.fetchall())
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in rel.columns]:
        return False, f"columns {spark_df.columns} != {rel.columns}"
    if got == want:
        return True, ""
    g, w = set(got), set(want)
    return False, f"{len(got)} vs {len(want)} rows; only in Spark {sorted(g - w, key=str)[:3]}; only in SQL {sorted(w - g, key=str)[:3]}"
