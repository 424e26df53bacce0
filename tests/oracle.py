"""Compare a Spark result with the same result computed by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("trip_data", "trip_fare", "feed_lines", "events")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "NaN"
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, normalize(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalize(df.collect())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same columns and the same multiset of rows."""
    s_cols, s = spark_rows(spark_df)
    d_cols, d = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    if s != d:
        ss, dd = set(s), set(d)
        return (
            f"rows differ: spark {len(s)} duckdb {len(d)}; only spark {sorted(ss - dd, key=str)[:limit]}; "
            f"only duckdb {sorted(dd - ss, key=str)[:limit]}"
        )
    return None
