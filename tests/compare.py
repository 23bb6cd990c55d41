"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("accounts", "billing_events", "support_logs", "account_updates")


def duckdb_rows(data_dir: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x))
                 for x in row)


def same_rows(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality; floats equal within a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, f"{len(a)} rows equal"


def compare(df, data_dir: str, sql: str) -> tuple[bool, str]:
    cols, sql_rows = duckdb_rows(data_dir, sql)
    spark_cols = df.columns
    if [c.lower() for c in cols] != [c.lower() for c in spark_cols]:
        return False, f"columns differ: {spark_cols} vs {cols}"
    return same_rows([tuple(r) for r in df.collect()], sql_rows)
