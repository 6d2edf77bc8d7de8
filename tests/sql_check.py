"""Compare a Spark job with its expected SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["feature_panel", "score_log", "dev_sample", "customer_registry", "roster_docs", "feature_catalog"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, folder: str, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they agree)."""
    cols, expected = duckdb_rows(folder, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if len(got) != len(want):
        problems.append(f"row count spark {len(got)} sql {len(want)}")
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set]
    extra = [r for r in got if r not in want_set]
    if missing:
        problems.append(f"{len(missing)} sql rows not in spark, e.g. {missing[:3]}")
    if extra:
        problems.append(f"{len(extra)} spark rows not in sql, e.g. {extra[:3]}")
    return problems
