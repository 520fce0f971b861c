"""Run a report's SQL statement on DuckDB over the same Parquet tables and compare row multisets."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("sections", "cases", "attachments", "runs", "run_tests", "target_issues", "target_tests",
          "target_runs", "migration_report", "receipts", "mappings", "target_fields")


def duckdb_rows(sql: str, base: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def diff(spark_df, sql: str, base: str, limit: int = 5):
    """(missing_from_spark, extra_in_spark) row samples; both empty when equal."""
    a = Counter(spark_rows(spark_df))
    b = Counter(tuple(norm(x) for x in r) for r in duckdb_rows(sql, base))
    return list((b - a).elements())[:limit], list((a - b).elements())[:limit]
