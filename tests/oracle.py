"""Run reference SQL in DuckDB over the same Parquet tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

# Decimal places compared where sums of doubles may differ in their last digits.
DIGITS = {"asset_liquidity": 5}
TABLES = ("exchanges", "cryptocurrencies", "market_pairs", "ohlcv", "exchange_listings",
          "kline_responses")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, digits=9):
    """A hashable, comparable form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v.asDict().values())
    return v


def rows_of(records, digits=9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in records)


def compare(spark_df, con, sql: str, digits: int = 9):
    """Return (ok, message) comparing a Spark DataFrame with a DuckDB query."""
    got = spark_df.collect()
    rel = con.sql(sql)
    want = rel.fetchall()
    cols_got = list(spark_df.columns)
    cols_want = list(rel.columns)
    if cols_got != cols_want:
        return False, f"columns differ: spark {cols_got} vs sql {cols_want}"
    a, b = rows_of(got, digits), rows_of(want, digits)
    if a == b:
        return True, f"{len(got)} rows match"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, (f"spark {len(got)} rows, sql {len(want)} rows; only spark: {only_a}; "
                   f"only sql: {only_b}")
