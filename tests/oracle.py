"""Runs expected SQL in DuckDB over the same Parquet tables and compares results."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["green_trips", "yellow_trips", "fhv_trips", "zone_lookup", "yellow_trips_2024",
          "trip_messages", "trip_csv_lines", "fhv_csv_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(seq) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in seq), key=repr)


def assert_same(df, sql: str, root: str) -> None:
    """The Spark DataFrame and the DuckDB query give the same columns and row multiset."""
    cur = duck(root).execute(sql)
    names = [d[0] for d in cur.description]
    expected = rows(cur.fetchall())
    got = rows(df.collect())
    assert df.columns == names
    assert len(got) == len(expected)
    assert got == expected
