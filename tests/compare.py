"""Compare a Spark result with DuckDB SQL over the same sheet tables, as multisets of rows."""

import datetime as dt
import decimal
import math

import duckdb

SHEETS = ("film_sheet", "inventory_sheet", "rental_sheet", "customer_sheet", "store_sheet")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SHEETS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), "" if x is None else x) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(spark_df, folder: str, sql: str, rel_tol: float = 1e-9):
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = normalized(spark_df.collect())
    exp = normalized(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
