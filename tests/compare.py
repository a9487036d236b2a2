"""Compare a Spark DataFrame with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from vitrina import schemas

DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "DATE": "date", "BOOLEAN": "boolean", "VARCHAR[]": "array<string>",
}


def duck_connection(folder: str, tables=schemas.SOURCE_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    return names, types, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized(rows, ordered=False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def spark_type_of_duck(t: str) -> str:
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return DUCK_TO_SPARK.get(t, t.lower())


def assert_same(df, con, sql: str, order_by: list[str] | None = None, check_types: bool = True):
    """Equal columns, types and rows (as multisets).

    With ``order_by`` the Spark rows must also come sorted by those columns;
    rows tied on them may come in any order.
    """
    names, types, expected = duck_rows(con, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    if check_types:
        got_types = [f.dataType.simpleString() for f in df.schema.fields]
        want_types = [spark_type_of_duck(t) for t in types]
        assert got_types == want_types, f"types differ: {got_types} vs {want_types}"
    collected = [tuple(r) for r in df.collect()]
    if order_by:
        idx = [names.index(c) for c in order_by]
        keys = [tuple(r[i] for i in idx) for r in collected]
        assert keys == sorted(keys), "rows are not in the promised order"
    got = normalized(collected)
    want = normalized(expected)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if got != want:
        diffs = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {diffs}")
