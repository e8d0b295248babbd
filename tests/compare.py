"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

import collections
import decimal
import math

import duckdb

from avialytics.sources.schemas import SCHEMAS


def duck_over(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.0001")))
    return value


def rows_of(records):
    return collections.Counter(tuple(normalise(v) for v in r) for r in records)


def assert_same(df, con, sql, ordered=False):
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    expected = cur.fetchall()
    got = df.collect()
    assert df.columns == names
    if ordered:
        assert [tuple(normalise(v) for v in r) for r in got] == [tuple(normalise(v) for v in r) for r in expected]
    else:
        assert rows_of(got) == rows_of(expected)
