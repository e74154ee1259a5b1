"""Shared helpers: compare Spark results with DuckDB and with plain Python."""

import math

import duckdb


def normalise(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def row_multiset(rows, places: int = 6):
    """Rows as a sorted list of normalised tuples: order-insensitive, doubles rounded."""
    out = [tuple(normalise(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duckdb_rows(sql: str, tables: dict[str, str]):
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_as_sql(df, sql: str, tables: dict[str, str], ordered: bool = False):
    columns, expected = duckdb_rows(sql, tables)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == list(columns)
    if ordered:
        assert [tuple(normalise(v) for v in r) for r in got] == \
               [tuple(normalise(v) for v in r) for r in expected]
    else:
        assert row_multiset(got) == row_multiset(expected)


def table_paths(folder: str, names=("listings_raw", "listings_sample", "column_rules")):
    return {n: f"{folder}/{n}.parquet" for n in names}
