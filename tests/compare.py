"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

import math

import duckdb
import numpy as np

TABLES = ["claims_labeled", "claims_scoring", "column_roles", "tuning_grid"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str, digits: int = 9):
    got = spark_df.collect()
    res = con.sql(sql)
    assert list(spark_df.columns) == [c for c in res.columns], (spark_df.columns, res.columns)
    want = res.fetchall()
    a, b = rows_of(got, digits), rows_of(want, digits)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]


def assert_close(spark_df, con, sql: str, keys: list[str]):
    """The same for results with computed doubles: rows that agree in ``keys`` must be nearly equal."""
    got, want = (df.sort_values(keys, ignore_index=True) for df in (spark_df.toPandas(), con.sql(sql).df()))
    assert list(got.columns) == list(want.columns) and len(got) == len(want)
    for c in got.columns:
        if got[c].dtype == "float64":
            assert np.allclose(got[c], want[c], rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert got[c].fillna("none").tolist() == want[c].fillna("none").tolist(), c
