"""Compare Spark results with expected-result SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str, columns: list[str]):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    cols = ', '.join(f'"{c}"' for c in columns)
    rel = con.execute(f"SELECT {cols} FROM ({sql}) q")
    return [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df, columns: list[str]):
    return [tuple(r) for r in df.select(*columns).collect()]


def assert_same(df, sql: str, data_dir: str, columns: list[str] | None = None):
    columns = columns or df.columns
    got = normalized(spark_rows(df, columns))
    want = normalized(duck_rows(sql, data_dir, columns))
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}")
