"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = ["businesses", "reviewers", "reviews", "posts", "people", "links", "ratings",
          "baskets", "car_evals", "kernels", "hull_trials", "lexicon"]


def duck(base_dir):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, digits=9, ordered=False):
    a = [tuple(_norm(v, digits) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, digits) for v in r) for r in duck_rows]
    if ordered:
        assert a == b
    else:
        ca, cb = Counter(a), Counter(b)
        missing = list((cb - ca).items())[:5]
        extra = list((ca - cb).items())[:5]
        assert ca == cb, f"missing {missing} extra {extra} (n={len(a)} vs {len(b)})"


def check_against_sql(df, base_dir, sql, digits=9, ordered=False):
    con = duck(base_dir)
    expected = con.execute(sql).fetchall()
    assert_same_rows(rows_of_spark(df), expected, digits, ordered)
    return len(expected)
