"""Compare a Spark result with a DuckDB reference query over the same
tables, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

REL_TOL = 1e-9


class Approx(float):
    """A float that sorts normally but compares with a relative tolerance."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=REL_TOL, abs_tol=1e-12)

    def __hash__(self):
        return 0


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return Approx(value)
    if isinstance(value, decimal.Decimal):
        return Approx(float(value))
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_matches(df, sql: str, base_dir: str, columns: list[str] | None = None):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, base_dir)
    if columns is not None:
        assert s_cols == columns, (s_cols, columns)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    remaining = Counter(d_rows)
    only_spark = []
    for row in s_rows:
        if remaining.get(row, 0) > 0:
            remaining[row] -= 1
            if remaining[row] == 0:
                del remaining[row]
        else:
            only_spark.append(row)
    assert not only_spark and not remaining, (
        f"{len(s_rows)} rows; only in spark: {only_spark[:5]}; "
        f"only in reference: {list(remaining.items())[:5]}")
    return len(s_rows)
