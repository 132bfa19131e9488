"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import json
import math

import duckdb
import pandas as pd

TABLES = ["warehouse_changes", "bin_changes", "product_changes", "movement_changes", "movement_requests",
          "wire_records", "schema_registry"]


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    elif isinstance(v, datetime.date):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) if not isinstance(x, pd.Timestamp) else _norm_value(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def _parsed_json(frame: pd.DataFrame, column: str) -> pd.DataFrame:
    frame = frame.copy()
    frame[column] = [None if v is None else json.dumps(json.loads(v), sort_keys=True) for v in frame[column]]
    return frame


def assert_same(spark_df, sql: str, base_dir: str, json_columns: tuple = ("body",)) -> int:
    left = spark_frame(spark_df)
    right = duckdb_frame(sql, base_dir)
    for c in json_columns:
        if c in left.columns and c in right.columns:
            left, right = _parsed_json(left, c), _parsed_json(right, c)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    cols = list(left.columns)
    lrows, rrows = _rows(left, cols), _rows(right, cols)
    assert len(lrows) == len(rrows), f"row count {len(lrows)} != {len(rrows)}"
    for a, b in zip(lrows, rrows):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
    return len(lrows)
