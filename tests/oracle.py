"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if value is pd.NaT:
        return None
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return str(pd.Timestamp(value))[:26]
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-6) -> tuple[bool, str]:
    """True when both results hold the same rows (floats within ``rel``)."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(want, cols)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                    return False, f"value differs: {ra} vs {rb}"
            elif isinstance(y, float) and isinstance(x, int):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                    return False, f"value differs: {ra} vs {rb}"
            elif x != y:
                return False, f"row differs: {ra} vs {rb}"
    return True, f"{len(a)} rows match"
