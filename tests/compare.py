"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("deliveries_raw", "matches_raw", "standings_raw", "stadiums_raw", "landing_objects", "build_log", "past_matches_raw")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo is not None else value
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _norm(value.item())
    if hasattr(value, "isoformat") and not isinstance(value, str):
        ts = pd.Timestamp(value)
        return ts.tz_localize(None) if ts.tzinfo is not None else ts
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> list[tuple]:
    return rows_of(pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns))


def assert_same(df, root: str, sql: str, columns: list[str] | None = None) -> None:
    """The Spark rows equal the SQL rows as multisets (floats to 6 places)."""
    expected = duck(root, sql)
    if columns is not None:
        assert df.columns == columns, f"columns {df.columns} != {columns}"
    assert list(expected.columns) == df.columns, f"{list(expected.columns)} != {df.columns}"
    got = spark_rows(df)
    want = rows_of(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
