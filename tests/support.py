"""Helpers shared by the tests: DuckDB reference runs and tolerant result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "air_quality",
    "raw_measurements",
    "reading_feed",
    "guidelines",
    "status_bands",
    "pollutant_notes",
    "period_guidelines",
    "sites",
    "site_names",
)


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 dataset folders."""
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (2, round(v, 6)))
        elif isinstance(v, bool):
            out.append((3, int(v)))
        elif isinstance(v, (int,)):
            out.append((2, v))
        else:
            out.append((4, str(v)))
    return out


def values_equal(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(cols_a, rows_a, cols_b, rows_b, ordered: bool = False) -> None:
    """Assert two results hold the same rows (as multisets unless ``ordered``)."""
    assert list(cols_a) == list(cols_b), f"columns differ: {cols_a} vs {cols_b}"
    assert len(rows_a) == len(rows_b), f"row counts differ: {len(rows_a)} vs {len(rows_b)}"
    ra = [tuple(r) for r in rows_a]
    rb = [tuple(r) for r in rows_b]
    if not ordered:
        ra = sorted(ra, key=_sort_key)
        rb = sorted(rb, key=_sort_key)
    for i, (x, y) in enumerate(zip(ra, rb)):
        for c, u, v in zip(cols_a, x, y):
            assert values_equal(u, v), f"row {i} column {c}: {u!r} != {v!r}\n{x}\n{y}"


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_df_matches_sql(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    cols_s, rows_s = spark_rows(df)
    cols_d, rows_d = duckdb_rows(data_dir, sql)
    assert_same_rows(cols_s, rows_s, cols_d, rows_d, ordered=ordered)
