"""Comparison of a job's rows with expected-result SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "coin_listing",
    "price_history",
    "tick_log",
    "moments_log",
    "volatility_log",
    "tick_landings",
    "serving_coins",
    "count_probes",
)


def duck_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    # Built from rows, not fetchdf, so that NULL and NaN stay apart.
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(v):
    """Comparable form: NaN as a marker, instants as UTC ISO text, nested values recursively."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        items = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in items)
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows: pd.DataFrame, duck: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Rows equal as multisets, keyed by ``key``; floats within tolerance, NaN equal to NaN."""
    cols = list(spark_rows.columns)
    assert list(duck.columns) == cols, f"columns differ: {list(duck.columns)} vs {cols}"
    assert len(spark_rows) == len(duck), f"row counts differ: spark {len(spark_rows)} vs sql {len(duck)}"
    def keyed(df):
        out = {}
        for rec in df.to_dict("records"):
            k = tuple(_norm(rec[c]) for c in key)
            out.setdefault(k, []).append(rec)
        return out
    a, b = keyed(spark_rows), keyed(duck)
    assert a.keys() == b.keys(), f"keys differ, e.g. {list(set(a) ^ set(b))[:5]}"
    bad = []
    for k in a:
        ra, rb = a[k], b[k]
        assert len(ra) == len(rb), f"key {k}: {len(ra)} vs {len(rb)} rows"
        for x, y in zip(ra, rb):
            for c in cols:
                vx, vy = _norm(x[c]), _norm(y[c])
                if not _close(vx, vy, rel, abs_):
                    bad.append((k, c, vx, vy))
    assert not bad, f"{len(bad)} values differ, e.g. {bad[:5]}"
