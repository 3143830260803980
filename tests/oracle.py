"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["card_txn_train", "card_txn_test", "txn_feed", "model_scores", "model_grid"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _value(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if not isinstance(v, (str, bytes, list, tuple)):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    return v


def _sort_key(rec):
    out = []
    for x in rec:
        if isinstance(x, float):
            out.append((x is None, f"{x:.3e}"))
        else:
            out.append((x is None, str(x)))
    return tuple(out)


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_value(v) for v in rec) for rec in df[list(columns)].itertuples(index=False)]
    return sorted(out, key=_sort_key)


def _close(x, y, rel=1e-7, abs_tol=1e-9):
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    return x == y


def assert_same(spark_df, expected: pd.DataFrame, rel=1e-7):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, bad[:5]
