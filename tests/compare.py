"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["order_extract", "order_feed_lines", "accepted_regions", "slicer_picks",
          "accepted_categories", "product_costs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, places: int = 9):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def differences(spark_df, con, sql: str, places: int = 9, limit: int = 5):
    """Rows only in the Spark result and rows only in the SQL result."""
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    want = normalized(con.execute(sql).fetchall(), places)
    if got == want:
        return [], []
    from collections import Counter
    g, w = Counter(got), Counter(want)
    only_spark = list((g - w).elements())[:limit]
    only_sql = list((w - g).elements())[:limit]
    return only_spark, only_sql
