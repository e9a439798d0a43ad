"""Comparing Spark results with DuckDB statements over the same Parquet files."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` on DuckDB with every table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    return v


def rows_of(frame, digits: int = 9) -> Counter:
    """Rows as a multiset of tuples, floats rounded to ``digits`` significant digits."""
    if isinstance(frame, DataFrame):
        records = [tuple(r) for r in frame.collect()]
    else:
        clean = frame.astype(object).where(pd.notna(frame), None)
        records = [tuple(r) for r in clean.itertuples(index=False)]
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def assert_same_rows(spark_df: DataFrame, expected: pd.DataFrame, digits: int = 9) -> None:
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    got, want = rows_of(spark_df, digits), rows_of(expected, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
