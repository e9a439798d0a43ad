"""The incremental refresh against a plain-Python load, and repeated refreshes."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import refresh
from tallyhouse.plans.customers import CUSTOMER_LIMITS
from tallyhouse.session import open_workspace, read_table
from tests.compare import rows_of

CUTOFF = datetime.datetime(2023, 1, 16)


def _code(text: str | None) -> int | None:
    return int(text) if text is not None and text.strip().isdigit() else None


def _apply(dimension: dict, extracts: list, codes: dict) -> None:
    latest = {}
    for e in extracts:
        if e.CustomerAlternateKey not in latest or e.extracted_at > latest[e.CustomerAlternateKey].extracted_at:
            latest[e.CustomerAlternateKey] = e
    for key, e in latest.items():
        if e.CustomerName is not None and all(len(e[c] or "") <= n for c, n in CUSTOMER_LIMITS.items()):
            dimension[key] = (e.CustomerName, codes.get(_code(e.GeographyAlternateKey)))


def _look_up(dimension: dict, name: str | None) -> tuple:
    wanted = None if name is None else name.strip(" ").lower()
    found = [(k, g) for k, (n, g) in dimension.items() if n.strip(" ").lower() == wanted]
    return found[0] if len(found) == 1 else (None, None)


@pytest.mark.parametrize("folder_name,cutoff", [("sf0.001", CUTOFF), ("sf0.001", datetime.datetime(2023, 9, 1)), ("odd", CUTOFF)])
def test_matches_plain_python(spark, data_root, folder_name, cutoff):
    folder = f"{data_root}/{folder_name}"
    extracts = read_table(spark, folder, "customer_stage").collect()
    codes = {_code(g.GeographyAlternateKey): g.GeographyAlternateKey for g in read_table(spark, folder, "geography_stage").collect()}
    lines = {(r.ORDERNUMBER, r.ORDERLINENUMBER): r for r in read_table(spark, folder, "order_lines").collect()}
    dimension, want = {}, {}
    _apply(dimension, [e for e in extracts if e.extracted_at < cutoff], codes)
    names = {r.CUSTOMERNAME for r in lines.values()}
    first = {n: _look_up(dimension, n) for n in names}
    _apply(dimension, [e for e in extracts if e.extracted_at >= cutoff], codes)
    later = {n: _look_up(dimension, n) for n in names}
    for key, r in lines.items():
        early = r.ORDERDATE < cutoff
        found = first[r.CUSTOMERNAME] if early and first[r.CUSTOMERNAME][0] else later[r.CUSTOMERNAME]
        want[key] = (*found, int(r.ORDERDATE.strftime("%Y%m%d")), r.QUANTITYORDERED, r.SALES, "first" if early else "refresh")
    rows = refresh.warehouse_incremental_refresh(spark, folder, cutoff).collect()
    got = {(r.ORDERNUMBER, r.ORDERLINENUMBER): (r.CustomerAlternateKey, r.GeographyAlternateKey, *r[6:]) for r in rows}
    assert len(rows) == len(got) and got == want
    keys = {(r.CustomerKey, r.CustomerAlternateKey) for r in rows}
    assert len(keys) == len({k for k, _ in keys}) == len({a for _, a in keys})


def test_refreshing_again_changes_nothing(spark, small):
    extracts, geography, lines = (read_table(spark, small, t) for t in ("customer_stage", "geography_stage", "order_lines"))
    ws, cut = open_workspace(spark, "refresh_twice"), F.lit(str(CUTOFF)).cast("timestamp_ntz")
    refresh.first_load(ws, extracts.where(F.col("extracted_at") < cut), geography, lines.where(F.col("ORDERDATE") < cut))
    first_keys = {r.CustomerAlternateKey: r.CustomerKey for r in spark.table(ws.table(refresh.CUSTOMERS)).collect()}
    states = []
    for _ in range(2):
        refresh.refresh_customers(ws, extracts.where(F.col("extracted_at") >= cut), geography)
        refresh.refresh_sales(ws, lines, CUTOFF)
        states.append((rows_of(spark.table(ws.table(refresh.CUSTOMERS))), rows_of(refresh.refreshed_sales(ws))))
    assert states[0] == states[1]
    keys = {r.CustomerAlternateKey: r.CustomerKey for r in spark.table(ws.table(refresh.CUSTOMERS)).collect()}
    assert first_keys.items() <= keys.items() and len(keys) > len(first_keys)
