"""Erasure of a customer from stored tables: what goes, what stays, and runs that stopped midway."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest

from tallyhouse.plans import erasure
from tallyhouse.session import open_workspace

# made-up customers; two of them share a name
EXTRACTS = [("C1", 'Zoë "Z" Ltd'), ("C1", " zoë trading "), ("C1", None), ("C1", '" "'), ("C2", "Zoë Trading"), (None, "Bolt"), ("C3", "Bolt")]
SALES = [(1, 1.0, 'ZOË "Z" LTD'), (2, 2.0, '"Zoë Trading" '), (2, 2.0, '"Zoë Trading" '), (3, 3.0, "Zoë"), (4, 4.0, None), (5, None, ""), (6, 6.0, "Bolt")]


@pytest.fixture
def database(spark):
    ws = open_workspace(spark, "erasure_test")
    spark.createDataFrame(EXTRACTS, "CustomerAlternateKey string, CustomerName string").write.saveAsTable(ws.table("customer_stage"))
    for table, column in erasure.NAMED_TABLES.items():
        spark.createDataFrame(SALES, f"id int, amount double, {column} string").write.saveAsTable(ws.table(table))
    return ws


def contents(ws):
    return {t: Counter(map(tuple, ws.spark.table(ws.table(t)).collect())) for t in [*erasure.NAMED_TABLES, erasure.EXTRACTS]}


def report(ws, customer):
    return {r.table_name: (r.rows_removed, r.names_cleared) for r in erasure.erase_customer(ws.spark, ws.database, customer).collect()}


NOTHING = dict.fromkeys(["customer_stage", "order_lines", "landing_lines", "order_feed"], (0, 0))


def test_rows_and_names_go_and_sales_stay(spark, database):
    before = contents(database)
    assert report(database, "unknown") == NOTHING and contents(database) == before
    assert report(database, "C1") == dict.fromkeys(erasure.NAMED_TABLES, (0, 3)) | {"customer_stage": (4, 0)}
    after = contents(database)
    assert after.pop("customer_stage") == Counter(EXTRACTS[4:])
    assert all(rows == Counter((i, a, None if i < 3 else name) for i, a, name in SALES) for rows in after.values())
    assert report(database, "C1") == NOTHING
    folder = spark.sql(f"DESCRIBE DATABASE {database.database}").where("info_name = 'Location'").first()[1]
    files = glob.glob(f"{folder.removeprefix('file:')}/**/*.parquet", recursive=True)
    held = [str(row) for path in files for row in spark.read.parquet(path).collect()]
    assert files and not any("ltd" in row.lower() for row in held)
    assert {os.path.relpath(path, folder.removeprefix("file:")).split("/")[0] for path in files} == set(NOTHING)


@pytest.mark.parametrize("stop_at", range(4))
@pytest.mark.parametrize("dropped", [False, True])
def test_a_stopped_run_can_be_repeated(database, monkeypatch, stop_at, dropped):
    replace, calls = erasure._replace, []

    def stopping(spark, table, rows):
        calls.append(table)
        if len(calls) > stop_at:
            if dropped:
                rows.write.saveAsTable(f"{table}_erased")
                spark.sql(f"DROP TABLE {table}")
            raise InterruptedError
        replace(spark, table, rows)

    monkeypatch.setattr(erasure, "_replace", stopping)
    with pytest.raises(InterruptedError):
        report(database, "C1")
    monkeypatch.setattr(erasure, "_replace", replace)
    report(database, "C1")
    after = contents(database)
    assert after.pop("customer_stage") == Counter(EXTRACTS[4:])
    assert all(rows == Counter((i, a, None if i < 3 else name) for i, a, name in SALES) for rows in after.values())


def test_external_tables_are_refused(spark, database):
    path = database.path("elsewhere")
    spark.sql(f"DROP TABLE {database.table('order_feed')}")
    spark.range(1).selectExpr("id", "'a' AS CustomerName").write.option("path", path).saveAsTable(database.table("order_feed"))
    with pytest.raises(ValueError, match="not managed"):
        report(database, "C1")
