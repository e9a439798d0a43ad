"""Repair of quarantined landing rows against DuckDB, and on made-up rows with one fault each."""

from __future__ import annotations

import datetime

import pytest

from tallyhouse.plans import landing
from tests.compare import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_repair_moves_rows_once(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    load = landing.quarantine_landing(spark, folder)
    loaded, held = rows_of(spark.table(load.loaded)), rows_of(spark.table(load.quarantined).drop("failed_column"))
    repaired = landing.repair_quarantine(spark, load)
    assert_same_rows(repaired, duck(folder, landing.REPAIRED_ROWS_SQL))
    added = rows_of(repaired)
    assert added and rows_of(spark.table(load.loaded)) == loaded + added
    left = rows_of(spark.table(load.quarantined).drop("failed_column"))
    assert left <= held and sum(left.values()) + sum(added.values()) == sum(held.values())
    assert landing.repair_quarantine(spark, load).isEmpty()
    assert rows_of(spark.table(load.loaded)) == loaded + added


def test_each_fault(spark, tmp_path):
    # made-up landing text: order, line, quantity, price, amount, date, status, customer
    good = ["7", "1", "2", "1.5", "3", "2024-02-28 10:00:00", "Shipped", '"Acme"']
    faults = [(0, " #7.0 "), (1, "1.0"), (2, "nan"), (3, "$1,5"), (4, "N/A"), (5, "2024-02-28T10:00:00"), (5, "02/28/2024 9:05"),
              (0, "n/a"), (0, "ORDERNUMBER"), (2, "2.50"), (3, "1,000.5"), (3, "1,0,5"), (5, "02/30/2024 0:00"), (5, "2/28/2024 0:00")]
    rows = [[*good[:at], value, *good[at + 1 :]] for at, value in faults]
    text = spark.createDataFrame([good, *rows], ", ".join(f"{c} string" for c in landing.LANDING_COLUMNS))
    text.write.parquet(f"{tmp_path}/landing_lines.parquet")
    load = landing.quarantine_landing(spark, str(tmp_path))
    got = sorted(map(tuple, landing.repair_quarantine(spark, load).collect()), key=str)
    whole = [7, 1, 2, 1.5, 3.0, datetime.datetime(2024, 2, 28, 10), "Shipped", '"Acme"']
    changed = [{}, {}, {2: None}, {}, {4: None}, {}, {5: datetime.datetime(2024, 2, 28, 9, 5)}]
    assert got == sorted((tuple(c.get(i, v) for i, v in enumerate(whole)) for c in changed), key=str)
    failing = sorted(r.failed_column for r in spark.table(load.quarantined).collect())
    assert failing == ["ORDERDATE"] * 2 + ["ORDERNUMBER"] * 2 + ["PRICEEACH"] * 2 + ["QUANTITYORDERED"]
