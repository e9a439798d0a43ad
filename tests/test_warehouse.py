"""The end-to-end warehouse run and the date dimension."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.dimensions import date_attributes, date_spine
from tallyhouse.plans import warehouse
from tests.compare import assert_same_rows, duck


def test_date_dimension_matches_duckdb(spark, small):
    assert_same_rows(warehouse.date_dimension(spark, small), duck(small, warehouse.DATE_DIMENSION_SQL))


def test_date_spine_worked_example(spark):
    row = spark.range(1).select(
        date_spine(F.lit(datetime.date(2024, 12, 2)), F.lit(datetime.date(2025, 12, 2))).alias("days"),
        date_spine(F.lit(datetime.date(2025, 1, 2)), F.lit(datetime.date(2025, 1, 1))).alias("reversed"),
    ).first()
    assert len(row["days"]) == 366 and row["reversed"] == []
    keys = spark.createDataFrame([(d,) for d in row["days"]], "d date").select(
        date_attributes(F.col("d"))["DateKey"].alias("k")
    )
    assert keys.agg(F.min("k"), F.max("k")).first() == (20241202, 20251202)


def test_fiscal_year_named_for_its_end(spark):
    df = spark.createDataFrame([(datetime.date(2024, 7, 1),), (datetime.date(2024, 6, 30),)], "d date")
    attrs = date_attributes(F.col("d"), fiscal_start_month=7)
    got = [tuple(r) for r in df.select(attrs["FiscalYear"], attrs["FiscalQuarter"]).collect()]
    assert got == [(2025, 1), (2024, 4)]


HEADER = "ORDERNUMBER,QUANTITYORDERED,PRICEEACH,Surrogatekey"


def deliver(folder, name, *rows):
    path = folder / name
    path.write_text("\n".join([HEADER, *rows]))
    return str(path)


def test_deliveries_keep_every_price(spark, tmp_path):
    # made-up deliveries: order number, quantity, price, key
    first = deliver(tmp_path, "first.csv", "10,1,5.0,1", "20,2,,2", "30,3,7.5,3", "30,4,8,4", "40,x,1,5", "50,1,1,", HEADER)
    second = deliver(tmp_path, "second.csv", "10,9,5.0,1", "20,2,6.5,2", "31,,9.5,3", "30,4,,4", "60,1,2.0,6", "60,1,2.0,6")
    out = warehouse.load_deliveries(spark, [first, second])
    orders = Counter(map(tuple, out.select("surkey", "ordernum", "quan", "price", "is_current").collect()))
    assert orders == Counter(
        [
            (1, 10, 9, 5.0, True),  # quantity overwritten
            (2, 20, 2, 6.5, True),  # a price that was missing is no new version
            (3, 30, 3, 7.5, False),
            (3, 31, None, 9.5, True),  # new price, new version
            (4, 30, 4, 8.0, True),  # a missing price leaves the known one
            (6, 60, 1, 2.0, True),
        ]
    )
    assert sorted(r.version_key for r in out.collect()) == list(range(1, 7))
    again = warehouse.load_deliveries(spark, [first, second, second])
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, out.collect()))


def test_contradicting_rows_of_a_delivery_fail(spark, tmp_path):
    with pytest.raises(Exception, match="several different source rows"):
        warehouse.load_deliveries(spark, [deliver(tmp_path, "twice.csv", "10,1,5.0,1", "10,2,5.0,1")])
