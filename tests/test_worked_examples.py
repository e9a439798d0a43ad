"""Registered jobs on small hand-built tables with known answers."""

from __future__ import annotations

import tempfile

import pytest

from tallyhouse.plans import landing, shoppers

LANDING = ("ORDERNUMBER string, ORDERLINENUMBER string, QUANTITYORDERED string, PRICEEACH string, "
           "SALES string, ORDERDATE string, STATUS string, CUSTOMERNAME string")
SHOPPERS = "CustomerID bigint, Genre string, Age bigint, Annual_Income_k bigint, Spending_Score bigint"


@pytest.fixture
def folder(spark):
    """A scratch folder for hand-built tables."""
    return tempfile.mkdtemp(prefix="tallyhouse-examples-")


def _landing_row(price, date="2024-11-07 12:34:56"):
    # made-up landing line for the test
    return ("10", "1", "2", price, "10.0", date, "Shipped", "Example Traders")


def test_high_price_counts(spark, folder):
    rows = [_landing_row(p) for p in ["80", "95", "95", "99", None]]
    spark.createDataFrame(rows, LANDING).write.parquet(f"{folder}/landing_lines.parquet")
    assert landing.high_price_count(spark, folder).first()["high_price_rows"] == 3
    row = landing.high_price_count_distinct(spark, folder).first()
    assert (row["distinct_as_written"], row["distinct_prices"]) == (1, 2)


def test_timestamp_parts(spark, folder):
    spark.createDataFrame([_landing_row("1")], LANDING).write.parquet(f"{folder}/landing_lines.parquet")
    row = landing.order_timestamp_parts(spark, folder).first()
    parts = (row["year"], row["month"], row["day"], row["hour"], row["minute"], row["second"])
    assert parts == (2024, 11, 7, 12, 34, 56)


def test_age_flag(spark, folder):
    # made-up shoppers aged 29, 30, 31 and unknown
    rows = [(1, "Male", 29, 10, 5), (2, "Male", 30, 10, 5), (3, "Female", 31, 10, 5), (4, None, None, 10, 5)]
    spark.createDataFrame(rows, SHOPPERS).write.parquet(f"{folder}/shopper_profiles.parquet")
    flags = {r["CustomerID"]: r["alias_name"] for r in shoppers.shopper_age_flag(spark, folder).collect()}
    assert flags == {1: 1, 2: None, 3: 0, 4: None}


@pytest.fixture
def book_folder(spark, folder):
    # made-up book (1, 10), (2, 20), (3, 30) and stage (1, 11), (2, NULL), (4, 40), keyed by surrogate key
    book = [(100 + k, q, 1.0, k) for k, q in [(1, 10), (2, 20), (3, 30)]]
    stage = [(100 + k, q, 2.0, k) for k, q in [(1, 11), (2, None), (4, 40)]]
    spark.createDataFrame(book, "ordernum bigint, quan bigint, price double, surkey bigint").write.parquet(
        f"{folder}/order_book.parquet"
    )
    spark.createDataFrame(
        stage, "ORDERNUMBER bigint, QUANTITYORDERED bigint, PRICEEACH double, Surrogatekey bigint"
    ).write.parquet(f"{folder}/order_stage.parquet")
    return folder


def _key_quan(df):
    return sorted(((r["surkey"], r["quan"]) for r in df.collect()), key=lambda t: (t[0], t[1] is not None, t[1]))


def test_type1_type2_and_merge(spark, book_folder):
    from tallyhouse.plans import book

    assert _key_quan(book.scd1_update(spark, book_folder)) == [(1, 11), (2, None), (3, 30)]
    assert _key_quan(book.scd2_insert(spark, book_folder)) == [(1, 10), (1, 11), (2, 20), (3, 30)]
    assert _key_quan(book.merge_upsert(spark, book_folder)) == [(1, 11), (2, None), (3, 30), (4, 40)]


def test_date_dimension_spans_the_order_dates(spark, folder):
    import datetime

    from tallyhouse.plans import warehouse

    # made-up order lines on the first and last day of a one-year span
    schema = "ORDERNUMBER bigint, ORDERLINENUMBER int, ORDERDATE timestamp_ntz"
    rows = [(1, 1, datetime.datetime(2024, 12, 2, 9, 0)), (2, 1, datetime.datetime(2025, 12, 2, 17, 30))]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/order_lines.parquet")
    days = warehouse.date_dimension(spark, folder)
    keys = sorted(r["DateKey"] for r in days.select("DateKey").collect())
    assert len(keys) == 366 and keys[0] == 20241202 and keys[-1] == 20251202


def test_unique_declaration_recorded_only_without_repeats(spark):
    from tallyhouse.operators import catalog, constraints
    from tallyhouse.session import open_workspace

    ws = open_workspace(spark, "unique_test")
    # made-up order numbers, one repeated
    schema = "ordernum bigint, quan bigint"
    clean = catalog.store(ws, "clean", spark.createDataFrame([(1, 1), (2, 1)], schema))
    dirty = catalog.store(ws, "dirty", spark.createDataFrame([(1, 1), (1, 2), (None, 3), (None, 4)], schema))

    def declared(table):
        return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get("unique_key")

    assert constraints.declare_unique(spark, clean, ["ordernum"]).count() == 0
    assert declared(clean) == "ordernum"
    repeats = {r["ordernum"]: r["row_count"] for r in constraints.declare_unique(spark, dirty, ["ordernum"]).collect()}
    assert repeats == {1: 2, None: 2}
    assert declared(dirty) is None
