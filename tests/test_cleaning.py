"""Clean order lines against DuckDB, and on made-up rows with spellings and gaps."""

from __future__ import annotations

import pytest

from tallyhouse.plans import cleaning
from tests.compare import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_matches_duckdb_and_cleans_once(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    clean = cleaning.clean_order_lines(spark, folder)
    assert_same_rows(clean, duck(folder, cleaning.CLEAN_ORDER_LINES_SQL))
    assert rows_of(cleaning.cleaned_lines(clean)) == rows_of(clean)


def test_table_is_replaced(spark, small):
    spark.sql("CREATE DATABASE IF NOT EXISTS published_lines")
    first = rows_of(cleaning.clean_order_lines(spark, small, "published_lines"))
    assert rows_of(cleaning.clean_order_lines(spark, small, "published_lines")) == first
    assert rows_of(spark.table("published_lines.clean_order_lines")) == first


def test_spellings_and_gaps(spark):
    # made-up lines: order, line, quantity, price, amount, status, customer
    lines = [
        (1, 1, 2, None, 9.99, " shipped", "ACME "),
        (1, 1, 2, None, 9.99, " shipped", "ACME "),
        (1, 2, 3, 1.5, None, "Shipped", None),
        (2, 1, 0, None, 5.0, "Shipped", "Acme"),
        (2, 2, None, None, None, "  ", "Bolt"),
        (2, 3, -2, 4.0, None, None, " "),
        (3, 1, 1, 1.0, 1.0, "SHIPPED", None),
        (None, 1, 1, 1.0, 1.0, "SHIPPED", "bolt"),
        (None, 2, 1, 1.0, 1.0, "SHIPPED", None),
    ]
    schema = ("ORDERNUMBER bigint, ORDERLINENUMBER int, QUANTITYORDERED bigint, PRICEEACH double, SALES double, "
              "STATUS string, CUSTOMERNAME string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in cleaning.cleaned_lines(spark.createDataFrame(lines, schema)).collect()}
    assert got == {
        (1, 1): (2, 5.0, 9.99, "SHIPPED", "ACME"),
        (1, 2): (3, 1.5, 4.5, "SHIPPED", "ACME"),
        (2, 1): (0, None, 5.0, "SHIPPED", "ACME"),
        (2, 2): (None, None, None, None, "Bolt"),
        (2, 3): (-2, 4.0, -8.0, None, None),
        (3, 1): (1, 1.0, 1.0, "SHIPPED", None),
        (None, 1): (1, 1.0, 1.0, "SHIPPED", "Bolt"),
        (None, 2): (1, 1.0, 1.0, "SHIPPED", None),
    }
