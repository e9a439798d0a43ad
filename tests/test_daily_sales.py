"""Daily totals of the order feed, however it is divided, stopped or replayed."""

from __future__ import annotations

import datetime

import pytest

from tallyhouse.session import open_workspace, read_table
from tallyhouse.streaming.daily_sales import DAILY_SALES_SQL, DailySales, feed_daily_sales
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(feed_daily_sales(spark, folder), duck(folder, DAILY_SALES_SQL))


def test_an_earlier_delivery_moves_its_order(spark):
    """Made-up deliveries: order 1 comes first with a wrong day and amount, then a delivery that arrived before."""
    day = lambda d: datetime.datetime(2024, 1, d)
    schema = "Orderid bigint, OrderDate timestamp_ntz, SalesTotal float, batch_id bigint, arrived_at timestamp_ntz"
    batches = [
        [(1, day(2), 10.0, 5, day(9)), (2, day(2), -4.0, 5, day(9)), (2, day(2), -4.0, 5, day(9))],
        [(1, day(1), 7.0, 3, day(8)), (1, day(3), 99.0, 6, day(9))],
        [(3, day(1), 1.5, 7, day(9))],
    ]
    sales = DailySales(spark, open_workspace(spark, "moved_orders").path("sales"))
    found = []
    for epoch in (0, 0, 1, 1, 2, 2):  # every batch is replayed once
        sales.add(spark.createDataFrame(batches[epoch], schema), epoch)
        found.append({r.order_day.day: (r.orders, r.total_sales) for r in sales.totals().collect()})
    assert found[0] == found[1] == {2: (2, 6.0)}
    assert found[2] == found[3] == {1: (1, 7.0), 2: (1, -4.0)}
    assert found[4] == found[5] == {1: (2, 8.5), 2: (1, -4.0)}
