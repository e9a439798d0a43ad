"""Baskets and sales by place against DuckDB, and the as-of join on odd rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.neighbours import as_of_join
from tallyhouse.plans import analysis
from tests.compare import assert_same_rows, duck

CASES = [
    (analysis.products_bought_together, analysis.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (analysis.sales_by_customer_location, analysis.SALES_BY_CUSTOMER_LOCATION_SQL),
    (analysis.customer_sales_summary, analysis.CUSTOMER_SALES_SUMMARY_SQL),
    (analysis.customer_value_scores, analysis.CUSTOMER_VALUE_SCORES_SQL),
    (analysis.product_line_share_by_country, analysis.PRODUCT_LINE_SHARE_SQL),
    (analysis.customer_retention, analysis.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(job(spark, folder), duck(folder, sql))


def test_large_orders_are_cut_into_blocks(spark):
    lines = [(1, f"p{k:02}") for k in range(40)] + [(2, "p00"), (2, "p01"), (2, "p01"), (2, None), (3, None)]
    found = analysis.product_pairs(spark.createDataFrame(lines, "ORDERNUMBER long, PRODUCTCODE string"), block=7).collect()
    assert len(found) == 40 * 39 // 2
    rows = {(r.product_a, r.product_b): (r.orders_together, r.lift) for r in found}
    assert rows["p00", "p01"] == (2, 2 * 3 / 4) and rows["p05", "p39"] == (1, 3.0)


def test_as_of_join_takes_the_latest_earlier_row(spark):
    day = lambda n: datetime.datetime(2023, 1, 1) + datetime.timedelta(days=n)
    asking = [(k, day(n)) for k in ("a", "b", None) for n in (0, 5, 5, 40, 400)]
    told = [("a", day(5), "x"), ("a", day(39), None), ("a", day(399), "z"), ("b", day(6), "y"), (None, day(0), "never")]
    left = spark.createDataFrame(asking, "k string, at timestamp_ntz")
    right = spark.createDataFrame(told, "k string, since timestamp_ntz, value string")
    found = as_of_join(left, right, "k", ("at", "since"), ["since", "value"], "found").select("k", "at", F.col("found.*")).collect()
    want = []
    for key, at in asking:
        earlier = [(s, v) for k, s, v in told if k is not None and k == key and s <= at]
        want.append((key, at, *(max(earlier, key=lambda x: x[0]) if earlier else (None, None))))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
