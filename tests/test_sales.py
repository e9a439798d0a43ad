"""Order line reports and edits, compared with the same statements on DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import sales
from tests.compare import assert_same_rows, duck

CASES = [
    (sales.yearly_sales, sales.YEARLY_SALES_SQL),
    (sales.yearly_sales_having, sales.YEARLY_SALES_ABOVE_BOUND_SQL),
    (sales.count_order_lines, sales.ORDER_LINE_COUNT_SQL),
    (sales.missing_price_count, sales.MISSING_PRICE_COUNT_SQL),
    (sales.sales_sorted_desc, sales.SALES_SORTED_DESC_SQL),
    (sales.order_lookup, sales.ORDER_LOOKUP_SQL),
    (sales.sales_above_average, sales.SALES_ABOVE_AVERAGE_SQL),
    (sales.large_sales_cte, sales.LARGE_SALES_SQL),
    (sales.small_sales_temp_view, sales.SMALL_SALES_SQL),
    (sales.customer_name_upper_length, sales.CUSTOMER_NAME_UPPER_LENGTH_SQL),
    (sales.order_date_key, sales.ORDER_DATE_KEY_SQL),
    (sales.yearly_sales_summary_view, sales.YEARLY_SALES_SQL),
    (sales.order_lines_delete_update, sales.ORDER_LINES_AFTER_DELETE_UPDATE_SQL),
    (sales.monthly_sales_by_product_line, sales.MONTHLY_SALES_BY_PRODUCT_LINE_SQL),
    (sales.late_feed_deliveries, sales.LATE_FEED_DELIVERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small, sql))


def test_sorted_desc_puts_nulls_last(spark, small):
    values = [r["SALES"] for r in sales.sales_sorted_desc(spark, small).select("SALES").collect()]
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=True)
    assert values[len(present):] == [None] * (len(values) - len(present))


def test_order_lookup_pushes_filter_to_scan(spark, small):
    plan = sales.order_lookup(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ORDERNUMBER), EqualTo(ORDERNUMBER,10414)]" in plan


def test_delete_update_rewrites_stored_table(spark, small):
    lines = sales.order_lines(spark, small)
    some = lines.select("ORDERNUMBER").where("ORDERNUMBER IS NOT NULL").first()[0]
    out = sales.order_lines_delete_update(spark, small, delete_order=some, update_order=some)
    # deletion wins when both name the same order
    assert out.where(F.col("ORDERNUMBER") == some).count() == 0
    assert out.count() == lines.where(F.col("ORDERNUMBER") != some).count()


def test_summary_view_follows_table_and_drops_repeatably(spark, small):
    view = sales.yearly_sales_summary_view(spark, small)
    assert view.count() == sales.order_lines(spark, small).select("YEAR_ID").distinct().count()
    name = [t for t in spark.catalog.listDatabases() if t.name.startswith("th_sales_summary")][0].name
    spark.sql(f"DROP VIEW IF EXISTS {name}.sales_summary")
    spark.sql(f"DROP VIEW IF EXISTS {name}.sales_summary")
    assert spark.table(f"{name}.order_lines").count() > 0


@pytest.mark.parametrize("job,sql", CASES[-2:], ids=["monthly_odd", "late_odd"])
def test_reports_on_odd_rows(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    assert_same_rows(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    assert_same_rows(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_feed_latency_counts_and_quantile_ranks(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    out = sales.feed_delivery_latency(spark, folder)
    assert_same_rows(out.select("order_month", "orders", "late_orders", "max_days"),
                     duck(folder, sales.FEED_LATENCY_COUNTS_SQL))
    exact = duck(folder, """
        WITH firsts AS (SELECT Orderid, MIN(CAST(OrderDate AS DATE)) AS ordered,
                               MIN(CAST(arrived_at AS DATE)) AS arrived FROM order_feed GROUP BY Orderid)
        SELECT CAST(date_trunc('month', ordered) AS DATE) AS m, datediff('day', ordered, arrived) AS d FROM firsts
    """)
    months = exact["m"].map(lambda v: v.date() if hasattr(v, "date") else v)
    for row in out.collect():
        days = sorted(exact[months == row["order_month"]]["d"].tolist())
        n = len(days)
        for p, got in ((0.5, row["p50_days"]), (0.9, row["p90_days"]), (0.99, row["p99_days"])):
            at_most = sum(1 for d in days if d <= got) / n
            below = sum(1 for d in days if d < got) / n
            assert below <= p + 1 / n and at_most >= p - 1 / n, (row["order_month"], p, got)
