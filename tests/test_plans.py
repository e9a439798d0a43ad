"""Physical plans: pushdown, pruning, broadcasts and partial aggregation."""

from __future__ import annotations

from tallyhouse.plans import customers, landing, sales, shoppers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reads_only_needed_columns(spark, small):
    plan = _plan(landing.high_price_count(spark, small))
    assert "ReadSchema: struct<PRICEEACH:string>" in plan


def test_filter_reaches_the_scan(spark, small):
    plan = _plan(sales.large_sales_cte(spark, small))
    assert "PushedFilters: [IsNotNull(SALES), GreaterThan(SALES,200.0)]" in plan


def test_aggregation_is_partial_then_final(spark, small):
    plan = _plan(sales.yearly_sales(spark, small))
    assert "partial_sum(SALES" in plan and "Exchange hashpartitioning(YEAR_ID" in plan


def test_small_sides_are_broadcast(spark, small):
    assert "BroadcastHashJoin" in _plan(shoppers.inline_people_by_age(spark, small))
    assert "BroadcastHashJoin" in _plan(customers.customer_geography_coerced_join(spark, small))


def test_scalar_subquery_stays_lazy(spark, small):
    df = sales.sales_above_average(spark, small)
    assert "Subquery" in _plan(df) or "subquery" in _plan(df)


def test_checked_side_broadcasts_only_small_inputs(spark, small):
    from tallyhouse.operators.dimensions import checked_side
    from tallyhouse.plans import book

    target, stage = book.order_book(spark, small), book.order_stage(spark, small)
    roomy = target.join(checked_side(stage), target["surkey"] == stage["Surrogatekey"])
    assert "BroadcastHashJoin" in _plan(roomy)
    tight = target.join(checked_side(stage, max_bytes=64), target["surkey"] == stage["Surrogatekey"])
    assert "SortMergeJoin" in _plan(tight) and "BroadcastHashJoin" not in _plan(tight)
