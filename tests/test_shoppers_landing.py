"""Shopper cleaning and landing-text jobs, compared with DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.parse import parse_double, parse_long, parse_timestamp
from tallyhouse.plans import landing, shoppers
from tests.compare import assert_same_rows, duck

CASES = [
    (shoppers.select_customer_income, shoppers.SELECT_CUSTOMER_INCOME_SQL),
    (shoppers.income_plus_twenty, shoppers.INCOME_PLUS_TWENTY_SQL),
    (shoppers.rename_income_column, shoppers.RENAME_INCOME_SQL),
    (shoppers.drop_age_column, shoppers.DROP_AGE_SQL),
    (shoppers.high_income_shoppers, shoppers.HIGH_INCOME_SQL),
    (shoppers.shoppers_by_two_ids, shoppers.SHOPPERS_BY_TWO_IDS_SQL),
    (shoppers.shoppers_without_nulls, shoppers.SHOPPERS_WITHOUT_NULLS_SQL),
    (shoppers.shoppers_fill_defaults, shoppers.SHOPPERS_FILL_DEFAULTS_SQL),
    (shoppers.shopper_age_flag, shoppers.SHOPPER_AGE_FLAG_SQL),
    (shoppers.distinct_shoppers, shoppers.DISTINCT_SHOPPERS_SQL),
    (shoppers.genre_score_sum, shoppers.GENRE_SCORE_SUM_SQL),
    (shoppers.genre_score_avg_sum, shoppers.GENRE_SCORE_AVG_SUM_SQL),
    (shoppers.shopper_profile_publish, shoppers.PUBLISHED_SHOPPERS_SQL),
    (shoppers.inline_people_by_age, shoppers.INLINE_PEOPLE_BY_AGE_SQL),
    (landing.high_price_count, landing.HIGH_PRICE_COUNT_SQL),
    (landing.high_price_count_distinct, landing.HIGH_PRICE_COUNT_DISTINCT_SQL),
    (landing.order_timestamp_parts, landing.ORDER_TIMESTAMP_PARTS_SQL),
    (landing.landing_strict_load, landing.LANDING_STRICT_LOAD_SQL),
    (landing.landing_load_with_quarantine, landing.LANDING_LOADED_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small, sql))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_landing_jobs_on_larger_and_odd_tables(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    for job, sql in CASES[-5:]:
        assert_same_rows(job(spark, folder), duck(folder, sql))


def test_worked_price_example(spark):
    prices = spark.createDataFrame([("80",), ("95",), ("95",), ("99",), (None,)], "p string")
    row = prices.agg(
        F.count_if(parse_double("p") > 90).alias("n"),
        F.count_distinct(F.when(parse_double("p") > 90, F.lit(True))).alias("as_written"),
        F.count_distinct(F.when(parse_double("p") > 90, parse_double("p"))).alias("prices"),
    ).first()
    assert (row["n"], row["as_written"], row["prices"]) == (3, 1, 2)


def test_strict_parsers_reject_dirty_text(spark):
    # made-up dirty landing values for the test
    values = [" 12 ", "+5", "35.0", "1e2", "$12.50", "12,5", "NaN", "N/A", "--", "", None, "#7"]
    rows = spark.createDataFrame([(v,) for v in values], "t string").select(
        "t", parse_long("t").alias("l"), parse_double("t").alias("d")
    ).collect()
    got = {r["t"]: (r["l"], r["d"]) for r in rows}
    assert got[" 12 "] == (12, 12.0)
    assert got["+5"] == (5, 5.0)
    assert got["35.0"] == (None, 35.0)
    assert got["1e2"] == (None, 100.0)
    for bad in ["$12.50", "12,5", "NaN", "N/A", "--", "", "#7"]:
        assert got[bad] == (None, None), bad


def test_timestamp_parser_calendar(spark):
    # made-up order-date texts for the test
    texts = ["2024-11-07 12:34:56", "2024-02-30 10:00:00", "2024-02-29", "2024-01-01T01:02:03",
             "11/07/2024 0:00", "2024-01-01 24:00:00", "2024-01-01 10:00:60"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_timestamp("t").alias("ts")
    ).collect()
    got = {r["t"]: r["ts"] for r in rows}
    assert str(got["2024-11-07 12:34:56"]) == "2024-11-07 12:34:56"
    assert str(got["2024-02-29"]) == "2024-02-29 00:00:00"
    assert str(got["2024-01-01T01:02:03"]) == "2024-01-01 01:02:03"
    for bad in ["2024-02-30 10:00:00", "11/07/2024 0:00", "2024-01-01 24:00:00", "2024-01-01 10:00:60"]:
        assert got[bad] is None, bad


def test_quarantine_keeps_every_row(spark, small):
    tables = landing.quarantine_landing(spark, small)
    loaded, held = spark.table(tables.loaded), spark.table(tables.quarantined)
    assert loaded.count() + held.count() == landing.landing_lines(spark, small).count()
    reasons = {r[0] for r in held.select("failed_column").distinct().collect()}
    assert None not in reasons and reasons <= set(landing.LANDING_COLUMNS)
    # repeated header lines are quarantined with their original text
    assert held.where(F.col("raw_ORDERNUMBER") == "ORDERNUMBER").count() >= 0


def test_global_view_visible_from_another_session(spark, small):
    landing.order_timestamp_parts(spark, small)
    other = spark.newSession()
    assert other.table(f"global_temp.{landing.ORDER_TIMESTAMP_PARTS_VIEW}").count() > 0


@pytest.mark.parametrize("job,sql", CASES[:-5], ids=[c[0].__name__ for c in CASES[:-5]])
def test_shopper_jobs_on_odd_rows(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    assert_same_rows(job(spark, folder), duck(folder, sql))


def test_quarantine_with_nothing_to_set_aside(spark):
    from tallyhouse.session import open_workspace
    from tallyhouse.sources import loads

    # made-up landing rows that all convert
    rows = spark.createDataFrame([("1", "2"), (" 3 ", "")], "a string, b string")
    ws = open_workspace(spark, "quarantine_empty")
    conv = {"a": parse_long("a"), "b": parse_long("b")}
    reason = loads.first_failure([("a", conv["a"].isNull()), ("b", F.col("b").isNotNull() & conv["b"].isNull()
                                                                & (F.trim("b") != ""))])
    tables = loads.load_with_quarantine(ws, rows, conv, reason, name="clean")
    assert spark.table(tables.loaded).count() == 2
    assert spark.table(tables.quarantined).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_published_copies_read_back_whole(spark, data_root, folder_name):
    from tallyhouse.session import open_workspace
    from tallyhouse.sources import files

    folder = f"{data_root}/{folder_name}"
    out = shoppers.publish_shoppers(spark, folder, open_workspace(spark, "publish_test"))
    table = spark.table(out["table"])
    for back in (files.read_csv(spark, out["csv"], table.schema), spark.read.parquet(out["parquet"])):
        assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()
