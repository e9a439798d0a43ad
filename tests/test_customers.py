"""Customer and geography dimensions, their reports and the sales fact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import dimensions
from tallyhouse.plans import customers
from tests.compare import assert_same_rows, duck

CASES = [
    (customers.customer_geography_join, customers.CUSTOMER_GEOGRAPHY_JOIN_SQL),
    (customers.customer_geography_coerced_join, customers.CUSTOMER_GEOGRAPHY_COERCED_JOIN_SQL),
    (customers.customers_per_city_country, customers.CUSTOMERS_PER_CITY_COUNTRY_SQL),
    (customers.customers_per_country, customers.CUSTOMERS_PER_COUNTRY_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(job(spark, folder), duck(folder, sql))


def test_reports_ordered_by_country(spark, small):
    countries = [r[0] for r in customers.customers_per_country(spark, small).select("CountryRegion").collect()]
    present = [c for c in countries if c is not None]
    assert present == sorted(present)


def test_approx_distinct_within_tolerance(spark, small):
    exact = duck(
        small,
        customers.CUSTOMERS_PER_COUNTRY_SQL.replace(
            "SELECT d.CustomerName, g.CountryRegion, COUNT(*) AS numbe_of_customers",
            "SELECT g.CountryRegion, COUNT(DISTINCT d.CustomerName) AS n",
        )
        .replace("GROUP BY d.CustomerName, g.CountryRegion", "GROUP BY g.CountryRegion")
        .replace("ORDER BY g.CountryRegion", ""),
    )
    want = dict(zip(exact["CountryRegion"], exact["n"]))
    got = {r[0]: r[1] for r in customers.approx_customers_per_country(spark, small).collect()}
    assert set(got) == set(want)
    for country, n in want.items():
        tolerance = 1 if n < 20 else round(0.05 * n)
        assert abs(got[country] - n) <= tolerance, country


def test_geography_dimension_keys_and_rejects(spark, small):
    dim = customers.geography_dimension_load(spark, small)
    n = dim.count()
    assert dim.select("GeographyKey").distinct().count() == n
    assert dim.agg(F.min("GeographyKey")).first()[0] >= 1
    geo = customers.geography_stage(spark, small)
    over = geo.where(
        " OR ".join(f"length({c}) > {n}" for c, n in customers.GEOGRAPHY_LIMITS.items())
    ).count()
    assert n + over == geo.count()


def test_customer_dimension_matches_duckdb_rows(spark, data_root):
    folder = f"{data_root}/odd"
    dim = customers.customer_dimension_load(spark, folder)
    assert dim.select("CustomerKey").distinct().count() == dim.count()
    assert dim.where(F.col("CustomerKey").isNull()).count() == 0
    expected = duck(folder, f"SELECT DISTINCT * FROM ({customers.DIMENSION_ROWS_SQL})")
    got = dim.select("CustomerAlternateKey", "CustomerName", "GeographyAlternateKey")
    assert_same_rows(got, expected)


def test_fact_keys_agree_with_dimension(spark, small):
    fact = customers.order_fact_load(spark, small)
    lines = customers.read_table(spark, small, "order_lines")
    assert fact.count() == lines.select("ORDERNUMBER", "ORDERLINENUMBER").distinct().count()
    keyed = fact.where(F.col("CustomerKey").isNotNull())
    assert keyed.count() > 0
    pairs = keyed.select("CustomerKey", "CustomerAlternateKey").distinct()
    assert pairs.count() == pairs.select("CustomerKey").distinct().count()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_customer_history_matches_duckdb(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    out = customers.customer_dimension_history(spark, folder)
    assert out.select("CustomerKey").distinct().count() == out.count()
    assert_same_rows(out.drop("CustomerKey"), duck(folder, customers.CUSTOMER_VERSIONS_SQL))


def test_neighbours_across_chunks(spark):
    from tallyhouse.operators.neighbours import with_neighbour

    # made-up rows: one key with many rows spread over several chunks
    rows = [("k", i, i * 10) for i in range(50)] + [("j", i, -i) for i in range(5)]
    df = spark.createDataFrame(rows, "key string, t bigint, v bigint")
    prev = with_neighbour(df, "key", "t", F.floor(F.col("t") / 7), ["v"], "p")
    nxt = with_neighbour(df, "key", "t", F.floor(F.col("t") / 7), ["v"], "n", "next")
    got_prev = {(r["key"], r["t"]): (r["p"]["v"] if r["p"] else None) for r in prev.collect()}
    got_next = {(r["key"], r["t"]): (r["n"]["v"] if r["n"] else None) for r in nxt.collect()}
    for key, t, _ in rows:
        same = sorted(x for x in rows if x[0] == key)
        i = [x[1] for x in same].index(t)
        assert got_prev[(key, t)] == (same[i - 1][2] if i > 0 else None)
        assert got_next[(key, t)] == (same[i + 1][2] if i + 1 < len(same) else None)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_fact_rows_match_duckdb(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    fact = customers.order_fact_load(spark, folder)
    sql = f"""
    WITH dim AS (SELECT DISTINCT * FROM ({customers.DIMENSION_ROWS_SQL})),
         names AS (SELECT lower(trim(CustomerName)) AS nm, MIN(CustomerAlternateKey) AS ak,
                          MIN(GeographyAlternateKey) AS gk
                   FROM dim GROUP BY 1 HAVING COUNT(*) = 1),
         lines AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ORDERNUMBER, ORDERLINENUMBER) AS r
                                  FROM order_lines) WHERE r = 1)
    SELECT l.ORDERNUMBER, l.ORDERLINENUMBER, n.ak AS CustomerAlternateKey, n.gk AS GeographyAlternateKey,
           CAST(strftime(l.ORDERDATE, '%Y%m%d') AS INTEGER) AS DateKey, l.QUANTITYORDERED, l.SALES
    FROM lines l LEFT JOIN names n ON lower(trim(l.CUSTOMERNAME)) = n.nm
    """
    got = fact.select("ORDERNUMBER", "ORDERLINENUMBER", "CustomerAlternateKey", "GeographyAlternateKey", "DateKey",
                      "QUANTITYORDERED", "SALES")
    assert_same_rows(got, duck(folder, sql))


def test_numbering_reads_stored_versions(spark, small):
    versions = customers.customer_versions(customers.customer_stage(spark, small))
    keyed = dimensions.add_surrogate_key(versions, "CustomerKey")
    # Numbering reads its rows several times, which must not search the versions anew.
    assert "FileScan" not in keyed._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.CustomerKey for r in keyed.collect()) == list(range(1, versions.count() + 1))
