"""Rows and values that are easily lost without an error."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.parse import parse_double, parse_long
from tallyhouse.operators.changes import merge_upsert
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.operators.layout import clustered
from tallyhouse.plans import storage


def test_merge_inserts_source_rows_without_a_key(spark):
    target = spark.createDataFrame([(1, 10), (2, 20)], "id int, v int")
    source = spark.createDataFrame([(2, 21), (3, 30), (None, 5), (None, 5)], "k int, w int")
    merged = merge_upsert(target, source, "id", "k", {"id": "k", "v": "w"})
    assert sorted(map(tuple, merged.collect()), key=str) == [(1, 10), (2, 21), (3, 30), (None, 5), (None, 5)]


def test_numbers_before_a_line_break_and_beyond_the_range(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("1e999",)], "t string")
    got = rows.select(parse_long(F.col("t")), parse_double(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(12, 12.0), (None, None), (None, None)]


def test_required_values_stop_the_write(spark, tmp_path):
    day = datetime.datetime(2024, 1, 1)
    rows = [(1, day, "a", None, 1, day)]
    schema = "Orderid long, OrderDate timestamp_ntz, CustomerName string, SalesTotal float, batch_id long, arrived_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/order_feed.parquet")
    with pytest.raises(ConstraintViolation, match="SalesTotal=1"):
        storage.enforce_not_null(spark, str(tmp_path))


def test_null_rows_are_found_in_parallel(spark):
    plan = clustered(spark.range(0, 1000, 1, 8), "id", 4)._jdf.queryExecution().toString()
    assert "Coalesce 1" not in plan and "Repartition 1, false" not in plan
