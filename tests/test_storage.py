"""Declared tables, constraint checks, layout jobs, profiles and exports."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import catalog, layout, profile
from tallyhouse.plans import storage
from tallyhouse.session import open_workspace, read_table
from tests.compare import assert_same_rows, duck

CASES = [
    (storage.column_statistics, storage.BOOK_PRICE_STATISTICS_SQL),
    (storage.column_histogram, storage.BOOK_PRICE_HISTOGRAM_SQL),
    (storage.cluster_by_column, storage.BOOK_ROWS_SQL),
    (storage.filtered_extract, storage.BOOK_PRICE_BELOW_100_SQL),
    (storage.bucket_by_key, storage.ORDER_LINES_SQL),
    (storage.compact_files, storage.ORDER_LINES_SQL),
    (storage.create_table_if_absent, storage.FEED_COLUMNS_SQL),
    (storage.create_table_at_location, storage.ORDER_LINES_SQL),
    (storage.scan_external_parquet, storage.CAR_SPECS_SQL),
    (storage.car_specs_strict_load, storage.CAR_SPECS_STRICT_LOAD_SQL),
    (storage.enforce_not_null, storage.FEED_NULL_COUNTS_SQL),
    (storage.enforce_max_length, storage.CUSTOMER_OVER_LENGTH_SQL),
    (storage.table_exports, storage.SHOPPER_EXPORT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(job(spark, folder), duck(folder, sql))


def _file_ranges(df, column):
    per_file = df.groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.min(column).alias("lo"), F.max(column).alias("hi"), F.count_if(F.col(column).isNull()).alias("nulls"),
        F.count(F.lit(1)).alias("n"),
    )
    return sorted((r["lo"], r["hi"], r["nulls"], r["n"]) for r in per_file.collect() if r["lo"] is not None), [
        r for r in per_file.collect() if r["lo"] is None
    ]


def test_clustering_gives_disjoint_sorted_files(spark, medium):
    out = storage.cluster_by_column(spark, medium, target_file_bytes=4096)
    ranges, null_files = _file_ranges(out, "quan")
    assert len(ranges) > 1
    for (lo1, hi1, nulls, _), (lo2, _, _, _) in zip(ranges, ranges[1:]):
        assert hi1 < lo2 and nulls == 0
    for f in null_files:
        assert f["nulls"] == f["n"]


def test_histogram_brute_force_and_empty(spark):
    # made-up prices with repeats and nulls
    values = [1.0, 1.0, 2.0, 3.0, 3.0, 3.0, None, 5.0, 8.0, 8.0]
    df = spark.createDataFrame([(v,) for v in values], "price double")
    got = {r["bucket"]: tuple(r)[1:] for r in profile.equal_depth_histogram(df, "price", 4).collect()}
    present = sorted(v for v in values if v is not None)
    n = len(present)
    want = {}
    for v in sorted(set(present)):
        c = sum(1 for x in present if x <= v)
        b = -(-4 * c // n)
        lo, hi, rows, eq, d = want.get(b, (v, v, 0, 0, 0))
        want[b] = (min(lo, v), max(hi, v), rows + present.count(v), present.count(v), d + 1)
    assert got == want
    empty = spark.createDataFrame([(None,)], "price double")
    assert profile.equal_depth_histogram(empty, "price", 4).count() == 0


def test_running_totals_across_many_ranges(spark):
    df = spark.range(5000).select(F.col("id").alias("v"), (F.col("id") % 3 + 1).alias("n"))
    got = {r["v"]: r["upto"] for r in profile.running_totals(df, "v", "n", ranges=16).collect()}
    total = 0
    for v in range(5000):
        total += v % 3 + 1
        assert got[v] == total


def test_bucketed_join_needs_no_exchange(spark, small):
    a = storage.bucket_by_key(spark, small, buckets=8)
    b = storage.bucket_by_key(spark, small, buckets=8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = a.join(b, "ORDERNUMBER")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    files = a.select("_metadata.file_path").distinct().count()
    assert files <= 8


@pytest.mark.parametrize("small_files,target,parts", [(40, 200_000, None), (300, 400_000, None), (20, 100_000, ["YEAR_ID"])])
def test_compaction_merges_small_files(spark, medium, small_files, target, parts):
    ws = open_workspace(spark, "compaction_test")
    many = read_table(spark, medium, "order_lines").repartition(small_files)
    table = catalog.store(ws, "lines", many, partition_by=parts)
    out = layout.compact_table(spark, table, target_file_bytes=target)
    folders = defaultdict(list)
    for row in layout.file_sizes(out).collect():
        folders[row["file_path"].rpartition("/")[0]].append(row["file_size"])
    assert len(folders) == (1 if parts is None else many.select(*parts).distinct().count())
    for sizes in folders.values():
        assert sum(size < target / 2 for size in sizes) <= 1 and max(sizes) <= 2 * target
    assert out.exceptAll(many.select(out.columns)).isEmpty() and out.count() == many.count()


def test_table_detail_consistent_with_files(spark, small):
    row = storage.table_detail(spark, small).first()
    lines = read_table(spark, small, "order_lines")
    assert row["format"] == "parquet" and row["partition_columns"] == ["YEAR_ID"]
    assert row["num_rows"] == lines.count()
    assert row["num_partitions"] == lines.select("YEAR_ID").distinct().count()
    assert row["num_files"] >= row["num_partitions"] and row["size_in_bytes"] > 0


def test_location_must_be_absolute(spark, small):
    with pytest.raises(ValueError):
        storage.create_table_at_location(spark, small, path="relative/place")
    with pytest.raises(ValueError):
        storage.create_table_at_location(spark, small, path="")


def test_external_table_files_survive_drop(spark, small):
    out = storage.scan_external_parquet(spark, small)
    table = out._jdf.queryExecution().analyzed().toString()
    assert table
    name = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("th_external_cars")][0]
    spark.sql(f"DROP TABLE {name}.cars")
    assert os.path.exists(os.path.join(small, "car_specs.parquet"))


def test_strict_load_is_all_or_nothing(spark):
    from tallyhouse.sources import loads

    ws = open_workspace(spark, "strict_test")
    table = ws.table("cars")
    spark.sql(f"CREATE TABLE {table} (model string, cyl int) USING parquet")
    # made-up vehicle rows; one model name is over the 4000 character limit
    good = spark.createDataFrame([("a", 4), ("a", 4)], "model string, cyl int")
    bad = spark.createDataFrame([("b", 6), ("x" * 4001, 8)], "model string, cyl int")

    def flagged(df):
        return df.withColumn("_bad", F.length("model") > 4000)

    first = loads.strict_append(spark, table, flagged(good))
    assert (first.rows_read, first.rows_bad, first.rows_loaded) == (2, 0, 2)
    second = loads.strict_append(spark, table, flagged(bad))
    assert (second.rows_read, second.rows_bad, second.rows_loaded) == (2, 1, 0)
    assert spark.table(table).count() == 2


def test_file_inventory_partition_values(spark, small):
    inv = storage.file_inventory(spark, small)
    genres = {r[0] for r in read_table(spark, small, "shopper_profiles").select("Genre").distinct().collect()}
    assert {r[0] for r in inv.select("partition_value").distinct().collect()} == genres
    assert inv.where(F.col("size_bytes") <= 0).count() == 0


def test_insert_values_and_rebalance(spark, small):
    ws = open_workspace(spark, "values_test")
    table = catalog.store(ws, "book", read_table(spark, small, "order_book"))
    before = spark.table(table).count()
    # made-up order book rows, one with missing values
    catalog.insert_values(spark, table, [(1, 2, 3.5, 99_000_001), (7, None, None, 99_000_002)])
    assert spark.table(table).count() == before + 2
    out = layout.rebalance_table(spark, table, 4)
    counts = [r["count"] for r in out.groupBy("_metadata.file_path").count().collect()]
    assert len(counts) == 4 and max(counts) - min(counts) <= 1
    assert out.count() == before + 2


def test_compaction_of_partitioned_table_reads_new_files(spark, medium):
    ws = open_workspace(spark, "compaction_partitioned")
    many = read_table(spark, medium, "order_lines").repartition(30)
    table = catalog.store(ws, "lines", many, partition_by=["YEAR_ID"])
    before = layout.file_sizes(spark.table(table)).count()
    out = layout.compact_table(spark, table, target_file_bytes=10_000_000)
    files = [r["file_path"] for r in layout.file_sizes(out).collect()]
    years = out.select("YEAR_ID").distinct().count()
    assert len(files) == years < before
    location = catalog.table_location(spark, table)
    assert all(location.rstrip("/").split(":")[-1] in f for f in files)
    same_order = out.select(*many.columns)
    assert same_order.exceptAll(many).isEmpty() and many.exceptAll(same_order).isEmpty()


def test_creating_an_existing_table_fails_and_keeps_it(spark, small):
    ws = open_workspace(spark, "create_twice")
    book = read_table(spark, small, "order_book")
    table = catalog.store(ws, "book", book)
    with pytest.raises(ValueError):
        catalog.store(ws, "book", book.limit(1))
    with pytest.raises(Exception):
        spark.sql(f"CREATE TABLE {table} USING parquet AS SELECT 1 AS x")
    assert spark.table(table).count() == book.count()


def test_bucket_slots_keep_buckets_and_spread_hot_keys(spark):
    # made-up rows: one key holds a third of them
    rows = [(7, i) for i in range(600)] + [(k, k) for k in range(1200)]
    df = spark.createDataFrame(rows, "key bigint, v bigint")
    laid = layout.bucket_slots(df, "key", buckets=4, files_per_bucket=3)
    per_task = laid.select(
        F.spark_partition_id().alias("p"), F.pmod(F.hash("key"), F.lit(4)).alias("b"), "key"
    )
    buckets_per_task = per_task.groupBy("p").agg(F.count_distinct("b").alias("nb")).collect()
    assert max(r["nb"] for r in buckets_per_task) <= 3
    hot_tasks = per_task.where("key = 7").select("p").distinct().count()
    assert hot_tasks > 1
    assert laid.count() == len(rows)


def test_bucketed_copy_spreads_files_when_large(spark, medium):
    lines = read_table(spark, medium, "order_lines")
    ws = open_workspace(spark, "bucket_files")
    out = layout.bucketed_copy(spark, lines, ws.table("lines"), "ORDERNUMBER", 4, target_file_bytes=100_000)
    files = out.select("_metadata.file_path").distinct().count()
    assert files > 4
    assert out.count() == lines.count()


def test_violation_reports_and_refusal(spark):
    from tallyhouse.operators import constraints

    # made-up extract rows with a NULL and an over-long value
    df = spark.createDataFrame([("abc", None), ("abcdef", 1)], "name string, qty bigint")
    nulls = {r["column_name"]: r["null_rows"] for r in constraints.null_counts(df, ["name", "qty"]).collect()}
    assert nulls == {"name": 0, "qty": 1}
    lengths = constraints.over_length_counts(df, {"name": 4})
    assert [tuple(r) for r in lengths.collect()] == [("name", 4, 1)]
    with pytest.raises(constraints.ConstraintViolation, match="name=1"):
        constraints.require_no_violations(lengths, "over_limit_rows", "values too long")
    constraints.require_no_violations(constraints.null_counts(df, ["name"]), "null_rows", "required values missing")


def test_file_inventory_decodes_folder_names(spark):
    from tallyhouse.sources import files

    ws = open_workspace(spark, "inventory_names")
    # made-up partition values with characters that folder names escape
    rows = [(1, "a+b"), (2, "x/y"), (3, "50%"), (4, " Male "), (5, None)]
    df = spark.createDataFrame(rows, "id bigint, g string")
    files.write_csv(df, ws.path("out"), partition_by=["g"])
    got = {r[0] for r in files.file_inventory(spark, ws.path("out"), "g").select("partition_value").collect()}
    assert got == {"a+b", "x/y", "50%", " Male ", None}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_feed_exports_read_back_whole(spark, data_root, folder_name):
    from tallyhouse.sources import files

    folder = f"{data_root}/{folder_name}"
    feed = read_table(spark, folder, "order_feed")
    paths = storage.write_exports(spark, folder, open_workspace(spark, "exports_test"))
    for back in (files.read_csv(spark, paths["feed_csv"], feed.schema), spark.read.parquet(paths["feed_parquet"])):
        assert back.exceptAll(feed).isEmpty() and feed.exceptAll(back).isEmpty()
