"""Order book loads, row changes, merges and generated keys."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import catalog, changes
from tallyhouse.operators.keys import with_dense_keys
from tallyhouse.plans import book
from tallyhouse.session import is_directory, open_workspace
from tests.compare import assert_same_rows, duck, rows_of

CASES = [
    (book.total_book_price, book.TOTAL_BOOK_PRICE_SQL),
    (book.first_stage_rows, book.FIRST_STAGE_ROWS_SQL),
    (book.changed_stage_rows, book.CHANGED_STAGE_ROWS_SQL),
    (book.insert_stage_into_book, book.BOOK_PLUS_STAGE_SQL),
    (book.add_column_to_book, book.ADD_COLUMN_TO_BOOK_SQL),
    (book.create_table_as_select, book.CREATE_TABLE_AS_SELECT_SQL),
    (book.recreate_order_table, book.STAGE_AS_BOOK_SQL),
    (book.spread_stage_evenly, book.STAGE_ROWS_SQL),
    (book.scd1_update, book.SCD1_UPDATE_SQL),
    (book.scd2_insert, book.SCD2_INSERT_SQL),
    (book.merge_upsert, book.MERGE_UPSERT_SQL),
    (book.enforce_unique, book.DUPLICATE_ORDER_NUMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    assert_same_rows(job(spark, folder), duck(folder, sql))


@pytest.fixture
def worked(spark):
    target = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k bigint, v bigint")
    source = spark.createDataFrame([(1, 11), (2, None), (4, 40)], "k bigint, v bigint")
    return target, source


def _pairs(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: (t[0], -1 if t[1] is None else t[1]))


def test_scd1_worked_example(worked):
    target, source = worked
    out = changes.scd1_update(target, source, "k", "k", {"v": "v"})
    assert _pairs(out) == [(1, 11), (2, None), (3, 30)]


def test_scd2_worked_example(worked):
    target, source = worked
    new = changes.scd2_new_rows(target, source, "k", "k", "v", "v", {"k": "k", "v": "v"})
    assert _pairs(target.unionByName(new)) == [(1, 10), (1, 11), (2, 20), (3, 30)]


def test_merge_worked_example_and_idempotence(worked):
    target, source = worked
    once = changes.merge_upsert(target, source, "k", "k", {"k": "k", "v": "v"})
    assert _pairs(once) == [(1, 11), (2, None), (3, 30), (4, 40)]
    twice = changes.merge_upsert(once, source, "k", "k", {"k": "k", "v": "v"})
    assert _pairs(twice) == _pairs(once)


def test_merge_rejects_conflicting_source_rows(spark, worked):
    target, _ = worked
    source = spark.createDataFrame([(1, 11), (1, 12)], "k bigint, v bigint")
    with pytest.raises(Exception, match="several different source rows"):
        changes.merge_upsert(target, source, "k", "k", {"k": "k", "v": "v"}).collect()


def test_delete_keeps_rows_with_unknown_predicate(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "k bigint")
    assert sorted(r[0] or 0 for r in changes.delete_where(df, F.col("k") == 1).collect()) == [0, 3]


def test_identity_on_insert_keys_follow_book(spark, small):
    out = book.identity_on_insert(spark, small)
    top = book.order_book(spark, small).agg(F.max("surkey")).first()[0]
    n = book.order_stage(spark, small).count()
    new = out.where(F.col("surkey") > top)
    assert sorted(r[0] for r in new.select("surkey").collect()) == list(range(top + 1, top + n + 1))
    assert rows_of(new.drop("surkey")) == rows_of(
        book.stage_as_book(book.order_stage(spark, small)).drop("surkey")
    )
    assert out.count() == book.order_book(spark, small).count() + n


def test_identity_backfill_seed_and_step(spark, small):
    out = book.identity_backfill(spark, small, seed=100, step=5)
    n = book.order_stage(spark, small).count()
    assert sorted(r[0] for r in out.select("Surrogatekey").collect()) == [100 + 5 * i for i in range(n)]


def test_dense_keys_ignore_partitioning_and_spread_hot_rows(spark):
    # a row repeated many times next to distinct rows
    rows = [("hot", 1)] * 2500 + [(f"r{i}", i) for i in range(300)]
    a = spark.createDataFrame(rows, "name string, v bigint").repartition(7)
    b = spark.createDataFrame(rows, "name string, v bigint").repartition(3)
    ka = with_dense_keys(a, "key", start=10, chunk_rows=100)
    kb = with_dense_keys(b, "key", start=10, chunk_rows=100)
    assert sorted(r[0] for r in ka.select("key").collect()) == list(range(10, 10 + len(rows)))
    assert rows_of(ka) == rows_of(kb)


def test_merge_with_audit_time(spark, small):
    clock = datetime.datetime(2030, 1, 2, 3, 4, 5)
    out = book.merge_with_audit_time(spark, small, clock=clock)
    b, s = book.order_book(spark, small), book.order_stage(spark, small)
    matched = b.join(s.select(F.col("ORDERNUMBER").alias("ordernum")).distinct(), "ordernum")
    assert out.where(F.col("updated_at") == F.lit(clock)).count() == matched.count()
    top = b.agg(F.max("surkey")).first()[0]
    inserted = out.where(F.col("surkey") > top)
    new_orders = s.select("ORDERNUMBER").distinct().join(
        b.select(F.col("ordernum").alias("ORDERNUMBER")), "ORDERNUMBER", "left_anti"
    )
    assert inserted.count() == new_orders.count()
    assert inserted.where(F.col("updated_at").isNotNull()).count() == 0
    assert out.select("surkey").distinct().count() == out.count()


def test_unique_by_key_detects_conflicts_with_nulls(spark):
    # made-up source rows: copies agree, a NULL against a value conflicts
    agree = spark.createDataFrame([(1, 10, "a"), (1, 10, "a"), (2, None, None), (2, None, None)],
                                  "k bigint, v bigint, s string")
    assert sorted(tuple(r) for r in changes.unique_by_key(agree, "k").collect()) == [(1, 10, "a"), (2, None, None)]
    mixed = spark.createDataFrame([(1, None), (1, 5)], "k bigint, v bigint")
    with pytest.raises(Exception, match="several different source rows"):
        changes.unique_by_key(mixed, "k").collect()


def test_recreated_table_loses_its_data(spark):
    ws = open_workspace(spark, "recreate")
    table = ws.table("numbers")
    spark.range(100).write.saveAsTable(table)
    files = spark.table(table).inputFiles()
    assert files and all(spark.read.parquet(f).count() for f in files)
    catalog.recreate_table(spark, table)
    assert spark.table(table).dtypes == [("id", "bigint")] and spark.table(table).isEmpty()
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    assert not any(hadoop(f).getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop(f)) for f in files)

    outside = catalog.store(ws, "outside", spark.range(3))
    with pytest.raises(ValueError, match="not managed"):
        catalog.recreate_table(spark, outside)
    assert spark.table(outside).count() == 3 and is_directory(spark, catalog.table_location(spark, outside))


@pytest.mark.parametrize("files", [1, 7])
def test_stage_is_spread_evenly(spark, medium, files):
    stored = book.spread_stage_evenly(spark, medium, files)
    rows = [r[1] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert len(rows) == files and max(rows) - min(rows) <= max(10, sum(rows) / files / 10)
