"""Loading staged orders into the order book.

``order_book`` is the warehouse table (``ordernum, quan, price, surkey``)
and ``order_stage`` the incoming extract (``ORDERNUMBER,
QUANTITYORDERED, PRICEEACH, Surrogatekey``).  The jobs change the book
the way a warehouse load does: plain appends by position, appends with
generated identity keys, type 1 overwrites, type 2 appends of changed rows,
a MERGE on the surrogate key and a MERGE on the order number that stamps
updated rows.  Jobs that only rewrite the book declare it as a stored table
over its files (no copy; the rewrite goes to the job's workspace); jobs
that append to it first copy it into their workspace.  Each returns the
stored table as read afterwards.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import catalog, changes, constraints, layout
from tallyhouse.operators.dimensions import checked_side
from tallyhouse.operators.keys import next_key, with_dense_keys
from tallyhouse.session import open_workspace, read_table, table_path

BOOK_COLUMNS = ["ordernum", "quan", "price", "surkey"]
# Stage column that fills each book column.
STAGE_TO_BOOK = {
    "ordernum": "ORDERNUMBER",
    "quan": "QUANTITYORDERED",
    "price": "PRICEEACH",
    "surkey": "Surrogatekey",
}


def order_book(spark: SparkSession, folder: str) -> DataFrame:
    """The order book table of ``folder``."""
    return read_table(spark, folder, "order_book")


def order_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The staged orders table of ``folder``."""
    return read_table(spark, folder, "order_stage")


def stage_as_book(stage: DataFrame) -> DataFrame:
    """Stage rows renamed to the book's columns, in the book's order."""
    return stage.select(*[F.col(s).alias(b) for b, s in STAGE_TO_BOOK.items()])


def _stored_book(spark: SparkSession, folder: str, job: str) -> str:
    """The order book copied into a job's workspace, for jobs that append to it."""
    ws = open_workspace(spark, job)
    return catalog.store(ws, "order_book", order_book(spark, folder))


def _attached_book(spark: SparkSession, folder: str, job: str) -> str:
    """The order book declared over its files, for jobs that only rewrite it."""
    ws = open_workspace(spark, job)
    return catalog.attach(ws, "order_book", table_path(folder, "order_book"), order_book(spark, folder).schema)


TOTAL_BOOK_PRICE_SQL = "SELECT SUM(price) AS totalPrice FROM order_book"


def total_book_price(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the order book's unit prices (NULL prices ignored; NULL when none is present)."""
    return order_book(spark, folder).agg(F.sum("price").alias("totalPrice"))


FIRST_STAGE_ROWS_SQL = "SELECT * FROM order_stage ORDER BY Surrogatekey LIMIT 5"


def first_stage_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` staged rows with the smallest surrogate keys (a top-k, not a full sort)."""
    return order_stage(spark, folder).orderBy("Surrogatekey").limit(n)


CHANGED_STAGE_ROWS_SQL = """
SELECT b.surkey, b.ordernum, b.quan AS old_quan, s.QUANTITYORDERED AS new_quan, s.PRICEEACH AS new_price
FROM order_book b JOIN order_stage s ON b.surkey = s.Surrogatekey AND b.quan <> s.QUANTITYORDERED
"""


def changed_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose quantity differs from the book row with the same surrogate key."""
    pairs = changes.changed_rows(
        order_book(spark, folder), order_stage(spark, folder), "surkey", "Surrogatekey", "quan", "QUANTITYORDERED"
    )
    return pairs.select(
        F.col("t.surkey"),
        F.col("t.ordernum"),
        F.col("t.quan").alias("old_quan"),
        F.col("s.QUANTITYORDERED").alias("new_quan"),
        F.col("s.PRICEEACH").alias("new_price"),
    )


BOOK_PLUS_STAGE_SQL = """
SELECT ordernum, quan, price, surkey FROM order_book
UNION ALL
SELECT ORDERNUMBER, QUANTITYORDERED, PRICEEACH, Surrogatekey FROM order_stage
"""


def insert_stage_into_book(spark: SparkSession, folder: str) -> DataFrame:
    """Append every staged row to the stored book by position; nothing is matched."""
    table = _stored_book(spark, folder, "insert_stage")
    return catalog.append(spark, table, order_stage(spark, folder))


def identity_on_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Append staged orders with new surrogate keys ``M+1 .. M+n`` above the book's largest.

    The staged key values are ignored.  Keys are assigned by
    :func:`~tallyhouse.operators.keys.with_dense_keys`, so they do not depend
    on how the data is partitioned.
    """
    table = _stored_book(spark, folder, "identity_insert")
    start = next_key(spark.table(table), "surkey")
    fresh = stage_as_book(order_stage(spark, folder)).drop("surkey")
    keyed = with_dense_keys(fresh, "surkey", start=start)
    return catalog.append(spark, table, keyed.select(*BOOK_COLUMNS))


def identity_backfill(spark: SparkSession, folder: str, seed: int = 1, step: int = 1) -> DataFrame:
    """Add an identity column ``Surrogatekey`` (seed, step) to a filled stage table.

    The stage is stored with its three value columns, the key column is
    added to the table, and the table is rewritten with keys ``seed,
    seed+step, ..., seed+(n-1)*step``.
    """
    ws = open_workspace(spark, "identity_backfill")
    values = order_stage(spark, folder).select("ORDERNUMBER", "QUANTITYORDERED", "PRICEEACH")
    table = catalog.attach(ws, "stage_orders", table_path(folder, "order_stage"), values.schema)
    catalog.add_column(spark, table, "Surrogatekey", "bigint")
    current = spark.table(table).drop("Surrogatekey")
    return catalog.replace_rows(spark, table, with_dense_keys(current, "Surrogatekey", seed, step))


ADD_COLUMN_TO_BOOK_SQL = """
SELECT ordernum, quan, price, CAST(NULL AS BIGINT) AS surkey FROM order_book
UNION ALL
SELECT ORDERNUMBER, QUANTITYORDERED, PRICEEACH, Surrogatekey FROM order_stage
"""


def add_column_to_book(spark: SparkSession, folder: str) -> DataFrame:
    """Add a nullable key column to a filled table, then append staged rows carrying it."""
    ws = open_workspace(spark, "add_column")
    table = catalog.store(ws, "orders", order_book(spark, folder).select("ordernum", "quan", "price"))
    catalog.add_column(spark, table, "surkey", "bigint")
    return catalog.append(spark, table, order_stage(spark, folder))


CREATE_TABLE_AS_SELECT_SQL = "SELECT ORDERNUMBER, QUANTITYORDERED, PRICEEACH FROM order_stage"


def create_table_as_select(spark: SparkSession, folder: str) -> DataFrame:
    """Create and fill a table from a query in one statement; fails if it exists."""
    ws = open_workspace(spark, "ctas")
    table = ws.table("stage_copy")
    spark.sql(
        f"CREATE TABLE {table} USING parquet AS "
        "SELECT ORDERNUMBER, QUANTITYORDERED, PRICEEACH FROM {stage}",
        stage=order_stage(spark, folder),
    )
    return spark.table(table)


STAGE_AS_BOOK_SQL = """
SELECT ORDERNUMBER AS ordernum, QUANTITYORDERED AS quan, PRICEEACH AS price, Surrogatekey AS surkey FROM order_stage
"""


def recreate_order_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a managed order table, data included, by a new one of the same name that holds the staged orders."""
    table = open_workspace(spark, "recreate_orders").table("orders")
    order_book(spark, folder).write.saveAsTable(table)
    catalog.recreate_table(spark, table)
    return catalog.append(spark, table, stage_as_book(order_stage(spark, folder)).select(*BOOK_COLUMNS))


STAGE_ROWS_SQL = "SELECT * FROM order_stage"


def spread_stage_evenly(spark: SparkSession, folder: str, files: int = 8) -> DataFrame:
    """Store the order stage in ``files`` files of about equal row counts, whatever its values or present files."""
    if files < 1:
        raise ValueError("files must be at least 1")
    ws = open_workspace(spark, "spread_stage")
    stage = order_stage(spark, folder)
    table = catalog.attach(ws, "stage_orders", table_path(folder, "order_stage"), stage.schema)
    return layout.rebalance_table(spark, table, files)


SCD1_UPDATE_SQL = """
SELECT b.ordernum, CASE WHEN s.k IS NOT NULL THEN s.q ELSE b.quan END AS quan, b.price, b.surkey
FROM order_book b
LEFT JOIN (SELECT DISTINCT Surrogatekey AS k, QUANTITYORDERED AS q FROM order_stage) s ON b.surkey = s.k
"""


def scd1_update(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1: overwrite the book's quantity from the staged row with the same key."""
    table = _attached_book(spark, folder, "scd1")
    updated = changes.scd1_update(
        spark.table(table), order_stage(spark, folder), "surkey", "Surrogatekey", {"quan": "QUANTITYORDERED"}
    )
    return catalog.replace_rows(spark, table, updated)


SCD2_INSERT_SQL = """
SELECT ordernum, quan, price, surkey FROM order_book
UNION ALL
SELECT s.ORDERNUMBER, s.QUANTITYORDERED, s.PRICEEACH, s.Surrogatekey
FROM order_book b JOIN order_stage s ON b.surkey = s.Surrogatekey AND b.quan <> s.QUANTITYORDERED
"""


def scd2_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 in its plain form: append a staged row per changed book row; old rows stay."""
    table = _stored_book(spark, folder, "scd2")
    new_rows = changes.scd2_new_rows(
        spark.table(table),
        order_stage(spark, folder),
        "surkey",
        "Surrogatekey",
        "quan",
        "QUANTITYORDERED",
        STAGE_TO_BOOK,
    )
    return catalog.append(spark, table, new_rows)


MERGE_UPSERT_SQL = """
SELECT CASE WHEN s.Surrogatekey IS NOT NULL THEN s.ORDERNUMBER ELSE b.ordernum END AS ordernum,
       CASE WHEN s.Surrogatekey IS NOT NULL THEN s.QUANTITYORDERED ELSE b.quan END AS quan,
       CASE WHEN s.Surrogatekey IS NOT NULL THEN s.PRICEEACH ELSE b.price END AS price,
       b.surkey
FROM order_book b LEFT JOIN (SELECT DISTINCT * FROM order_stage) s ON b.surkey = s.Surrogatekey
UNION ALL
SELECT DISTINCT ORDERNUMBER, QUANTITYORDERED, PRICEEACH, Surrogatekey FROM order_stage
WHERE Surrogatekey NOT IN (SELECT surkey FROM order_book)
"""


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """MERGE the stage into the stored book on the surrogate key and write it back."""
    table = _attached_book(spark, folder, "merge")
    merged = changes.merge_upsert(
        spark.table(table), order_stage(spark, folder), "surkey", "Surrogatekey", STAGE_TO_BOOK
    )
    return catalog.replace_rows(spark, table, merged)


def merge_with_audit_time(
    spark: SparkSession, folder: str, clock: datetime.datetime | None = None
) -> DataFrame:
    """MERGE on the order number, stamping updated rows and keying inserted ones.

    The source is, per order number, the staged row with the greatest
    surrogate key.  Every book row with that order number takes its
    quantity and price (NULLs overwrite) and ``updated_at = clock``; other
    book rows keep ``updated_at`` NULL.  Unmatched source rows are inserted
    with new keys above the book's largest and a NULL ``updated_at``.  The
    book gains the ``updated_at`` column before the merge is written back.
    """
    stamp = clock or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None, microsecond=0)
    table = _attached_book(spark, folder, "merge_audit")
    catalog.add_column(spark, table, "updated_at", "timestamp_ntz")
    book = spark.table(table)

    latest = order_stage(spark, folder).groupBy("ORDERNUMBER").agg(
        F.max_by(F.struct("QUANTITYORDERED", "PRICEEACH"), "Surrogatekey").alias("_th_src")
    )
    source = latest.select(
        F.col("ORDERNUMBER").alias("_th_num"),
        F.col("_th_src.QUANTITYORDERED").alias("_th_quan"),
        F.col("_th_src.PRICEEACH").alias("_th_price"),
        F.lit(True).alias("_th_matched"),
    )
    joined = book.join(checked_side(source), book["ordernum"] == source["_th_num"], "left")
    hit = F.col("_th_matched").isNotNull()
    updated = joined.select(
        "ordernum",
        F.when(hit, F.col("_th_quan")).otherwise(F.col("quan")).alias("quan"),
        F.when(hit, F.col("_th_price")).otherwise(F.col("price")).alias("price"),
        "surkey",
        F.when(hit, F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz")).otherwise(F.col("updated_at")).alias(
            "updated_at"
        ),
    )
    unmatched = source.join(book, source["_th_num"] == book["ordernum"], "left_anti").select(
        F.col("_th_num").alias("ordernum"), F.col("_th_quan").alias("quan"), F.col("_th_price").alias("price")
    )
    inserted = with_dense_keys(unmatched, "surkey", start=next_key(book, "surkey")).withColumn(
        "updated_at", F.lit(None).cast("timestamp_ntz")
    )
    return catalog.replace_rows(spark, table, updated.unionByName(inserted))


DUPLICATE_ORDER_NUMBERS_SQL = """
SELECT ordernum, COUNT(*) AS row_count FROM order_book GROUP BY ordernum HAVING COUNT(*) > 1
"""


def enforce_unique(spark: SparkSession, folder: str, column: str = "ordernum") -> DataFrame:
    """Repeated values of ``column``; the unique declaration is recorded only if there are none."""
    table = _attached_book(spark, folder, "enforce_unique")
    return constraints.declare_unique(spark, table, [column])
