"""Daily sales kept up to date from the streamed order feed.

The feed delivers an order again now and then, and not always in the order
of arrival.  Only an order's first delivery counts, so a delivery that
turns out to be earlier than the one counted so far moves the order: its
old day is reduced and its new day raised.

Each micro-batch writes two small results under its batch number and
replaces them if it is replayed:

* ``firsts``: the orders whose first known delivery this batch brought, with
  the day and amount that they replace;
* ``totals``: the totals of all days after the batch.

A batch reads what earlier batches wrote and nothing of its own, so the
totals depend neither on how the stream is divided nor on stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.dimensions import checked_side
from tallyhouse.session import open_workspace
from tallyhouse.streaming.feed import table_stream

_FIRSTS = (
    "Orderid bigint, arrived_at timestamp_ntz, batch_id bigint, order_day date, total double, "
    "old_day date, old_total double, epoch bigint"
)
_TOTALS = "order_day date, orders bigint, total_sales double, epoch bigint"


class DailySales:
    """Totals per order day, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        for name, schema in (("firsts", _FIRSTS), ("totals", _TOTALS)):
            spark.createDataFrame([], schema).drop("epoch").write.mode("ignore").parquet(f"{root}/{name}")

    def _stored(self, name: str, schema: str, before: int | None) -> DataFrame:
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}").where("epoch IS NOT NULL")
        return rows if before is None else rows.where(F.col("epoch") < before)

    def totals(self, before: int | None = None) -> DataFrame:
        """``order_day``, ``orders`` and ``total_sales`` after the latest batch (of those numbered below ``before``)."""
        rows = self._stored("totals", _TOTALS, before)
        latest = rows.agg(F.max("epoch")).first()[0]
        return rows.where(F.col("epoch") == F.lit(latest)).drop("epoch")

    def add(self, deliveries: DataFrame, epoch: int) -> None:
        """Count the deliveries of batch ``epoch``; doing so again has no further effect."""
        place = F.struct("arrived_at", "batch_id")
        order = F.struct(F.to_date("OrderDate").alias("order_day"), F.col("SalesTotal").cast("double").alias("total"))
        new = deliveries.groupBy("Orderid").agg(F.min(place).alias("place"), F.min_by(order, place).alias("order"))
        counted = self._stored("firsts", _FIRSTS, epoch).join(checked_side(new.select("Orderid")), "Orderid", "left_semi")
        old = counted.groupBy("Orderid").agg(
            F.min(place).alias("old_place"), F.min_by(F.struct("order_day", "total"), place).alias("old")
        )
        earlier = new.join(old, "Orderid", "left").where("old_place IS NULL OR place < old_place")
        path = f"{self.root}/firsts/epoch={epoch}"
        earlier.select(
            "Orderid", "place.*", "order.*", F.col("old.order_day").alias("old_day"), F.col("old.total").alias("old_total")
        ).write.mode("overwrite").parquet(path)

        moved = self.spark.read.schema(_FIRSTS).parquet(path)
        changes = (
            self.totals(before=epoch)
            .union(moved.select("order_day", F.lit(1), "total"))
            .union(moved.where("old_day IS NOT NULL").select("old_day", F.lit(-1), -F.col("old_total")))
        )
        after = changes.groupBy("order_day").agg(F.sum("orders").alias("orders"), F.sum("total_sales").alias("total_sales"))
        # One file appears at once, so a reader sees all days of a batch or none.
        after.where("orders > 0").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/totals/epoch={epoch}")


def follow(stream: DataFrame, sales: DailySales, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``sales`` up to date with ``stream``, continuing where ``checkpoint`` stands."""
    writer = stream.writeStream.foreachBatch(sales.add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


DAILY_SALES_SQL = """
SELECT CAST(OrderDate AS DATE) AS order_day, COUNT(*) AS orders, SUM(CAST(SalesTotal AS DOUBLE)) AS total_sales
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY Orderid ORDER BY arrived_at, batch_id) AS delivery FROM order_feed)
WHERE delivery = 1
GROUP BY 1
"""


def feed_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and sales per order day from the streamed feed, each order counted once, by its first delivery."""
    ws = open_workspace(spark, "daily_sales")
    sales = DailySales(spark, ws.path("sales"))
    follow(table_stream(spark, folder, "order_feed"), sales, ws.path("checkpoint")).awaitTermination()
    return sales.totals()
