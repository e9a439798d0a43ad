"""Column profiles: summary statistics and equal-depth histograms.

The histogram needs, for each distinct value, the number of rows with a
value at most it -- a running total in value order.  A global running
total is usually written as an unpartitioned window, which runs in a
single task.  :func:`running_totals` computes it in parallel instead:
values are cut into contiguous ranges at approximate quantiles (at most a
few hundred boundary values, brought back as a literal), each range is
totalled in its own task, and the per-range offsets (one row per range, a
bounded table) are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import materialise

RANGES = 256


def column_statistics(df: DataFrame, column: str) -> DataFrame:
    """One row: rows, NULLs, distinct non-NULL values, min, max and mean of ``column``."""
    c = F.col(column)
    return df.agg(
        F.lit(column).alias("column_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(c.isNull()).alias("null_count"),
        F.count_distinct(c).alias("distinct_count"),
        F.min(c).cast("double").alias("min_value"),
        F.max(c).cast("double").alias("max_value"),
        F.avg(c).cast("double").alias("avg_value"),
    )


def _fractions(ranges: int) -> list[float]:
    return [i / ranges for i in range(1, ranges)]


def _literal_array(values: list, df: DataFrame, column: str) -> Column:
    if not values:
        return F.array().cast(f"array<{df.schema[column].dataType.simpleString()}>")
    return F.array(*[F.lit(v) for v in values])


def range_bounds(counts: DataFrame, value: str, ranges: int = RANGES) -> Column:
    """Approximate quantiles of ``value`` cutting it into ``ranges`` ranges, as a literal array.

    At most ``ranges - 1`` values come back to the driver: a small aggregate.
    """
    bounds = counts.agg(F.percentile_approx(value, _fractions(ranges), 10_000)).first()[0] or []
    return _literal_array(bounds, counts, value)


def running_totals(
    counts: DataFrame, value: str, weight: str, ranges: int = RANGES, bounds: Column | None = None
) -> DataFrame:
    """``counts`` with ``upto``: the sum of ``weight`` over all rows with ``value`` at most this one.

    ``value`` must be unique in ``counts`` (one row per distinct value).
    ``bounds`` are range boundaries from :func:`range_bounds`, computed
    here when not given.
    """
    boundary = range_bounds(counts, value, ranges) if bounds is None else bounds
    placed = counts.withColumn("_th_range", F.size(F.filter(boundary, lambda x: x < F.col(value))))
    within = Window.partitionBy("_th_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("_th_local", F.sum(weight).over(within))
    totals = placed.groupBy("_th_range").agg(F.sum(weight).alias("_th_total"))
    before = Window.orderBy("_th_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_th_range", F.coalesce(F.sum("_th_total").over(before), F.lit(0)).alias("_th_offset"))
    return (
        placed.join(F.broadcast(offsets), "_th_range")
        .withColumn("upto", F.col("_th_offset") + F.col("_th_local"))
        .drop("_th_range", "_th_local", "_th_offset")
    )


def equal_depth_histogram(df: DataFrame, column: str, buckets: int = 200) -> DataFrame:
    """Equal-depth histogram of the non-NULL values of ``column``.

    With ``N`` non-NULL values, value ``v`` goes to bucket ``ceil(buckets *
    c(v) / N)`` where ``c(v)`` counts rows with a value at most ``v``.  A
    value is never split across buckets.  One row per non-empty bucket:
    ``bucket, low, high, rows, eq_rows, distinct_values``.
    """
    c = F.col(column)
    # One row per distinct value, materialised once; the bounds, the total and
    # the running totals all read it.
    counts = materialise(df.where(c.isNotNull()).groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("n")))
    summary = counts.agg(
        F.sum("n").alias("total"), F.percentile_approx("v", _fractions(RANGES), 10_000).alias("b")
    ).first()
    total = summary["total"] or 0
    ranked = running_totals(counts, "v", "n", bounds=_literal_array(summary["b"] or [], counts, "v"))
    ranked = ranked.withColumn("bucket", F.ceil(F.lit(buckets) * F.col("upto") / F.lit(max(total, 1))).cast("int"))
    return ranked.groupBy("bucket").agg(
        F.min("v").cast("double").alias("low"),
        F.max("v").cast("double").alias("high"),
        F.sum("n").cast("bigint").alias("rows"),
        F.max_by("n", "v").cast("bigint").alias("eq_rows"),
        F.count(F.lit(1)).alias("distinct_values"),
    )
