"""The previous or next row within a group, without putting a whole group in one task.

``lag`` and ``lead`` over a window partitioned by a key place every row of
one key in one task.  Here the rows of a key are cut into chunks (by a
monotonic chunk expression of the ordering column); the neighbour is
found inside the chunk with a window over ``(key, chunk)``, and for the
first (or last) row of a chunk it is taken from a per-chunk summary, one
row per non-empty chunk, carried across chunks with a window over
``(key)`` on those summaries only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame,
    key: str,
    order: str,
    chunk: Column,
    values: Sequence[str],
    alias: str,
    direction: str = "previous",
) -> DataFrame:
    """Add struct column ``alias`` holding ``values`` of the previous (or next) row of the same key.

    Rows are ordered by ``order`` within ``key``; ``order`` must be unique
    within a key, and ``chunk`` must not decrease as ``order`` increases.
    The first (last) row of a key gets NULL.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    forward = direction == "previous"
    payload = F.struct(*[F.col(v) for v in values])
    # Dealt once for both the windows and the summaries, and before the payload repeats columns.
    chunked = df.withColumn("_th_chunk", chunk).repartition(key, "_th_chunk").withColumn("_th_payload", payload)

    inside = Window.partitionBy(key, "_th_chunk").orderBy(order)
    near = F.lag("_th_payload", 1) if forward else F.lead("_th_payload", 1)
    local = chunked.withColumn("_th_near", near.over(inside))

    edge = F.max_by("_th_payload", F.col(order)) if forward else F.min_by("_th_payload", F.col(order))
    per_chunk = chunked.groupBy(key, "_th_chunk").agg(edge.alias("_th_edge"))
    across = Window.partitionBy(key).orderBy("_th_chunk")
    step = F.lag("_th_edge", 1) if forward else F.lead("_th_edge", 1)
    carried = per_chunk.select(key, "_th_chunk", step.over(across).alias("_th_carried"))

    joined = local.join(carried, [key, "_th_chunk"])
    return joined.withColumn(alias, F.coalesce(F.col("_th_near"), F.col("_th_carried"))).drop(
        "_th_chunk", "_th_payload", "_th_near", "_th_carried"
    )


def as_of_join(left: DataFrame, right: DataFrame, key: str, times: tuple[str, str], values: Sequence[str], alias: str) -> DataFrame:
    """``left`` with struct column ``alias``: ``values`` of the latest row of ``right`` with its key and no later time.

    ``times`` names the time column of either side.  Rows without such a
    match, and rows with a NULL key, get NULL.  Both sides are merged and
    read in order of time within ``(key, month)``; what earlier months leave
    behind comes from a summary, so a key with very many rows is spread over
    tasks and no row meets more than one match.
    """
    payload = F.struct(*[F.col(v) for v in values]).alias("_th_found")
    row = F.struct(*[F.col(c) for c in left.columns]).alias("_th_row")
    asking = left.select(F.col(key).alias("_th_key"), F.col(times[0]).alias("_th_time"), row)
    told = right.where(F.col(key).isNotNull()).select(F.col(key).alias("_th_key"), F.col(times[1]).alias("_th_time"), payload)
    # Rows without a key find nothing; they are spread instead of sharing a task.
    nowhere = asking.where("_th_key IS NULL")
    both = asking.where("_th_key IS NOT NULL").unionByName(told, allowMissingColumns=True)
    both = both.withColumn("_th_chunk", day_chunk("_th_time"))

    # At equal times the told row comes first, as NULL sorts before the asking row's struct.
    so_far = Window.partitionBy("_th_key", "_th_chunk").orderBy("_th_time", F.col("_th_row").isNotNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    local = both.withColumn("_th_local", F.last("_th_found", ignorenulls=True).over(so_far)).where("_th_row IS NOT NULL")

    told_at = F.when(F.col("_th_found").isNotNull(), F.col("_th_time"))
    per_chunk = both.groupBy("_th_key", "_th_chunk").agg(F.max_by("_th_found", told_at).alias("_th_edge"))
    earlier = Window.partitionBy("_th_key").orderBy("_th_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select("_th_key", "_th_chunk", F.last("_th_edge", ignorenulls=True).over(earlier).alias("_th_before"))
    found = local.join(carried, ["_th_key", "_th_chunk"]).select(
        "_th_row.*", F.coalesce("_th_local", "_th_before").alias(alias)
    )
    return found.unionByName(nowhere.select("_th_row.*"), allowMissingColumns=True)


def day_chunk(ts: str, days: int = 30) -> Column:
    """A chunk number of ``days`` calendar days for a date or timestamp (zone independent)."""
    return F.floor(F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date")) / F.lit(days))
