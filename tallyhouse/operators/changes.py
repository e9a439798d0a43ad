"""Row changes: DELETE, UPDATE, type 1 and type 2 dimension changes, MERGE.

The frame-level functions take DataFrames and return the changed rows;
the table-level ones apply them to a stored table through
:func:`tallyhouse.operators.catalog.replace_rows` (rewrites) or
:func:`~tallyhouse.operators.catalog.append` (appends).

Semantics follow SQL:

* a predicate that is NULL neither deletes nor updates a row;
* assignments all see the old values of the row;
* a match between target and source is detected with a marker column,
  never by testing source values for NULL, so a NULL in the source does
  overwrite;
* NULL keys never match;
* a target row matched by several *different* source rows is an error
  (raised while the job runs, so the stored table stays unchanged);
  exact copies in the source count once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import catalog
from tallyhouse.operators.dimensions import checked_side

_MATCHED = "_th_matched"


def _is_true(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true (NULL keeps the row)."""
    return df.where(~_is_true(predicate))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``predicate`` is true, in one projection."""
    hit = _is_true(predicate)
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_and_update(
    spark: SparkSession,
    table: str,
    delete_when: Column,
    update_when: Column,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Apply a DELETE and then an UPDATE to a stored table in one rewrite."""
    rows = update_where(delete_where(spark.table(table), delete_when), update_when, assignments)
    return catalog.replace_rows(spark, table, rows)


def unique_by_key(source: DataFrame, key: str) -> DataFrame:
    """``source`` with one row per key; fails at run time on conflicting rows per key.

    Exact copies count once.  One aggregation keeps, per key and column, the
    smallest and largest value and the number of NULLs: the rows of a key
    agree exactly when every column has one value (or is NULL in all of
    them).  These aggregates combine on the map side, so a key with many
    copies is reduced before the shuffle, and for fixed-width columns Spark
    runs them as a hash aggregation.  NULL keys are dropped because they can
    never match.
    """
    others = [c for c in source.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("_th_n")]
    for i, c in enumerate(others):
        aggs += [
            F.min(c).alias(f"_th_lo{i}"),
            F.max(c).alias(f"_th_hi{i}"),
            F.count_if(F.col(c).isNull()).alias(f"_th_nulls{i}"),
        ]
    grouped = source.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    conflict = F.lit(False)
    for i in range(len(others)):
        nulls = F.col(f"_th_nulls{i}")
        conflict = conflict | (F.col(f"_th_lo{i}") != F.col(f"_th_hi{i}")) | (
            (nulls > 0) & (nulls < F.col("_th_n"))
        )
    guard = F.when(
        conflict,
        F.raise_error(F.concat(F.lit("several different source rows for key "), F.col(key).cast("string"))),
    )
    return grouped.select(key, *[F.coalesce(guard, F.col(f"_th_lo{i}")).alias(c) for i, c in enumerate(others)])


def changed_rows(
    target: DataFrame,
    source: DataFrame,
    target_key: str,
    source_key: str,
    target_value: str,
    source_value: str,
) -> DataFrame:
    """Pairs of target and source rows with equal keys and different, non-NULL values.

    A NULL on either side is never a change (``<>`` with NULL is unknown).
    """
    t, s = target.alias("t"), checked_side(source).alias("s")
    cond = (F.col(f"t.{target_key}") == F.col(f"s.{source_key}")) & (
        F.col(f"t.{target_value}") != F.col(f"s.{source_value}")
    )
    return t.join(s, cond, "inner")


def scd1_update(
    target: DataFrame,
    source: DataFrame,
    target_key: str,
    source_key: str,
    assignments: Mapping[str, str],
) -> DataFrame:
    """Type 1 change: overwrite ``assignments`` (target column -> source column) on matches.

    Every target row is kept, unmatched source rows are ignored, and a NULL
    in a matched source row overwrites.
    """
    src = unique_by_key(source.select(source_key, *set(assignments.values())), source_key)
    src = checked_side(src.withColumnRenamed(source_key, "_th_key").withColumn(_MATCHED, F.lit(True)))
    joined = target.join(src, target[target_key] == src["_th_key"], "left")
    hit = F.col(_MATCHED).isNotNull()
    return joined.select(
        *[
            F.when(hit, src[assignments[c]]).otherwise(target[c]).alias(c) if c in assignments else target[c]
            for c in target.columns
        ]
    )


def scd2_new_rows(
    target: DataFrame,
    source: DataFrame,
    target_key: str,
    source_key: str,
    target_value: str,
    source_value: str,
    mapping: Mapping[str, str],
) -> DataFrame:
    """Type 2 change in its plain form: one new row per changed pair.

    ``mapping`` maps each target column to the source column that fills
    it.  No validity dates or current flags are kept; new keys are not
    inserted.
    """
    pairs = changed_rows(target, source, target_key, source_key, target_value, source_value)
    return pairs.select(*[F.col(f"s.{mapping[c]}").alias(c) for c in target.columns])


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    target_key: str,
    source_key: str,
    mapping: Mapping[str, str],
) -> DataFrame:
    """MERGE: update matched target rows, insert unmatched source rows, keep the rest.

    ``mapping`` maps every target column to a source column.  Matched and
    kept rows come from a left join of the target to the source, inserts
    from an anti join of the source to the target.  The source's shuffle is
    shared by both joins (Spark reuses the exchange), the anti join shuffles
    only the target's key column, and unlike a full outer join both joins
    let adaptive execution split a skewed key.  Merging the same source
    again changes nothing.
    """
    src = unique_by_key(source.select(*set(mapping.values()) | {source_key}), source_key)
    src = src.select(*[F.col(s).alias(f"_th_s_{t}") for t, s in mapping.items()], F.lit(True).alias(_MATCHED))
    src = checked_side(src)
    key = f"_th_s_{target_key}"
    joined = target.join(src, target[target_key] == src[key], "left")
    hit = F.col(_MATCHED).isNotNull()
    kept = joined.select(
        *[F.when(hit, F.col(f"_th_s_{c}")).otherwise(target[c]).alias(c) for c in target.columns]
    )
    new = src.join(target, src[key] == target[target_key], "left_anti").select(
        *[F.col(f"_th_s_{c}").alias(c) for c in target.columns]
    )
    # A NULL key matches nothing, so its source rows are inserted as they are.
    unkeyed = source.where(F.col(source_key).isNull()).select(*[F.col(mapping[c]).alias(c) for c in target.columns])
    return kept.unionByName(new).unionByName(unkeyed)


def merge_versions(
    target: DataFrame, source: DataFrame, key: str, tracked: str, current: str
) -> tuple[DataFrame, DataFrame]:
    """MERGE that keeps what ``tracked`` was: the target's rows after it, and the rows to add.

    ``source`` has ``key``, ``tracked`` and other columns of ``target``.
    Only target rows with ``current`` true are matched.  If the source has
    another value of ``tracked``, the row stays as it is but is not current
    any more, and the source row is added.  Else the source's values
    overwrite the row's, except that a missing ``tracked`` value leaves the
    known one.  Source rows without a match are added; added rows are
    current.  Merging the same source again changes and adds nothing.
    """
    src = unique_by_key(source, key)
    values = {c: F.col(f"_th_s_{c}") for c in source.columns}
    src = checked_side(src.select(*[F.col(c).alias(f"_th_s_{c}") for c in values], F.lit(True).alias(_MATCHED)))
    matches = (F.col(key) == values[key]) & F.col(current)
    changed = _is_true(F.col(tracked) != values[tracked])

    overwritten = F.col(_MATCHED).isNotNull() & ~changed
    after = {c: F.when(overwritten, values[c]).otherwise(F.col(c)) for c in values}
    after |= {tracked: F.when(overwritten, F.coalesce(values[tracked], tracked)).otherwise(F.col(tracked))}
    after |= {current: F.col(current) & ~changed}
    kept = target.join(src, matches, "left").select(*[after.get(c, F.col(c)).alias(c) for c in target.columns])

    known = target.where(current).select(key, tracked, current)
    added = src.join(known, matches, "left").where(F.col(key).isNull() | changed)
    return kept, added.select(*[value.alias(c) for c, value in values.items()], F.lit(True).alias(current)).distinct()
