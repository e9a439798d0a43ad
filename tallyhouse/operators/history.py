"""Table history from an edit log: states at versions, changes, restores, expiry.

Small managed tables (``id int, name string``) are described by their write
log.  Every version of a table is one operation: ``CREATE TABLE`` (empty),
``INSERT`` (adds rows), ``UPDATE`` (sets the name of every current row with
an id), ``DELETE`` (removes every current row with an id) or ``RESTORE``
(the state becomes that of an earlier version).  This module answers the
questions a versioned table format answers from its transaction log, as
Spark joins and aggregations over the log:

* the rows of every table at a version (``VERSION AS OF``),
* rows added and removed by each version (``DESCRIBE HISTORY``),
* a restore recorded as a new version (``RESTORE``),
* expiry of old versions behind a retained base (``VACUUM``).

Model
-----
The log is split into *version headers* (one row per table and version)
and *row actions* (``add``, ``set``, ``remove`` with an id and a name).
Because of restores, the versions of a table form a tree: a version's
parent is the previous version, except that a ``RESTORE`` to ``r`` hangs
below ``r``.  A version whose state is stored in full (a base written by
expiry) has no parent.  The state at version ``q`` is therefore given by
the actions on the path from the root to ``q``.  That path is a handful of
version intervals, found by following restore jumps; each round is one
join of a small frontier (one row per requested version still jumping),
so the number of rounds is the longest chain of restores, not the number
of versions.

Given the path, a row inserted at version ``a`` is present at ``q`` when the
last ``remove`` of its id on the path lies before ``a``; its name is the one
given by the last ``set`` of its id, if that lies after ``a`` (the greater
action id wins within a version).  One removal and one renaming for each id
are all that a state needs, however often the id was edited.  Actions are matched to paths by a join on ``(table,
version chunk)`` with a range check, or on ``(table, id)`` when only some
ids are wanted, so no table's log is ever gathered into one task.

Whole states cost the actions on their paths.  The change history avoids
whole states except around restores: inserts are counted from their own
actions, and deletes and updates from one pass over the edits of each id.  Expiry
bounds the length of every path by replacing old versions with a stored
base.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import materialise


TABLE = "table_name"
VERSION = "version"

# Operations of the log and the row action each implies.
ROW_ACTIONS = {"INSERT": "add", "UPDATE": "set", "DELETE": "remove"}
RESTORE = "RESTORE"


@dataclass(frozen=True)
class History:
    """A table history: version headers and row actions.

    ``versions``: table_name, version, committed_at, operation,
    restore_version, stored_state (true when the version's rows are its
    complete state).
    ``rows``: table_name, version, edit_id, action, id, name.
    ``bases``: table_name, base, the oldest version that an expiry left
    readable; None if nothing has expired.
    """

    versions: DataFrame
    rows: DataFrame
    bases: DataFrame | None = None


def from_edit_log(edits: DataFrame) -> History:
    """Split an edit log (one row per edit) into headers and row actions."""
    versions = edits.groupBy(TABLE, VERSION).agg(
        F.max("committed_at").alias("committed_at"),
        F.max("operation").alias("operation"),
        F.max("restore_version").alias("restore_version"),
        F.lit(False).alias("stored_state"),
    )
    action = F.lit(None).cast("string")
    for op, act in ROW_ACTIONS.items():
        action = F.when(F.col("operation") == op, F.lit(act)).otherwise(action)
    rows = edits.where(F.col("operation").isin(*ROW_ACTIONS)).select(
        TABLE, VERSION, "edit_id", action.alias("action"), "id", "name"
    )
    return History(versions, rows)


# Versions per chunk when carrying the latest restore forward (see _segments).
SEGMENT_CHUNK = 4096


def _segments(versions: DataFrame) -> DataFrame:
    """Per version: where its straight run of versions starts, and where that run jumps.

    A run starts at the latest restore or stored state at or before the
    version (version 0 when there is none); a run starting at a restore
    continues below the restored version.

    "Latest reset so far" is a running value per table.  It is computed per
    chunk of ``SEGMENT_CHUNK`` versions, and each chunk then takes the last
    reset of the chunks before it from a per-chunk summary (one row per
    chunk), so a table with a huge number of versions is spread over many
    tasks instead of one.
    """
    reset = F.col("operation").eqNullSafe(F.lit(RESTORE)) | F.col("stored_state")
    marker = F.when(
        reset,
        F.struct(
            F.col(VERSION).alias("at"), F.col("restore_version").alias("to"), F.col("stored_state").alias("stored")
        ),
    )
    chunked = versions.withColumn("_th_chunk", F.floor(F.col(VERSION) / F.lit(SEGMENT_CHUNK))).withColumn(
        "_th_marker", marker
    )
    upto = Window.partitionBy(TABLE, "_th_chunk").orderBy(VERSION).rowsBetween(Window.unboundedPreceding, 0)
    local = chunked.withColumn("_th_local", F.last("_th_marker", ignorenulls=True).over(upto))

    per_chunk = chunked.groupBy(TABLE, "_th_chunk").agg(
        F.max_by("_th_marker", F.when(F.col("_th_marker").isNotNull(), F.col(VERSION))).alias("_th_last")
    )
    earlier = Window.partitionBy(TABLE).orderBy("_th_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(
        TABLE, "_th_chunk", F.last("_th_last", ignorenulls=True).over(earlier).alias("_th_before")
    )
    marked = local.join(carried, [TABLE, "_th_chunk"]).withColumn(
        "_th_reset", F.coalesce(F.col("_th_local"), F.col("_th_before"))
    )
    at, to = F.col("_th_reset.at"), F.col("_th_reset.to")
    # A restore must name an earlier version; otherwise following jumps would not end.
    malformed = F.raise_error(
        F.concat(F.lit("RESTORE at version "), at.cast("string"), F.lit(" of "), F.col(TABLE),
                 F.lit(" does not name an earlier version"))
    )
    jump = F.when(~F.col("_th_reset.stored"), F.when(to.isNotNull() & (to < at), to).otherwise(malformed))
    return marked.select(
        TABLE,
        VERSION,
        F.coalesce(at, F.lit(0).cast("bigint")).alias("lo"),
        jump.alias("jump"),
    )


def path_intervals(history: History, targets: DataFrame) -> DataFrame:
    """``(table_name, q, lo, hi)``: the version intervals whose actions make up the state at ``q``.

    ``targets`` has columns ``table_name`` and ``q``.  Restore jumps are
    followed one round at a time; each round's frontier is checkpointed so
    that the plan does not grow with the number of rounds.
    """
    # One row per version; materialised once so each round joins stored rows.
    seg = materialise(_segments(history.versions))

    def run_at(frontier: DataFrame, at: str) -> DataFrame:
        keyed = frontier.withColumn(VERSION, F.col(at)).drop(at) if at != VERSION else frontier
        return keyed.join(seg, [TABLE, VERSION]).select(
            TABLE, "q", "lo", F.col(VERSION).alias("hi"), "jump"
        )

    first = run_at(targets.select(TABLE, "q", F.col("q").alias("at")), "at")
    pieces = [first.select(TABLE, "q", "lo", "hi")]
    frontier = first.where(F.col("jump").isNotNull()).select(TABLE, "q", F.col("jump").alias("at"))
    while True:
        frontier = materialise(frontier)
        if frontier.isEmpty():
            break
        step = run_at(frontier, "at")
        pieces.append(step.select(TABLE, "q", "lo", "hi"))
        frontier = step.where(F.col("jump").isNotNull()).select(TABLE, "q", F.col("jump").alias("at"))
    intervals = pieces[0]
    for p in pieces[1:]:
        intervals = intervals.unionByName(p)
    return intervals


def chunked_intervals(history: History, targets: DataFrame) -> DataFrame:
    """``(table_name, q, chunk, lo, hi)``: path intervals cut at version-chunk boundaries.

    Joining actions to these on ``(table_name, chunk)`` with a range check
    finds the actions on each path without listing every version, and
    spreads one long interval over as many join keys as it has chunks.
    """
    size = F.lit(SEGMENT_CHUNK)
    cut = path_intervals(history, targets).select(
        TABLE, "q", "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / size), F.floor(F.col("hi") / size))).alias("chunk"),
    )
    return cut.select(
        TABLE,
        "q",
        "chunk",
        F.greatest(F.col("lo"), F.col("chunk") * size).alias("lo"),
        F.least(F.col("hi"), F.col("chunk") * size + size - 1).alias("hi"),
    )


def states(history: History, targets: DataFrame) -> DataFrame:
    """The rows of each target table at its target version ``q``.

    Returns ``(table_name, q, row_key, id, name)``, one row per row of the
    state (repeated rows repeated); ``row_key`` is the action id that
    inserted the row.
    """
    acts = history.rows.withColumn("chunk", F.floor(F.col(VERSION) / F.lit(SEGMENT_CHUNK)))
    pieces = chunked_intervals(history, targets)

    def on_path(action: str) -> DataFrame:
        within = acts.where(F.col("action") == action).join(pieces, [TABLE, "chunk"]).where(
            (F.col(VERSION) >= F.col("lo")) & (F.col(VERSION) <= F.col("hi"))
        )
        return within.select(TABLE, "q", VERSION, "edit_id", "id", "name")

    added = on_path("add").withColumnRenamed(VERSION, "a")
    key = [TABLE, "q", "id"]
    # Later edits of an id reach all its rows, so only the last removal and the last renaming matter.
    removed = on_path("remove").groupBy(key).agg(F.max(VERSION).alias("_th_removed"))
    renamed = on_path("set").groupBy(key).agg(
        F.max(F.struct(F.col(VERSION).alias("at"), "edit_id", F.col("name").alias("to"))).alias("_th_set")
    )
    alive = added.join(removed, key, "left").where("_th_removed IS NULL OR a > _th_removed")
    name = F.when(F.col("_th_set.at") > F.col("a"), F.col("_th_set.to")).otherwise(F.col("name"))
    return alive.join(renamed, key, "left").select(
        TABLE, "q", F.col("edit_id").alias("row_key"), "id", name.alias("name")
    )


def last_versions(history: History) -> DataFrame:
    """``(table_name, q)``: each table's latest version."""
    return history.versions.groupBy(TABLE).agg(F.max(VERSION).alias("q"))


def versions_at_or_before(history: History, version: int) -> DataFrame:
    """``(table_name, q)``: each table's greatest version not above ``version``."""
    return (
        history.versions.where(F.col(VERSION) <= F.lit(version))
        .groupBy(TABLE)
        .agg(F.max(VERSION).alias("q"))
    )


def differences(history: History, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two states of each table hold in different numbers.

    ``before`` and ``after`` name a version ``q`` for each ``table_name``.
    Returns ``table_name``, ``id``, ``name`` and the number of such rows in
    either state, ``copies_before`` and ``copies_after``.  NULLs are equal.
    """
    asked = before.select(TABLE, F.col("q").alias("old")).join(after.select(TABLE, F.col("q").alias("new")), TABLE)
    asked = materialise(asked.where("old <> new"))
    versions = asked.select(TABLE, F.col("old").alias("q")).union(asked.select(TABLE, "new"))
    rows = states(history, versions).join(asked, TABLE)
    copies = [
        F.count_if(F.col("q") == F.col(side)).alias(name) for side, name in (("old", "copies_before"), ("new", "copies_after"))
    ]
    return rows.groupBy(TABLE, "id", "name").agg(*copies).where("copies_before <> copies_after")


def _bag_diff(now: DataFrame, before: DataFrame) -> DataFrame:
    """Per ``(table_name, version)``: rows in ``now`` not in ``before`` and the reverse, as bags.

    Both inputs hold ``(table_name, version, id, name, c)`` counts.
    """
    b = before.select(
        F.col(TABLE).alias("p_table"), F.col(VERSION).alias("p_version"), F.col("id").alias("p_id"),
        F.col("name").alias("p_name"), F.col("c").alias("p"),
    ).alias("b")
    k = now.alias("k")
    cond = (
        (F.col(f"k.{TABLE}") == F.col("b.p_table"))
        & (F.col(f"k.{VERSION}") == F.col("b.p_version"))
        & F.col("k.id").eqNullSafe(F.col("b.p_id"))
        & F.col("k.name").eqNullSafe(F.col("b.p_name"))
    )
    diff = k.join(b, cond, "full_outer").select(
        F.coalesce(F.col(f"k.{TABLE}"), F.col("b.p_table")).alias(TABLE),
        F.coalesce(F.col(f"k.{VERSION}"), F.col("b.p_version")).alias(VERSION),
        F.greatest(F.coalesce(F.col("k.c"), F.lit(0)) - F.coalesce(F.col("b.p"), F.lit(0)), F.lit(0)).alias("plus"),
        F.greatest(F.coalesce(F.col("b.p"), F.lit(0)) - F.coalesce(F.col("k.c"), F.lit(0)), F.lit(0)).alias("minus"),
    )
    return diff.groupBy(TABLE, VERSION).agg(
        F.sum("plus").alias("rows_added"), F.sum("minus").alias("rows_removed")
    )


def _with_others(
    rows: DataFrame, keys: list[str], folds: dict[str, tuple[Callable[[str], Column], str]], later: bool = False
) -> DataFrame:
    """``rows`` with aggregates over the earlier rows (or the later ones) with the same ``keys``, by version.

    ``folds`` gives each new column its function and input: ``F.sum``,
    ``F.max`` or ``F.min``.  The greatest (for later rows, least) of structs
    that begin with their version is the nearest one.  Values are taken per chunk of versions
    and then carried from chunk to chunk, so an id with very many edits is
    spread over many tasks.
    """
    near_order, far_order = (F.col(c).desc() if later else F.col(c).asc() for c in (VERSION, "_th_chunk"))
    chunk_keys = [*keys, "_th_chunk"]
    near = Window.partitionBy(*chunk_keys).orderBy(near_order).rowsBetween(Window.unboundedPreceding, -1)
    far = Window.partitionBy(*keys).orderBy(far_order).rowsBetween(Window.unboundedPreceding, -1)
    chunked = rows.withColumn("_th_chunk", F.floor(F.col(VERSION) / F.lit(SEGMENT_CHUNK)))
    chunks = chunked.groupBy(*chunk_keys).agg(*[fold(c).alias(name) for name, (fold, c) in folds.items()])
    carried = chunks.select(*chunk_keys, *[fold(name).over(far).alias(f"_th_{name}") for name, (fold, _) in folds.items()])
    here = chunked.withColumns({name: fold(c).over(near) for name, (fold, c) in folds.items()})
    both = {
        name: F.coalesce(name, F.lit(0)) + F.coalesce(f"_th_{name}", F.lit(0))
        if fold is F.sum
        else (F.greatest if fold is F.max else F.least)(name, f"_th_{name}")
        for name, (fold, _) in folds.items()
    }
    return here.join(carried, chunk_keys).withColumns(both).select(*rows.columns, *folds)


def edited_rows(actions: DataFrame) -> DataFrame:
    """``(table_name, version, action, changed)``: rows that each removal or renaming changed.

    ``actions`` holds the actions of straight runs of versions, each run
    beginning with the rows it starts from: ``table_name, run, version,
    edit_id, action, id, name``.  Each action is looked at once.  A row
    that was added meets the next edit of its id under its own name; from
    then on it shares its name with all rows of the id that are as old, so
    later edits only need their number.
    """
    keys = [TABLE, "run", "id"]
    known = actions.where("id IS NOT NULL")
    edit = F.struct(VERSION, "action", F.col("name").alias("to"))
    added = known.where("action = 'add'").groupBy(*keys, VERSION, "name").agg(F.count("*").alias("n"))
    # Of several edits of an id in one version the one with the greatest action id counts.
    edits = known.where("action <> 'add'").groupBy(*keys, VERSION).agg(
        F.max_by(F.struct("action", "name"), "edit_id").alias("_th_last")
    )
    edits = edits.select(*keys, VERSION, "_th_last.*", F.lit(0).cast("bigint").alias("n")).withColumn("edit", edit)
    removal = F.when(F.col("edit.action") == "remove", F.col("edit"))
    steps = materialise(added.unionByName(edits.drop("action"), allowMissingColumns=True).withColumn("removal", removal))
    met = _with_others(steps, keys, {"next_edit": (F.min, "edit"), "next_removal": (F.min, "removal")}, later=True)

    # What each edit meets for the first time; edits up to the same removal share a lifetime.
    first_met = met.select(
        *keys,
        F.coalesce("edit", "next_edit").alias("edit"),
        F.coalesce("removal.version", "next_removal.version", F.lit(-1)).alias("lifetime"),
        "name",
        "n",
    ).where("edit IS NOT NULL")
    other_name = F.when(~F.col("name").eqNullSafe(F.col("edit.to")), F.col("n")).otherwise(0)
    met_once = first_met.groupBy(*keys, "lifetime", "edit").agg(F.sum("n").alias("fresh"), F.sum(other_name).alias("fresh_other"))
    met_once = materialise(met_once.withColumn(VERSION, F.col("edit.version")))
    seen = _with_others(met_once, [*keys, "lifetime"], {"held": (F.sum, "fresh"), "last_edit": (F.max, "edit")})
    renamed = F.when(~F.col("last_edit.to").eqNullSafe(F.col("edit.to")), F.col("held")).otherwise(0) + F.col("fresh_other")
    changed = F.when(F.col("edit.action") == "remove", F.col("held") + F.col("fresh")).otherwise(renamed)
    return seen.groupBy(TABLE, VERSION, F.col("edit.action").alias("action")).agg(F.sum(changed).alias("changed"))


def change_counts(history: History) -> DataFrame:
    """Per version: rows in its state but not the previous one, and the reverse, as bags.

    * An INSERT adds its rows and removes none.
    * A DELETE removes the rows with its ids, and an UPDATE changes those
      whose name differs from the new one (each is one added and one
      removed).  Both are counted by :func:`edited_rows`, in proportion to
      the number of edits.
    * A RESTORE, and a version stored in full after an expiry, is the bag
      difference of its state and the previous one.  Only these need whole
      states.

    Each table's first version has no earlier state and counts 0 and 0.
    """
    # The version headers feed every branch below; computed once.
    history = History(materialise(history.versions), history.rows, history.bases)
    v, acts = history.versions, history.rows
    first = v.groupBy(TABLE).agg(F.min(VERSION).alias("_th_first"))
    stored = v.where(F.col("stored_state")).select(TABLE, VERSION)
    inserted = (
        acts.where(F.col("action") == "add")
        .join(stored, [TABLE, VERSION], "left_anti")
        .groupBy(TABLE, VERSION)
        .agg(F.count(F.lit(1)).alias("rows_added"))
        .withColumn("rows_removed", F.lit(0).cast("bigint"))
    )

    # Versions whose change needs whole states: restores, and stored states
    # that have a readable previous version.
    restore = F.col("operation").eqNullSafe(F.lit(RESTORE)) & ~F.col("stored_state")
    later_stored = F.col("stored_state") & (F.col(VERSION) > F.col("_th_first"))
    whole = v.join(first, TABLE).where(restore | later_stored).select(TABLE, VERSION, restore.alias("restored"))
    wanted = whole.select(TABLE, F.col(VERSION).alias("q")).unionByName(
        whole.select(TABLE, (F.col(VERSION) - 1).alias("q"))
    ).distinct()
    full = materialise(states(history, wanted))
    copies = full.groupBy(TABLE, "q", "id", "name").agg(F.count(F.lit(1)).alias("c"))
    as_now = copies.join(whole.withColumn("q", F.col(VERSION)), [TABLE, "q"]).select(TABLE, VERSION, "id", "name", "c")
    as_before = copies.join(whole.withColumn("q", F.col(VERSION) - 1), [TABLE, "q"]).select(
        TABLE, VERSION, "id", "name", "c"
    )
    restored = _bag_diff(as_now, as_before)

    # A run of versions after a restore starts from the restored rows.
    starts = full.join(whole.where("restored").select(TABLE, F.col(VERSION).alias("q")), [TABLE, "q"]).select(
        TABLE, F.col("q").alias(VERSION), F.col("row_key").alias("edit_id"), F.lit("add").alias("action"), "id", "name"
    )
    runs = _segments(v).select(TABLE, VERSION, F.col("lo").alias("run"))
    edited = edited_rows(acts.unionByName(starts).join(runs, [TABLE, VERSION])).select(
        TABLE,
        VERSION,
        F.when(F.col("action") == "set", F.col("changed")).otherwise(F.lit(0)).alias("rows_added"),
        F.col("changed").alias("rows_removed"),
    )

    deltas = inserted.unionByName(edited).unionByName(restored)
    per_version = deltas.groupBy(TABLE, VERSION).agg(
        F.sum("rows_added").cast("bigint").alias("rows_added"),
        F.sum("rows_removed").cast("bigint").alias("rows_removed"),
    )
    headers = v.select(TABLE, VERSION, "committed_at", "operation").join(first, TABLE)
    joined = headers.join(per_version, [TABLE, VERSION], "left")
    is_first = F.col(VERSION) == F.col("_th_first")
    return joined.select(
        TABLE,
        VERSION,
        "committed_at",
        "operation",
        F.when(is_first, F.lit(0)).otherwise(F.coalesce("rows_added", F.lit(0))).cast("bigint").alias("rows_added"),
        F.when(is_first, F.lit(0)).otherwise(F.coalesce("rows_removed", F.lit(0))).cast("bigint").alias(
            "rows_removed"
        ),
    )


def _presences(history: History) -> DataFrame:
    """``(table_name, entry, version, until)``: stretches of versions whose states hold ``entry`` (id, name).

    Together they cover every version that holds the entry; they may
    overlap or follow one another without a gap.  Within a straight run of
    versions an added row keeps its name until the next edit of its id, and
    a renaming holds until the one after it, if it met any row.  A run after
    a restore begins with the restored rows.
    """
    versions = history.versions
    runs = _segments(versions).select(TABLE, VERSION, F.col("lo").alias("run"))
    ends = runs.groupBy(TABLE, "run").agg(F.max(VERSION).alias("end"))
    restored = versions.where((F.col("operation") == RESTORE) & ~F.col("stored_state")).select(TABLE, F.col(VERSION).alias("q"))
    starts = states(history, restored).select(
        TABLE, F.col("q").alias(VERSION), F.col("row_key").alias("edit_id"), F.lit("add").alias("action"), "id", "name"
    )
    actions = materialise(history.rows.unionByName(starts).join(runs, [TABLE, VERSION]))

    keys = [TABLE, "run", "id"]
    added = actions.where("action = 'add'").select(*keys, VERSION, "name").distinct()
    # Of several edits of an id in one version the one with the greatest action id counts.
    edits = actions.where("action <> 'add' AND id IS NOT NULL").groupBy(*keys, VERSION).agg(
        F.max_by(F.struct("action", "name"), "edit_id").alias("_th_last")
    )
    steps = added.where("id IS NOT NULL").withColumn("action", F.lit("add")).unionByName(edits.select(*keys, VERSION, "_th_last.*"))
    at = F.col(VERSION)
    steps = materialise(
        steps.withColumns(
            {
                "edited": F.when(F.col("action") != "add", at),
                "filled": F.when(F.col("action") == "add", at),
                "emptied": F.when(F.col("action") == "remove", at),
            }
        )
    )
    met = _with_others(steps, keys, {"next_edit": (F.min, "edited")}, later=True)
    met = _with_others(met, keys, {"last_filled": (F.max, "filled"), "last_emptied": (F.max, "emptied")})
    renamed_some = (F.col("action") == "set") & (F.col("last_filled") > F.coalesce("last_emptied", F.lit(-1)))
    held = met.where((F.col("action") == "add") | renamed_some).select(*keys, VERSION, "name", "next_edit")
    # Rows without an id are never edited.
    held = held.unionByName(added.where("id IS NULL").withColumn("next_edit", F.lit(None).cast("bigint")))
    return held.join(ends, [TABLE, "run"]).select(
        TABLE, F.struct("id", "name").alias("entry"), VERSION, F.coalesce(F.col("next_edit") - 1, "end").alias("until")
    )


def version_ranges(history: History) -> DataFrame:
    """``(table_name, id, name, first_version, last_version)``: unbroken runs of versions that hold a row.

    Equal rows of a state count as one, and NULLs are equal.  Each edit is
    looked at once and no state is built except after restores, so this
    grows with the edits and not with rows times versions.
    """
    history = History(materialise(history.versions), history.rows, history.bases)
    keys = [TABLE, "entry"]
    held = _presences(history).groupBy(*keys, VERSION).agg(F.max("until").alias("until"))
    reached = _with_others(materialise(held), keys, {"reach": (F.max, "until")})
    begins = F.when(F.col("reach").isNull() | (F.col(VERSION) > F.col("reach") + 1), 1).otherwise(0)
    begun = materialise(reached.withColumn("begins", begins))
    numbered = _with_others(begun, keys, {"begun": (F.sum, "begins")})
    runs = numbered.groupBy(*keys, (F.col("begun") + F.col("begins")).alias("run"))
    return runs.agg(F.min(VERSION).alias("first_version"), F.max("until").alias("last_version")).select(
        TABLE, "entry.id", "entry.name", "first_version", "last_version"
    )


def row_counts(history: History) -> DataFrame:
    """``(table_name, version, committed_at, row_count)`` of every version of ``history``.

    A table's first version is empty or stored in full; from there on the
    count is a running sum of rows added less rows removed, so no state is
    built to be counted.  Sums are taken per chunk of versions first.
    """
    stored = history.rows.where("action = 'add'").join(history.versions.where("stored_state"), [TABLE, VERSION], "left_semi")
    first = history.versions.groupBy(TABLE).agg(F.min(VERSION).alias(VERSION))
    base = stored.join(first, [TABLE, VERSION], "left_semi").groupBy(TABLE).agg(F.count("*").alias("_th_base"))
    changes = materialise(
        change_counts(history).select(
            TABLE, VERSION, "committed_at", F.floor(F.col(VERSION) / SEGMENT_CHUNK).alias("chunk"),
            (F.col("rows_added") - F.col("rows_removed")).alias("more"),
        )
    )
    upto = Window.partitionBy(TABLE, "chunk").orderBy(VERSION).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(TABLE).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = changes.groupBy(TABLE, "chunk").agg(F.sum("more").alias("more"))
    carried = chunks.select(TABLE, "chunk", F.sum("more").over(earlier).alias("_th_before"))
    counted = changes.withColumn("_th_here", F.sum("more").over(upto)).join(carried, [TABLE, "chunk"]).join(base, TABLE, "left")
    parts = [F.coalesce(c, F.lit(0)) for c in ("_th_base", "_th_before", "_th_here")]
    return counted.select(TABLE, VERSION, "committed_at", sum(parts[1:], parts[0]).cast("bigint").alias("row_count"))


def record_insert(history: History, rows: Sequence[tuple[int | None, str | None]], clock: datetime.datetime) -> History:
    """Record, for every table, an INSERT of all ``rows`` (id, name) as its next version.

    Nothing is matched: equal rows, NULLs and ids already present are all
    inserted.  Without rows the history stays as it is.
    """
    if not rows:
        return history
    next_version = last_versions(history).select(TABLE, (F.col("q") + 1).cast("bigint").alias(VERSION))
    headers = next_version.select(
        TABLE,
        VERSION,
        F.lit(clock.isoformat(sep=" ")).cast("timestamp_ntz").alias("committed_at"),
        F.lit("INSERT").alias("operation"),
        F.lit(None).cast("bigint").alias("restore_version"),
        F.lit(False).alias("stored_state"),
    )
    last_edit = history.rows.agg(F.max("edit_id")).first()[0] or 0
    literals = F.array(*[F.struct(F.lit(i).cast("int").alias("id"), F.lit(n).cast("string").alias("name")) for i, n in rows])
    inserts = next_version.select(TABLE, VERSION, F.inline(literals)).select(
        TABLE,
        VERSION,
        (F.monotonically_increasing_id() + F.lit(last_edit + 1)).alias("edit_id"),
        F.lit("add").alias("action"),
        "id",
        "name",
    )
    return History(history.versions.unionByName(headers), history.rows.unionByName(inserts), history.bases)


def record_restore(history: History, targets: DataFrame, clock: datetime.datetime) -> History:
    """Record, per target ``(table_name, q)``, a RESTORE to ``q`` as the table's next version.

    Every target must be an existing version of its table.  Earlier
    versions stay readable; the new version's state equals the state at
    ``q``.
    """
    existing = history.versions.select(TABLE, VERSION)
    known = targets.select(TABLE, F.col("q").alias(VERSION)).join(existing, [TABLE, VERSION], "left_anti")
    missing = known.limit(5).collect()
    if missing:
        raise ValueError(f"cannot restore to versions that do not exist: {[tuple(r) for r in missing]}")
    latest = last_versions(history).withColumnRenamed("q", "last")
    stamp = F.lit(clock.isoformat(sep=" ")).cast("timestamp_ntz")
    headers = targets.join(latest, TABLE).select(
        TABLE,
        (F.col("last") + 1).cast("bigint").alias(VERSION),
        stamp.alias("committed_at"),
        F.lit(RESTORE).alias("operation"),
        F.col("q").cast("bigint").alias("restore_version"),
        F.lit(False).alias("stored_state"),
    )
    return History(history.versions.unionByName(headers), history.rows, history.bases)


def expire(history: History, cutoff: Column) -> tuple[History, DataFrame]:
    """Drop versions before each table's base, keeping every later version readable.

    The base of a table is its last version committed at or before
    ``cutoff`` (its oldest version when none is).  The base version becomes a stored
    state holding its rows in full; a later restore to a version before the
    base becomes a stored state of the restored rows.  Returns the new
    history and ``(table_name, base)``.
    """
    v = history.versions
    bases = (
        v.groupBy(TABLE)
        .agg(F.max(F.when(F.col("committed_at") <= cutoff, F.col(VERSION))).alias("b"), F.min(VERSION).alias("oldest"))
        .select(TABLE, F.coalesce("b", "oldest").cast("bigint").alias("base"))
    )
    kept = v.join(bases, TABLE).where(F.col(VERSION) >= F.col("base"))
    frozen = (F.col(VERSION) == F.col("base")) | (
        F.col("operation").eqNullSafe(F.lit(RESTORE)) & (F.col("restore_version") < F.col("base"))
    )
    new_versions = kept.select(
        TABLE,
        VERSION,
        "committed_at",
        "operation",
        "restore_version",
        (F.col("stored_state") | frozen).alias("stored_state"),
    )

    # The state each frozen version must carry: its own for the base, the
    # restored one for an old restore.
    frozen_headers = kept.where(frozen).select(
        TABLE,
        F.col(VERSION).alias("at"),
        F.when(F.col(VERSION) == F.col("base"), F.col(VERSION)).otherwise(F.col("restore_version")).alias("q"),
    )
    needed = frozen_headers.select(TABLE, "q").distinct()
    frozen_rows = states(history, needed).join(frozen_headers, [TABLE, "q"]).select(
        TABLE, F.col("at").alias(VERSION), F.col("row_key").alias("edit_id"), F.lit("add").alias("action"), "id",
        "name",
    )
    later_rows = history.rows.join(bases, TABLE).where(F.col(VERSION) > F.col("base")).select(
        *history.rows.columns
    )
    return History(new_versions, later_rows.unionByName(frozen_rows), bases), bases


class ExpiredVersionError(ValueError):
    """Raised when a version older than a table's retained base is read."""


def require_readable(bases: DataFrame, targets: DataFrame) -> None:
    """Fail if any target ``(table_name, q)`` lies before its table's retained base."""
    expired = targets.join(bases, TABLE).where(F.col("q") < F.col("base")).limit(5).collect()
    if expired:
        raise ExpiredVersionError(f"versions expired: {[(r[TABLE], r['q']) for r in expired]}")


def read_as_of(history: History, version: int) -> DataFrame:
    """Each table's rows at its greatest version not above ``version``.

    Asking for a version that has expired for any table raises
    :class:`ExpiredVersionError`, as the history no longer holds it.
    """
    if history.bases is not None:
        require_readable(history.bases, history.bases.select(TABLE, F.lit(version).cast("bigint").alias("q")))
    return states(history, versions_at_or_before(history, version))
