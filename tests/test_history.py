"""Table history jobs against a plain-Python replay of the edit log."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import history as hist
from tallyhouse.plans import history
from tallyhouse.session import open_workspace
from tests.history_replay import bag_diff, replay


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    edits = [r.asDict() for r in spark.read.parquet(f"{folder}/table_edits.parquet").collect()]
    return folder, edits, replay(edits)


def _bag(df):
    return Counter((r["table_name"], r["id"], r["name"]) for r in df.collect())


def test_current_state(spark, log):
    folder, _, states = log
    want = Counter((t, i, n) for t, s in states.items() for i, n in s[max(s)])
    assert _bag(history.table_current_state(spark, folder)) == want


@pytest.mark.parametrize("as_of", [0, 1, 3, 10, 1000])
def test_read_as_of_version(spark, log, as_of):
    folder, _, states = log
    want = Counter()
    for t, s in states.items():
        v = max(x for x in s if x <= as_of)
        want.update((t, i, n) for i, n in s[v])
    assert _bag(history.read_as_of_version(spark, folder, as_of)) == want


def test_change_history(spark, log):
    folder, _, states = log
    got = history.change_history(spark, folder).collect()
    want = {}
    for t, s in states.items():
        for v in s:
            want[(t, v)] = bag_diff(s[v], s[v - 1]) if v > 0 else (0, 0)
    assert {(r["table_name"], r["version"]): (r["rows_added"], r["rows_removed"]) for r in got} == want
    keys = [(r["table_name"], -r["version"]) for r in got]
    assert keys == sorted(keys)


@pytest.mark.parametrize("versions", [(1, None), (4, 2), (2, 4), (3, 3)])
def test_changes_between_versions(spark, log, versions):
    folder, _, states = log
    want = {}
    for table, s in states.items():
        old, new = (Counter(s[max(v for v in s if at is None or v <= at)]) for at in versions)
        want |= {(table, *row): (old[row], new[row]) for row in old | new if old[row] != new[row]}
    got = history.changes_between_versions(spark, folder, *versions).collect()
    assert len(got) == len(want) and {tuple(r[:3]): tuple(r[3:]) for r in got} == want


def runs_of_rows(states):
    """Unbroken runs of versions that hold a row, from the replayed states."""
    runs = Counter()
    for table, s in states.items():
        last = max(s)
        for row in {row for rows in s.values() for row in rows}:
            held = [v for v in sorted(s) if row in set(s[v])]
            first = held[0]
            for v, after in zip(held, [*held[1:], None]):
                if after != v + 1:
                    runs[(table, *row, first, v, v == last)] += 1
                    first = after
    return runs


def test_row_version_ranges(spark, log):
    folder, _, states = log
    assert Counter(map(tuple, history.row_version_ranges(spark, folder).collect())) == runs_of_rows(states)


def test_row_version_ranges_over_chunks_and_restores(spark, monkeypatch):
    # made-up log with few ids and names, so that rows often go and come back, cut into short chunks
    monkeypatch.setattr(hist, "SEGMENT_CHUNK", 3)
    chance, t0 = random.Random(5), datetime.datetime(2024, 1, 1)
    edits = [dict(edit_id=0, table_name="t", version=0, operation="CREATE TABLE", id=None, name=None, restore_version=None)]
    for v in range(1, 60):
        op = chance.choice(["INSERT", "INSERT", "UPDATE", "DELETE", "RESTORE"])
        for _ in range(1 if op == "RESTORE" else chance.randint(1, 3)):
            row = dict(id=chance.choice([1, 2, None]), name=chance.choice(["a", "b", None]), restore_version=None)
            if op == "RESTORE":
                row = dict(id=None, name=None, restore_version=chance.randrange(v))
            edits.append(dict(edit_id=len(edits), table_name="t", version=v, operation=op, **row))
    schema = "edit_id bigint, table_name string, version bigint, operation string, id int, name string, restore_version bigint"
    log = spark.createDataFrame(edits, schema).withColumn("committed_at", F.lit(t0).cast("timestamp_ntz"))
    got = Counter(map(tuple, hist.version_ranges(hist.from_edit_log(log)).collect()))
    assert got == Counter(run[:-1] for run in runs_of_rows(replay(edits)))


def test_restore_version_records_new_version(spark, log):
    folder, _, states = log
    table = sorted(states)[0]
    out = history.restore_version(spark, folder, table_name=table, version=1)
    assert _bag(out) == Counter((table, i, n) for i, n in states[table][1])
    with pytest.raises(ValueError):
        history.restore_version(spark, folder, table_name=table, version=10_000)
    with pytest.raises(ValueError, match="do not exist"):
        history.restore_version(spark, folder, version=max(max(s) for s in log[2].values()))


def test_literal_rows_become_a_new_version(spark, log):
    folder, _, states = log
    rows = [(1, "it's \\ \"quoted\" "), (1, "it's \\ \"quoted\" "), (None, "Zoë"), (7, None)]
    want = Counter((t, i, n) for t, s in states.items() for i, n in [*s[max(s)], *rows])
    assert _bag(history.insert_literal_rows(spark, folder, rows)) == want
    h = hist.record_insert(history.edit_history(spark, folder), rows, datetime.datetime(2025, 1, 1))
    added = h.versions.join(hist.last_versions(h), "table_name").where("version = q").select("table_name", "version", "operation")
    assert {tuple(r) for r in added.collect()} == {(t, max(s) + 1, "INSERT") for t, s in states.items()}
    assert _bag(hist.read_as_of(h, 1)) == Counter((t, i, n) for t, s in states.items() for i, n in (s[1] if 1 in s else [*s[0], *rows]))


def test_edits_of_one_id_are_each_looked_at_once(spark, monkeypatch):
    # made-up log that adds, renames and removes one id again and again, cut into short chunks
    monkeypatch.setattr(hist, "SEGMENT_CHUNK", 4)
    t0 = datetime.datetime(2024, 1, 1)
    cycle = [("INSERT", "a"), ("INSERT", "b"), ("UPDATE", "b"), ("INSERT", "c"), ("UPDATE", "b"), ("UPDATE", "d"), ("DELETE", None)]
    edits = [(0, "t", 0, t0, "CREATE TABLE", None, None, None)]
    edits += [(v, "t", v, t0, *[(op, 1, name) for op, name in cycle][(v - 1) % 7], None) for v in range(1, 43)]
    log = spark.createDataFrame(edits, "edit_id bigint, table_name string, version bigint, committed_at timestamp_ntz, "
                                "operation string, id int, name string, restore_version bigint")
    got = {r["version"]: (r["rows_added"], r["rows_removed"]) for r in hist.change_counts(hist.from_edit_log(log)).collect()}
    each = [(1, 0), (1, 0), (1, 1), (1, 0), (1, 1), (3, 3), (0, 3)]
    assert got == {0: (0, 0)} | {v: each[(v - 1) % 7] for v in range(1, 43)}


def test_restore_worked_example(spark):
    # made-up edit log: create, insert (1, Tamsin), restore version 0
    t0 = datetime.datetime(2024, 1, 1)
    edits = spark.createDataFrame(
        [
            (1, "managed_table", 0, t0, "CREATE TABLE", None, None, None),
            (2, "managed_table", 1, t0, "INSERT", 1, "Tamsin", None),
        ],
        "edit_id bigint, table_name string, version bigint, committed_at timestamp_ntz, operation string, "
        "id int, name string, restore_version bigint",
    )
    h = hist.from_edit_log(edits)
    targets = spark.createDataFrame([("managed_table", 0)], "table_name string, q bigint")
    restored = hist.record_restore(h, targets, datetime.datetime(2024, 1, 2))
    versions = sorted(r["version"] for r in restored.versions.collect())
    assert versions == [0, 1, 2]
    at = spark.createDataFrame([("managed_table", 1), ("managed_table", 2)], "table_name string, q bigint")
    rows = [(r["q"], r["id"], r["name"]) for r in hist.states(restored, at).collect()]
    assert rows == [(1, 1, "Tamsin")]


@pytest.mark.parametrize("hours_back", [0, 24 * 200, 24 * 400, 24 * 10_000])
def test_expire_keeps_counts_and_refuses_old_versions(spark, log, hours_back):
    folder, edits, states = log
    clock = datetime.datetime(2025, 1, 1)
    retention = 168 + hours_back
    out = history.expire_history(spark, folder, clock=clock, retention_hours=retention)
    cutoff = clock - datetime.timedelta(hours=retention)
    want = {}
    for t, s in states.items():
        committed = {e["version"]: e["committed_at"] for e in edits if e["table_name"] == t}
        old = [v for v in s if committed[v] <= cutoff]
        base = max(old) if old else 0
        for v in s:
            if v >= base:
                want[(t, v)] = len(s[v])
    assert {(r["table_name"], r["version"]): r["row_count"] for r in out.collect()} == want


def test_segments_carry_resets_across_chunks(spark, monkeypatch):
    # made-up log of one table with restores far apart, checked with tiny chunks
    monkeypatch.setattr(hist, "SEGMENT_CHUNK", 3)
    t0 = datetime.datetime(2024, 1, 1)
    rows = [(0, "t", 0, t0, "CREATE TABLE", None, None, None)]
    edit = 1
    for v in range(1, 14):
        if v in (4, 11):
            rows.append((edit, "t", v, t0, "RESTORE", None, None, v - 3))
        else:
            rows.append((edit, "t", v, t0, "INSERT", v, f"n{v}", None))
        edit += 1
    schema = ("edit_id bigint, table_name string, version bigint, committed_at timestamp_ntz, operation string, "
              "id int, name string, restore_version bigint")
    log = spark.createDataFrame(rows, schema)
    states = replay([r.asDict() for r in log.collect()])["t"]
    h = hist.from_edit_log(log)
    every = h.versions.select("table_name", F.col("version").alias("q"))
    got = Counter((r["q"], r["id"], r["name"]) for r in hist.states(h, every).collect())
    want = Counter((v, i, n) for v, s in states.items() for i, n in s)
    assert got == want


def _random_log(seed: int, tables: int):
    """A made-up edit log: random inserts, updates, deletes and restores per table."""
    import random

    rng = random.Random(seed)
    t0 = datetime.datetime(2024, 1, 1)
    rows, edit = [], 0
    for t in range(tables):
        name = f"tbl_{t:03d}"
        versions = rng.randint(1, 25)
        clock = t0
        for v in range(versions + 1):
            clock = clock + datetime.timedelta(hours=rng.randint(1, 90))
            if v == 0:
                rows.append((edit, name, v, clock, "CREATE TABLE", None, None, None))
                edit += 1
                continue
            op = rng.choice(["INSERT", "INSERT", "UPDATE", "DELETE", "RESTORE"])
            if op == "RESTORE":
                rows.append((edit, name, v, clock, op, None, None, rng.randint(0, v - 1)))
                edit += 1
                continue
            for _ in range(rng.randint(1, 4)):
                ident = rng.choice([None, 1, 2, 3, 4, 5])
                label = rng.choice([None, "a", "b", "c"])
                rows.append((edit, name, v, clock, op, ident, label if op != "DELETE" else None, None))
                edit += 1
    rng.shuffle(rows)
    return rows


def test_random_logs_match_replay(spark):
    schema = ("edit_id bigint, table_name string, version bigint, committed_at timestamp_ntz, operation string, "
              "id int, name string, restore_version bigint")
    log = spark.createDataFrame(_random_log(7, 60), schema)
    edits = [r.asDict() for r in log.collect()]
    states = replay(edits)
    h = hist.from_edit_log(log)

    every = h.versions.select("table_name", F.col("version").alias("q"))
    got = Counter((r["table_name"], r["q"], r["id"], r["name"]) for r in hist.states(h, every).collect())
    want = Counter((t, v, i, n) for t, s in states.items() for v, rows in s.items() for i, n in rows)
    assert got == want

    changes = {(r["table_name"], r["version"]): (r["rows_added"], r["rows_removed"])
               for r in hist.change_counts(h).collect()}
    expected = {(t, v): (bag_diff(s[v], s[v - 1]) if v > 0 else (0, 0)) for t, s in states.items() for v in s}
    assert changes == expected

    cutoff = datetime.datetime(2024, 1, 20)
    kept, bases = hist.expire(h, F.lit(cutoff).cast("timestamp_ntz"))
    counts = {(r["table_name"], r["version"]): r["row_count"] for r in hist.row_counts(kept).collect()}
    assert len(counts) == kept.versions.count()
    assert counts == {key: len(states[key[0]][key[1]]) for key in counts}
    with pytest.raises(hist.ExpiredVersionError):
        hist.require_readable(bases, every)

    kept_changes = {(r["table_name"], r["version"]): (r["rows_added"], r["rows_removed"])
                    for r in hist.change_counts(kept).collect()}
    base_of = {r["table_name"]: r["base"] for r in bases.collect()}
    for (t, v), got_change in kept_changes.items():
        want_change = (0, 0) if v == base_of[t] else expected[(t, v)]
        assert got_change == want_change, (t, v)


def test_malformed_restore_is_reported(spark):
    # made-up log whose restore names a later version
    t0 = datetime.datetime(2024, 1, 1)
    log = spark.createDataFrame(
        [(1, "t", 0, t0, "CREATE TABLE", None, None, None), (2, "t", 1, t0, "RESTORE", None, None, 5)],
        "edit_id bigint, table_name string, version bigint, committed_at timestamp_ntz, operation string, "
        "id int, name string, restore_version bigint",
    )
    h = hist.from_edit_log(log)
    with pytest.raises(Exception, match="does not name an earlier version"):
        hist.states(h, hist.last_versions(h)).collect()


def test_expired_versions_cannot_be_read(spark, log):
    folder, edits, states = log
    h = history.edit_history(spark, folder)
    kept, _ = hist.expire(h, F.lit(datetime.datetime(2030, 1, 1)).cast("timestamp_ntz"))
    with pytest.raises(hist.ExpiredVersionError):
        hist.read_as_of(kept, 0).collect()
    latest = max(max(s) for s in states.values())
    current = Counter((r["table_name"], r["id"], r["name"]) for r in hist.read_as_of(kept, latest).collect())
    assert current == Counter((t, i, n) for t, s in states.items() for i, n in s[max(s)])
    stored = history.store_history(open_workspace(spark, "expired"), kept)
    with pytest.raises(hist.ExpiredVersionError):
        hist.read_as_of(stored, 0)
