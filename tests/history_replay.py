"""A plain-Python replay of an edit log, used as the expected result in history tests."""

from __future__ import annotations

from collections import Counter, defaultdict


def replay(edits: list[dict]) -> dict[str, dict[int, list[tuple]]]:
    """States ``{table: {version: [(id, name), ...]}}`` by applying versions in order."""
    by_table: dict[str, dict[int, list[dict]]] = defaultdict(lambda: defaultdict(list))
    for e in edits:
        by_table[e["table_name"]][e["version"]].append(e)
    out: dict[str, dict[int, list[tuple]]] = {}
    for table, versions in by_table.items():
        states: dict[int, list[tuple]] = {}
        current: list[tuple] = []
        for v in sorted(versions):
            rows = sorted(versions[v], key=lambda e: e["edit_id"])
            op = rows[0]["operation"]
            if op == "CREATE TABLE":
                current = []
            elif op == "INSERT":
                current = current + [(e["id"], e["name"]) for e in rows]
            elif op == "UPDATE":
                names = {}
                for e in rows:
                    if e["id"] is not None:
                        names[e["id"]] = e["name"]
                current = [(i, names[i]) if i in names else (i, n) for i, n in current]
            elif op == "DELETE":
                gone = {e["id"] for e in rows if e["id"] is not None}
                current = [(i, n) for i, n in current if i not in gone]
            elif op == "RESTORE":
                current = list(states[rows[0]["restore_version"]])
            states[v] = list(current)
        out[table] = states
    return out


def bag_diff(a: list[tuple], b: list[tuple]) -> tuple[int, int]:
    """(rows in ``a`` not in ``b``, rows in ``b`` not in ``a``), counted as bags."""
    ca, cb = Counter(a), Counter(b)
    return sum((ca - cb).values()), sum((cb - ca).values())
