"""Repair of broken conversations at the least cost.

Rows may be blank, repeated or cut off, and roles may not take turns. A repaired conversation is
empty, or an optional system turn followed by user and assistant turns in alternation. The
edits form a lattice: its nodes are a place between two rows and the role that came last, its
arcs keep, delete, re-role or insert a turn at a whole-number cost.

The cheapest way is found by the auction algorithm for shortest paths (Bertsekas, 1991): a path
grows along the arc that its end node finds best at the present prices, and shrinks when that
node's price has to rise. In the end an arc lies on a cheapest way only if it is tight, that is
if the prices of its ends differ by just its cost; following tight arcs in the order of their
letters gives the first of all cheapest ways. Long conversations are solved in segments from
the last to the first, each handing the prices at its start to the one before, so the time
grows with the length.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfscope.session import ship_package

KEEP, DELETE, REROLE, INSERT = "KDRI"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
#: What came last: nothing, the system, the user, the assistant. Which initial may follow, and to where.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOW = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_SPOKEN = tuple(next(x for x in follow if x != "s") for follow in _FOLLOW)
_ROLES = {"u": "user", "a": "assistant"}
_COMPLETE = (0, inf, inf, 0)
_ORDERLY = {"su", "ua", "au"}

SEGMENT = 64
_BATCH_CHARS = 4_000_000
_CONTENT = re.compile(r"[^\x20\x09-\x0D]")
_SPACE = "\t\n\x0b\x0c\r "


def _arcs(rows: str, place: int, state: int, last: bool):
    """Edits that are possible at a node, by letter: ``(letter, cost, next place, next state)``.

    A row is its role's initial, in upper case if it is cut off, or ``-`` if it has to go.
    """
    spoken = _SPOKEN[state]
    if place < len(rows):
        yield DELETE, DELETE_COST, place + 1, state
    if place < len(rows) or last:
        yield INSERT, INSERT_COST, place, _FOLLOW[state][spoken]
    if place < len(rows) and rows[place] != "-":
        initial = rows[place].lower()
        extra = TRUNCATED_COST if rows[place].isupper() else 0
        if initial in _FOLLOW[state]:
            yield KEEP, extra, place + 1, _FOLLOW[state][initial]
        if initial != spoken:
            yield REROLE, REROLE_COST + extra, place + 1, _FOLLOW[state][spoken]


@lru_cache(maxsize=50_000)
def _solve(rows: str, after: tuple[float, ...], last: bool) -> tuple[tuple[float, ...], tuple[tuple[str, int], ...]]:
    """Cheapest ways through a segment from each state, given what each state costs from its end on.

    Returns the costs, and for each state the edits and the state that they lead to.
    """
    finish = (len(rows), -1)
    arcs = {}
    for place in range(len(rows) + 1):
        for state in range(4):
            found = [(letter, cost, (to, then)) for letter, cost, to, then in _arcs(rows, place, state, last)]
            if place == len(rows) and after[state] < inf:
                found.insert(0, ("", after[state], finish))
            arcs[place, state] = found
    price = dict.fromkeys([*arcs, finish], 0)
    for origin in range(4):
        path = [(0, origin)]
        while path[-1] != finish:
            node = path[-1]
            best, step = min(((cost + price[to], to) for _, cost, to in arcs[node]), default=(inf, None))
            if price[node] < best:
                price[node] = best
                if best == inf and len(path) == 1:
                    break
                if len(path) > 1:
                    path.pop()
            else:
                path.append(step)

    ends = {finish: True}

    def leads_on(node) -> bool:
        if node not in ends:
            ends[node] = price[node] < inf and any(price[node] == cost + price[to] and leads_on(to) for _, cost, to in arcs[node])
        return ends[node]

    ways = []
    for origin in range(4):
        node, letters, state = (0, origin), [], origin
        while node != finish and leads_on(node):
            letter, _, to = next(x for x in arcs[node] if price[node] == x[1] + price[x[2]] and leads_on(x[2]))
            letters.append(letter)
            node, state = to, node[1]
        ways.append(("".join(letters), state))
    return tuple(price[0, origin] for origin in range(4)), tuple(ways)


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones, the first in ASCII order."""
    parts = [rows[at: at + SEGMENT] for at in range(0, len(rows), SEGMENT)] or [""]
    after, known, solved = _COMPLETE, 0, []
    for number, part in enumerate(reversed(parts)):
        costs, ways = _solve(part, after, number == 0)
        least = min(costs)
        known += least
        after = tuple(cost - least for cost in costs)
        solved.append(ways)
    state, letters = _START, []
    for ways in reversed(solved):
        edits, state = ways[state]
        letters.append(edits)
    return int(known + after[_START]), "".join(letters)


def repair(rows: list[tuple[str, str]]) -> dict:
    """Faults, edits and repaired turns of one conversation, given as its roles and texts in order."""
    counts, seen, kinds = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for role, text in rows:
        initial = role[:1] if role[:1] in ("s", "u", "a") else "?"
        if not _CONTENT.search(text):
            fault, kind = "blank", "-"
        elif (role, text) in seen:
            fault, kind = "duplicate", "-"
        elif text.rstrip(_SPACE)[-1] not in ".!?":
            fault, kind = "truncated", initial.upper() if initial != "?" else "X"
        else:
            fault, kind = None, initial
        seen.add((role, text))
        kinds.append(kind)
        if fault:
            counts[fault] += 1
    cost, audit = cheapest_edits("".join(kinds))
    turns, state, row = [], _START, iter(rows)
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(row)
        if letter in (INSERT, REROLE):
            role = _ROLES[_SPOKEN[state]]
        if letter != DELETE:
            turns.append({"role": role, "text": text})
            state = _FOLLOW[state][role[0]]
    illegal = sum(a[0][:1] + b[0][:1] not in _ORDERLY for a, b in zip(rows, rows[1:]))
    return {**counts, "illegal": illegal, "cost": cost, "audit": audit, "turns": turns}


def _repair_all(kind: pa.DataType):
    fields = [(x, pa.int64()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    schema = pa.schema([("id", kind), *fields, ("audit", pa.string()),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def work(batches):
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("id", "turn", "role", "text"))))
        waiting, size = [], 0
        for key, own in groupby(rows, key=lambda row: row[0]):
            own = list(own)
            numbers = {row[1] for row in own if row[1] is not None}
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            waiting.append({"id": key, "gaps": gaps, **repair([row[2:] for row in own])})
            size += sum(len(row[3]) for row in own)
            if size > _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(waiting, schema)
                waiting, size = [], 0
        yield pa.RecordBatch.from_pylist(waiting, schema)
    return work


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Repair every conversation at the least cost; one row for each.

    Returns the id; ``gaps``, the turn numbers missing between the first and the last; how many
    rows are ``blank``, a ``duplicate`` of an earlier row or else ``truncated`` (without a final
    ``.``, ``!`` or ``?``); ``illegal``, neighbouring roles out of turn; ``cost`` and ``audit``, the
    edits' letters in order (keep, delete, re-role, insert); and ``turns``, the repaired roles and texts.

    Rows with equal turn numbers are ordered by role and text, those without a number come first.
    Null roles and texts are empty; an empty or unknown role has to change. A conversation is one
    value of the result, so its turns meet in one task; conversations are spread over all.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    ship_package(turns.sparkSession)
    kind = turns.schema[id_column].dataType
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).cast("bigint").alias("turn"),
                        *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_column, "role"), (text_column, "text"))))
    rows = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    return rows.mapInArrow(
        _repair_all(to_arrow_type(kind)),
        f"id {kind.simpleString()}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, turns array<struct<role:string,text:string>>").withColumnRenamed("id", id_column)
