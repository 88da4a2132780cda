"""Conversation repair against a search over all edits, on made-up turns."""

import heapq
import random
import re

import pytest

from shelfscope.llm import conversation_repair, queries
from shelfscope.llm.conversation_repair import cheapest_edits, repair, repair_conversations

COMPLETE = re.compile("(s?(ua)+)?")


def search(rows):
    """Cheapest edits, first in ASCII order, by trying all of them in order of cost and letters."""
    waiting, settled = [(0, "", 0, "")], set()
    while waiting:
        cost, letters, place, roles = heapq.heappop(waiting)
        if place == len(rows) and COMPLETE.fullmatch(roles):
            return cost, letters
        shape = (place, roles if len(roles) < 2 else "ua"[len(roles.lstrip("s")) % 2:] + roles[-1])
        if shape in settled or not re.fullmatch("s?(ua)*u?", roles):
            continue
        settled.add(shape)
        for role in "ua":
            heapq.heappush(waiting, (cost + 3, letters + "I", place, roles + role))
        if place < len(rows):
            row = rows[place]
            heapq.heappush(waiting, (cost + 4, letters + "D", place + 1, roles))
            if row != "-":
                extra = 3 * row.isupper()
                heapq.heappush(waiting, (cost + extra, letters + "K", place + 1, roles + row.lower()))
                for role in "ua":
                    heapq.heappush(waiting, (cost + 3 + extra, letters + "R", place + 1, roles + role))


@pytest.mark.parametrize("segment", [1, 3, 64])
def test_edits_match_a_full_search(monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    rng = random.Random(segment)
    for length in [*range(9)] * 40 + [40]:
        rows = "".join(rng.choices("suaSUA-?X", (2, 6, 6, 1, 1, 1, 2, 1, 1), k=length))
        assert cheapest_edits(rows) == search(rows), rows


def test_long_conversations_take_linear_time():
    assert cheapest_edits("ua" * 50_000 + "u") == (3, "K" * 100_001 + "I")


def test_faults_of_made_up_turns():
    found = repair([("system", "Be kind."), ("user", "Hi"), ("user", " \n"), ("assistant", "Hello! "), ("user", "Hi"), ("tool", "Ok.")])
    assert [found[x] for x in ("blank", "duplicate", "truncated", "illegal")] == [1, 1, 1, 2]
    assert (found["cost"], found["audit"]) == (3 + 4 + 4 + 4, "KKDKDD")
    assert [t["role"] for t in found["turns"]] == ["system", "user", "assistant"]


def test_odd_rows(spark):
    rows = [(1, None, "user", "A?", 0), (1, 5, "assistant", "B.", 0), (1, 5, "assistant", "B.", 0), (1, 9, None, None, 0),
            (2, None, None, None, 1), (None, 1, "user", "x" * 100_000 + ".", 2), (None, 1, "", "y.", 2)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, cost int")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].audit, got[1].cost) == (3, 1, 1, "KKDD", 8)
    assert (got[2].gaps, got[2].audit, got[2].turns) == (0, "D", [])
    assert (got[None].audit, got[None].cost, got[None].turns[0].text) == ("RR", 6, "y.")
    assert repair_conversations(turns.limit(0)).collect() == []


def test_report_names_conversations_without_rows(spark):
    turns = spark.createDataFrame([(1, 1, "user", "A?"), (1, 2, "assistant", "B.")], "conv_id bigint, turn int, role string, text string")
    rows = {r.conv_id: r for r in queries.repair_digests(turns, spark.range(1, 3).toDF("conv_id")).collect()}
    assert (rows[1].audit, rows[2].audit, rows[2].cost) == ("KK", "", 0)
    assert rows[2].repaired_sha256.startswith("e3b0c442")
