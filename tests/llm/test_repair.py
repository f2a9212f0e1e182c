"""Conversation repair against a search through every series of edits."""

from __future__ import annotations

import heapq
import itertools
import re

from storefront.llm.repair import cheapest_edits, repair_conversations, repair_report


def every_edit(turns):
    """The first of the cheapest edits, from a search that knows only the rules."""
    best, found, heap = None, [], [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if best is not None and cost > best:
            return min(found), best
        if at == len(turns) // 2 and re.fullmatch("(s?(ua)+)?", roles):
            best = cost
            found.append(edits)
        if not re.fullmatch("(s?(ua)*u?)?", roles) or len(edits) > len(turns) // 2 + 4:
            continue
        steps = [(5, "I", at, role) for role in "ua"]
        if 2 * at < len(turns):
            role, fault = turns[2 * at:2 * at + 2]
            steps.append((2, "D", at + 1, ""))
            if fault in "-t":
                more = 5 * (fault == "t")
                steps.append((more, "K", at + 1, role))
                steps += [(more + 1, "R", at + 1, new) for new in "ua"]
        for more, letter, to, role in steps:
            heapq.heappush(heap, (cost + more, edits + letter, to, roles + role))
    return min(found), best


def test_edits_are_the_cheapest():
    for n in range(4):
        for roles in itertools.product("suat", repeat=n):
            for faults in itertools.product("-tb", repeat=n):
                turns = "".join(r + f for r, f in zip(roles, faults))
                assert cheapest_edits(turns) == every_edit(turns), turns


def test_long_conversations():
    for pair, cost in (("u-a-", 0), ("s-s-", 10_000), ("utat", 20_000)):
        assert cheapest_edits(pair * 5_000)[1] <= max(cost * 2, 0)


def test_repair(spark):
    # Made-up turns with every fault.
    rows = [(1, 4, "assistant", "Fine."), (1, 0, "user", "Hello!"), (1, 1, "user", "Hello!"),
            (1, 2, "user", "  "), (1, None, "system", "Be kind. \n"), (2, 3, "tool", "What?"),
            (2, 7, "assistant", "cut off"), (None, 1, None, None), (4, 1, "user", "Hi." * 100_000)]
    frame = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id long, turn int, role string, text string, key string")
    found = {r["conv_id"]: r for r in repair_conversations(frame).collect()}
    one = found[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (
        1, 1, 1, 0, 2)
    assert (one["audit"], one["cost"]) == ("KKDDK", 4)
    assert [tuple(t) for t in one["repaired"]] == [
        ("system", "Be kind. \n"), ("user", "Hello!"), ("assistant", "Fine.")]
    assert (found[2]["audit"], found[2]["cost"], found[2]["truncated"]) == ("DD", 4, 1)
    assert found[None]["audit"] == "D" and found[4]["audit"] == "D"
    ids = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")
    report = {r["conv_id"]: r for r in repair_report(frame, ids).collect()}
    assert set(report) == {1, 9, None} and report[9]["audit"] == "" and report[9]["cost"] == 0
    assert repair_conversations(frame.limit(0)).count() == 0
