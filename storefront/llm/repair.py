"""Repairs the order of turns in damaged conversations at the lowest cost.

A sound conversation is empty, or an optional system turn and then pairs of a user and
an assistant turn. Turns may be kept, given another role or deleted, and empty ones
inserted; each edit has a whole-number cost. A repair is a path through a lattice whose
nodes are (turns used up, role last written), and the cheapest one is found by an
auction: the path bids for its cheapest next node, its last node's price rises to that
bid, and the path steps back where a price rose, or on where it didn't. Prices
never exceed the true cost to the end and reach it where the path comes to a settled node.

Once all prices are settled, the arcs that cost just the difference of two prices are
those of the cheapest repairs. Of these, the first in the order of the edits' letters
is traced.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# What was written last: nothing, a system, a user or an assistant turn. A conversation
# may end after nothing or an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = 4
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

_WORD = re.compile(r"[^\x20\x09-\x0D]")
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")

FAULTS = ("blank", "duplicate", "truncated")


def _arcs(turns: str, node: int) -> list[tuple[str, int, int]]:
    """Edits from a node, as letter, cost and the node that each leads to."""
    at, state = divmod(node, _STATES)
    arcs = []
    if 2 * at < len(turns):
        role, fault = turns[2 * at], turns[2 * at + 1]
        arcs.append(("D", DELETE, node + _STATES))
        if fault not in "bd":
            extra = TRUNCATED if fault == "t" else 0
            if role in _KEPT[state]:
                arcs.append(("K", KEEP + extra, (at + 1) * _STATES + _KEPT[state][role]))
            arcs.append(("R", REROLE + extra, (at + 1) * _STATES + _NEXT[state]))
    arcs.append(("I", INSERT, at * _STATES + _NEXT[state]))
    return arcs


def _settle(turns: str) -> list[int]:
    """The lowest cost from every node to the end, by auctions from the last turn back."""
    n = len(turns) // 2
    prices = [0] * ((n + 1) * _STATES)
    settled = bytearray(len(prices))
    settled[n * _STATES + _START] = settled[n * _STATES + _ASSISTANT] = 1
    for origin in range(len(prices) - 1, -1, -1):
        if origin % _STATES == _STATES - 1 and origin < n * _STATES:
            # No edit costs less than nothing, so the next turn's lowest price is a safe start.
            low = origin + 1
            prices[low - _STATES:low] = [min(prices[low:low + _STATES])] * _STATES
        path = [origin]
        while not settled[path[-1]]:
            node = path[-1]
            bid, best = min((cost + prices[to], to) for _, cost, to in _arcs(turns, node))
            if prices[node] < bid:
                prices[node] = bid
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        for node in path:
            settled[node] = 1
    return prices


@lru_cache(maxsize=4096)
def cheapest_edits(turns: str) -> tuple[str, int]:
    """The edits of the cheapest repair, one letter each, and its cost.

    ``turns`` has two characters per turn: the initial of its role and that of its fault,
    or ``-``. Of repairs that cost the same, the one whose letters sort first is taken.
    """
    prices = _settle(turns)
    node, edits, end = _START, [], len(prices) - _STATES
    while node != end + _ASSISTANT and node != end + _START:
        letter, _, node = min((letter, cost, to) for letter, cost, to in _arcs(turns, node)
                              if prices[node] == cost + prices[to])
        edits.append(letter)
    return "".join(edits), prices[_START]


def _fault(role: str, text: str, seen: set[bytes]) -> str:
    """The first fault of a turn, after those whose digests are in ``seen``."""
    key = hashlib.sha256(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()
    repeated = key in seen
    seen.add(key)
    if not _WORD.search(text):
        return "b"
    if repeated:
        return "d"
    return "-" if _LAST.search(text[-1000:] if text[-1000:].strip("\x20\x09\x0a\x0b\x0c\x0d")
                               else text)[1] in ".!?" else "t"


def repair_turns(turns: list[tuple[int | None, str, str]]) -> dict:
    """What is wrong with the turns of one conversation, in order, and its repair."""
    seen: set[bytes] = set()
    faults = [_fault(role, text, seen) for _, role, text in turns]
    initials = [role[:1] or " " for _, role, _ in turns]
    audit, cost = cheapest_edits("".join(r + f for r, f in zip(initials, faults)))
    repaired, state, left = [], _START, iter(zip(turns, initials))
    for edit in audit:
        (_, role, text), initial = (None, "", ""), ""
        if edit != "I":
            (_, role, text), initial = next(left)
        if edit == "D":
            continue
        state = _KEPT[state][initial] if edit == "K" else _NEXT[state]
        repaired.append({"role": role if edit == "K" else _ROLES[state], "text": text})
    numbers = {turn for turn, _, _ in turns if turn is not None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{name: faults.count(name[0]) for name in FAULTS},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": repaired}


_COUNTS = ("gaps", *FAULTS, "illegal", "cost")
_REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

# Characters of repaired text that are returned together.
_BATCH_CHARS = 4_000_000


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Key, id and turns of one conversation after another, from sorted rows."""
    key, conv, turns = None, None, []
    for batch in batches:
        for new, conv_id, turn, role, text in zip(*(batch.column(c).to_pylist() for c in (
                "key", "conv_id", "turn", "role", "text"))):
            if turns and new != key:
                yield conv, turns
                turns = []
            key, conv = new, conv_id
            turns.append((turn, role, text))
    if turns:
        yield conv, turns


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are in order
    of ``turn``, NULL first, then of role and text; a NULL role or text counts as one
    space, and rows with a NULL ``conv_id`` are one conversation. Returns ``conv_id`` and

    * ``gaps``: numbers missing between the lowest and the highest turn;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no words, the
      same role and text as an earlier turn, or no closing ``.``, ``!`` or ``?``;
    * ``illegal``: neighbouring turns whose roles can't follow each other;
    * ``cost`` and ``audit``: the cheapest repair, K (keep), R (give
      another role), D (delete) and I (insert) for each edit in order;
    * ``repaired``: the role and text of the turns after it.

    A task holds one conversation at a time, whose repaired text is one value anyway.
    """
    kind = dict(conversations.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, size = [], [], 0

        def batch() -> pa.RecordBatch:
            return pa.record_batch({
                "conv_id": pa.array(ids, id_type[0]),
                **{c: pa.array([f[c] for f in found], pa.int64()) for c in _COUNTS},
                "audit": pa.array([f["audit"] for f in found], pa.string()),
                "repaired": pa.array([f["repaired"] for f in found], _REPAIRED)})

        id_type: list[pa.DataType] = []

        def typed() -> Iterator[pa.RecordBatch]:
            for given in batches:
                id_type[:] = [given.schema.field("conv_id").type]
                yield given

        for conv, turns in _conversations(typed()):
            ids.append(conv)
            found.append(repair_turns(turns))
            size += sum(len(text) for _, _, text in turns)
            if size > _BATCH_CHARS or len(ids) >= 5000:
                yield batch()
                ids, found, size = [], [], 0
        if ids:
            yield batch()

    # The key tells a NULL id from every other one.
    rows = conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"), "conv_id",
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"))
    return (rows.repartition("key")
            .sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "text")
            .mapInArrow(run, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in _COUNTS)
                        + ", audit string, repaired array<struct<role string, text string>>"))


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired turns for every id in ``ids``.

    The digest covers ``role:text`` of each turn, joined by newlines. An id that has no
    rows in ``conversations`` gets zeros and empty texts.
    """
    repaired = repair_conversations(conversations)
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])),
                         "\n")
    found = repaired.select(F.col("conv_id").alias("_id"), *_COUNTS, "audit",
                            F.sha2(lines, 256).alias("repaired_sha256"))
    every = ids.select("conv_id").distinct()
    return (every.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _COUNTS],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
