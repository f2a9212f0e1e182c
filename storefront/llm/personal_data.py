"""Finds personal data: exact patterns, and a semi-Markov random field for the rest.

Patterns find well-formed addresses and numbers. People also write them with
other separators or without the country code. A conditional random
field over whole segments finds those: it scores every segment of a bounded
number of tokens by features of the segment as a whole (its shape, digits,
check sum and neighbours), and dynamic programming weighs all ways to cut a
passage into segments. It is trained on spans of every kind that the patterns
find in the corpus, up to a number for each kind, and on respellings of them.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.words import slices

KINDS = ("email", "ip", "card", "phone")

# Spans of each kind that the random field is trained on at most, as they are and
# respelled. They are chosen from the whole corpus, so rare kinds have examples too.
EXAMPLES = 100
EPOCHS = 6
RATE = 0.3

# Tokens of a segment at most.
MOST_TOKENS = 17
# Probability from which a segment counts.
LEAST_PROBABILITY = 0.95

SLOTS = 1 << 12

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is taken whole or not at all, so long runs cost no more than their length.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.DOTALL)
_TRIGGER = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind, and end of what the patterns find, in order."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        end = found.end() if found else at + 1
        if found:
            spans.append((start, 0, end))
        at = text.find("@", end)
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255
               for x in m.group().split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c in "0123456789" for c in m.group()) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def passages(text: str) -> Iterator[tuple[int, list[str]]]:
    """Whole tokens around everything that could be part of an address or number.

    They reach as far as a segment can, and one token on, but not beyond the line.
    """
    trigger = _TRIGGER.search(text)
    while trigger:
        start = max(text.rfind("\n", 0, trigger.start()), 0)
        end = text.find("\n", trigger.end()) + 1 or len(text)
        tokens = _TOKEN.findall(text, start, end)
        edges = list(accumulate(map(len, tokens), initial=start))
        low = high = -1
        for i, token in enumerate(tokens):
            if token[0] in "@0123456789":
                if high < 0 or i - MOST_TOKENS > high:
                    if high >= 0:
                        yield edges[low], tokens[low:high]
                    low = max(i - MOST_TOKENS, 0)
                high = i + MOST_TOKENS + 1
        yield edges[low], tokens[low:high]
        trigger = _TRIGGER.search(text, end)


def _surroundings(text: str, start: int, end: int) -> tuple[str, str]:
    """Whole tokens of the line before and after a span, up to the next digit or @."""
    left = _TOKEN.findall(text, max(text.rfind("\n", 0, start), 0), start)[-MOST_TOKENS:]
    right = _TOKEN.findall(text, end, text.find("\n", end) + 1 or len(text))[:MOST_TOKENS]
    return _TRIGGER.split("".join(left))[-1], _TRIGGER.split("".join(right))[0]


def _shape(segment: str) -> str:
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", segment))
    return re.sub(r"(9[ .-])(?:9[ .-])+", r"\1*", shape)


def _sort_of(char: str) -> str:
    return "9" if char.isdigit() else "a" if char.isalpha() else char


def _features(before: str, segment: str, after: str) -> list[int]:
    """Slots of the features of one segment."""
    digits = re.sub(r"[^0-9]", "", segment)
    parts = segment.split(".")
    checked = 13 <= len(digits) <= 19 and luhn(digits)
    octets = len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)
    ends = _sort_of(segment[0]) + _sort_of(segment[-1])
    values = ("shape" + _shape(segment), f"digits{len(digits)}", f"check{checked}{octets}",
              f"ends{ends}", f"before{_sort_of(before)}{ends[0]}", f"after{ends[1]}{_sort_of(after)}",
              f"all{_shape(segment)}/{min(len(digits), 20)}/{checked}")
    return [zlib.crc32(v.encode()) % SLOTS for v in values]


def _segments(tokens: list[str]) -> np.ndarray:
    """Feature slots by start and number of tokens; a segment neither begins nor ends with
    white space, and holds a digit or an @."""
    n = len(tokens)
    slots = np.full((n, MOST_TOKENS, 7), -1, np.int64)
    for i, first in enumerate(tokens):
        if first.isspace():
            continue
        segment, telling = "", False
        for k in range(min(MOST_TOKENS, n - i)):
            token = tokens[i + k]
            segment += token
            telling = telling or token[0] in "@0123456789"
            if "\n" in token:
                break
            if telling and not token.isspace():
                slots[i, k] = _features(tokens[i - 1][-1] if i else " ", segment,
                                        tokens[i + k + 1][0] if i + k + 1 < n else " ")
    return slots


@dataclass(frozen=True)
class SegmentModel:
    """Weights of the feature slots for each kind, against 0 for a token outside."""

    weights: np.ndarray

    def probabilities(self, slots: np.ndarray) -> np.ndarray:
        """Probability of each segment and kind over all ways to cut the passage."""
        n = len(slots)
        valid = slots[:, :, 0] >= 0
        score = np.where(valid[:, :, None], self.weights[slots].sum(2), -np.inf)
        # Sums over all cuts of the tokens before and after each place; a token
        # outside of any segment counts 1.
        scale = np.exp(np.minimum(score, 40)).sum(2)
        before, after = np.zeros(n + 1), np.zeros(n + 1)
        before[0] = after[n] = 1.0
        grown = np.zeros(n + 1)
        for j in range(1, n + 1):
            k = np.arange(min(j, MOST_TOKENS))
            total = before[j - 1] * np.exp(grown[j - 1] - grown[j - 1])
            start = j - 1 - k
            total += np.sum(before[start] * np.exp(grown[start] - grown[j - 1]) * scale[start, k])
            grown[j] = grown[j - 1] + np.log(total)
            before[j] = 1.0
        late = np.zeros(n + 1)
        for i in range(n - 1, -1, -1):
            k = np.arange(min(n - i, MOST_TOKENS))
            total = 1.0 + np.sum(np.exp(late[i + 1 + k] - late[i + 1]) * scale[i, k])
            late[i] = late[i + 1] + np.log(total)
        end = np.minimum(np.arange(n)[:, None] + np.arange(1, MOST_TOKENS + 1), n)
        outside = grown[:n, None] + late[end] - grown[n]
        return np.exp(np.minimum(score, 40) + outside[:, :, None])


def _respelled(rng: random.Random, kind: int, span: str) -> tuple[str, int | None]:
    """Another way to write a span, or a number that is none (kind None)."""
    if kind == 0:
        return span.replace("@", rng.choice((" @ ", " @", "@ "))), kind
    digits = re.sub(r"[^0-9]", "", span)
    if rng.random() < 0.35:
        wrong = str((int(digits[-1]) + rng.randint(1, 9)) % 10)
        return rng.choice((digits[:rng.randint(1, 6)], digits[:4] + "-" + digits[4:6] + "-"
                           + digits[6:8], digits[:2] + "." + digits[2:4],
                           (digits[:-1] + wrong) if kind == 2 else digits[:3])), None
    if kind == 2:
        gap = rng.choice(("", " ", "-", "."))
        return gap.join(digits[i:i + 4] for i in range(0, len(digits), 4)), kind
    if kind == 3 and len(digits) >= 10:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return rng.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}")), kind
    return span, kind


def examples_of(texts: Iterable[str | None]) -> list[tuple[int, int, str, str, str]]:
    """Hash, kind, text before, span and text after of spans that the patterns find.

    Of each kind, those with the lowest hashes are chosen, ``EXAMPLES`` at most.
    """
    chosen = [{} for _ in KINDS]
    for text in texts:
        for start, kind, end in pattern_spans(text) if text and _TRIGGER.search(text) else ():
            held = chosen[kind]
            key = zlib.crc32(text[max(start - 24, 0):end + 24].encode())
            if key not in held and (len(held) < EXAMPLES or key < max(held)):
                left, right = _surroundings(text, start, end)
                held[key] = (key, kind, left, text[start:end], right)
                if len(held) > EXAMPLES:
                    del held[max(held)]
    return [held[key] for held in chosen for key in sorted(held)]


def train(spans: list[tuple[int, int, str, str, str]]) -> SegmentModel:
    """Fit the weights on spans in their surroundings, as they are and respelled."""
    rng = random.Random(1)
    examples = []
    for _, kind, left, found, right in spans:
        for span, label in ((found, kind), _respelled(rng, kind, found)):
            head = _TOKEN.findall(left)
            inner = _TOKEN.findall(span)
            if len(inner) <= MOST_TOKENS:
                slots = _segments(head + inner + _TOKEN.findall(right))
                examples.append((slots, len(head), len(inner) - 1, label))
    rng.shuffle(examples)
    weights = np.full((SLOTS, len(KINDS)), -0.5)
    squares = np.full_like(weights, 1e-2)
    for _ in range(EPOCHS):
        for slots, start, length, label in examples:
            slope = -SegmentModel(weights).probabilities(slots)
            if label is not None:
                slope[start, length, label] += 1
            i, k = np.nonzero(np.abs(slope).max(2) > 1e-4)
            for rows, change in zip(slots[i, k], slope[i, k]):
                if rows[0] >= 0:
                    squares[rows] += change ** 2
                    weights[rows] += RATE * change / np.sqrt(squares[rows])
    return SegmentModel(weights)


def find_spans(text: str, model: SegmentModel) -> tuple[list[tuple], list[tuple]]:
    """Spans of the patterns, and those with what the model adds between them."""
    known = pattern_spans(text)
    spans = list(known)
    ordered = sorted(known)
    starts = np.array([s for s, _, _ in ordered], np.int64)
    reached = np.maximum.accumulate(np.array([e for _, _, e in ordered], np.int64))
    for offset, tokens in passages(text):
        edges = np.r_[0, np.cumsum([len(t) for t in tokens])] + offset
        near = slice(np.searchsorted(reached, offset, "right"), np.searchsorted(starts, edges[-1]))
        taken = [(s, e) for s, _, e in ordered[near] if e > offset]
        # Long passages are cut where segments can't reach across both halves.
        for low in range(0, len(tokens), 200):
            lead = min(low, MOST_TOKENS)
            part = tokens[low - lead:low + 200 + MOST_TOKENS]
            slots = _segments(part)
            if not (slots[:, :, 0] >= 0).any():
                continue
            likely = model.probabilities(slots)
            for i, k, kind in zip(*np.nonzero(likely >= LEAST_PROBABILITY)):
                start, end = (int(edges[low - lead + x]) for x in (i, i + k + 1))
                if lead <= i < lead + 200 and all(end <= s or start >= e for s, e in taken):
                    spans.append((start, int(kind), end))
                    taken.append((start, end))
    return known, sorted(spans)


def sample_spans(documents: DataFrame) -> list[tuple[int, int, str, str, str]]:
    """What ``examples_of`` chooses from all documents."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = examples_of(text for batch in slices(batches, "text")
                            for text in batch.column("text").to_pylist())
        if found:
            yield pa.record_batch([pa.array(column) for column in zip(*found)], names)

    names = ["key", "kind", "left", "span", "right"]
    # Each task hands on its own choice, and the lowest hashes of all are among them.
    rows = documents.select("text").mapInArrow(
        choose, "key long, kind long, left string, span string, right string")
    rows = rows.dropDuplicates(["kind", "key"]).checkpoint()
    return [tuple(row) for kind in range(len(KINDS))
            for row in rows.where(F.col("kind") == kind).orderBy("key").limit(EXAMPLES).collect()]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every document.

    Returns, for every row, ``doc_id``, ``pattern_spans`` and ``spans``, arrays of
    ``start``, ``kind`` (a number that orders the kinds) and ``end`` in code points. NULL and empty texts hold none.
    Whatever the patterns find stays; the random field adds what lies beside it.
    """
    model = train(sample_spans(documents))
    names = ("start", "kind", "end")

    def lists(spans: list[list[tuple]]) -> pa.Array:
        flat = np.array([s for row in spans for s in row], np.int64).reshape(-1, 3)
        offsets = np.r_[0, np.cumsum([len(row) for row in spans])].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
            [pa.array(c) for c in flat.T], names))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [find_spans(t, model) if t and _TRIGGER.search(t) else ([], [])
                     for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "pattern_spans": lists([x for x, _ in found]),
                                   "spans": lists([x for _, x in found])})

    kind = "array<struct<start:long,kind:long,end:long>>"
    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {dict(documents.dtypes)['doc_id']}, pattern_spans {kind}, spans {kind}")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Numbers and places of personal data in every document.

    ``n_email`` to ``n_phone`` count what the patterns find and ``base_sha256`` is
    a digest of these spans; ``spans`` lists all, as kind:start:end.
    """
    names = F.array(*map(F.lit, KINDS))

    def listed(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"].cast("int")), s["start"], s["end"])), ",")

    def number(kind: int):
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")

    return find_personal_data(documents).select(
        "doc_id", *[number(i).alias(f"n_{name}") for i, name in enumerate(KINDS)],
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
