"""Scores texts with a hierarchical Pitman-Yor model of words and their letters.

A word is predicted from the word before it; what that leaves open goes to how
common the word is, and then to how it is spelled, so that unknown words have a
probability too. Spelling predicts each symbol from the three before it. Every context
is a restaurant in which words or symbols are dishes; a new table sends a customer to
the restaurant of the next shorter context, which all longer ones share. The
customers are seated over and over, and the probabilities are averaged over samples.

Letters are counted over all training texts. With 64 symbols and a context of three there are
at most 2**24 counts, so this part has a fixed greatest size however large the
corpus is, and it goes to every task. Words and pairs of neighbours are counted over all
training texts as well. Frequent words go to every task, all others are joined. Pairs
stay in groups of contexts, each in one task, to which the texts send their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from storefront.llm.words import SPACED, U64, lower_ascii, mix, slices, split_words, text_bytes

SYMBOLS = 64
CONTEXT = 3
CODES = SYMBOLS ** (CONTEXT + 1)

# Sweeps over all restaurants before the first sample, and samples averaged.
WARM_UP = 4
SAMPLES = 6
STRENGTH = 1.0
# Customers of a dish that are seated one by one; later ones are seated in groups.
ONE_BY_ONE = 32

# At most so many words, the most frequent ones, go to every task.
FREQUENT = 1_000_000
# Distinct words a task holds before it hands on their counts.
HELD_WORDS = 4_000_000
# Pairs of neighbours in a group of contexts. A context with more than an eighth of
# them is spread over all groups.
GROUP_PAIRS = 2_000_000

# Neighbours in packed columns: those of one group of contexts in one slice of texts.
PACKED = {"context": np.uint64, "word": np.uint64, "learnt": np.uint8, "place": np.int32,
          "spelled": np.float32}

# Stands for the end of a text among the hashes of words.
END = U64(0x5EED5EED5EED5EED)


def _symbol_table() -> np.ndarray:
    """Symbol of each byte: 0 is the end, 1 white space, then letters, digits, marks and
    groups of the bytes that make up other characters."""
    table = np.full(256, 49, np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = 1
    table[ord("a"):ord("z") + 1] = np.arange(2, 28)
    table[ord("0"):ord("9") + 1] = 28
    for i, mark in enumerate(".,-'\"():;!?/|%&*#$@_"):
        table[ord(mark)] = 29 + i
    table[0x80:0xC0] = 50 + (np.arange(64) >> 3)
    table[0xC0:] = 58 + np.minimum(np.arange(64) >> 2, 5)
    return table


_SYMBOL = _symbol_table()
# White space is one symbol for any run of it; the other groups share their
# probability evenly among their bytes.
_BYTES_OF = np.bincount(_SYMBOL[np.r_[:0x41, 0x5B:256]], minlength=SYMBOLS).clip(1)
_BYTES_OF[1] = 1


def letter_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol of each text with the three before it as one number, and the edges.

    Every word closes with white space, one symbol for any run of it, and is spelled
    without regard to the word before. Every text finishes with an end.
    """
    data, edges = text_bytes(texts)
    symbols = np.insert(_SYMBOL[lower_ascii(data)], edges[1:], 1)
    doc = np.repeat(np.arange(len(texts)), np.diff(edges) + 1)
    blank = symbols == 1
    # White space counts only directly after a word of the same text.
    follows = np.zeros(len(symbols), bool)
    follows[1:] = ~blank[:-1] & (doc[1:] == doc[:-1])
    kept = ~blank | follows
    symbols, doc = symbols[kept], doc[kept]
    sizes = np.bincount(doc, minlength=len(texts)) + 1
    ends = np.cumsum(sizes)
    # Three ends before each text keep the context within it.
    stream = np.zeros(CONTEXT * (len(texts) + 1) + (ends[-1] if len(ends) else 0), np.int32)
    places = np.arange(len(symbols)) + doc + CONTEXT * (doc + 1)
    stream[places] = symbols
    # The first word starts like all others, after white space.
    stream[np.r_[0, ends[:-1]] + CONTEXT * np.arange(1, len(texts) + 1) - 1] = 1
    counted = np.arange(ends[-1] if len(ends) else 0) + CONTEXT * (
        1 + np.repeat(np.arange(len(texts)), sizes))
    codes = np.zeros(len(stream), np.int32)
    for i in range(CONTEXT + 1):
        codes[i:] |= stream[:len(stream) - i] << (6 * i)
    codes = np.where(codes >> 6 & 63 == 1, codes & SYMBOLS ** 2 - 1, np.where(
        codes >> 12 & 63 == 1, codes & SYMBOLS ** 3 - 1, codes))
    return codes[counted], np.r_[0, ends]


def _spelled(codes: np.ndarray, letter_scores: np.ndarray) -> np.ndarray:
    """log10 probability of the letters of each word, its closing space included, and of
    each end."""
    last, before = codes & 63, codes >> 6 & 63
    starts = np.flatnonzero((last != 1) & (before <= 1) | (last == 0))
    return np.add.reduceat(letter_scores[codes].astype(np.float64), starts)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text with one end after them, and the edges."""
    words, edges = split_words(texts, SPACED)
    return np.insert(words, edges[1:], END), edges + np.arange(len(edges))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of letter codes (``word`` false) and of words in the texts of a task."""
    letters, held = np.zeros(CODES, np.int64), []

    def rows(keys: np.ndarray, counts: np.ndarray, word: bool) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(keys), 1 << 18):
            part = slice(i, i + (1 << 18))
            yield pa.record_batch({"word": pa.array(np.full(len(keys[part]), word)),
                                   "key": pa.array(keys[part].view(np.int64)),
                                   "count": pa.array(counts[part])})

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([c for _, c in held])).astype(np.int64)

    for batch in slices(batches, "text"):
        codes, counts = np.unique(letter_codes(batch.column("text"))[0], return_counts=True)
        letters[codes] += counts
        held.append(np.unique(_tokens(batch.column("text"))[0], return_counts=True))
        if sum(len(k) for k, _ in held) > HELD_WORDS:
            held = [merged()]
            if len(held[0][0]) > HELD_WORDS // 2:
                yield from rows(*held.pop(), True)
    if held:
        yield from rows(*merged(), True)
    codes = np.flatnonzero(letters)
    yield from rows(codes, letters[codes], False)


def _seat(rng, customers: np.ndarray, pull: np.ndarray, discount: float) -> np.ndarray:
    """Tables that serve each dish after all of its customers have sat down in turn.

    ``pull`` is the weight of opening a table for the dish. From the 33rd customer
    on, those that add an eighth to the dish sit down at once.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        group = 1 if seated < ONE_BY_ONE else seated // 8
        here = np.minimum(group, customers[active] - seated)
        middle = seated + (here - 1) / 2
        chance = pull[active] / (pull[active] + np.maximum(
            middle - discount * tables[active], 1 - discount))
        tables[active] += rng.binomial(here, chance)
        seated += group
        active = active[customers[active] > seated]
    return tables


def fit_letters(codes: np.ndarray, counts: np.ndarray, seed: int = 1) -> np.ndarray:
    """log10 probability of the last symbol of every code, given the others."""
    rng = np.random.default_rng(seed)
    keys, parent = [codes], []
    for length in range(CONTEXT, 0, -1):
        shorter, at = np.unique(keys[-1] % SYMBOLS ** length, return_inverse=True)
        keys.append(shorter)
        parent.append(at)
    # Restaurants from the longest context to the empty one.
    customers = [counts] + [np.zeros(len(k), np.int64) for k in keys[1:]]
    for i, at in enumerate(parent):
        customers[i + 1] = np.bincount(at, minlength=len(keys[i + 1])).astype(np.int64)
    tables = [np.minimum(c, 1) for c in customers]
    ones, twos = [(c == 1).sum() + 1 for c in customers], [(c == 2).sum() + 1 for c in customers]
    discounts = [float(np.clip(a / (a + 2 * b), 0.1, 0.9)) for a, b in zip(ones, twos)]
    total = np.zeros(CODES, np.float32)
    for sweep in range(WARM_UP + SAMPLES):
        predicted = _predict(keys, customers, tables, discounts)
        if sweep >= WARM_UP:
            total += predicted[0]
        for i, own in enumerate(keys):
            above = predicted[i + 1][own % SYMBOLS ** (CONTEXT - i)] if i < CONTEXT else 1 / SYMBOLS
            open_tables = np.bincount(own // SYMBOLS, tables[i])[own // SYMBOLS]
            tables[i] = _seat(rng, customers[i], (STRENGTH + discounts[i] * open_tables) * above,
                              discounts[i])
            if i < CONTEXT:
                customers[i + 1] = np.bincount(parent[i], tables[i]).astype(np.int64)
    total /= SAMPLES
    total /= np.tile(_BYTES_OF.astype(np.float32), CODES // SYMBOLS)
    return np.log10(total, out=total)


def _predict(keys, customers, tables, discounts) -> list[np.ndarray]:
    """Probabilities of all symbols in all contexts, the longest first."""
    found = [np.full(SYMBOLS, 1 / SYMBOLS, np.float32)]
    for i in range(CONTEXT, -1, -1):
        contexts = SYMBOLS ** (CONTEXT - i)
        room = np.bincount(keys[i] // SYMBOLS, customers[i], minlength=contexts) + STRENGTH
        opened = np.bincount(keys[i] // SYMBOLS, tables[i], minlength=contexts)
        shared = ((STRENGTH + discounts[i] * opened) / room).astype(np.float32)
        # A context without its first symbol has the probabilities found last.
        level = (shared.reshape(-1, len(found[-1]) // SYMBOLS, 1)
                 * found[-1].reshape(1, -1, SYMBOLS)).ravel()
        level[keys[i]] += ((customers[i] - discounts[i] * tables[i])
                           / room[keys[i] // SYMBOLS]).astype(np.float32)
        found.append(level)
    return found[:0:-1]


def _pack(values: np.ndarray) -> bytes:
    """Compressed values, first the lowest byte of each, then the next."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(row: dict) -> dict[str, np.ndarray]:
    found = {}
    for name, kind in PACKED.items():
        size = np.dtype(kind).itemsize
        planes = np.frombuffer(pa.decompress(row[name], row["size"] * size, codec="zstd"), np.uint8)
        found[name] = np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()
    return found


class _Head:
    """Frequent words. Their rank by count stands for their hash in pairs, as it packs
    better; no other word's hash is likely to be so small."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, total: int):
        """``keys`` and ``counts`` start with the most frequent word."""
        self.keys, self.counts, self.total = keys, counts, total
        self.ranks = np.argsort(keys)
        self.sorted = keys[self.ranks]
        self.groups = -(-total // GROUP_PAIRS) or 1
        self.spread = np.append(counts > GROUP_PAIRS // 8, False)
        # All other words start as if they had come once.
        self.chances = np.append(counts, 1) / max(total, 1)

    def __reduce__(self):
        # The rest takes less time to work out again than to send to every task.
        return _Head, (self.keys, self.counts, self.total)

    def codes(self, words: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return words
        at = np.minimum(np.searchsorted(self.sorted, words.view(np.int64)), len(self.keys) - 1)
        return np.where(self.sorted[at].view(U64) == words, self.ranks[at].astype(U64), words)

    def places(self, codes: np.ndarray) -> np.ndarray:
        """Rank of each frequent word; all others share the one after the last."""
        return np.minimum(codes, U64(len(self.keys))).astype(np.int64)

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        return np.where(codes < U64(len(self.keys)), np.append(self.keys, 0)[self.places(codes)],
                        codes.view(np.int64))

    def packed(self, pairs: dict[str, np.ndarray], start: int) -> pa.RecordBatch:
        """A row for each group of contexts."""
        context, word = pairs["context"], pairs["word"]
        group = mix(context + np.where(self.spread[self.places(context)], mix(word), U64(0))
                    ) % U64(self.groups)
        # Equal contexts side by side pack better. Small numbers sort in linear time.
        group = group.astype(np.uint16 if self.groups < 1 << 16 else np.uint32)
        order = np.argsort(np.minimum(context, U64(0xFFFF)).astype(np.uint16), kind="stable")
        order = order[np.argsort(group[order], kind="stable")]
        pairs = {k: pairs[k][order].astype(kind) for k, kind in PACKED.items()}
        cuts = np.r_[0, np.flatnonzero(np.diff(group[order])) + 1, len(group)]
        return pa.record_batch({
            "group": pa.array(group[order[cuts[:-1]]].astype(np.int32)),
            "start": pa.array(np.full(len(cuts) - 1, start)),
            "size": pa.array(np.diff(cuts).astype(np.int32)),
            **{k: pa.array([_pack(x[i:j]) for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())
               for k, x in pairs.items()}})


class _Restaurants:
    """The contexts of one group, with the words that follow them in training texts."""

    def __init__(self, rows: list[dict], head: _Head):
        parts = [{k: np.zeros(0, kind) for k, kind in PACKED.items()}, *map(_unpack, rows)]
        self.contexts = np.unique(np.concatenate([np.unique(x["context"]) for x in parts]))
        context = np.concatenate([np.searchsorted(self.contexts, x["context"][x["learnt"] > 0])
                                  for x in parts])
        self.words, word = np.unique(np.concatenate([x["word"][x["learnt"] > 0] for x in parts]),
                                     return_inverse=True)
        pairs = np.sort(context * len(self.words) + word)
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        self.pairs, self.customers = pairs[first], np.diff(np.r_[first, len(pairs)])
        self.context, self.word = np.divmod(self.pairs, max(len(self.words), 1))
        self.once, self.twice = [int((self.customers == i).sum()) for i in (1, 2)]
        self.places = head.places(self.contexts)
        # A spread context has customers and tables in other groups too.
        self.spread = head.spread[self.places]
        self.seated = np.where(self.spread, np.append(head.counts, 0)[self.places],
                               np.bincount(self.context, self.customers, len(self.contexts)))

    def seat(self, chances: np.ndarray, discount: float, elsewhere: np.ndarray | None,
             samples: int) -> None:
        """Mean number of tables of each pair and context, given the chance of each word.

        ``elsewhere`` has the tables of spread contexts; without it, those here stand for all.
        """
        rng, self.discount = np.random.default_rng(len(self.pairs)), discount
        here = np.bincount(self.context, self.customers, len(self.contexts))
        several = np.flatnonzero(self.customers > 1)
        tables = np.ones(len(self.pairs))
        self.tables, self.opened = np.zeros(len(self.pairs)), np.zeros(len(self.contexts))
        for sweep in range(WARM_UP + samples):
            opened = np.bincount(self.context, tables, len(self.contexts))
            opened = np.where(self.spread, opened * self.seated / np.maximum(here, 1)
                              if elsewhere is None else elsewhere[self.places], opened)
            if sweep >= WARM_UP:
                self.tables += tables / samples
                self.opened += opened / samples
            pull = STRENGTH + self.discount * opened[self.context[several]]
            tables[several] = _seat(rng, self.customers[several],
                                    pull * chances[self.word[several]], self.discount)

    def predict(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What a pair's own customers make up of its probability, and the share of the
        probability that its word has in any context."""
        c = np.searchsorted(self.contexts, context)
        room = STRENGTH + self.seated[c]
        own, share = np.zeros(len(word)), (STRENGTH + self.discount * self.opened[c]) / room
        if len(self.pairs):
            w = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            key = c * len(self.words) + w
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            known = (self.pairs[at] == key) & (self.words[w] == word)
            own[known] = ((self.customers[at] - self.discount * self.tables[at]) / room)[known]
        return own, share


def _neighbours(texts: pa.Array, head: _Head, letter_scores: np.ndarray):
    """Every token with the one before it, or an end, and the edges between the texts."""
    tokens, edges = _tokens(texts)
    codes = head.codes(np.r_[END, tokens])
    place = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(edges))
    return {"context": codes[:-1], "word": codes[1:], "place": place,
            "spelled": _spelled(letter_codes(texts)[0], letter_scores).astype(np.float32)}, edges


def _kept(rows: DataFrame) -> DataFrame:
    """A checkpoint that leaves no shuffle files behind, as the next steps need the disk."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    conf = rows.sparkSession.conf
    before = conf.get(name, "false")
    conf.set(name, "true")
    try:
        return rows.checkpoint()
    finally:
        conf.set(name, before)


def _discount(once: int, twice: int) -> float:
    """The usual estimate from how many dishes have one customer and how many have two."""
    return min(max((once + 1) / (once + 2 * twice + 2), 0.1), 0.9)


def _group(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, list[dict]]:
    """The rows of texts and the packed pairs in a task, which has one group of contexts."""
    group = pa.Table.from_batches(batches)
    pairs = group.select(["start", "size", *PACKED]).filter(pc.is_valid(group["size"]))
    return group.filter(pc.is_null(group["size"])), pairs.to_pylist()


def _count_words(packed: DataFrame, head: _Head) -> tuple[DataFrame, float]:
    """``count``, ``tables`` in all contexts, ``spelled`` and ``opened`` of every word, and the
    discount of pairs.

    ``opened`` counts the tables in the context of a word, if that context is spread.
    """
    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = _group(batches)[1]
        here = _Restaurants(rows, head)
        if not len(here.pairs):
            return
        here.seat(head.chances[head.places(here.words)], _discount(here.once, here.twice), None, 1)
        spelled = np.zeros(len(here.words), np.float32)
        for part in map(_unpack, rows):
            given = (part["spelled"] < 0) & (part["learnt"] > 0)
            spelled[np.searchsorted(here.words, part["word"][given])] = part["spelled"][given]
        spread = here.contexts[here.spread]
        none = np.zeros(len(spread))
        opened = np.bincount(here.context, here.tables, len(here.contexts))[here.spread]
        size = len(here.words)
        found = pa.record_batch({
            "key": head.hashes(np.r_[here.words, spread]),
            "count": np.r_[np.bincount(here.word, here.customers, size), none].astype(np.int64),
            "tables": np.r_[np.bincount(here.word, here.tables, size), none].astype(np.int64),
            "spelled": np.r_[spelled, none].astype(np.float32),
            "opened": np.r_[np.zeros(size), opened].astype(np.float32),
            # The figures of the whole group stand in its first row.
            **{k: np.r_[n, np.zeros(size + len(spread) - 1)].astype(np.int64)
               for k, n in (("once", here.once), ("twice", here.twice))}})
        yield found

    seen = Observation()
    words = _kept(
        packed.mapInArrow(seat, "key long, count long, tables long, spelled float, "
                                "opened float, once long, twice long")
        .observe(seen, F.sum("once").alias("once"), F.sum("twice").alias("twice"))
        .groupBy("key").agg(F.sum("count").alias("count"), F.sum("tables").alias("tables"),
                            F.min("spelled").alias("spelled"),
                            F.sum("opened").cast("float").alias("opened")))
    # Nothing is observed where there is no text.
    return words, _discount(seen.get["once"], seen.get["twice"]) if head.total else 0.5


# Columns of a text that only one of its rows carries.
OWN = ["doc_id", "held_out", "n_tokens", "frequent", "part"]
PAIRS_DDL = "group int, start long, size int, " + ", ".join(f"{k} binary" for k in PACKED)


def _seat_words(words: DataFrame, discount: float, opened: float) -> DataFrame:
    """Adds ``served``, the mean number of tables of each word where no context counts."""
    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            customers = batch.column("tables").to_numpy()
            pull = (STRENGTH + discount * opened) * 10 ** batch.column("spelled").to_numpy().astype(float)
            served = sum(_seat(rng, customers, pull, discount) for _ in range(SAMPLES)) / SAMPLES
            yield batch.append_column("served", pa.array(served, pa.float64()))

    return words.mapInArrow(seat, "key long, count long, tables long, spelled float, opened float, "
                            "served double")


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Log probabilities of every text under models of the training texts.

    ``training`` is a condition on the columns of ``documents``. Returns, for every row, ``doc_id``,
    ``held_out`` (not a training text), ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in training texts), ``train_tokens``, ``base_score`` (an
    add-one word model, to compare with) and ``score``, both as log10 of the
    probability of the whole text. NULL and empty texts are an end alone.
    """
    held_out = ~F.coalesce(training, F.lit(False))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    learnt = rows.where("NOT held_out").select("text")
    counts = _kept(learnt.mapInArrow(_count, "word boolean, key long, count long")
                   .groupBy("word", "key").agg(F.sum("count").alias("count"))
                   .where("NOT word OR count > 1"))
    # How many words there are of each count, the highest first.
    sizes = (counts.where("word").groupBy("count").agg(F.count("*").alias("words"))
             .orderBy(F.desc("count")).toArrow())
    each, distinct = sizes["count"].to_numpy(), sizes["words"].to_numpy()
    frequent = F.col("count") >= int(min(each[np.cumsum(distinct) <= FREQUENT], default=1 << 62))
    letters = counts.where("NOT word").select("key", "count").orderBy("key").toArrow()
    codes, times = letters["key"].to_numpy(), letters["count"].to_numpy()
    # Contexts that never occur repeat those found for shorter ones, so this packs well.
    letter_scores = pa.compress(fit_letters(codes, times), codec="zstd", asbytes=True)
    # Every token starts after white space.
    n = int(times[(codes >> 6 & 63 == 1) & (codes & 63 != 1)].sum())
    top = counts.where("word").where(frequent).orderBy(F.desc("count"), "key").toArrow()
    head = _Head(top["key"].to_numpy(), top["count"].to_numpy(), n)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = TaskContext.get().partitionId() << 40
        scores = np.frombuffer(pa.decompress(letter_scores, 4 * CODES, codec="zstd"), np.float32)
        for batch in slices(batches, "text"):
            size = batch.num_rows
            found, edges = _neighbours(batch.column("text"), head, scores)
            place, at = found["place"], head.places(found["word"])
            known = at < len(head.keys)
            found["learnt"] = ~batch.column("held_out").to_numpy(zero_copy_only=False)[place]
            # One spelling of a frequent word is enough.
            given = ~known
            given[np.unique(np.where(known & found["learnt"], at, -1), return_index=True)[1]] = True
            found["spelled"] = np.where(given, found["spelled"], np.float32(0))
            packed = head.packed(found, start)
            own = {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                   "n_tokens": pa.array(np.diff(edges)),
                   "frequent": pa.array(np.bincount(place[known], minlength=size)),
                   "part": pa.array(np.bincount(place[known], np.log10(
                       head.counts[at[known]] + 1.0), minlength=size).astype(float))}
            # The figures of the texts are rows of their own.
            yield pa.record_batch({
                "group": pa.array(np.arange(size, dtype=np.int32) % head.groups),
                "start": pa.array(start + np.arange(size)), "size": pa.nulls(size, pa.int32()),
                **{k: pa.nulls(size, pa.binary()) for k in PACKED}, **own})
            yield pa.record_batch(dict(zip(packed.schema.names, packed.columns)) | {
                k: pa.nulls(packed.num_rows, x.type) for k, x in own.items()})
            start += size

    own = (f"doc_id {dict(documents.dtypes)['doc_id']}, held_out boolean, n_tokens long, "
           "frequent long, part double")
    packed = _kept(rows.mapInArrow(pairs, f"{PAIRS_DDL}, {own}")
                   .repartitionById(head.groups, F.col("group")))
    words, pair_discount = _count_words(packed, head)
    v, total, once, twice = words.agg(
        F.count("*"), F.coalesce(F.sum("tables"), F.lit(0)), F.count_if(F.col("tables") == 1),
        F.count_if(F.col("tables") == 2)).head()
    discount = _discount(once, twice)
    opened, sums = float(v), F.coalesce(F.sum("served"), F.lit(0.0))
    for _ in range(2):
        # A word with one customer has one table.
        opened = once + (_seat_words(words.where("tables > 1"), discount, opened)
                         .agg(sums).head()[0])
    top = _seat_words(words.where(frequent), discount, opened).orderBy(F.desc("count"), "key")
    rare = _seat_words(words.where(~frequent), discount, opened)
    top, opened = top.toArrow(), rare.agg(sums).head()[0]
    opened += top["served"].to_numpy().sum()
    room, spelling_share = STRENGTH + total, (STRENGTH + discount * opened) / (STRENGTH + total)
    chances = ((top["tables"].to_numpy() - discount * top["served"].to_numpy()) / room
               + spelling_share * 10 ** top["spelled"].to_numpy().astype(float))
    rare = rare.select("key", "count", (
        (F.col("tables") - F.lit(discount) * F.col("served")) / F.lit(room)
        + F.lit(float(spelling_share)) * F.pow(F.lit(10.0), "spelled")).alias("chance"))
    elsewhere = np.append(top["opened"].to_numpy(), 0)
    chances = np.append(chances, max(1 - chances.sum(), 0) / max(v - len(head.keys), 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        texts, rows = _group(batches)
        here = _Restaurants(rows, head)
        here.seat(chances[head.places(here.words)], pair_discount, elsewhere, SAMPLES)
        starts, places, sums, rare = [], [], [], []
        for row in rows:
            part = _unpack(row)
            own, share = here.predict(part["context"], part["word"])
            at = head.places(part["word"])
            known = at < len(head.keys)
            touched, place = np.unique(part["place"][known], return_inverse=True)
            starts.append(row["start"])
            places.append(touched)
            sums.append(np.bincount(place, np.log10(own[known] + share[known] * chances[at[known]]),
                                    len(touched)))
            rare.append((row["start"] + part["place"][~known].astype(np.int64), part["word"][~known].view(np.int64),
                         part["spelled"][~known], own[~known], share[~known]))
        # Rows without a word need a key too, or they would all meet in one task.
        key = lambda row: pa.array(mix(np.asarray(row, np.int64).view(U64)).view(np.int64))
        found = [pa.table({"row": texts["start"], "key": key(texts["start"].to_numpy()),
                           **{k: texts[k] for k in OWN}})]
        if rows:
            found.append(pa.table({"row": pa.array(starts), "key": key(starts),
                                   "places": pa.array(places, pa.list_(pa.int32())),
                                   "sums": pa.array(sums, pa.list_(pa.float32()))}))
            found.append(pa.table(dict(zip(("row", "key", "spelled", "own", "share"),
                                           map(np.concatenate, zip(*rare))))))
        kinds = {"row": pa.int64(), "key": pa.int64(), **{k: texts[k].type for k in OWN},
                 "places": pa.list_(pa.int32()), "sums": pa.list_(pa.float32()),
                 "spelled": pa.float32(), "own": pa.float32(), "share": pa.float32()}
        for t in found:
            yield from pa.table({k: t[k].cast(kind) if k in t.column_names else pa.nulls(len(t), kind)
                                 for k, kind in kinds.items()}).to_batches(1 << 18)

    scored = packed.mapInArrow(score, f"row long, key long, {own}, places array<int>, "
                                      "sums array<float>, spelled float, own float, share float")
    is_word, count = F.col("spelled").isNotNull(), F.coalesce("count", F.lit(0))
    # A long word is too unlikely for a float, so the logarithm is carried.
    likely = F.when(count > 0, F.log10(F.col("own") + F.col("share") * F.col("chance"))).otherwise(
        F.log10("share") + F.lit(float(np.log10(spelling_share))) + F.col("spelled"))
    return (scored.join(rare, "key", "left")
            .select("row", *OWN, F.when(is_word & (count > 0), 1).otherwise(0).alias("known"),
                    F.when(is_word, F.log10(count + 1.0)).otherwise(0.0).alias("rest"),
                    F.when(is_word, likely).otherwise(0.0).alias("likely"),
                    F.inline_outer(F.arrays_zip("places", "sums")))
            .groupBy((F.col("row") + F.coalesce("places", F.lit(0))).alias("row"))
            .agg(*[F.max(c).alias(c) for c in OWN], F.sum("known").alias("known"),
                 F.sum("rest").alias("rest"),
                 F.sum(F.col("likely") + F.coalesce("sums", F.lit(0.0))).alias("score"))
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("frequent") + F.col("known")).alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"),
                    (F.col("part") + F.col("rest") - F.col("n_tokens")
                     * F.log10(F.lit(float(n + v + 1)))).alias("base_score"), "score"))
