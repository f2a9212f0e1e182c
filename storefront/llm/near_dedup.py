"""Near-duplicate documents by MinHash bands, odd sketches and full sets.

The set of a document holds its distinct runs of five words. Documents whose
sets have a Jaccard similarity of 0.75 or more are linked.

1. One scan turns each text into MinHash samples. Three samples at a time form
   the key of a band; all of them are folded into a parity bitmap, an odd sketch.
   Documents with equal sets are one node from here on.
2. Nodes that share a band are compared by sketch: the population count of the
   XOR of two odd sketches estimates how many samples differ. What lies clearly
   below the threshold is discarded.
3. The nodes that remain connected are compared on their full sets, and the
   links that hold give the groups.

A node is compared only with nodes that are not yet connected with it, so a
large group of similar texts costs little more than its size. Buckets and
groups beyond a size are dealt out in blocks, every pair of blocks to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.components import connected_components
from storefront.llm.words import (SPACED, U64, gram_hashes, gram_starts, mix, slices,
                                  split_words)

WORDS = 5
THRESHOLD_PERCENT = 75

# A pair at the threshold shares one of 24 bands of 3 samples with probability 1 - 2e-6.
BANDS, ROWS = 24, 3
SAMPLES = 128
SKETCH_BITS = 512
# At the threshold about 59 bits of two sketches differ; this is more than five
# standard deviations above.
MOST_DIFFERENT_BITS = 105

# Rows of a band's bucket, and shingles of a group, that one task compares at once.
BUCKET_ROWS = 10_000
GROUP_SHINGLES = 4_000_000

_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=U64)) | U64(1)
_LOW48 = U64((1 << 48) - 1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, one after another, and their edges."""
    words, edges = split_words(texts, SPACED)
    counts = np.diff(edges)
    starts = gram_starts(edges, WORDS)
    hashes = [gram_hashes(words, starts, WORDS)]
    docs = [np.searchsorted(edges, starts, side="right") - 1]
    for size in range(1, WORDS):
        short = np.flatnonzero(counts == size)
        hashes.append(gram_hashes(words, edges[short], size))
        docs.append(short)
    # 16 bits of document and 48 bits of shingle sort as one number.
    out, ends = [], [np.zeros(1, np.int64)]
    hashes, docs = np.concatenate(hashes), np.concatenate(docs)
    for low in range(0, max(len(counts), 1), 1 << 16):
        here = (docs >= low) & (docs < low + (1 << 16)) if len(counts) > 1 << 16 else slice(None)
        keys = np.sort((docs[here] - low).astype(U64) << U64(48) | hashes[here] >> U64(16))
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
        n = min(len(counts) - low, 1 << 16)
        ends.append(np.searchsorted(keys >> U64(48), np.arange(n), side="right")
                    + ends[-1][-1])
        out.append(keys & _LOW48)
    return np.concatenate(out), np.concatenate(ends)


def _node_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """128 bits that stand for each set."""
    return np.stack([np.add.reduceat(mix(shingles + U64(s)), starts) for s in (1, 1 << 50)], 1)


def _binary(rows: np.ndarray, valid: np.ndarray) -> pa.Array:
    """One binary value per text from the rows of those that are valid."""
    width = rows.shape[1] * rows.dtype.itemsize
    offsets = np.r_[0, np.cumsum(valid * width)].astype(np.int32)
    nulls = pa.array(valid).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(valid),
                                 [nulls, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        shingles, edges = shingle_sets(batch.column("text"))
        counts = np.diff(edges)
        valid = counts > 0
        starts = edges[:-1][valid]
        n = len(starts)
        bands = np.zeros((n, BANDS), U64)
        sketch = np.zeros((n, SKETCH_BITS // 64), U64)
        keys = np.zeros((n, 2), U64)
        if n:
            spread = mix(shingles)
            keys = _node_keys(shingles, starts)
            rows = np.arange(n)
            for i, seed in enumerate(_SEEDS):
                sample = mix(np.minimum.reduceat(spread * seed, starts) + seed)
                bit = sample % U64(SKETCH_BITS)
                sketch[rows, bit >> U64(6)] ^= U64(1) << (bit & U64(63))
                if i < BANDS * ROWS:
                    bands[:, i // ROWS] = mix(bands[:, i // ROWS] * U64(31) + sample)
        every = np.zeros((len(counts), BANDS), np.int64)
        every[valid] = bands.view(np.int64)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
            "n_shingles": pa.array(counts, pa.int64()), "node": _binary(keys, valid),
            "sketch": _binary(sketch, valid),
            "bands": pa.ListArray.from_arrays(
                np.arange(len(counts) + 1, dtype=np.int32) * BANDS, every.ravel())})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        shingles, edges = shingle_sets(batch.column("text"))
        valid = np.diff(edges) > 0
        keys = _node_keys(shingles, edges[:-1][valid]) if valid.any() else np.zeros((0, 2), U64)
        yield pa.record_batch({
            "root": batch.column("root"), "wanted": batch.column("node"),
            "node": _binary(keys, valid), "shingles": pa.Array.from_buffers(
                pa.large_binary(), len(valid),
                [None, pa.py_buffer((edges * 8).astype(np.int64)),
                 pa.py_buffer(shingles.tobytes())]).cast(pa.binary())})


def _in_blocks(members: DataFrame, group: str, weight: str, most: int) -> DataFrame:
    """Deal the members of each group to cells in which every pair of them meets.

    A group whose weight is within ``most`` is one cell. A larger one is split
    into blocks, and each pair of blocks is a cell.
    """
    blocks = members.groupBy(group).agg(
        F.ceil(F.sum(weight) / most).cast("int").alias("blocks"), F.count("*").alias("size"))
    own = F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks")).cast("int")
    return (members.join(blocks.where("size > 1"), group)
            .withColumn("own", own)
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("cell", F.xxhash64(group, F.least("own", "other"),
                                           F.greatest("own", "other")))
            .drop("own", "other", "blocks", "size", group))


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell after another, from batches sorted by cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and held[-1].column("cell")[0].as_py() != cells[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple]:
    """Links that connect whatever is connected among n items.

    ``near(i, rest)`` says which of the items ``rest`` are linked with item i.
    Each item is compared only with those that nothing has reached yet.
    """
    links, rest = [], np.arange(n)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            item = reached.pop()
            hit = near(item, rest)
            found = rest[hit]
            links += [(item, x) for x in found]
            reached.extend(found)
            rest = rest[~hit]
    return links


def _links(compare: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for cell in _whole_cells(batches):
            if cell.num_rows > 1:
                nodes = cell.column("node").to_pylist()
                for i, j in spanning_links(len(nodes), compare(cell)):
                    a.append(nodes[i])
                    b.append(nodes[j])
            if len(a) > 20_000:
                yield pa.record_batch({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})
                a, b = [], []
        yield pa.record_batch({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})
    return run


def _by_sketch(cell: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = np.frombuffer(b"".join(cell.column("sketch").to_pylist()), U64).reshape(
        cell.num_rows, -1)
    return lambda i, rest: np.bitwise_count(sketches[rest] ^ sketches[i]).sum(
        1, dtype=np.int64) <= MOST_DIFFERENT_BITS


def _by_set(cell: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
    sets = [np.frombuffer(x, U64) for x in cell.column("shingles").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(ids, kind="stable")
    owners = np.repeat(np.arange(len(sets)), sizes)[order]
    starts = np.r_[0, np.cumsum(np.bincount(ids))]
    edges = np.r_[0, np.cumsum(sizes)]

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        mine = ids[edges[i]:edges[i + 1]]
        lengths = starts[mine + 1] - starts[mine]
        at = np.arange(lengths.sum()) + np.repeat(starts[mine] - np.cumsum(lengths) + lengths,
                                                  lengths)
        both = np.bincount(owners[at], minlength=len(sets))[rest]
        return 100 * both >= THRESHOLD_PERCENT * (sizes[i] + sizes[rest] - both)
    return near


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    ``documents`` has ``doc_id`` and ``text``. Returns, for every row,
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group),
    ``kept`` (the document is that one) and ``text_key`` (``xxhash64`` of the
    text, which tells rows apart that repeat an id).

    A text of fewer than five words is one shingle. A text without words, or
    NULL, has no shingles and is linked with nothing. An id may repeat or be
    NULL; a group in which every id is NULL has a NULL ``component_id`` and is kept.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kinds = dict(texts.dtypes)
    docs = texts.mapInArrow(_summaries, f"doc_id {kinds['doc_id']}, text_key long, "
                            "n_shingles long, node binary, sketch binary, "
                            "bands array<long>").checkpoint()
    nodes = (docs.where("node IS NOT NULL").groupBy("node")
             .agg(F.min("doc_id").alias("first_id"),
                  F.min(F.struct("doc_id", "text_key")).alias("sample"),
                  F.first("sketch").alias("sketch"), F.first("bands").alias("bands"),
                  F.first("n_shingles").alias("n_shingles")).checkpoint())

    bands = nodes.select("node", F.posexplode("bands").alias("band", "key")).select(
        "node", F.xxhash64("band", "key").alias("bucket"))
    shared = bands.groupBy("bucket").count().where("count > 1").select("bucket")
    members = (bands.join(shared, "bucket").join(nodes.select("node", "sketch"), "node")
               .withColumn("one", F.lit(1)))
    candidates = connected_components(_run_cells(
        _in_blocks(members, "bucket", "one", BUCKET_ROWS).select("cell", "node", "sketch"),
        _by_sketch))

    # The smallest node of a group is its root and appears only as such.
    found = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root")
                                   .distinct())
    wanted = nodes.join(found, "node").select(
        "node", "root", F.col("sample.doc_id").alias("_id"), F.col("sample.text_key").alias("_key"))
    sets = (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))
                       & (F.col("text_key") == F.col("_key")))
            .select("root", "node", "text")
            .mapInArrow(_sets, "root binary, wanted binary, node binary, shingles binary")
            .where("node = wanted")
            .withColumn("size", F.expr("length(shingles) / 8")))
    linked = connected_components(_run_cells(
        _in_blocks(sets, "root", "size", GROUP_SHINGLES).select("cell", "node", "shingles"),
        _by_set))

    grouped = (nodes.select("node", "first_id")
               .join(linked, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(smallest, "root").select("node", "component_id")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (docs.join(ids, "node", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"),
                    F.col("doc_id").eqNullSafe(own).alias("kept"), "text_key"))


def _run_cells(cells: DataFrame, compare) -> DataFrame:
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_links(compare), "a binary, b binary"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    All columns pass through unchanged. Rows that repeat both id and text stay or
    go together; ``exact_dedup`` removes such copies first.
    """
    dropped = (near_duplicate_groups(documents).where("NOT kept")
               .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    return documents.join(dropped, documents["doc_id"].eqNullSafe(dropped["_id"])
                          & (F.xxhash64(documents["text"]) == dropped["_key"]), "left_anti")
