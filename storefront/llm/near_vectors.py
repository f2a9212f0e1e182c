"""Near-duplicate embeddings by cosine, compared as tiles of eight-bit codes.

Vectors are linked when their labels are equal and their cosine reaches the threshold.

1. A vector within half the threshold's angle of its nearest pivot is at home in that
   pivot's cell, all others in one common cell. Each also visits the cells of pivots so near
   that it may be linked with a vector at home there. Pivots are a bounded sample of the
   vectors; every vector is indexed.
2. Vectors of a cell are rounded to eight bits a component, and tiles of them are
   multiplied. The length of the rounding error bounds how far such a product can be
   off, so most pairs are decided for certain.
3. Only vectors with an undecided pair are compared again in full precision.

Vectors at home with a pivot are all linked with each other, which needs no comparison: a
large group of near copies costs little more than its size. Cells beyond the size of a
tile are dealt out in blocks.

No link is missed: by the angles, a vector linked with one at home with a pivot visits that
pivot's cell, and every pair of the common cell is compared. That work grows with the
square of the number of scattered vectors of one label, in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.components import connected_components

THRESHOLD = 0.93

# Most vectors that serve as pivots; below that, the square root of their number.
PIVOTS = 4096

# Vectors on one side of a tile.
TILE_ROWS = 8192

_CHUNK_VALUES = 4_000_000


def _unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of those rows, in groups of one length.

    Vectors without a direction (NULL, empty, zero, or with a component that is NULL or
    not finite) are left out.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = pc.fill_null(column.flatten().cast(pa.float64()), math.nan).to_numpy(
        zero_copy_only=False)
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    for size in np.unique(sizes[sizes > 0]):
        same = np.flatnonzero(sizes == size)
        step = max(1, _CHUNK_VALUES // int(size))
        for low in range(0, len(same), step):
            rows = same[low:low + step]
            found = values[starts[rows][:, None] + np.arange(size)]
            largest = np.abs(found).max(1)
            good = np.isfinite(largest) & (largest > 0)
            found = found[good] / largest[good, None]
            yield rows[good], found / np.linalg.norm(found, axis=1, keepdims=True)


def _fit_pivots(vectors: DataFrame, threshold: float, most: int) -> dict[int, np.ndarray]:
    """Pivots for each length of vectors, from a bounded sample chosen by hash.

    One of two pivots that are closer than half the threshold's angle is dropped, so that
    a large group of near copies has one.
    """
    wanted = min(most, math.ceil(math.sqrt(vectors.count())))
    if not wanted:
        return {}
    sample = (vectors.select("embedding").orderBy(F.xxhash64("embedding"), "embedding")
              .limit(wanted).toArrow())
    close = math.sqrt((1 + threshold) / 2)
    kept: dict[int, np.ndarray] = {}
    for _, units in _unit_vectors(sample.column("embedding")):
        size = units.shape[1]
        held = kept.get(size, np.zeros((0, size)))
        for unit in units:
            if not len(held) or (held @ unit).max() < close:
                held = np.vstack([held, unit])
        kept[size] = held
    return kept


def _fixed(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    edges = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(edges),
                                                          pa.py_buffer(rows.tobytes())])


def _codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eight-bit codes, their scales, and the lengths of what rounding took away."""
    scales = np.abs(units).max(1) / 127
    codes = np.rint(units / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(units - codes * scales[:, None], axis=1) + 1e-9


def _indexer(pivots: dict[int, np.ndarray], threshold: float) -> Callable:
    """Adds cells and codes to vectors; rows without a direction get NULLs.

    An entry of ``cells`` is twice the pivot's number, plus 1 as the vector is near
    enough to be linked with one at home there. The common cell comes after all pivots.
    """
    half = math.acos(threshold) / 2
    core, reach = math.cos(half) + 1e-12, math.cos(min(3 * half, math.pi)) - 1e-12

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = np.ones(batch.num_rows, bool)
            for rows, units in _unit_vectors(batch.column("embedding")):
                left[rows] = False
                known = pivots.get(units.shape[1], np.zeros((1, units.shape[1])))
                for low in range(0, len(rows), 1024):
                    part, unit = rows[low:low + 1024], units[low:low + 1024]
                    scores = unit @ known.T
                    best = scores.max(1)
                    inner = best >= core
                    owner, cell = np.nonzero(np.column_stack([scores >= reach, ~inner]))
                    codes, scales, errors = _codes(unit)
                    edges = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                    yield pa.record_batch(
                        [*batch.take(pa.array(part)).columns, pa.array(
                            np.full(len(part), units.shape[1], np.int32)),
                         pa.array(np.where(inner, scores.argmax(1), len(known)).astype(np.int32)),
                         pa.array(inner),
                         pa.ListArray.from_arrays(edges, (2 * cell + (cell < len(known)))
                                                  .astype(np.int32)),
                         _fixed(codes), pa.array(scales), pa.array(errors)],
                        names=_INDEXED)
            rest = batch.filter(pa.array(left))
            yield pa.record_batch([*rest.columns, *[pa.nulls(rest.num_rows, t) for t in (
                pa.int32(), pa.int32(), pa.bool_(), pa.list_(pa.int32()), pa.binary(),
                pa.float64(), pa.float64())]], names=_INDEXED)
    return run


_INDEXED = ["vec_id", "label", "embedding", "size", "home", "core", "cells", "code", "scale",
            "error"]


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups that the pairs (a, b) connect; a root is its group's first item."""
    while len(a):
        x, y = roots[a], roots[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compare_tile(tile: pa.Table, threshold: float, exact: bool) -> dict[str, np.ndarray]:
    """Links of every vector in a tile and the first vector it is connected with.

    Without ``exact``, pairs are decided by their codes, and ``unsure`` marks vectors of
    pairs that these can't decide. With it, only those pairs are counted.
    """
    n = tile.num_rows
    get = lambda name: tile.column(name).to_numpy()
    codes = np.frombuffer(b"".join(tile.column("code").to_pylist()), np.int8).reshape(n, -1)
    # Products of codes are whole numbers, which these types add up without rounding.
    codes = codes.astype(np.float32 if codes.shape[1] <= 1040 else np.float64)
    scales, errors, side, home = get("scale"), get("error"), get("side"), get("home")
    cell = get("cell_no")[0]
    here = home == cell
    lists = tile.column("cells").combine_chunks()
    widths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    others = np.full((n, widths.max()), -1)
    others[np.arange(others.shape[1]) < widths[:, None]] = lists.flatten().to_numpy() >> 1
    units = np.zeros((n, codes.shape[1])) if exact else None
    if exact:
        for rows, found in _unit_vectors(tile.column("embedding")):
            units[rows] = found

    links, unsure, roots = np.zeros(n, np.int64), np.zeros(n, bool), np.arange(n)
    if get("within")[0]:
        left = right = np.arange(n)
    else:
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    step = max(1, _CHUNK_VALUES // max(1, len(right)))
    for low in range(0, len(left), step):
        part = left[low:low + step]
        about = (codes[part] @ codes[right].T) * scales[part, None] * scales[right]
        slack = errors[part, None] + errors[right] * (1 + errors[part, None])
        a, b = np.nonzero(about + slack >= threshold)
        sure = (about - slack)[a, b] >= threshold
        a, b = part[a], right[b]
        # One of the two is at home here. If they also meet in the other's home, the
        # cell with the smaller number counts the pair.
        guest, host = np.where(here[a], b, a), np.where(here[a], a, b)
        own = here[host] & (here[guest] | (home[guest] > cell)
                            | (others[host] != home[guest][:, None]).all(1))
        if get("within")[0]:
            own &= a < b
        a, b, sure = a[own], b[own], sure[own]
        if exact:
            a, b = a[~sure], b[~sure]
            good = np.concatenate([np.einsum("ij,ij->i", units[a[i:i + 50_000]],
                                             units[b[i:i + 50_000]]) >= threshold
                                   for i in range(0, len(a), 50_000)] or [np.zeros(0, bool)])
            a, b = a[good], b[good]
        else:
            unsure[a[~sure]] = unsure[b[~sure]] = True
            a, b = a[sure], b[sure]
        links += np.bincount(a, minlength=n) + np.bincount(b, minlength=n)
        roots = _join_roots(roots, a, b)
    return {"links": links, "unsure": unsure, "root": get("row")[roots]}


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one tile after another, from batches sorted by tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch.column("tile").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(tiles)) + 1), len(tiles)] if len(tiles) else [0]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and held[-1].column("tile")[0].as_py() != tiles[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


_PLACE = ["tile", "cell_no", "within", "side", "row"]


def _compare(tiles: DataFrame, threshold: float, exact: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(batches):
            if tile.num_rows > 1:
                found = _compare_tile(tile, threshold, exact)
                some = pa.array((found["links"] > 0) | found["unsure"])
                out = tile.select(_PLACE)
                for name, values in found.items():
                    out = out.append_column(name, pa.array(values))
                yield from out.filter(some).combine_chunks().to_batches()

    return (tiles.repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(run, "tile long, cell_no int, within boolean, side int, row long, "
                             "links long, unsure boolean, root long").checkpoint())


def _deal(members: DataFrame, tile_rows: int) -> DataFrame:
    """Deal the members of each cell to tiles in which every pair that may be linked meets."""
    is_core = F.col("core") & (F.col("home") == F.col("cell_no"))
    members = members.withColumn("is_core", is_core)
    blocks = lambda kind: F.ceil(F.sum(kind.cast("long")) / tile_rows).cast("int")
    sizes = members.groupBy("label", "size", "cell_no").agg(
        blocks(~F.col("is_core")).alias("rest"), blocks(F.col("is_core")).alias("cores"),
        blocks(~F.col("is_core") & F.col("close")).alias("near"),
        F.count_if(F.col("home") == F.col("cell_no")).alias("at_home"),
        F.count("*").alias("members"))
    sizes = sizes.where("at_home > 0 AND members > 1")

    own = lambda n: F.pmod(F.xxhash64("row"), F.greatest(F.col(n), F.lit(1))).cast("int")

    def tiles(count: str, make: Callable[[Column], Column]) -> Column:
        return F.when(F.col(count) > 0, F.transform(
            F.sequence(F.lit(0), F.greatest(F.col(count), F.lit(1)) - 1), make)).otherwise(F.array())

    place = lambda kind, a, b, within, side: F.struct(
        F.xxhash64("label", "size", "cell_no", F.lit(kind), a, b).alias("tile"),
        within.alias("within"), F.lit(side).cast("int").alias("side"))
    among_rest = tiles("rest", lambda i: F.struct(
        F.xxhash64("label", "size", "cell_no", F.lit(0), F.least(i, own("rest")),
                   F.greatest(i, own("rest"))).alias("tile"),
        (i == own("rest")).alias("within"), (i < own("rest")).cast("int").alias("side")))
    to_cores = tiles("cores", lambda i: place(1, i, own("near"), F.lit(False), 1))
    to_near = tiles("near", lambda i: place(1, own("cores"), i, F.lit(False), 0))
    # Visitors of a pivot's cell meet each other elsewhere.
    places = F.when(F.col("is_core"), to_near).when(F.col("close"), to_cores).otherwise(among_rest)
    return (members.join(sizes, ["label", "size", "cell_no"])
            .withColumn("place", F.explode(places))
            .select("place.*", "cell_no", "row", "home", "cells", "code", "scale", "error"))


def near_vector_groups(embeddings: DataFrame, threshold: float = THRESHOLD,
                       pivots: int = PIVOTS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The near-duplicates of each vector.

    ``embeddings`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``.
    Returns for every row ``vec_id``, ``n_links`` (other rows linked with it),
    ``component_id`` (the smallest id it reaches over links) and ``kept`` (it is that one).

    Rows with a NULL label, and vectors without a direction, are linked with nothing;
    vectors of different lengths are not compared. Rows that repeat an id count one by
    one, and all that have the smallest id of their group are kept.
    """
    vectors = embeddings.select("vec_id", "label", "embedding")
    known = _fit_pivots(vectors.where("label IS NOT NULL"), threshold, pivots)
    kinds = dict(vectors.dtypes)
    rows = (vectors.mapInArrow(_indexer(known, threshold), (
        f"vec_id {kinds['vec_id']}, label {kinds['label']}, embedding {kinds['embedding']}, "
        "size int, home int, core boolean, cells array<int>, code binary, scale double, "
        "error double")).withColumn("row", F.monotonically_increasing_id()).checkpoint())

    placed = rows.where("home IS NOT NULL AND label IS NOT NULL")
    members = (placed.withColumn("cell", F.explode("cells"))
               .withColumn("cell_no", F.shiftright("cell", 1))
               .withColumn("close", F.col("cell") % 2 == 1))
    first = _compare(_deal(members, tile_rows), threshold, exact=False)
    again = first.where("unsure").select(*_PLACE).join(placed, "row").select(
        *_PLACE, "home", "cells", "code", "scale", "error", "embedding")
    found = first.unionByName(_compare(again, threshold, exact=True))

    cores = placed.where("core").select("label", "size", "home", "row")
    groups = cores.groupBy("label", "size", "home").agg(
        (F.count("*") - 1).alias("links"), F.min("row").alias("root"))
    found = (found.select("row", "links", "root").where("links > 0").unionByName(
        cores.join(groups.where("links > 0"), ["label", "size", "home"])
        .select("row", "links", "root")))

    counts = found.groupBy("row").agg(F.sum("links").alias("links"))
    linked = connected_components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    ids = rows.select("row", "vec_id", "label")
    grouped = ids.join(linked.withColumnRenamed("node", "row"), "row", "left").withColumn(
        "root", F.coalesce("root", "row"))
    smallest = (grouped.groupBy("root").agg(F.min("vec_id").alias("component_id")))
    return (grouped.join(smallest, "root").join(counts, "row", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))
