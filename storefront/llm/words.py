"""Splits Arrow columns of text into hashed words, a whole batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64

# Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 3_000_000

_BYTES = np.arange(256)

# Words are runs of anything but ASCII white space.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

# Words are runs of lower-case ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = (((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
                | (_BYTES >= 0x80))

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_GRAM_STEP = U64(0xD6E8FEB86659FD93)
_powers = {step: np.ones(1, dtype=U64) for step in (_STEP, _BACK)}


def _power_table(step: int, size: int) -> np.ndarray:
    """step**0, step**1, ... modulo 2**64, grown on demand."""
    if len(_powers[step]) < size:
        factors = np.full(max(size, SLICE_BYTES + 1), step, dtype=U64)
        factors[0] = 1
        _powers[step] = np.cumprod(factors, dtype=U64)
    return _powers[step][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 edges between them; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[edges[0]:edges[-1]], edges - edges[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte as it is."""
    return data | (((data >= 65) & (data <= 90)).view(np.uint8) << 5)


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text column of each piece stays near SLICE_BYTES."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(
            zero_copy_only=False)
        if not len(sizes):
            continue
        piece = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(sizes)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the n + 1 word edges between the texts.

    ``kept`` says for each byte value whether it belongs to words. A-Z counts as a-z.
    """
    data, edges = text_bytes(texts)
    data = lower_ascii(data)
    inside = kept[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = edges[:-1][edges[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, U64), np.zeros(len(edges), np.int64)
    values = (data.astype(U64) + U64(1)) * _power_table(_STEP, len(data))
    values[~inside] = 0
    hashes = np.add.reduceat(values, starts) * _power_table(_BACK, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, edges)


def gram_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start on."""
    total = np.full(len(starts), size, dtype=U64)
    for i in range(size):
        total = total * _GRAM_STEP + words[starts + i]
    return mix(total)


def gram_starts(edges: np.ndarray, size: int) -> np.ndarray:
    """Every position from which ``size`` words follow in the same text."""
    room = np.maximum(np.diff(edges) - size + 1, 0)
    before = np.cumsum(room) - room
    return np.arange(room.sum()) + np.repeat(edges[:-1] - before, room)
