"""Words, shingles and their hashes for whole Arrow columns of text, computed with NumPy.

Texts are handled as UTF-8 bytes. A block of documents is hashed in a few array
passes, so no Python code runs per word. A word is a run of bytes other than
ASCII white space (0x20 and 0x09-0x0D); A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # bytes hashed at once; a longer document forms a block of its own

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a block of documents, in order of appearance."""

    hashes: np.ndarray  # uint64 per word
    docs: np.ndarray  # position of the word's document in the block
    starts: np.ndarray  # first byte of the word in the block
    ends: np.ndarray  # byte after the word


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered(n: int, seed: int = 0) -> np.ndarray:
    """n fixed pseudo-random odd 64-bit factors."""
    return mix(np.arange(1 + seed, n + 1 + seed, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of about block_bytes bytes and at most block_rows rows: first row, bytes, offsets. Every row is in one run."""
    data, offsets = utf8(texts)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, first + (block_rows or rows))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> Words:
    """Words of a block with a 64-bit hash of their bytes."""
    size = len(data)
    inside = ~SPACE[data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none)
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:size]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:size]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(hash_slices(LOWER[data] if fold_case else data, starts, ends), np.searchsorted(offsets, starts, "right") - 1, starts, ends)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of slices of the data, taken eight bytes at a time for all slices together."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))
    hashes = mix((ends - starts).astype(np.uint64))
    rows, done = np.arange(len(starts)), 0
    while len(rows):
        at, end = starts[rows] + done, ends[rows]
        part = eights[at] & FIRST_BYTES[np.minimum(end - at, 8)]
        hashes[rows] = mix((hashes[rows] ^ part) + np.uint64(0x9E3779B97F4A7C15))
        rows, done = rows[end - at > 8], done + 8
    return hashes


def shingles(words: Words, size: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of `size` consecutive words per document, sorted within each document.

    Returns the hashes of all documents one after another and rows + 1 offsets. A
    document with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    hashes, docs, *_ = words
    factors = numbered(size, seed=1000)
    counts = np.bincount(docs, minlength=rows)
    at = np.concatenate([[0], np.cumsum(counts)])
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        total += hashes[k : k + len(total)] * factors[k]
    whole = docs[: len(total)] == docs[size - 1 :] if len(total) else np.zeros(0, bool)
    values, owners = mix(total[whole]), docs[: len(total)][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        sums = np.full(len(short), 7, np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            sums[has] += hashes[at[short[has]] + k] * factors[k]
        values, owners = np.concatenate([values, mix(sums)]), np.concatenate([owners, short])
        order = np.argsort(owners, kind="stable")
        values, owners = values[order], owners[order]
    bounds = np.searchsorted(owners, np.arange(rows + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]
