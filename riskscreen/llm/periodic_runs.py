"""Stretches of text that repeat themselves, such as loops of generated text or pasted menus.

A run is a stretch of words in which every word equals the one a fixed period before it, and
that can't be made longer. Runs come from squares, which are two equal stretches side by side.
A block of documents gets one suffix array over its words. Suffixes i and i + d that share
exactly d words start a square that can't move on to the right. They part in the interval
of common prefixes of length d, so it is enough to look, for each suffix of the smaller part
of every interval, whether the suffix d further on or back lies in the other part. Each square
is then moved to the left as far as it goes, which gives its run. All steps are array
operations over the block; there is no tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.texts import blocks, find_words, mix

LEAST_WORDS = 6
LEAST_REPEATS = 4
SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


class Runs(NamedTuple):
    """Runs in order of start, then period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def stretch_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... codes from each position, up to the length at which all differ.

    Equal stretches share a rank. The last ranks are the inverse suffix array. Only positions
    whose stretch isn't unique yet are sorted again.
    """
    n = len(codes)
    rank, open_, key, size = np.zeros(n, np.int64), np.arange(n), codes, 0
    ranks: list[np.ndarray] = []
    while len(open_):
        order = np.argsort(key, kind="stable")
        open_, key, old = open_[order], key[order], rank[open_[order]]
        place = np.arange(len(open_))
        new, group = np.ones(len(open_), bool), np.ones(len(open_), bool)
        new[1:], group[1:] = key[1:] != key[:-1], old[1:] != old[:-1]
        first = np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        rank = rank.copy()
        rank[open_] = old + first
        ranks.append(rank.astype(np.int32))
        alone = new & np.append(new[1:], True)
        open_, size = open_[~alone], max(1, 2 * size)
        after = open_ + size
        key = rank[open_] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
    return ranks


def shared(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many codes from positions a and b on are equal; with back, how many before them."""
    n, total = len(ranks[0]), np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        x, y = (a - total - (1 << k), b - total - (1 << k)) if back else (a + total, b + total)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        equal = inside & (ranks[k][np.where(inside, x, 0)] == ranks[k][np.where(inside, y, 0)])
        total += equal.astype(np.int64) << k
    return total


def last_lower(height: np.ndarray, places: np.ndarray, equal: bool) -> np.ndarray:
    """For each place the nearest one before it with a lower height, or, with equal, one that isn't higher.

    height[0] is lower than all others. Places jump along the links found so far.
    """
    link = np.arange(-1, len(height) - 1)
    todo = places
    while len(todo):
        at = link[todo]
        on = height[at] > height[todo] if equal else height[at] >= height[todo]
        todo, at = todo[on], at[on]
        link[todo] = link[at]
    return link[places]


def squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that can't move on to the right."""
    n, rank = len(ranks[0]), ranks[-1]
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    height = np.zeros(n + 1, np.int64)  # words that a suffix shares with the one before it in order
    near = 1 + np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
    height[near] = shared(ranks, suffixes[near - 1], suffixes[near])
    height[[0, n]] = -1
    left = last_lower(height, near, equal=True)
    right = n - last_lower(height[::-1], n - near, equal=False)
    small_left = near - left <= right - near
    first, size = np.where(small_left, left, near), np.where(small_left, near - left, right - near)
    other, end = np.where(small_left, near, left), np.where(small_left, right, near)
    part = np.repeat(np.arange(len(near)), size)
    i = suffixes[np.arange(len(part)) - np.repeat(np.cumsum(size) - size, size) + first[part]]
    depth, found = height[near][part], []
    for j, start in ((i + depth, i), (i - depth, i - depth)):
        inside = (j >= 0) & (j < n)
        place = rank[np.where(inside, j, 0)]
        hit = inside & (place >= other[part]) & (place < end[part])
        found.append((start[hit], depth[hit]))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(codes: np.ndarray, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> Runs:
    """Runs of at least `least` codes and `repeats` periods, each with its smallest period."""
    if len(codes) < 2:
        return Runs(*np.zeros((3, 0), np.int64))
    ranks = stretch_ranks(codes)
    at, period = squares(ranks)
    start, end = at - shared(ranks, at, at + period, back=True), at + 2 * period
    long = end - start >= np.maximum(least, repeats * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)  # a run also shows up with multiples of its period
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, length, period = start[new], (end - start)[new], period[new]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def _with_repeats(docs: np.ndarray, codes: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """Words of documents in which some stretch occurs twice that is as long as any run must share with itself."""
    size = min(max(least, repeats * q) - q for q in range(1, least + 1))
    if len(codes) < size:
        return np.zeros(len(codes), bool)
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        total = mix(total ^ codes[k : k + len(total)])
    order = np.argsort(total)
    twice = order[1:][total[order][1:] == total[order][:-1]]
    return np.isin(docs, docs[twice])


def _runs(least: int, repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column("text")):
                rows = len(offsets) - 1
                words = find_words(data, offsets, fold_case=False)
                codes = mix(words.hashes ^ mix(words.docs.astype(np.uint64) + np.uint64(1)))  # no word is shared by two documents
                counts = np.bincount(words.docs, minlength=rows)
                some = np.flatnonzero(_with_repeats(words.docs, codes, least, repeats))
                found = find_runs(codes[some], least, repeats)
                start, doc = some[found.start], words.docs[some[found.start]]
                marks = np.zeros(len(codes) + 1, np.int64)
                np.add.at(marks, start + found.period, 1)
                np.add.at(marks, start + found.length, -1)
                kept = np.flatnonzero(np.cumsum(marks)[:-1] == 0)
                text, ends = _joined(data, offsets, words.starts[kept], words.ends[kept], words.docs[kept])
                fields = [start - (np.cumsum(counts) - counts)[doc], found.length, found.period]
                structs = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
                bounds = np.searchsorted(doc, np.arange(rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, rows),
                        pa.array(counts),
                        pa.ListArray.from_arrays(pa.array(bounds), structs),
                        pa.StringArray.from_buffers(rows, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return run


def _joined(data, offsets, starts, ends, docs) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of each document's given words, joined by one space."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    taken = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
    gaps = ends[:-1][docs[1:] == docs[:-1]]  # white space after a word that another one follows
    data = data.copy()
    data[gaps], taken[gaps] = 0x20, True
    return data[taken], np.concatenate([[0], np.cumsum(taken)])[offsets]


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> DataFrame:
    """Runs of every whole text, and the text with each run cut down to one period.

    Words are separated by ASCII white space and compared exactly. Returns doc_id, n_words,
    runs (start and length in words, period; by start, then period) and collapsed, the words
    that no run repeats, joined by single spaces. Null, empty and blank texts have no words
    and an empty collapsed text. Repeated rows each get a row, and other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_runs(least, repeats), SCHEMA)


def run_digest(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repeats, and digests of all runs and of the collapsed text.

    Of runs with equally many repeats the first counts, then the one with the smallest period.
    """
    strength = lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run"))
    best = found.withColumn("best", F.array_max(F.transform("runs", strength))["run"])
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
