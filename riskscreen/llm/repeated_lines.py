"""Removal of lines that repeat across documents, with Bloom filters to spare the unique ones."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.llm.buckets import join_counted
from riskscreen.llm.scratch import Scratch
from riskscreen.sources.tables import read_table

BITS_PER_LINE = 16  # with these, about one unique line in 200 is shuffled as a suspect
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 29  # every task holds the filter, so it takes at most 64 MB
SEGMENT_BITS = 1 << 16  # the filters are merged in segments of this many bits
MERGED_TOGETHER = 64  # partitions whose filters are merged in the first step
PROBES = 3
SPACE = b" \t\n\v\f\r"


def line_keys(text: str | None, min_length: int) -> list[bytes | None]:
    """Per line of a text a 128-bit hash of its key, or None where the key is too short.

    The key is the line without ASCII white space at its ends, A-Z lower-cased.
    """
    keys: list[bytes | None] = []
    for line in (text or "").encode().lower().split(b"\n"):
        line = line.strip(SPACE)
        long = len(line) >= min_length and (len(line) >= 4 * min_length or len(line.decode()) >= min_length)
        keys.append(hashlib.blake2b(line, digest_size=16).digest() if long else None)
    return keys


def filter_bits(lines: int) -> int:
    """The size of the filters for a number of lines: a power of two within the bounds."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_LINE * lines - 1).bit_length()))


def _halves(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def probes(halves: np.ndarray, bits: int) -> np.ndarray:
    """The filter bits of each key, one row per key."""
    steps = np.arange(PROBES, dtype=np.uint64)
    return ((halves[:, :1] + steps * (halves[:, 1:] | np.uint64(1))) >> np.uint64(20)) % np.uint64(bits)


def _holds(filter_: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((filter_[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1).all(1)


def _add(filter_: np.ndarray, at: np.ndarray) -> None:
    at = at.ravel()
    for bit in range(8):
        filter_[at[(at & np.uint64(7)) == bit] >> np.uint64(3)] |= np.uint8(128 >> bit)


def _pack(segment: np.ndarray) -> bytes:
    """A segment as the positions of its set bits, or as the bits themselves where that is shorter."""
    positions = np.flatnonzero(np.unpackbits(segment)).astype(np.uint16)
    return positions.tobytes() if positions.nbytes < segment.nbytes else segment.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    if len(packed) == SEGMENT_BITS // 8:
        return np.frombuffer(packed, np.uint8)
    segment = np.zeros(SEGMENT_BITS, np.uint8)
    segment[np.frombuffer(packed, np.uint16)] = 1
    return np.packbits(segment)


def _seen(min_length: int, bits: int):
    """Per partition its filters of keys seen in one document and in several, as segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            keys = [key for text in batch.column(0) for key in set(line_keys(text.as_py(), min_length)) - {None}]
            if keys:
                halves = _halves(keys)
                _, first, counts = np.unique(halves[:, 0], return_index=True, return_counts=True)
                at = probes(halves[first], bits)
                _add(twice, at[(counts > 1) | _holds(once, at)])
                _add(once, at)
        once, twice = once.reshape(-1, SEGMENT_BITS // 8), twice.reshape(-1, SEGMENT_BITS // 8)
        used = np.flatnonzero(once.any(1))
        part = TaskContext.get().partitionId() // MERGED_TOGETHER
        for few in np.array_split(used, -(-len(used) // 1024)) if len(used) else []:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * len(few), pa.int32()),
                    pa.array(few, pa.int32()),
                    pa.array([_pack(once[i]) for i in few], pa.binary()),
                    pa.array([_pack(twice[i]) for i in few], pa.binary()),
                ],
                ["part", "segment", "once", "twice"],
            )

    return run


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """One segment of several filters: a bit is seen twice if one saw it twice or two saw it."""
    once, twice = np.zeros(SEGMENT_BITS // 8, np.uint8), np.zeros(SEGMENT_BITS // 8, np.uint8)
    for one, two in zip(rows["once"], rows["twice"]):
        one = _unpack(one)
        twice |= _unpack(two) | (once & one)
        once |= one
    return pd.DataFrame({"segment": rows["segment"][:1], "once": [_pack(once)], "twice": [_pack(twice)]})


def repeat_filter(docs: DataFrame, min_length: int, bits: int) -> np.ndarray:
    """A Bloom filter of all keys that two or more documents hold, merged from those of the partitions."""
    schema = "segment int, once binary, twice binary"
    seen = docs.select("text").mapInArrow(_seen(min_length, bits), f"part int, {schema}")
    merged = seen.groupBy("part", "segment").applyInPandas(_merge, schema).groupBy("segment").applyInPandas(_merge, schema)
    twice = np.zeros((bits // SEGMENT_BITS, SEGMENT_BITS // 8), np.uint8)
    for segment, packed in merged.select("segment", "twice").collect():  # at most as large as the filter
        twice[segment] = _unpack(packed)
    return twice.ravel()


def _suspects(twice, min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_ = np.frombuffer(twice.value, np.uint8)
        bits = 8 * len(filter_)
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = list(set(line_keys(text.as_py(), min_length)) - {None}) if doc_id is not None else []
                ids += [doc_id] * len(own)
                keys += own
            if keys:
                hit = pa.array(_holds(filter_, probes(_halves(keys), bits)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()).filter(hit), pa.array(keys, pa.binary()).filter(hit)], ["doc_id", "key"]
                )

    return run


def _without(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, drops = batch.column("text"), batch.column("drops")
            kept, total, dropped = [], [], []
            for value, drop in zip(text, drops):
                value = value.as_py()
                lines = (value or "").split("\n")
                total.append(len(lines))
                if drop.is_valid:
                    drop = set(drop.as_py())
                    left = [x for x, key in zip(lines, line_keys(value, min_length)) if key not in drop]
                    value = "\n".join(left)
                    dropped.append(len(lines) - len(left))
                else:
                    dropped.append(0)
                kept.append(value)
            rest = [batch.column(c) for c in batch.schema.names if c not in ("text", "drops")]
            names = [c for c in batch.schema.names if c not in ("text", "drops")]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
                [*names, "text", "n_lines", "n_dropped"],
            )

    return run


def without_repeated_lines(docs: DataFrame, scratch: Scratch, min_length: int = 10) -> DataFrame:
    """Documents without the lines that an earlier document has.

    Lines are compared by key: ASCII white space stripped at both ends, A-Z
    lower-cased. A key of at least min_length code points that occurs in two or more
    documents keeps its lines in the smallest doc_id holding it and loses them in all
    others. Returns doc_id, source columns lang, source and n_chars where present, the
    remaining text, n_lines (before dropping) and n_dropped.

    Each partition fills two Bloom filters, of keys seen in one and in several documents.
    Merged in two steps, they give one filter of every key that may repeat, sized by the
    number of lines. Only lines that hit it are shuffled, confirmed by their 128-bit hashes
    and traced to their first document. The filter stops growing at MOST_BITS, since every
    executor gets a copy: beyond some 30 million lines a growing share of the unique
    ones is shuffled too, as 24 bytes each. The result is the same at every size.

    A null text has one empty line and stays null. Rows without doc_id keep all lines.
    Rows that repeat a doc_id count as one document.
    """
    spark = docs.sparkSession
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    twice = spark.sparkContext.broadcast(repeat_filter(docs, min_length, filter_bits(lines)).tobytes())
    suspects = scratch.store(
        docs.select("doc_id", "text").mapInArrow(_suspects(twice, min_length), "doc_id bigint, key binary")
    )
    first = suspects.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    repeated = join_counted(suspects, scratch.store(first.where("first < last")), "key").where("doc_id > first")
    drops = repeated.groupBy("doc_id").agg(F.collect_set("key").alias("drops"))
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string, n_lines bigint, n_dropped bigint"])
    return docs.join(drops, "doc_id", "left").mapInArrow(_without(min_length), schema)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its lines, the lines dropped as repeats, and the SHA-256 of what remains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with Scratch(spark, "repeated_lines") as scratch:
        left = without_repeated_lines(docs, scratch)
        digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
        return scratch.store(left.select("doc_id", "n_lines", "n_dropped", digest), keep=True)
