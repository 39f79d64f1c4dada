"""Text quality by similarity-weighted votes of labelled neighbours in a latent space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.llm.sampling import distinct_texts, uniform
from riskscreen.llm.scratch import Scratch
from riskscreen.llm.texts import blocks, find_words
from riskscreen.sources.tables import read_table

TERMS = 2048  # hashed terms of each kind: words and character shapes
LATENT = 48  # dimensions of the latent space
NEIGHBOURS = 25
BLOCK_ROWS = 500  # documents whose terms, 16 KB each, are in memory at once
SAMPLE = 4000  # labelled documents that vote; with LATENT floats each they take under 1 MB

#: Kind of character a UTF-8 byte belongs to: small and capital letters, digits and other bytes of letters fall together.
SHAPE = np.arange(256, dtype=np.uint32)
SHAPE[ord("a") : ord("z") + 1] = ord("a")
SHAPE[ord("A") : ord("Z") + 1] = ord("A")
SHAPE[ord("0") : ord("9") + 1] = ord("0")
SHAPE[128:] = ord("a")


def term_weights(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped shares of hashed words, then of hashed character-shape 4-grams, one row per document."""
    rows, lengths = len(offsets) - 1, np.diff(offsets)
    words = find_words(data, offsets)
    shape = SHAPE[data]
    grams, place = shape.copy(), np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    for k in range(1, 4):
        grams[k:] |= np.where(place[k:] >= k, shape[:-k], np.uint32(0)) << np.uint32(8 * k)
    shapes = (grams * np.uint32(2654435761)) >> np.uint32(21)

    def damped(owner: np.ndarray, terms: np.ndarray) -> np.ndarray:
        counts = np.bincount(owner * TERMS + terms.astype(np.int64), minlength=rows * TERMS).astype(np.float32)
        counts = counts.reshape(rows, TERMS)
        return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))

    return np.hstack([damped(words.docs, words.hashes >> np.uint64(53)), damped(np.repeat(np.arange(rows), lengths), shapes)])


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def scaled(terms: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Terms weighted by rarity; a document's words count as much as its shapes."""
    terms = terms * scale
    return np.hstack([unit(terms[:, :TERMS]), unit(terms[:, TERMS:])])


def latent_axes(x: np.ndarray, turns: int = 20) -> np.ndarray:
    """The leading right singular vectors of x, at most LATENT, by subspace iteration."""
    start = np.random.default_rng(5).standard_normal((x.shape[1], min(LATENT + 16, len(x))), np.float32)
    basis, _ = np.linalg.qr(start)
    for _ in range(turns):
        basis, _ = np.linalg.qr(x.T @ (x @ basis))
    _, strength, turn = np.linalg.svd(x @ basis, full_matrices=False)
    return (basis @ turn.T)[:, strength > 1e-4 * strength[0]][:, :LATENT]


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, texts = batch.columns
        for first, data, offsets in blocks(texts, block_rows=BLOCK_ROWS):
            weights = term_weights(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [labels.slice(first, len(weights)), pa.array([w.tobytes() for w in weights], pa.binary())], ["label", "terms"]
            )


def _votes(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale, axes, voters, labels, prior = model.value
        k = min(NEIGHBOURS, len(labels))
        for batch in batches:
            ids, texts = batch.columns
            for first, data, offsets in blocks(texts, block_rows=BLOCK_ROWS):
                latent = unit(scaled(term_weights(data, offsets), scale) @ axes)
                cosine = latent @ voters.T
                near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(cosine, near, 1), 0) ** 8
                score = ((weight * labels[near]).sum(1) + 1e-3 * prior) / (weight.sum(1) + 1e-3)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(score)), pa.array(np.clip(score, 0, 1).astype(np.float64))], ["doc_id", "score"]
                )

    return run


def score_quality(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """How likely each text is of good quality, from 0 to 1, by its labelled neighbours.

    labelled has text and label (0 or 1). About `sample` of its rows are drawn by a hash of
    the text, copies once. Their words and character-shape 4-grams, weighted by rarity, span a
    latent space (truncated singular value decomposition): words tell what a text says,
    shapes how it is written. Their vectors are broadcast; each document's
    cosine to all of them is computed exactly, in blocks, and its NEIGHBOURS nearest vote
    with weights that rise with the cosine.

    Returns doc_id and score. Empty and null texts have no neighbours and get the share of
    label 1 in the sample; without labelled rows every score is 0.5. Repeated rows each get
    a row, and other columns are ignored.
    """
    labelled = labelled.where("label is not null")
    share = sample / max(1, sum(distinct_texts(labelled, "label").values()))
    rows = labelled.where(uniform("text", 7) < share).select(F.col("label").cast("int"), "text").distinct()
    rows = rows.mapInArrow(_terms, "label int, terms binary")
    rows = sorted((r["terms"], r["label"]) for r in rows.collect())
    if not rows:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    labels = np.array([label for _, label in rows], np.float32)
    terms = np.stack([np.frombuffer(t, np.float32) for t, _ in rows])
    scale = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))).astype(np.float32) + 1
    terms = scaled(terms, scale)
    axes = latent_axes(terms)
    model = scale, axes, unit(terms @ axes), labels, float(labels.mean())
    model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_votes(model), "doc_id bigint, score double")


def labelled_voters(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Texts and labels of about `sample` labelled documents, copies once.

    They are drawn by the hash of their text, and only the drawn texts are fetched: what is
    shuffled is a few numbers per document, and what is broadcast an id for each drawn text.
    """
    versions = docs.select("doc_id", F.xxhash64("text").alias("version")).join(labels.where("label is not null"), "doc_id")
    versions = versions.groupBy("version", "label").agg(F.min("doc_id").alias("doc_id"))
    drawn = versions.where(uniform("version", 7) < sample / max(1, versions.count())).select("doc_id", "label")
    return docs.join(F.broadcast(drawn), "doc_id").select("text", "label")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents, learned from four of five parts of the labels; held_out marks the fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    with Scratch(spark, "quality") as scratch:
        voters = scratch.store(labelled_voters(docs.where(~held_out), labels))
        scores = score_quality(docs, voters, sample=voters.count())
        predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
        return scratch.store(scores.select("doc_id", held_out.alias("held_out"), "score", predicted), keep=True)
