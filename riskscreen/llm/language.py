"""Language of words and documents by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.llm.sampling import distinct_texts, uniform
from riskscreen.llm.scratch import Scratch
from riskscreen.llm.texts import SPACE, blocks, find_words
from riskscreen.sources.tables import read_table

CHAIN = 64  # words that share one chain; longer texts are cut into several
TABLE = 1 << 16  # weights per language; features are hashed into them
STEPS = 50
SAMPLE_PER_LANGUAGE = 200  # training documents drawn per language
PASSAGE = 800  # characters taken from each of them
UNKNOWN = "und"


def word_features(data: np.ndarray, words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, and where each word's features start.

    Byte trigrams, with white space as the word's border, stand for n-grams and short
    affixes. Longer prefixes and suffixes and the word itself (the lexicon) follow.
    """
    codes = np.where(SPACE[data], 0, data).astype(np.uint32)
    border = np.zeros(len(data) + 2, np.uint32)
    border[1:-1] = codes
    grams = (border[:-2] << 16) | (border[1:-1] << 8) | border[2:]
    grams = ((grams * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint32)
    lengths = words.ends - words.starts
    starts = np.concatenate([[0], np.cumsum(lengths + 3)])
    features = np.empty(starts[-1], np.uint32)
    inside = np.ones(len(features), bool)
    extra = starts[1:, None] - np.arange(1, 4)
    inside[extra.ravel()] = False
    features[inside] = grams[codes > 0]
    at = lambda i: border[np.clip(i + 1, 0, len(border) - 1)]
    first, last = words.starts, words.ends - 1
    prefix = at(first) | (at(first + 1) << 8) | (at(first + 2) << 16) | (at(first + 3) << 24)
    suffix = at(last) | (at(last - 1) << 8) | (at(last - 2) << 16) | (at(last - 3) << 24)
    features[extra[:, 0]] = (prefix * np.uint32(2246822519)) >> np.uint32(16)
    features[extra[:, 1]] = (suffix * np.uint32(3266489917)) >> np.uint32(16)
    features[extra[:, 2]] = (words.hashes >> np.uint64(48)).astype(np.uint32)
    return features, starts[:-1]


def forward_backward(emission: np.ndarray, real: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected number of each transition.

    emission is chains x words x labels, real marks words that aren't padding at a
    chain's end, transition holds log-potentials.
    """
    chains, length, labels = emission.shape
    step = np.exp(transition)
    local = np.exp(emission - emission.max(2, keepdims=True))
    ahead = np.empty_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        ahead[:, t] = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
    back = np.ones((chains, labels), emission.dtype)
    out = np.empty_like(local)
    out[:, -1] = ahead[:, -1]
    moves = np.zeros((labels, labels))
    for t in range(length - 2, -1, -1):
        after = local[:, t + 1] * back
        back_t = after @ step.T
        scale = (ahead[:, t] * back_t).sum(1, keepdims=True)
        used = real[:, t + 1, None]
        moves += step * (ahead[:, t].T @ np.where(used, after / scale, 0))
        back = np.where(used, back_t / back_t.sum(1, keepdims=True), 1)
        out[:, t] = ahead[:, t] * back
        out[:, t] /= out[:, t].sum(1, keepdims=True)
    return out, moves


def train(passages: list[tuple[str, str]], seed: int = 3) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, feature weights and transitions learned from (text, language) rows.

    Runs of words of different documents are spliced into one sequence, so that the
    transitions learn where a text may switch its language. Weights maximise the
    conditional likelihood (Adam on all words, with a small L2 penalty).
    """
    rng = np.random.default_rng(seed)
    names = sorted({lang for _, lang in passages})
    runs = []
    for text, lang in passages:
        words = text.lower().split()
        at = 0
        while at < len(words):
            size = int(rng.integers(8, 40))
            runs.append((words[at : at + size], names.index(lang)))
            at += size
    rng.shuffle(runs)
    labels = np.array([label for words, label in runs for _ in words])
    data = np.frombuffer(" ".join(w for words, _ in runs for w in words).encode(), np.uint8)
    words = find_words(data, np.array([0, len(data)]))
    features, starts = word_features(data, words)
    labels = labels[: len(starts)]
    count, size = len(labels), len(names)
    chains = -(-count // CHAIN)
    real = (np.arange(chains * CHAIN) < count).reshape(chains, CHAIN)
    target = np.zeros((chains * CHAIN, size), np.float32)
    target[np.arange(count), labels] = 1
    follows = real[:, 1:].ravel()
    pairs = target.reshape(chains, CHAIN, size)
    seen_moves = pairs[:, :-1].reshape(-1, size)[follows].T @ pairs[:, 1:].reshape(-1, size)[follows]
    owner = np.repeat(np.arange(count), np.diff(np.append(starts, len(features))))

    weights, transition = np.zeros((TABLE, size), np.float32), np.zeros((size, size))
    memory = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(transition), np.zeros_like(transition)]
    for turn in range(1, STEPS + 1):
        emission = np.zeros((chains * CHAIN, size), np.float32)
        emission[:count] = np.add.reduceat(weights[features], starts)
        marginal, moves = forward_backward(emission.reshape(chains, CHAIN, size), real, transition)
        off = (marginal.reshape(-1, size)[:count] - target[:count])[owner]
        slope = np.stack([np.bincount(features, off[:, k], TABLE) for k in range(size)], 1) / count + 1e-6 * weights
        for value, grad, m, v in ((weights, slope, *memory[:2]), (transition, (moves - seen_moves) / count, *memory[2:])):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            value -= 0.1 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)
    return names, weights, transition


def _label(model, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, transition = model.value
        size = len(names)
        for batch in batches:
            texts, lettered = batch.columns[-2:]
            for first, data, offsets in blocks(pc.utf8_lower(texts)):
                rows = len(offsets) - 1
                shares, clarity = np.zeros((rows, size)), np.zeros(rows)
                words = find_words(data, offsets)
                if size and len(words.docs):
                    features, starts = word_features(data, words)
                    begins = np.searchsorted(words.docs, np.arange(rows + 1))
                    counts = np.diff(begins)
                    per_doc = -(-counts // CHAIN)
                    base = np.concatenate([[0], np.cumsum(per_doc)])
                    place = np.arange(len(words.docs)) - begins[words.docs] + base[words.docs] * CHAIN
                    emission = np.zeros((base[-1] * CHAIN, size), np.float32)
                    emission[place] = np.add.reduceat(weights[features], starts)
                    real = np.zeros(base[-1] * CHAIN, bool)
                    real[place] = True
                    shape = (base[-1], CHAIN)
                    marginal, _ = forward_backward(emission.reshape(*shape, size), real.reshape(shape), transition)
                    marginal = marginal.reshape(-1, size)[place]
                    for k in range(size):
                        shares[:, k] = np.bincount(words.docs, marginal[:, k], rows) / np.maximum(counts, 1)
                    clarity = np.bincount(words.docs, marginal.max(1), rows) / np.maximum(counts, 1)
                known = lettered.slice(first, rows).to_numpy(zero_copy_only=False) & (shares.sum(1) > 0)
                best = shares.argmax(1) if size else np.zeros(rows, int)
                yield pa.RecordBatch.from_arrays(
                    [
                        *[column.slice(first, rows) for column in batch.columns[:-2]],
                        pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                        pa.array(np.where(known, shares.max(1, initial=0), 0.0)),
                        pa.array(np.where(known, clarity, 0.0)),
                    ],
                    [*keep, "lang_pred", "score", "clarity"],
                )

    return run


def training_passages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> list[tuple[str, str]]:
    """About per_language passages of each language, drawn by a hash of the text, so reruns agree.

    labelled has text and lang. At most PASSAGE characters are taken from a text, from a
    random place. Copies of a text count once, so a text that fills much of the input
    can neither swell the sample nor crowd other texts out of it.
    """
    labelled = labelled.where("lang is not null and length(text) > 0")
    counts = distinct_texts(labelled, "lang")
    if not counts:
        return []
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))))
    start = F.pmod(F.xxhash64("text", F.lit(2)), F.greatest(F.length("text") - PASSAGE, F.lit(1))) + 1
    drawn = labelled.where(uniform("text", 1) < F.element_at(share, F.col("lang")))
    rows = drawn.select(F.substring("text", start.cast("int"), F.lit(PASSAGE)).alias("text"), "lang").distinct().collect()
    return sorted((r["text"], r["lang"]) for r in rows if r["text"].strip())


def identify_languages(docs: DataFrame, labelled: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The main language of every text, learned from labelled rows (text, lang).

    A conditional random field labels each word from its n-grams, affixes and the word
    itself, and from its neighbours, so a text that switches language gets runs of each.
    A document takes the language with the largest expected share of its words; score is
    that share. clarity is the mean probability of each word's likeliest language: high for
    a text that mixes known languages, low for one in none of them. Whole texts are
    labelled, in chains of CHAIN words; training uses a bounded sample (training_passages).

    Returns the columns of docs named in keep, lang_pred, score and clarity. Texts that are
    null or have no letter get `und` and score 0, as does every text if no row is labelled.
    Repeated rows each get a row, and other columns are ignored.
    """
    passages = training_passages(labelled)
    model = train(passages) if passages else ([], np.zeros((TABLE, 0), np.float32), np.zeros((0, 0)))
    model = docs.sparkSession.sparkContext.broadcast(model)
    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return docs.select(*keep, F.col("text").alias("_text"), lettered.alias("_lettered")).mapInArrow(
        _label(model, kept.columns), f"{schema}, lang_pred string, score double, clarity double"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three of four parts of them; held_out marks the fourth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    with Scratch(spark, "language") as scratch:
        found = identify_languages(docs, docs.where(~held_out))
        return scratch.store(found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score"), keep=True)
