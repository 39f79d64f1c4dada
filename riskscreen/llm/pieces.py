"""SentencePiece encoding and decoding: best segmentation of whole texts into vocabulary pieces."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from riskscreen.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a space in pieces
NO_PIECE = "￿"  # stands for a literal BLANK in a text: no piece may match it
SPLIT = re.compile(r" *[^ \n]+| +|\n")
REMEMBERED = 300_000  # segmentations that a task keeps


def read_vocabulary(path: str) -> tuple[list[tuple[str, float, int]], list[int], list[bytes]]:
    """Pieces with score and id, the ids of the 256 single bytes, and the bytes each id stands for.

    Scores of a merge-based model are merge ranks. By Zipf's law the piece of rank r gets
    the log-probability -log(r + 1), up to a constant. Other models have log-probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, single, plain = [], [0] * 256, []
    scores = [model.get_score(i) for i in range(len(model))]
    ranks = min(scores) < -1000
    for i, score in enumerate(scores):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(piece[3:5], 16)] = i
            plain.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            plain.append(b"")
        else:
            if BLANK in piece.lstrip(BLANK) or "\n" in piece:
                raise ValueError(f"{piece!r} spans words; texts can't be segmented word by word")
            pieces.append((piece, -math.log(1 - score) - 1 if ranks else score, i))
            plain.append(piece.replace(BLANK, " ").encode())
    return pieces, single, plain


class Segmenter(dict):
    """Ids of the best segmentation of a word with its leading spaces, computed once per word.

    No piece goes beyond a word or a line end, so the best segmentations of the words
    form the best one of the text.
    """

    def __init__(self, pieces: list[tuple[str, float, int]], single: list[int]):
        self.single = single
        self.automaton = ahocorasick.Automaton()
        for piece, score, i in pieces:
            self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        self.worst = min((score for _, score, _ in pieces), default=0.0) - 5

    def __missing__(self, word: str) -> tuple[int, ...]:
        """One pass of the automaton; every match that ends at a position, found over the output links,
        may improve the best score there. A character without a piece is spelled in bytes."""
        text = word.replace(BLANK, NO_PIECE).replace(" ", BLANK)
        best, back = [0.0] + [-math.inf] * len(text), [None] * (len(text) + 1)
        done = 0

        def spell(upto: int) -> None:
            """Settles all positions before upto: their matches are all in."""
            nonlocal done
            while done < upto:
                done += 1
                score = best[done - 1] + self.worst
                if score > best[done]:
                    best[done], back[done] = score, (1, None)

        for last, (size, score, i) in self.automaton.iter(text):
            if last > done:
                spell(last)
            score += best[last + 1 - size]
            if score > best[last + 1]:
                best[last + 1], back[last + 1] = score, (size, i)
        spell(len(text))
        ids, at = [], len(text)
        while at:
            size, i = back[at]
            ids += [i] if i is not None else [self.single[b] for b in reversed(word[at - 1].encode())]
            at -= size
        ids = tuple(reversed(ids))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, which is taken to start with a space."""
        return np.fromiter(chain.from_iterable(map(self.__getitem__, SPLIT.findall(" " + text))), np.int32)


def decode(ids: np.ndarray, plain: list[bytes]) -> str:
    """The text of a sequence of ids; the inverse of Segmenter.encode."""
    return b"".join(map(plain.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def _encode(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, single, plain = vocabulary.value
        segmenter = Segmenter(pieces, single)
        for batch in batches:
            ids, texts = batch.columns
            first = 0
            while first < len(texts):
                tokens, exact, total, at = [], [], 0, first
                while at < len(texts) and total < 1 << 21:
                    text = texts[at].as_py()
                    one = segmenter.encode(text) if text is not None else np.zeros(0, np.int32)
                    tokens.append(one)
                    exact.append(text is None or decode(one, plain) == text)
                    total, at = total + len(one), at + 1
                missing = texts.slice(first, at - first).is_null()
                ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)), mask=missing)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, at - first), lists, pa.array(np.diff(ends).astype(np.int64)), pa.array(exact)],
                    ["doc_id", "tokens", "n_tokens", "exact"],
                )
                first = at

    return run


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Token ids of every whole text under a SentencePiece vocabulary, checked by decoding them.

    The segmentation is the one with the highest sum of piece scores. The model file is
    read on the driver (by default from the folder in TOKENIZER_DIR) and its pieces are
    broadcast: their number is fixed by the file.

    Returns doc_id, tokens, n_tokens and exact: whether decoding gives the text back. A null
    text has null tokens, an empty one the token of its leading space. Repeated rows each
    get a row, and other columns are ignored.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    return docs.select("doc_id", "text").mapInArrow(
        _encode(vocabulary), "doc_id bigint, tokens array<int>, n_tokens bigint, exact boolean"
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents."""
    return encode_pieces(read_table(spark, data_dir, "documents"))
