"""Text quality scores from supervised subword embeddings.

Hashed vectors of words and of their three- and four-byte n-grams are averaged
over a text, and a softmax over two outputs turns the average into a score.
Words are runs between white space, with case and punctuation, so layout noise
shows in the n-grams; a word that repeats its predecessor also counts as a feature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.labelled import Texts, Training, held_out, labelled_parts, rounds_for
from reelstat.llm.words import groups, pieces

BITS, SIZE = 18, 8
REPEATED = 0
"""Bucket of a word equal to the one before it."""

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _bucket(values: np.ndarray) -> np.ndarray:
    """Multiplicative hash of 32-bit values to the table's buckets."""
    return ((values * np.uint32(0x9E3779B1)) ^ (values >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)


def features(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of a text in UTF-8, and the byte position of each."""
    data = np.frombuffer(b" " + raw + b"   ", np.uint8)
    space = _SPACE[data]
    data = np.where(space, np.uint8(32), data)
    wide = data.astype(np.uint32)
    pairs = wide[:-1] | wide[1:] << np.uint32(8)
    threes = pairs[:-1] | wide[2:] << np.uint32(16)
    fours = pairs[:-2] | pairs[2:] << np.uint32(16)
    inner = ~space[1:]
    at3 = np.flatnonzero(inner[:len(threes)])
    at4 = np.flatnonzero(inner[:len(fours)] & inner[1:len(fours) + 1])
    edges = np.flatnonzero(np.diff(space))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(_bucket(threes | np.uint32(1 << 24)) * wide[1:len(threes) + 1], out=sums[1:len(threes) + 1], dtype=np.uint32)
    words = (sums[ends - 1] - sums[starts]) * np.uint32(0x27D4EB2F) + wide[starts] * np.uint32(0x165667B1) + (ends - starts).astype(np.uint32)
    same = np.flatnonzero(words[1:] == words[:-1]) + 1
    return (np.concatenate([_bucket(threes[at3]), _bucket(fours[at4]), _bucket(words), np.full(len(same), REPEATED, np.uint32)]),
            np.concatenate([at3, at4, starts, starts[same]]))


def score_texts(weights: np.ndarray, bias: float, texts: Sequence[str | None]) -> np.ndarray:
    """Log odds of label 1: the mean over all features of a text, plus the bias. An empty text gets the bias."""
    out = np.full(len(texts), bias)
    for part in groups(texts):
        totals, counts = np.zeros(part.stop - part.start), np.zeros(part.stop - part.start)
        for raw, ends in _joined(texts[part]):
            buckets, at = features(raw)
            rows = np.searchsorted(ends, np.arange(len(raw) + 4), side="right")[at] if len(ends) > 1 else np.zeros(len(at), np.int64)
            totals += np.bincount(rows, weights[buckets], minlength=len(totals))
            counts += np.bincount(rows, minlength=len(totals))
        out[part] += totals / np.maximum(counts, 1)
    return out


def _joined(texts: Sequence[str | None]) -> Iterator[tuple[bytes, np.ndarray]]:
    if len(texts) == 1:
        for piece in pieces(texts[0] or ""):
            yield piece.encode("utf-8", "replace"), np.array([0])
        return
    parts = [(text or "").encode("utf-8", "replace") for text in texts]
    yield b" ".join(parts), np.cumsum([len(p) + 1 for p in parts])


def learn_part(packed: np.ndarray, texts: Texts, pace: float, seed: int) -> np.ndarray:
    """Stochastic gradient descent over one text at a time; the last rows of the matrix hold the output layer and its bias."""
    vectors, output, bias = packed[:1 << BITS], packed[1 << BITS:-1].reshape(SIZE, 2), packed[-1, :2]
    for _, some, labels in texts:
        for i in np.random.default_rng(seed).permutation(len(some)):
            buckets, counts = np.unique(np.concatenate([features(raw)[0] for raw, _ in _joined([some[i]])]), return_counts=True)
            share = (counts / max(1, counts.sum())).astype(np.float32)
            found = vectors.take(buckets, axis=0)
            average = share @ found
            odds = average @ output + bias
            chance = np.exp(odds - odds.max())
            chance /= chance.sum()
            chance[labels[i]] -= 1
            back = output @ chance
            output -= pace * np.outer(average, chance)
            bias -= 0.01 * pace * chance
            vectors[buckets] = found - share[:, None] * (pace * len(buckets) ** 0.5 * back).astype(np.float32)
    return packed


def train(parts: DataFrame, rounds: int, rate: float = 1.0, seed: int = 11) -> tuple[np.ndarray, float]:
    """Rounds over all texts, with a falling rate.

    The output layer is linear in the averaged vectors, so the trained model is
    returned as one weight per bucket and a bias. Buckets of no text weigh nothing.
    """
    def fresh() -> np.ndarray:
        packed = np.zeros(((1 << BITS) + 3, SIZE), np.float32)
        packed[:1 << BITS] = np.random.default_rng(seed).uniform(-1 / SIZE, 1 / SIZE, (1 << BITS, SIZE))
        return packed

    training = Training(fresh, SIZE)
    for turn in range(rounds):
        def learn(texts: Texts, first: Callable[[int], np.ndarray], turn: int = turn) -> dict[int, np.ndarray]:
            return {0: learn_part(first(0), texts, rate * (1 - turn / rounds), seed + turn)}

        training.learn(parts, learn)
    packed = training.weights()
    training.close()
    output, bias = packed[1 << BITS:-1].reshape(SIZE, 2), packed[-1]
    seen = (packed != fresh()).any(axis=1)[:1 << BITS]
    return packed[:1 << BITS] @ (output[:, 1] - output[:, 0]) * seen, float(bias[1] - bias[0])


def quality(model: tuple[np.ndarray, float], text: str = "text") -> Column:
    """Chance, from 0 to 1, that a text column's text is of label 1. NULL counts as an empty text."""
    weights, bias = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(1 / (1 + np.exp(-np.clip(score_texts(weights, bias, batch.tolist()), -30, 30))))

    return score(F.col(text))


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Train on all labelled texts (``labels.quality``) but those held out. Without both labels every text gets the same score."""
    parts, totals = labelled_parts(docs, labels, "quality")
    if len(totals) < 2:
        return np.zeros(1 << BITS, np.float32), log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1))
    return train(parts, rounds_for(sum(totals.values())))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], keep_from: float = 0.3) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of ``keep_from``)."""
    scored = docs.select("doc_id", held_out().alias("held_out"), quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))
