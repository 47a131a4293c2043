"""Toxic-text scores from a convolutional network over hashed word embeddings.

Each word's vector is the sum of hashed vectors of the word and of its leading
letters, so inflected forms share most of it. Filters of one, two and three
words slide over the text; each keeps its largest response, and no response
lowers the score, so one toxic passage counts the same in a short and in a very
long text, whatever surrounds it. The language that
moves the decision threshold is read off the text's own function words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.labelled import CHANGES, Texts, Training, change, changed_blocks, held_out, labelled_parts, merged, read_texts, rounds_for
from reelstat.llm.words import groups, mix, word_hashes

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 20, 8, 8, (1, 2, 3)
PREFIXES = (4, 5, 6)
PLACE_WIDTH, PLACE_STEP = np.repeat(np.arange(len(WIDTHS)), WIDTHS), np.concatenate([np.arange(w) for w in WIDTHS])
"""For each word under a filter: which width the filter has, and the word's place in it."""
REST = [sum(WIDTHS) * SIZE * FILTERS] * 2 + [len(WIDTHS) * FILTERS] * 2 + [1]
REST_ROWS = -(-sum(REST) // (SIZE + 1))
"""Numbers of a network apart from its word vectors, and the matrix rows that hold them."""
DRAWN_ROWS = 1 << 14
"""Rows of first weights drawn at a time."""
ODDS_STEPS = 1000
"""Steps per unit of log odds in which scores are counted to set the thresholds."""
SALTS = mix(np.arange(100, 100 + 2 * (1 + len(PREFIXES)), dtype=np.uint64))

FUNCTION_WORDS = {
    "en": "the of and to is that it for was are with by",
    "de": "der die und das den von zu mit sich dem ist ein",
    "fr": "le les et des une du est pour dans qui sur pas",
    "es": "el los las y una por con para del se al como",
}


@dataclass
class ToxicityModel:
    known: np.ndarray
    """Buckets that have a vector; all others are zero."""
    vectors: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray
    """Log odds at which a text counts as toxic: for texts of no known language, then per language."""

    def table(self) -> np.ndarray:
        """The vectors of all buckets."""
        table = np.zeros((BUCKETS, SIZE), np.float32)
        table[self.known] = self.vectors
        return table


def _buckets(hashes: np.ndarray) -> np.ndarray:
    """Two buckets for the word and each prefix; a word is only mistaken for another if both collide."""
    salted = np.repeat(hashes, 2, axis=0) ^ SALTS[:, None]
    return (mix(salted) & np.uint64(BUCKETS - 1)).astype(np.int32)


def _language_codes() -> np.ndarray:
    codes = np.zeros(1 << 16, np.int8)
    for code, words in enumerate(FUNCTION_WORDS.values(), 1):
        codes[(word_hashes([words])[0][0] & np.uint64(0xFFFF)).astype(np.int64)] = code
    return codes


def languages(words: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Per text, the language whose function words it has most of; 0 if it has none."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    kinds = len(FUNCTION_WORDS) + 1
    counts = np.bincount(rows * kinds + codes[(words & np.uint64(0xFFFF)).astype(np.int64)], minlength=kinds * (len(offsets) - 1))
    counts = counts.reshape(-1, kinds)
    counts[:, 0] = 0
    return counts.argmax(axis=1)


def _responses(vectors: np.ndarray, filters: list[np.ndarray]) -> list[np.ndarray]:
    """Every filter's response at every word; each text must end in two zero rows."""
    out = []
    for weights in filters:
        width = len(weights)
        response = vectors @ weights[0]
        for j in range(1, width):
            response[:-j] += vectors[j:] @ weights[j]
        out.append(response)
    return out


def raw_scores(model: ToxicityModel, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Log odds before the threshold, and the language code, of each text."""
    scores, spoken = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    codes, table = _language_codes(), model.table()
    for part in groups(texts):
        hashes, offsets = word_hashes(texts[part], PREFIXES)
        spoken[part] = languages(hashes[0], offsets, codes)
        _, first, which = np.unique(hashes[0], return_index=True, return_inverse=True)
        distinct = _word_vectors(table, _buckets(hashes[:, first]))
        largest = np.full((len(offsets) - 1, len(WIDTHS) * FILTERS), -np.inf, np.float32)
        for rows, at, end in _word_runs(offsets):
            vectors, starts = _padded(distinct[which[at:end]], np.clip(offsets[rows.start:rows.stop + 1], at, end) - at)
            found = np.concatenate([np.maximum.reduceat(r, starts) for r in _responses(vectors, model.filters)], axis=1)
            largest[rows] = np.maximum(largest[rows], found)
        scores[part] = largest @ model.weights + model.bias
    return scores, spoken


def _word_runs(offsets: np.ndarray, limit: int = 1 << 18) -> Iterator[tuple[slice, int, int]]:
    """Texts with their words, in runs of bounded size; runs within one long text overlap by a filter's reach."""
    row, last = 0, len(offsets) - 1
    while row < last:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        for at in range(offsets[row], max(offsets[stop], offsets[row] + 1), limit):
            yield slice(row, stop), at, min(at + limit + max(WIDTHS) - 1, offsets[stop])
        row = stop


def _word_vectors(table: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    total = table.take(buckets[0], axis=0)
    for row in buckets[1:]:
        total += table.take(row, axis=0)
    return total


def _padded(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word vectors with two zero rows after each text, and the row at which each text starts."""
    counts = np.diff(offsets)
    vectors = np.zeros((len(words) + 2 * len(counts), SIZE), np.float32)
    vectors[np.arange(len(words)) + 2 * np.repeat(np.arange(len(counts)), counts)] = words
    return vectors, offsets[:-1] + 2 * np.arange(len(counts))


class Network:
    """Weights in training, with the squares of past gradients that set the step sizes.

    Outside of training they are one matrix: a row for each known bucket, with its
    square at the end, after a row of zeros for all unknown ones; then everything else.
    """

    def __init__(self, packed: np.ndarray):
        self.table, self.squares = packed[:-REST_ROWS, :SIZE].copy(), packed[:-REST_ROWS, SIZE].copy()
        rest = packed[-REST_ROWS:].ravel()[:sum(REST)]
        kernels, kernel_squares, self.weights, self.weight_squares, self.bias = (part.copy() for part in np.split(rest, np.cumsum(REST)[:-1]))
        self.kernels, self.kernel_squares = kernels.reshape(-1, SIZE, FILTERS), kernel_squares.reshape(-1, SIZE, FILTERS)

    @classmethod
    def fresh(cls, known: int, seed: int = 7) -> np.ndarray:
        rng = np.random.default_rng(seed)
        packed = np.full((1 + known + REST_ROWS, SIZE + 1), 1e-2, np.float32)
        for at in range(0, 1 + known, DRAWN_ROWS):  # in place, so no second table is held
            rows = packed[at:min(at + DRAWN_ROWS, 1 + known), :SIZE]
            rows[:] = rng.standard_normal(rows.shape, np.float32) * np.float32(0.05)
        packed[0, :SIZE] = 0
        net = cls(np.full((1 + REST_ROWS, SIZE + 1), 1e-2, np.float32))
        net.kernels[:] = rng.normal(0, 0.5, net.kernels.shape)
        net.weights[:] = np.abs(rng.normal(0, 0.5, net.weights.shape))
        net.bias[:] = 0
        packed[-REST_ROWS:] = net.packed()[-REST_ROWS:]
        return packed

    def packed(self) -> np.ndarray:
        rest = np.zeros(REST_ROWS * (SIZE + 1), np.float32)
        rest[:sum(REST)] = np.concatenate([part.ravel() for part in (self.kernels, self.kernel_squares, self.weights, self.weight_squares, self.bias)])
        return np.concatenate([np.column_stack([self.table, self.squares]), rest.reshape(REST_ROWS, SIZE + 1)])

    def filters(self) -> list[np.ndarray]:
        return np.split(self.kernels, np.cumsum(WIDTHS)[:-1])

    def learn(self, words: np.ndarray, truth: int, rate: float = 0.1) -> None:
        """One step of gradient descent on a text, given the table rows of each word. Only the words at the filters' peaks move."""
        vectors, _ = _padded(_word_vectors(self.table, words), np.array([0, words.shape[1]]))
        responses = _responses(vectors, self.filters())
        peaks = [r.argmax(axis=0) for r in responses]
        largest = np.concatenate([r[p, np.arange(FILTERS)] for r, p in zip(responses, peaks)])
        error = 1 / (1 + np.exp(-np.clip(largest @ self.weights + self.bias[0], -30, 30))) - truth
        pull = (error * self.weights).reshape(-1, FILTERS)[PLACE_WIDTH]
        at = np.minimum(np.stack(peaks)[PLACE_WIDTH] + PLACE_STEP[:, None], len(vectors) - 1)
        to_words = (self.kernels * pull[:, None]).transpose(0, 2, 1)
        to_kernels = vectors[at].transpose(0, 2, 1) * pull[:, None]
        step = error * largest
        self.weight_squares += step * step
        self.weights = np.maximum(self.weights - rate * step / np.sqrt(self.weight_squares), 0)
        self.bias -= 0.1 * rate * error
        self.kernel_squares += to_kernels * to_kernels
        self.kernels -= rate * to_kernels / np.sqrt(self.kernel_squares)
        inside = at < words.shape[1]
        moves, rows = to_words[inside], words[:, at[inside]]
        np.add.at(self.squares, rows.ravel(), np.tile((moves * moves).mean(axis=1), len(rows)))
        steps = -rate * moves / np.sqrt(self.squares[rows])[:, :, None]
        np.add.at(self.table.reshape(-1), (rows[:, :, None] * SIZE + np.arange(SIZE)).ravel(), steps.ravel())
        self.table[0], self.squares[0] = 0, 1e-2


def known_buckets(parts: DataFrame, texts: int) -> np.ndarray:
    """Buckets that occur in three texts or more (in small tables, in fewer). The others keep a zero vector, so no text is learned by heart."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_with = np.zeros(BUCKETS, np.float32)
        for _, some, _ in read_texts(batches):
            hashes, offsets = word_hashes(some, PREFIXES)
            buckets = _buckets(hashes)
            for start, end in zip(offsets[:-1], offsets[1:]):
                texts_with[buckets[:, start:end]] += 1  # once per bucket, however often the text has it
        yield from changed_blocks(0, np.minimum(texts_with, 3)[:, None])

    texts_with = change(np.zeros((BUCKETS, 1), np.float32), merged(parts.mapInArrow(count, CHANGES), 1, mean=False))[:, 0]
    return np.flatnonzero(texts_with >= min(3, 1 + texts // 100))


def train(parts: DataFrame, known: np.ndarray, rounds: int) -> Training:
    """Three networks: one that learns from all texts, one that never sees the first fold and one that never sees the second."""
    count, bits = len(known), np.packbits(np.isin(np.arange(BUCKETS), known))
    training = Training(lambda: Network.fresh(count), SIZE + 1)
    for turn in range(rounds):
        def learn(texts: Texts, first: Callable[[int], np.ndarray], turn: int = turn) -> dict[int, np.ndarray]:
            is_known = np.unpackbits(bits)
            slots = np.cumsum(is_known, dtype=np.int32) * is_known
            nets: dict[int, Network] = {}
            for fold, some, labels in texts:
                nets = nets or {k: Network(first(k)) for k in (0, 2 - fold)}
                hashes, offsets = word_hashes(some, PREFIXES)
                words = slots[_buckets(hashes)]
                for i in np.random.default_rng(turn).permutation(len(some)):
                    for net in nets.values():
                        net.learn(words[:, offsets[i]:offsets[i + 1]], labels[i])
            return {k: net.packed() for k, net in nets.items()}

        training.learn(parts, learn)
    return training


def trained_model(known: np.ndarray, packed: np.ndarray) -> ToxicityModel:
    """The model of a trained network, without thresholds."""
    vectors, net = packed[1:-REST_ROWS, :SIZE].astype(np.float16), Network(packed[-REST_ROWS - 1:])
    return ToxicityModel(known, vectors, net.filters(), net.weights, float(net.bias[0]), np.zeros(len(FUNCTION_WORDS) + 1))


def unseen_scores(parts: DataFrame, known: np.ndarray, training: Training) -> np.ndarray:
    """Log odds of all labelled texts, each from the network that hasn't seen it: rows of language, odds, and how many texts of label 0 and 1 have them."""
    bits = np.packbits(np.isin(np.arange(BUCKETS), known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None
        for fold, some, labels in read_texts(batches):
            model = model or trained_model(np.flatnonzero(np.unpackbits(bits)).astype(np.int32), training.weights(1 + fold))
            odds, spoken = raw_scores(model, some)
            yield pa.RecordBatch.from_arrays([pa.array(spoken, pa.int32()), pa.array(np.round(odds * ODDS_STEPS), pa.float64()), pa.array(labels, pa.int32())],
                                             names=["language", "odds", "label"])

    counts = (parts.mapInArrow(score, "language int, odds double, label int").groupBy("language", "odds")
              .agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).orderBy("language", "odds").collect())
    return np.array([tuple(r) for r in counts], float).reshape(-1, 4) / [1, ODDS_STEPS, 1, 1]


def _thresholds(scores: np.ndarray) -> np.ndarray:
    """Per language, the middle of the cuts with the fewest errors, drawn to the overall cut where texts are few."""
    def best(rows: np.ndarray) -> float:
        values, which = np.unique(rows[:, 1], return_inverse=True)
        zeros, ones = np.bincount(which, rows[:, 2]), np.bincount(which, rows[:, 3])
        if not zeros.any() or not ones.any():
            return 0.0
        wrong = np.concatenate([[0], np.cumsum(ones)]) + np.concatenate([np.cumsum(zeros[::-1])[::-1], [0]])
        fewest = np.flatnonzero(wrong == wrong.min())
        edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
        return float(edges[fewest[0]] + edges[fewest[-1] + 1]) / 2

    overall = best(scores)
    out = [overall]
    for code in range(1, len(FUNCTION_WORDS) + 1):
        rows = scores[scores[:, 0] == code]
        texts = rows[:, 2:].sum()
        out.append((texts * best(rows) + 100 * overall) / (texts + 100) if texts else overall)
    return np.array(out)


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Score of a text column, from 0 to 1; 0.5 is the language's threshold. NULL counts as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            odds, spoken = raw_scores(model, batch.tolist())
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds - model.thresholds[spoken], -30, 30))))

    return score(F.col(text))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all labelled texts (``labels.toxic``) but those held out.

    Each of them also gets a score from a network that hasn't seen it; these
    scores set the thresholds. Without both labels every text gets the same score.
    """
    parts, totals = labelled_parts(docs, labels, "toxic")
    if len(totals) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros((0, SIZE), np.float32), [np.zeros((w, SIZE, FILTERS), np.float32) for w in WIDTHS],
                             np.zeros(len(WIDTHS) * FILTERS, np.float32), 0.0, np.zeros(len(FUNCTION_WORDS) + 1))
    texts = sum(totals.values())
    known = known_buckets(parts, texts).astype(np.int32)
    training = train(parts, known, rounds_for(texts))
    thresholds = _thresholds(unseen_scores(parts, known, training))
    model = trained_model(known, training.weights())
    model.thresholds = thresholds
    training.close()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5)."""
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
