"""Find stretches of text that repeat a group of words over and over, and collapse them to one copy.

Words are what white space separates. A run has a smallest period of q words,
is at least four periods and six words long, and cannot be extended.

The words of many texts are sorted as one suffix array. Two suffixes d words
apart that share exactly their first d words end a square, which no word to the
right extends. To find all of them, each interval of suffixes with a common
prefix of d words is halved at a place where no more is shared, and for each
suffix of the smaller part the inverse array tells whether the suffix d words
on or back lies in the other. Squares are then moved left as far as they go.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.words import groups

LEAST_WORDS, LEAST_PERIODS = 6, 4
BLOCK = 1 << 21
"""Suffixes looked up in one array pass."""

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


def _group_starts(changed: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(changed, np.arange(len(changed)), 0))


def prefix_ranks(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until each has its own; equal prefixes share a rank.

    ``ends`` holds the end of each suffix's text. Suffixes of different texts
    never share a rank. Each array has one more entry, -1, for the place after
    the last word.
    """
    size, step = len(words), 1
    rank = np.full(size + 1, -1, np.int64)
    keys = ends * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(keys, kind="stable")
    changed = np.diff(keys[order], prepend=-1) != 0
    rank[order] = _group_starts(changed)
    levels = [rank.astype(np.int32)]
    while True:
        alone = changed & np.append(changed[1:], True)
        order = order[~alone]
        if not len(order):
            return levels
        old = rank[order]
        after = order + step
        keys = old * (size + 1) + np.where(after < ends[order], rank[np.minimum(after, size)] + 1, 0)
        sort = np.argsort(keys, kind="stable")
        order, changed = order[sort], np.diff(keys[sort], prepend=-1) != 0
        rank[order] = old + _group_starts(changed) - _group_starts(np.diff(old, prepend=-1) != 0)
        levels.append(rank.astype(np.int32))
        step *= 2


def shared_words(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``left`` and ``right`` have in common."""
    found = np.zeros(len(left), np.int64)
    for i in range(len(levels) - 1, -1, -1):
        found += (levels[i][left + found] == levels[i][right + found]).astype(np.int64) << i
    return found


def _reach(shared: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the values before each place are no smaller, and those after it greater, than the value there."""
    least = [shared]
    while least[-1].any():
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]) if len(least[-1]) > half else np.zeros(0, shared.dtype))
    before, after, value = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), shared[at]
    for i in range(len(least) - 2, -1, -1):
        place = at - before - (1 << i)
        before += ((place >= 0) & (least[i][np.maximum(place, 0)] >= value)).astype(np.int64) << i
        place = at + after + 1
        inside = place < len(least[i])
        after += (inside & (least[i][np.where(inside, place, 0)] > value)).astype(np.int64) << i
    return before, after


def _squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word doesn't continue, in intervals large enough for a run."""
    rank, size = levels[-1], len(levels[-1]) - 1
    order = np.empty(size, np.int64)
    order[rank[:-1]] = np.arange(size)
    shared = np.zeros(max(0, size - 1), np.int64)
    near = np.flatnonzero(levels[0][order[:-1]] == levels[0][order[1:]])
    shared[near] = shared_words(levels, order[near], order[near + 1])
    before, after = _reach(shared, near)
    large = before + after + 2 >= LEAST_PERIODS
    near, before, after = near[large], before[large] + 1, after[large] + 1
    depth = shared[near]
    first = before <= after
    start, count = np.where(first, near - before + 1, near + 1), np.where(first, before, after)
    low, high = np.where(first, near + 1, near - before + 1), np.where(first, near + after, near)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in np.split(np.arange(len(near)), np.flatnonzero(np.diff(np.cumsum(count) // BLOCK)) + 1):
        n = count[part]
        suffix = order[np.arange(n.sum()) + np.repeat(start[part] - (np.cumsum(n) - n), n)]
        d, lo, hi = (np.repeat(x[part], n) for x in (depth, low, high))
        for other, begin in ((suffix + d, suffix), (suffix - d, suffix - d)):
            place = rank[np.where((other >= 0) & (other < size), other, size)]
            found = (place >= lo) & (place <= hi)
            starts.append(begin[found])
            periods.append(d[found])
    return np.concatenate(starts), np.concatenate(periods)


def runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, by start, then period; ``ends`` holds the end of each word's text."""
    if not len(words):
        return np.zeros((0, 3), np.int64)
    levels = prefix_ranks(words, ends)
    square, period = _squares(levels)
    start = square.copy()
    for i in range(len(levels) - 1, -1, -1):
        place = start - (1 << i)
        inside = np.maximum(place, 0)
        start -= ((place >= 0) & (levels[i][inside] == levels[i][inside + period])).astype(np.int64) << i
    length = square + 2 * period - start
    found = np.stack([start, length, period], axis=1)[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[(np.diff(found[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """For many texts: the offset of each text's first run, all runs, and the texts with every run cut to its first period."""
    split = [(text or b"").split() for text in texts]
    counts = np.array([len(words) for words in split], np.int64)
    ends = np.cumsum(counts)
    flat = [word for words in split for word in words]
    number = dict(zip(distinct := dict.fromkeys(flat), range(len(distinct)), strict=True))
    found = runs(np.fromiter(map(number.__getitem__, flat), np.int64, len(flat)), np.repeat(ends, counts))
    edges = np.zeros(len(flat) + 1, np.int64)
    np.add.at(edges, found[:, 0] + found[:, 2], 1)
    np.add.at(edges, found[:, 0] + found[:, 1], -1)
    keep = np.cumsum(edges) == 0
    begins = ends - counts
    left = [b" ".join(compress(words, keep[at:at + len(words)].tolist())) for words, at in zip(split, begins.tolist(), strict=True)]
    owner = np.searchsorted(ends, found[:, 0], side="right")
    found[:, 0] -= begins[owner]
    return np.searchsorted(owner, np.arange(len(texts) + 1)), found, left


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (``start`` word, ``length`` and ``period`` of each, in order) and ``collapsed`` to each document.

    ``collapsed`` has the words that remain, joined by one space: a word goes if
    a run holds it after that run's first period. NULL and empty texts have no
    runs and collapse to an empty text. Repeated rows are each treated alike.
    Columns of the input that bear a new column's name are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("runs", "collapsed")]
    schema = T.StructType([*kept, T.StructField("runs", T.ArrayType(RUN, False), False), T.StructField("collapsed", T.BinaryType(), False)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for one in groups(texts):
                first, found, left = collapse(texts[one])
                columns = pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], RUN.names)
                yield pa.RecordBatch.from_arrays([*batch.slice(one.start, one.stop - one.start).columns[:-1],
                                                  pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), columns),
                                                  pa.array(left, pa.binary())], names=schema.names)

    return (docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col(text).cast("binary").alias("_bytes")).mapInArrow(scan, schema)
            .withColumn("collapsed", F.col("collapsed").cast("string")))
