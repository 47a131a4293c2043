"""Find passages of test items in training documents by their word n-grams, and cut them out.

A word is a run of digits, letters and non-ASCII characters; case counts only
outside A-Z. Every window of ten consecutive words of an item is looked for in
every whole document. An item with fewer words is one window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.words import PASS_CHARS, groups
from reelstat.session import cut_lineage

WINDOW = 10
PART_CHARS = 1 << 23
"""Characters of item text that one pass over the documents looks for; more items take more passes."""

SPAN = T.StructType([T.StructField("start", T.IntegerType(), False), T.StructField("end", T.IntegerType(), False)])

_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _numbers(text: bytes | None, known: dict[bytes, int]) -> np.ndarray:
    """The number of each word, 0 for words that no item has."""
    plain, found, at = (text or b"").translate(_PLAIN), [np.zeros(0, np.uint64)], 0
    while at < len(plain):
        end = plain.find(b" ", at + PASS_CHARS)
        end = len(plain) if end < 0 else end
        words = plain[at:end].split()
        found.append(np.fromiter((known.get(w, 0) for w in words), np.uint64, len(words)))
        at = end
    return np.concatenate(found)


def _keys(numbers: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``len(factors)`` numbers."""
    keys = np.zeros(max(0, len(numbers) - len(factors) + 1), np.uint64)
    for i, factor in enumerate(factors):
        keys += numbers[i:i + len(keys)] * factor
    return keys


class Windows:
    """The distinct windows of one length, in the order of their hashes, with the items that hold each."""

    def __init__(self, rows: np.ndarray, items: np.ndarray):
        rows, window = np.unique(rows, axis=0, return_inverse=True)
        rng = np.random.default_rng(rows.shape[1])
        while True:
            self.factors = rng.integers(1, 1 << 63, rows.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            keys = (rows * self.factors).sum(axis=1, dtype=np.uint64)
            order = np.argsort(keys)
            self.keys, self.rows = keys[order], rows[order]
            if (self.keys[1:] != self.keys[:-1]).all():
                break
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        held = np.unique(np.stack([place[window.ravel()], items], axis=1), axis=0)
        self.first = np.searchsorted(held[:, 0], np.arange(len(rows) + 1))
        self.items = held[:, 1]
        self.shift = np.uint64(64 - max(4, int(len(rows)).bit_length() + 4))
        self.taken = np.zeros(1 << (64 - int(self.shift)), bool)
        self.taken[self.keys >> self.shift] = True

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur, and which. Each place whose hash is known is compared word by word."""
        keys = _keys(numbers, self.factors)
        at = np.flatnonzero(self.taken[keys >> self.shift])
        window = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        same = self.keys[window] == keys[at]
        at, window = at[same], window[same]
        same = (numbers[at[:, None] + np.arange(len(self.factors))] == self.rows[window]).all(axis=1)
        return at[same], window[same]


@dataclass
class TestItems:
    """Numbered words of some items, the items' ids, and their windows by length."""

    __test__ = False
    known: dict[bytes, int]
    names: list[str]
    windows: list[Windows]


def index_items(items: list[tuple[str | None, bytes | None]], window: int = WINDOW) -> TestItems:
    """Prepare (id, text) pairs for the search. An item without an id is looked for, but never named."""
    words = [(text or b"").translate(_PLAIN).split() for _, text in items]
    known = {word: i for i, word in enumerate(dict.fromkeys(w for item in words for w in item), 1)}
    names = sorted({name for name, _ in items if name is not None})
    number = {name: i for i, name in enumerate(names)}
    rows: dict[int, list[np.ndarray]] = {}
    holders: dict[int, list[np.ndarray]] = {}
    for (name, _), item in zip(items, words, strict=True):
        if item:
            size = min(window, len(item))
            found = np.lib.stride_tricks.sliding_window_view(np.array([known[w] for w in item], np.uint64), size)
            rows.setdefault(size, []).append(found)
            holders.setdefault(size, []).append(np.full(len(found), number.get(name, -1)))
    return TestItems(known, names, [Windows(np.concatenate(rows[n]), np.concatenate(holders[n])) for n in sorted(rows)])


def search(texts: list[bytes | None], tests: TestItems, spans: pa.ListArray) -> list[pa.Array]:
    """Word counts, merged spans of words found (with those found before) and ids of the items found, for each text."""
    parts = [_numbers(text, tests.known) for text in texts]
    counts = np.array([len(p) for p in parts], np.int64)
    begins = np.append(0, np.cumsum(counts + 1))
    numbers = np.concatenate([x for p in parts for x in (p, np.zeros(1, np.uint64))])
    edges = np.zeros(len(numbers) + 1, np.int64)
    before = spans.flatten()
    offset = np.repeat(begins[:-1], pc.list_value_length(spans).to_numpy(zero_copy_only=False))
    np.add.at(edges, offset + before.field("start").to_numpy(), 1)
    np.add.at(edges, offset + before.field("end").to_numpy(), -1)
    pairs = [np.zeros((0, 2), np.int64)]
    for windows in tests.windows:
        at, window = windows.find(numbers)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + len(windows.factors), -1)
        text, window = np.unique(np.stack([np.searchsorted(begins, at, side="right") - 1, window]), axis=1)
        sizes = windows.first[window + 1] - windows.first[window]
        place = np.arange(sizes.sum()) + np.repeat(windows.first[window] - (np.cumsum(sizes) - sizes), sizes)
        pairs.append(np.stack([np.repeat(text, sizes), windows.items[place]], axis=1))
    hit = np.diff(np.cumsum(edges) > 0, prepend=False)
    bounds = np.flatnonzero(hit).reshape(-1, 2)
    owner = np.searchsorted(begins, bounds[:, 0], side="right") - 1
    bounds = (bounds - begins[owner][:, None]).astype(np.int32)
    named = np.unique(np.concatenate(pairs), axis=0)
    named = named[named[:, 1] >= 0]
    rows = np.arange(len(texts) + 1)
    return [pa.array(counts),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, rows).astype(np.int32)),
                                     pa.StructArray.from_arrays([pa.array(bounds[:, 0]), pa.array(bounds[:, 1])], ["start", "end"])),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(named[:, 0], rows).astype(np.int32)),
                                     pa.array([tests.names[i] for i in named[:, 1]], pa.string()))]


def find_test_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, part_chars: int = PART_CHARS) -> DataFrame:
    """Add to each document ``n_words``, ``spans`` (words from ``start`` up to ``end`` that test items cover) and ``items``.

    ``docs`` needs ``text``, ``items`` needs ``item_id`` and ``text``. Spans are
    disjoint and in order; item ids are text, each once. NULL texts have no
    words, repeated rows are each judged alike, and columns of the input that
    bear a new column's name are replaced.

    The items' windows travel to every task. At most ``part_chars`` characters
    of items, or one item, do so at a time: a larger set takes several passes
    over the documents, each written before the next begins.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).distinct()
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars))
    kept = [f for f in docs.schema.fields if f.name not in ("n_words", "spans", "items")]
    added = [T.StructField("n_words", T.LongType(), False), T.StructField("spans", T.ArrayType(SPAN, False), False),
             T.StructField("items", T.ArrayType(T.StringType(), False), False)]
    schema = T.StructType([*kept, *added, T.StructField("_more", T.ArrayType(T.StringType(), False), False)])
    found = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(added[1].dataType).alias("spans"), F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        tests = docs.sparkSession.sparkContext.broadcast(index_items([(r[0], None if r[1] is None else bytes(r[1])) for r in rows], window))

        def scan(batches: Iterator[pa.RecordBatch], tests=tests) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.num_columns - 1).to_pylist()
                for one in groups(texts):
                    held = batch.slice(one.start, one.stop - one.start)
                    n_words, spans, more = search(texts[one], tests.value, held.column(len(kept) + 1))
                    yield pa.RecordBatch.from_arrays([*held.columns[:len(kept)], n_words, spans, held.column(len(kept) + 2), more], names=schema.names)

        found = (found.withColumn("_bytes", F.col("text").cast("binary")).mapInArrow(scan, schema)
                 .withColumn("items", F.array_union("items", "_more")).drop("_more"))
        if part + 1 < parts:
            found = cut_lineage(found)
    return found


def _without(text: str, spans: list[dict]) -> str:
    raw = text.encode()
    is_word = np.frombuffer(raw.translate(_PLAIN), np.uint8) != 32
    starts = np.append(np.flatnonzero(np.diff(is_word, prepend=False) & is_word), len(raw))
    left, at = [], 0
    for span in spans:
        left.append(raw[at:starts[span["start"]]])
        at = starts[span["end"]]
    return b"".join([*left, raw[at:]]).decode()


def cut_test_passages(found: DataFrame) -> DataFrame:
    """The documents of ``find_test_passages`` with the words in ``spans``, and what separates them, cut out of ``text``.

    To drop whole documents instead, keep those whose ``spans`` is empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_without(t, s) if t and s else t for t, s in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return found.mapInArrow(cut, found.schema)
