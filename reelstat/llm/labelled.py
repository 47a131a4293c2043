"""Labelled documents for training a classifier, the rule that holds rows out of it, and training over all of them.

The labelled texts are dealt to parts. In each round every part starts from the
same weights and learns from its own texts, in one task; the changes are then
averaged. Tasks read their texts as they come and hold none but the current ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import cut_lineage

PART_ROWS = 8000
"""Labelled texts in a part, or fewer."""
READ_CHARS = 1 << 18
"""Characters of the texts that a task learns from at a time."""
FILTER_BITS = 1 << 27
"""Bits that mark the ids of labelled documents, or fewer."""
BLOCK = 1 << 13
"""Rows of a weight matrix whose changes travel together."""
CHANGES = "network int, block int, rows binary, changes binary"

Changes = list[tuple[int, int, bytes, bytes]]
"""Changed rows of weight matrices, in the columns of ``CHANGES``."""
Texts = Iterator[tuple[int, list[str], list[int]]]
"""A part's fold (0 or 1) with some of its texts and their labels, time after time."""


def held_out(doc_id: str = "doc_id") -> Column:
    """True for one document in five, by the checksum of its id; these never train a model. A NULL id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def likely_labelled(docs: DataFrame, usable: DataFrame, count: int) -> DataFrame:
    """The documents whose id is among those of ``usable``, and a few others, so that most unlabelled texts never travel.

    Hashed ids are marked in bitmaps of bounded size, some sixteen bits for each of ``count`` labels while they fit.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(min(FILTER_BITS, 1 << (16 * count).bit_length()))) + 1
    bits = usable.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    placed = docs.select("*", F.bitmap_bucket_number(place).alias("bucket"), at.alias("at"))
    return placed.join(F.broadcast(bits), (placed["bucket"] == bits["bucket"]) & (F.getbit(byte, F.col("at") % 8) == 1), "left_semi").drop("bucket", "at")


def with_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, str, int]]:
    """Fold, text and label of every pair of a text and a label of the same document, given each document's labels before its texts."""
    current, known = None, []
    for batch in batches:
        for fold, doc_id, text, label in zip(*(column.to_pylist() for column in batch.columns)):
            if doc_id != current:
                current, known = doc_id, []
            if text is None:
                known.append(label)
            else:
                yield from ((fold, text, found) for found in known)


def packed_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A part's labelled texts, compressed, with a bounded number of characters (or one text) in a row."""
    def packed(fold: int, texts: list[str], labels: list[int]) -> pa.RecordBatch:
        rows = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string()), "label": pa.array(labels, pa.int32())})
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
            file.write_batch(rows)
        return pa.RecordBatch.from_pydict({"fold": pa.array([fold], pa.int32()), "texts": [out.getvalue().to_pybytes()]})

    fold, held, texts, labels = 0, 0, [], []
    for fold, text, label in with_labels(batches):
        if texts and held + len(text) > READ_CHARS:
            yield packed(fold, texts, labels)
            held, texts, labels = 0, [], []
        held += len(text)
        texts.append(text)
        labels.append(label)
    if texts:
        yield packed(fold, texts, labels)


def labelled_parts(docs: DataFrame, labels: DataFrame, label: str) -> tuple[DataFrame, dict[int, int]]:
    """All labelled texts, one part per partition and in an order without meaning, and how many labels there are of each kind.

    Rows held out, unlabelled or without a text are left out. A repeated row
    counts as often as it occurs. A part lies in one of two folds, and equal
    texts share a fold. Only a text tells its fold, so labels go to both; each
    text then travels once, to its part, and is stored compressed.
    """
    usable = labels.where(~held_out() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    parts = 1 + sum(totals.values()) // (2 * PART_ROWS)
    texts = likely_labelled(docs.where(F.col("text").isNotNull() & ~held_out()).select("doc_id", "text"), usable, sum(totals.values()))
    rows = (texts.select(F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("fold"), "doc_id", "text", F.lit(None).cast("int").alias("label"))
            .unionByName(usable.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("fold"), "doc_id", F.lit(None).cast("string").alias("text"), "label")))
    dealt = (rows.withColumn("place", F.xxhash64("doc_id"))
             .withColumn("part", (F.col("fold") * parts + F.pmod("place", F.lit(parts))).cast("int"))
             .repartitionById(2 * parts, "part").sortWithinPartitions("place", "doc_id", "text", "label"))
    return cut_lineage(dealt.select("fold", "doc_id", "text", "label").mapInArrow(packed_texts, "fold int, texts binary")), totals


def rounds_for(texts: int) -> int:
    """How often to learn from all texts: more often where there are few."""
    return min(8, 2 + 20_000 // max(1, texts))


def read_texts(batches: Iterable[pa.RecordBatch]) -> Texts:
    """The rows of a part, with a bounded number of characters (or one text) at a time."""
    for batch in batches:
        for fold, texts in zip(*batch.columns):
            rows = pa.ipc.open_stream(texts.as_buffer()).read_all()
            yield fold.as_py(), rows["text"].to_pylist(), rows["label"].to_pylist()


def changed_blocks(network: int, change: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of a matrix that aren't zero, by blocks and in half precision."""
    for block in range(-(-len(change) // BLOCK)):
        part = change[block * BLOCK:(block + 1) * BLOCK]
        rows = np.flatnonzero(part.any(axis=1)).astype(np.int32)
        if len(rows):
            yield pa.RecordBatch.from_pydict({"network": pa.array([network], pa.int32()), "block": pa.array([block], pa.int32()),
                                              "rows": [rows.tobytes()], "changes": [part[rows].astype(np.float16).tobytes()]})


def merged(changes: DataFrame, width: int, mean: bool = True) -> Changes:
    """All parts' changes, still by blocks: for each row the mean over the parts that changed it, or the sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for network, block, rows, change in zip(*(column.to_pylist() for column in batch.columns)):
                total, parts = sums.setdefault((network, block), (np.zeros((BLOCK, width)), np.zeros((BLOCK, 1))))
                at = np.frombuffer(rows, np.int32)
                total[at] += np.frombuffer(change, np.float16).reshape(-1, width)
                parts[at] += 1
        for (network, block), (total, parts) in sums.items():
            for found in changed_blocks(network, total / np.maximum(parts, 1) if mean else total):
                yield found.set_column(1, "block", pa.array([block], pa.int32()))

    return [tuple(r) for r in changes.repartition("network", "block").mapInArrow(add, CHANGES).collect()]


def change(weights: np.ndarray, changes: Changes, network: int = 0) -> np.ndarray:
    """Add a network's changes to its weights, in place."""
    for changed, block, rows, values in changes:
        if changed == network:
            weights[block * BLOCK + np.frombuffer(rows, np.int32)] += np.frombuffer(values, np.float16).reshape(-1, weights.shape[1])
    return weights


class Training:
    """Networks in training, held as the first weights that they share and what each round changed.

    Whole weights are put together only where they are used, so the driver
    holds no more than the rows that training moved.
    """

    def __init__(self, fresh: Callable[[], np.ndarray], width: int):
        self.fresh, self.width = fresh, width
        self.rounds: list[Broadcast[Changes]] = []

    def weights(self, network: int = 0) -> np.ndarray:
        """A network's weights after all rounds so far."""
        weights = self.fresh()
        for changes in self.rounds:
            change(weights, changes.value, network)
        return weights

    def learn(self, parts: DataFrame, learn: Callable[[Texts, Callable[[int], np.ndarray]], dict[int, np.ndarray]]) -> None:
        """One round: every part learns from all its texts, beginning with the same weights, and their changes are averaged.

        ``learn`` is given the texts and a function that returns a network's first
        weights; it returns the new weights of those networks that it trained.
        """
        first = self.weights

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for network, weights in learn(read_texts(batches), first).items():
                yield from changed_blocks(network, weights - first(network))

        self.rounds.append(parts.sparkSession.sparkContext.broadcast(merged(parts.mapInArrow(run, CHANGES), self.width)))

    def close(self) -> None:
        """Free the changes, here and in the tasks."""
        for changes in self.rounds:
            changes.destroy()
