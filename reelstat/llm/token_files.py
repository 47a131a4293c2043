"""Write a corpus as entropy-coded token blocks in id order, and read it back."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from reelstat.llm.token_codec import FrequencyTable, block_lengths, decode_ids, encode_block
from reelstat.llm.words import groups
from reelstat.session import scratch_path

BLOCK_IDS = 1 << 18
"""A block is closed once it holds this many ids; a document is never split."""

_CHUNK = re.compile(r"\s*\S+|\s+")
_WIDE_SPACE = re.compile(r"\s (?:\s|\Z)")
_CONTROL = re.compile("[\x1c-\x1f]")
_MARK = "\x1c"
_PLAIN = "^[ \\n][A-Za-zÀ-ÖØ-öø-ɏ]+[.,;:!?]*$"
_ACCENTED = re.compile("[À-ɏ]")
_STOPS = re.compile("([.,;:!?]+)")
_KNOWN_CHUNKS = 300_000
_JOINED = 100


class ChunkTokenizer:
    """Ids of texts by the tokenizers library, which sees each distinct word only once in a while.

    Known words and their ids are two Arrow arrays. When these are full, words
    that haven't occurred again are forgotten.

    The byte-level pattern always ends a match where white space follows other
    text, and before a space that other text follows, so the ids of such chunks,
    joined, are those of the text. A text with control characters that only
    Python counts as white space is encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer, self.for_plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.for_plain.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token)
        signs = _byte_signs()
        self.space, self.line_end = f" {signs[32]}", f" {signs[10]} "
        self.letters = {c: "".join(signs[b] for b in c.encode()) for c in map(chr, range(0xC0, 0x250))}
        self.words, self.ids, self.again = pa.array([""], pa.large_string()), pa.array([b""], pa.large_binary()), np.ones(1, bool)

    def _split(self, row: str) -> str:
        """A row of plain words in the vocabulary's own signs, with a space at every boundary of the byte-level pattern."""
        row = _ACCENTED.sub(lambda letter: self.letters[letter[0]], row)
        return _STOPS.sub(r" \1", row.replace(" ", self.space).replace("\n", self.line_end))

    def _encode(self, tokenizer, rows: list[str], sizes: np.ndarray) -> pa.Array:
        """The ids of each word, from rows that hold the words in order; ``sizes`` are the words' bytes.

        A token of this vocabulary has one character for each of its bytes, so
        the ids of a row of words are told apart by their lengths.
        """
        ids = array("I")
        for coded in tokenizer.encode_batch_fast(rows, add_special_tokens=False):
            ids.extend(coded.ids)
        numbers = np.array(ids, "<u4")
        stops = np.searchsorted(np.cumsum(self.token_bytes[numbers]), np.cumsum(sizes)) + 1
        return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(np.append(0, 4 * stops)), pa.py_buffer(numbers)])

    def _learn(self, new: pa.Array) -> np.ndarray:
        """Encode new words and return their places among the known ones.

        Words that white space sets off from the text before go to the library
        many at a time, and those of plain letters already split.
        """
        plain = pc.match_substring_regex(new, _PLAIN).to_numpy(zero_copy_only=False)
        words = new.to_numpy(zero_copy_only=False)
        others = np.flatnonzero(~plain)
        apart = np.array([w[0].isspace() and not w[-1].isspace() for w in words[others]], bool)
        order = [np.flatnonzero(plain), others[apart], others[~apart]]
        letters, joined, alone = (words[places].tolist() for places in order)
        rows = [["".join(some[i:i + _JOINED]) for i in range(0, len(some), _JOINED)] for some in (letters, joined)]
        sizes = [pc.binary_length(new).to_numpy()[places] for places in order]
        order = np.concatenate(order)
        places = np.empty(len(new), np.int64)
        places[order] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new.take(pa.array(order))])
        self.ids = pa.concat_arrays([self.ids, self._encode(self.for_plain, list(map(self._split, rows[0])), sizes[0]),
                                     self._encode(self.tokenizer, rows[1], sizes[1]), self._encode(self.tokenizer, alone, sizes[2])])
        self.again = np.append(self.again, np.zeros(len(new), bool))
        return places

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        whole = [i for i, text in enumerate(texts) if _CONTROL.search(text)]
        marked = [_MARK.join(_CHUNK.findall(t)) if _WIDE_SPACE.search(t) else t.replace(" ", _MARK + " ") for t in texts]
        for i in whole:
            marked[i] = ""
        chunks = pc.split_pattern(pa.array(marked, pa.large_string()), _MARK)
        distinct = chunks.flatten().dictionary_encode()
        if len(self.words) > _KNOWN_CHUNKS:
            self.again[0] = True
            kept = pa.array(self.again)
            self.words, self.ids, self.again = self.words.filter(kept), self.ids.filter(kept), np.zeros(self.again.sum(), bool)
        places = pc.fill_null(pc.index_in(distinct.dictionary, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = places < 0
        self.again[places[~new]] = True
        places[new] = self._learn(distinct.dictionary.filter(pa.array(new)))
        ids = self.ids.take(pa.array(places[distinct.indices.to_numpy()]))
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[chunks.offsets.to_numpy()] if texts else []
        content = ids.buffers()[2]
        coded = [content[start:stop].to_pybytes() if stop > start else b"" for start, stop in pairwise(map(int, bounds))]
        for i, text in zip(whole, self.tokenizer.encode_batch_fast([texts[i] for i in whole], add_special_tokens=False)):
            coded[i] = np.array(text.ids, "<u4").tobytes()
        return coded


def _byte_signs() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: its own if visible, or the next one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> ChunkTokenizer:
    return ChunkTokenizer(definition)


def _token_blocks(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Rows of whole documents in id order: ``range`` and ``block`` order them, ``ids`` holds 16-bit or 32-bit integers."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end, number = _tokenizer(definition), np.array([end_id], "<u4").tobytes(), 0
        place, doc_ids, coded, held = 0, [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4")
            small = len(ids) == 0 or ids.max() < 1 << 16
            return pa.RecordBatch.from_pydict({
                "range": pa.array([place], pa.int32()), "block": pa.array([number], pa.int32()), "width": pa.array([2 if small else 4], pa.int32()),
                "n_ids": pa.array([len(ids)], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([[len(c) // 4 for c in coded]], pa.list_(pa.int64())), "ids": pa.array([ids.astype("<u2" if small else "<u4").tobytes()])})

        for batch in batches:
            place = batch.column(2)[0].as_py() if len(batch) else place
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in groups(texts):
                for key, ids in zip(keys[part], tokenizer([t or "" for t in texts[part]])):
                    doc_ids.append(key)
                    coded.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield closed()
                        number, doc_ids, coded, held = number + 1, [], [], 0
        if doc_ids:
            yield closed()

    order = ["doc_id", "tie"]
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("tie")).repartitionByRange(*order)
               .sortWithinPartitions(*order).select("doc_id", "text", F.spark_partition_id().alias("range")))
    return ordered.mapInArrow(blocks, "range int, block int, width int, n_ids long, doc_ids array<long>, lengths array<long>, ids binary")


def _count_ids(blocks: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in the whole corpus; the result has one row per id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for width, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals += np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"), minlength=vocabulary)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for row in blocks.select("width", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> FrequencyTable:
    """Encode every text, add ``end_id``, and write the ids to ``path`` in ascending order of ``doc_id``.

    Each row of the Parquet files is one coded block of whole documents with
    its place in the corpus. Returns the frequency table that reads them; it is
    also saved as ``<path>-table``. NULL texts count as empty, NULL ids come
    first, repeated ids keep their input order.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    vocabulary = max(_tokenizer(definition).tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
    tokens_path = scratch_path(spark, "token-blocks")
    _token_blocks(docs, definition, end_id).write.option("compression", "zstd").parquet(tokens_path)
    blocks = spark.read.parquet(tokens_path)
    counts = _count_ids(blocks, vocabulary)
    spark.createDataFrame(list(enumerate(counts.tolist())), "id long, n long").write.parquet(f"{path}-table")
    table = FrequencyTable.from_counts(counts)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                ids = np.frombuffer(row.column(5)[0].as_buffer(), f"<u{row.column(4)[0].as_py()}")
                coded = encode_block(table, ids, np.array(row.column(6)[0].as_py()))
                yield pa.RecordBatch.from_arrays([*row.columns[:4], pa.array([coded])], names=["range", "block", "n_ids", "doc_ids", "coded"])

    (blocks.select("range", "block", "n_ids", "doc_ids", "width", "ids", "lengths")
     .mapInArrow(encode, "range int, block int, n_ids long, doc_ids array<long>, coded binary").write.option("compression", "none").parquet(path))
    return table


def read_frequency_table(spark: SparkSession, path: str) -> FrequencyTable:
    rows = spark.read.parquet(f"{path}-table").orderBy("id").collect()
    return FrequencyTable.from_counts(np.array([r["n"] for r in rows]))


def read_token_files(spark: SparkSession, path: str, table: FrequencyTable | None = None) -> DataFrame:
    """Decode all blocks: ``doc_id``, ``range``, ``block``, ``offset`` in the block, ``n_tokens`` and ``ids`` (32-bit little-endian).

    A damaged block raises an error.
    """
    table = table or read_frequency_table(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, block, doc_ids, coded in zip(*(batch.column(i) for i in range(4))):
                lengths = block_lengths(coded.as_buffer())
                ids = decode_ids(table, coded.as_buffer()).astype("<u4")
                ends = np.cumsum(lengths)
                texts = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((np.append(0, ends) * 4).astype(np.int32)), pa.py_buffer(ids)])
                rows = len(lengths)
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.repeat(place, rows), pa.repeat(block, rows), pa.array(ends - lengths), pa.array(lengths), texts],
                                                 names=["doc_id", "range", "block", "offset", "n_tokens", "ids"])

    return (spark.read.parquet(path).select("range", "block", "doc_ids", "coded")
            .mapInArrow(decode, "doc_id long, range int, block int, offset long, n_tokens long, ids binary"))


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids of the corpus precede each block."""
    sizes = spark.read.parquet(path).select("range", "block", "n_ids")
    ranges = sizes.groupBy("range").agg(F.sum("n_ids").alias("ids"))
    before = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    inside = W.partitionBy("range").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    ranges = ranges.select("range", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before"))
    return (sizes.withColumn("in_range", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(ranges, "range")
            .select("range", "block", (F.col("ids_before") + F.col("in_range")).alias("block_start")))
