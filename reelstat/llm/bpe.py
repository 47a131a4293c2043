"""Byte-level BPE encoding and decoding of whole texts with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelstat.llm.words import groups, pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the rank file's vocabulary splits a text before merging bytes."""

PIECE_CHARS = 100_000
_LONG_BLANK = re.compile(r"(?<=[ \t\n\r]{20000})(?=[ \t\n\r]\S)")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: one base64 token and its rank per line."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def encode_text(coder: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a whole text. Long texts go through the coder in pieces that end where the split pattern always ends a match."""
    if len(text) <= PIECE_CHARS:
        return coder.encode_ordinary(text)
    return [i for piece in pieces(text, PIECE_CHARS) for part in _LONG_BLANK.split(piece) for i in coder.encode_ordinary(part)]


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text", decode: bool = False) -> DataFrame:
    """Replace the text by its token ids: ``ids`` (array) and ``n_tokens``, with every other column kept.

    With ``decode`` the ids are turned back into bytes in the same pass and
    returned as ``decoded``. NULL and empty texts have no ids. Columns of the
    input that bear a new column's name are replaced. The rank file is read
    once, where the job is planned, and travels with it.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()
    made = ["ids", "n_tokens", *["decoded"] * decode]
    kept = [f for f in docs.schema.fields if f.name not in (*made, text)]
    types = {"ids": T.ArrayType(T.IntegerType(), False), "n_tokens": T.LongType(), "decoded": T.BinaryType()}
    schema = T.StructType([*kept, *(T.StructField(name, types[name], False) for name in made)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for part in groups(texts):
                ids = [encode_text(coder, t) if t else [] for t in texts[part]]
                sizes = np.array([len(i) for i in ids], np.int64)
                values = pa.array(np.concatenate([np.array(i, np.int32) for i in ids]))
                columns = [pa.ListArray.from_arrays(pa.array(np.append(0, sizes.cumsum()).astype(np.int32)), values), pa.array(sizes)]
                if decode:
                    columns.append(pa.array([coder.decode_bytes(i) for i in ids], pa.binary()))
                others = batch.slice(part.start, part.stop - part.start).columns[:-1]
                yield pa.RecordBatch.from_arrays([*others, *columns], names=schema.names)

    return docs.select(*(f"`{f.name}`" for f in kept), text).mapInArrow(encode, schema)
