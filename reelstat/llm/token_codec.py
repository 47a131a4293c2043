"""Entropy-coded blocks of token ids: a range asymmetric numeral system with one static table and many interleaved lanes.

A block holds whole documents. Its layout, little-endian:

- header: magic, documents, ids, words, checkpoints, CRC-32 of all that follows
- length of each document (uint32)
- checkpoints: word position (uint32) and all lane states (uint64), one every ``STRIDE`` steps
- the code words (uint32)

Id number i belongs to lane i mod ``LANES``. Decoding may start at any
checkpoint, so parts of one block can be read on their own.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

LANES, STRIDE, PRECISION = 1024, 128, 20
_HEADER = struct.Struct("<4sIQIII")
_MAGIC = b"rANS"
_FLOOR = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass
class FrequencyTable:
    """Shares of the ids in 2**20 slots; every id has at least one slot."""

    share: np.ndarray
    start: np.ndarray
    owner: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts to the slots. Ids that never occur keep one slot, so any id can be coded."""
        free = (1 << PRECISION) - len(counts)
        scaled = np.floor(counts * (free / max(1, counts.sum()))).astype(np.int64) + 1
        scaled[counts.argmax()] += (1 << PRECISION) - scaled.sum()
        return cls(scaled.astype(np.uint64), (np.cumsum(scaled) - scaled).astype(np.uint64), np.repeat(np.arange(len(counts), dtype=np.uint32), scaled))


def encode_block(table: FrequencyTable, ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """Code the ids of whole documents, last step first, so that decoding runs forward."""
    steps = -(-len(ids) // LANES)
    states = np.full(LANES, _FLOOR, np.uint64)
    words, marks = [], []
    for step in range(steps - 1, -1, -1):
        part = ids[step * LANES:(step + 1) * LANES]
        lanes = states[:len(part)]
        share = table.share[part]
        full = lanes >= share << np.uint64(63 - PRECISION)
        words.append(lanes[full].astype(np.uint32))
        lanes = np.where(full, lanes >> _WORD, lanes)
        whole = lanes // share
        states[:len(part)] = (whole << np.uint64(PRECISION)) + (lanes - whole * share) + table.start[part]
        if step % STRIDE == 0:
            marks.append((sum_words(words, marks), states.copy()))
    total = sum(len(w) for w in words)
    body = [lengths.astype("<u4").tobytes()]
    for behind, lanes in reversed(marks):
        body += [struct.pack("<I", total - behind), lanes.astype("<u8").tobytes()]
    body += [w.astype("<u4").tobytes() for w in reversed(words)]
    content = b"".join(body)
    return _HEADER.pack(_MAGIC, len(lengths), len(ids), total, len(marks), zlib.crc32(content)) + content


def sum_words(words: list[np.ndarray], marks: list[tuple[int, np.ndarray]]) -> int:
    """Words coded so far; only those since the last checkpoint are counted anew."""
    done = marks[-1][0] if marks else 0
    recent = STRIDE if marks else len(words)
    return done + sum(len(w) for w in words[-recent:])


def block_lengths(block: bytes) -> np.ndarray:
    """Check the block's checksum and return the length of each document."""
    magic, documents, _, _, _, crc = _HEADER.unpack_from(block)
    if magic != _MAGIC or zlib.crc32(memoryview(block)[_HEADER.size:]) != crc:
        raise ValueError("damaged token block")
    return np.frombuffer(block, "<u4", documents, _HEADER.size).astype(np.int64)


def decode_ids(table: FrequencyTable, block: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from number ``first`` up to ``last``, starting at the nearest checkpoint before them."""
    _, documents, count, total, marks, _ = _HEADER.unpack_from(block)
    last = count if last is None else min(last, count)
    if first >= last:
        return np.zeros(0, np.uint32)
    mark = first // (LANES * STRIDE)
    at = _HEADER.size + 4 * documents + mark * (4 + 8 * LANES)
    position = struct.unpack_from("<I", block, at)[0]
    states = np.frombuffer(block, "<u8", LANES, at + 4).astype(np.uint64)
    words = np.frombuffer(block, "<u4", total, _HEADER.size + 4 * documents + marks * (4 + 8 * LANES))
    out = np.empty(last - mark * STRIDE * LANES, np.uint32)
    for done in range(0, len(out), LANES):
        size = min(LANES, count - mark * STRIDE * LANES - done)
        lanes = states[:size]
        slot = lanes & np.uint64((1 << PRECISION) - 1)
        ids = table.owner[slot]
        out[done:done + size] = ids[:len(out) - done]
        lanes = table.share[ids] * (lanes >> np.uint64(PRECISION)) + slot - table.start[ids]
        low = np.flatnonzero(lanes < _FLOOR)
        lanes[low] = lanes[low] << _WORD | words[position:position + len(low)]
        position += len(low)
        states[:size] = lanes
    return out[first - mark * STRIDE * LANES:]
