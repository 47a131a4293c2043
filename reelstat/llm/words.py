"""Texts as arrays of 64-bit word hashes, computed for many texts at a time.

A word is a run of ASCII letters, digits and non-ASCII characters, lower-cased;
everything else separates words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

PASS_CHARS = 1 << 21
"""Characters handled in one array pass; bounds a task's memory whatever the text length."""

_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_WORD_END = re.compile(r"\w(?=[ \n\t\r])")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def powers(n: int) -> np.ndarray:
    """The first n powers of an odd constant, modulo 2**64."""
    out = np.full(n, _STEP, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def pieces(text: str, limit: int = PASS_CHARS) -> Iterator[str]:
    """Cut a long text before white space that follows a letter, digit or underscore, every ``limit`` characters or so.

    No word and no pre-token of the byte-level split patterns crosses such a cut.
    A text without one stays whole.
    """
    at = 0
    while len(text) - at > limit:
        found = _WORD_END.search(text, at + limit)
        if not found:
            break
        yield text[at:found.end()]
        at = found.end()
    yield text[at:] if at else text


def groups(texts: Sequence[str | None], limit: int = PASS_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` with at most ``limit`` characters each, or one text."""
    start = held = 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if held + size > limit and i > start:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(texts):
        yield slice(start, len(texts))


def _hash_bytes(raw: bytes, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(raw, np.uint8)
    letter = _LETTERS[data]
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    sums = np.zeros(len(place) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data[letter]] * powers(int(lengths.max(initial=0)))[place], out=sums[1:])
    spans = [lengths, *(np.minimum(lengths, n) for n in prefixes)]
    return starts, mix(np.stack([sums[first + n] - sums[first] for n in spans]))


def word_hashes(texts: Sequence[str | None], prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offset of each text's first word (one more offset at the end).

    The hashes have one row for the whole words and one for each entry of ``prefixes``,
    which hashes only that many leading bytes. NULL counts as an empty text.
    """
    found, counts = [], np.zeros(len(texts) + 1, np.int64)
    for part in groups(texts):
        for i_piece in _joined(texts[part]):
            raw, ends = i_piece
            starts, hashes = _hash_bytes(raw, prefixes)
            found.append(hashes)
            np.add.at(counts, part.start + 1 + np.searchsorted(ends, starts, side="right"), 1)
    hashes = np.concatenate(found, axis=1) if found else np.zeros((1 + len(prefixes), 0), np.uint64)
    return hashes, np.cumsum(counts)


def _joined(texts: Sequence[str | None]) -> Iterator[tuple[bytes, np.ndarray]]:
    """The texts of one group as bytes with the end of each; a long text alone comes in several pieces."""
    if len(texts) == 1:
        for piece in pieces((texts[0] or "").lower()):
            raw = piece.encode("utf-8", "replace")
            yield raw, np.array([len(raw) + 1])
        return
    parts = [(text or "").lower().encode("utf-8", "replace") for text in texts]
    yield b" ".join(parts), np.cumsum([len(p) + 1 for p in parts])
