"""Weighted minwise signatures by dart throwing.

Every element of a weighted set owns a strip as wide as its weight. Darts,
placed by hashes alone, hit the plane of strips and time at an even rate. A
signature keeps the earliest dart of each coordinate, and two sets agree in a
coordinate with the probability of their weighted Jaccard similarity. Only
about ``k log k`` darts are looked at, however many elements a set has.
"""

from __future__ import annotations

import numpy as np

from reelstat.llm.words import mix, powers

SHINGLE = 5
_MIX = mix(powers(64))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ELEMENT_BITS = np.uint64(44)


def shingles(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every five words in a row, with the index of their text. A text of one to four words is one shingle."""
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(offsets[1:], counts) - np.arange(len(words))
    total = words * _MIX[0]
    for j in range(1, SHINGLE):
        total[:-j] += np.where(left[:-j] > j, words[j:], 0) * _MIX[j]
    full = (left >= SHINGLE) | ((left == counts[text]) & (left < SHINGLE))
    return mix(total[full]), text[full]


def weighted_elements(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text index, 44-bit hash and count."""
    keys = np.sort(text.astype(np.uint64) << _ELEMENT_BITS | hashes >> (np.uint64(64) - _ELEMENT_BITS))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    counts = np.diff(first, append=len(keys))
    return (keys[first] >> _ELEMENT_BITS).astype(np.int64), keys[first] & ((np.uint64(1) << _ELEMENT_BITS) - np.uint64(1)), counts


def _regions(text: np.ndarray, elements: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut each strip at weights 1, 2, 4, ...: owner, hash, left edge, width and the strip's full weight."""
    parts, low, width, level = [], 0, 1, 0
    while len(text):
        parts.append((text, mix(elements + _MIX[10 + level]), np.full(len(text), float(low)), np.full(len(text), float(width)), weights))
        low, width, level = low + width, max(1, low + width), level + 1
        more = weights > low
        text, elements, weights = text[more], elements[more], weights[more]
    return tuple(np.concatenate(column) for column in zip(*parts))


def signatures(text: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int, k: int) -> np.ndarray:
    """One row of ``k`` dart hashes per text; a text without elements has a row of zeros."""
    out = np.zeros(texts * k, np.uint64)
    totals = np.bincount(text, weights, minlength=texts)
    until = np.where(totals > 0, k * (np.log(k) + 4) / np.maximum(totals, 1), 0)
    while len(text):
        cell, time, dart = _throw(*_regions(text, elements, weights), until, k)
        earliest = np.full(texts * k, np.inf)
        np.minimum.at(earliest, cell, time)
        won = time == earliest[cell]
        out[cell[won]] = dart[won]
        missed = np.isinf(earliest.reshape(texts, k)).any(axis=1)
        again = missed[text]
        text, elements, weights = text[again], elements[again], weights[again]
        until = until * 2
    return out.reshape(texts, k)


def _throw(text: np.ndarray, seeds: np.ndarray, low: np.ndarray, width: np.ndarray, weight: np.ndarray, until: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """All darts that hit a strip before its text's time limit: coordinate cell, time and hash."""
    hits, clock, thrown = [], np.zeros(len(text)), 0
    while len(text):
        many = max(1, min(256, 200_000 // len(text)))
        darts = mix(seeds[:, None] + (np.arange(thrown + 1, thrown + many + 1, dtype=np.uint64) * _STEP))
        gaps = -np.log(((darts >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / width[:, None]
        times = clock[:, None] + np.cumsum(gaps, axis=1)
        row, column = np.nonzero(times < until[text][:, None])
        dart = mix(darts[row, column] ^ _MIX[50])
        inside = low[row] + width[row] * ((dart >> np.uint64(40)).astype(np.float64) * 2.0 ** -24) < weight[row]
        row, column, dart = row[inside], column[inside], dart[inside]
        hits.append((text[row] * k + (dart % np.uint64(k)).astype(np.int64), times[row, column], dart))
        on = times[:, -1] < until[text]
        text, seeds, low, width, weight, clock = text[on], seeds[on], low[on], width[on], weight[on], times[on, -1]
        thrown += many
    return tuple(np.concatenate(column) for column in zip(*hits))


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each ``rows`` coordinates in a row."""
    bands = signature.reshape(len(signature), -1, rows)
    return mix((bands * _MIX[:rows]).sum(axis=2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64) * _STEP).view(np.int64)


def multiset(hashes: np.ndarray) -> np.ndarray:
    """A text's shingles as a sorted set in which the n-th repeat of a shingle is an element of its own."""
    keys = np.sort(hashes)
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    repeat = np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))
    return np.sort(np.where(repeat > 0, mix(keys + repeat.astype(np.uint64) * _STEP), keys))
