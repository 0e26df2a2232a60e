"""Hashes of words and word n-grams, computed over whole Arrow text columns at once.

Words are maximal runs of bytes that are not ASCII white space, with A-Z lower-cased. A word's
64-bit hash is a polynomial over its bytes, read off one running sum per chunk, so the cost per
byte is a few vector operations and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
# Texts are hashed in chunks of about this many bytes, which bounds the memory of a task; a
# longer text makes a chunk of its own.
CHUNK_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint64) + 1
_FOLD[ord("A"):ord("Z") + 1] = _FOLD[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, base: int, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(max(size, CHUNK_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one, so distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and byte offsets of a string column; a null text has length zero."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``chunk_bytes`` of text each, one row at least."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of consecutive texts, and each text's first word's index (plus the end)."""
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    own = data[offsets[0]:offsets[-1]]
    inside = np.empty(size + 1, bool)
    np.logical_not(_IS_SPACE[own], out=inside[:size])
    inside[size] = False
    first_bytes = offsets[:-1][np.diff(offsets) > 0] - offsets[0]
    starts = inside[:size].copy()
    starts[1:] &= ~inside[:size - 1]
    starts[first_bytes] = inside[first_bytes]
    ends = inside[:size] & ~inside[1:]
    last_bytes = first_bytes[1:] - 1
    ends[last_bytes] = inside[last_bytes]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_FOLD[own] * _power_table("up", _BASE, size), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table("down", _BASE_INVERSE, size)[starts]
    return mix(hashes), np.searchsorted(starts, offsets - offsets[0])


def ngrams(words: np.ndarray, firsts: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes, sorted; a text with fewer words is one n-gram."""
    if len(words) >= n:
        count = len(words) - n + 1
        joined = words[:count].copy()
        for k in range(1, n):
            joined = joined * np.uint64(0xD6E8FEB86659FD93) + words[k:k + count]
        joined = mix(joined)
    for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if end - start >= n:
            yield np.unique(joined[start:end - n + 1])
        elif end > start:
            short = np.uint64(end - start)
            for word in words[start:end]:
                short = mix(np.atleast_1d(short) * np.uint64(0xD6E8FEB86659FD93) + word)
            yield np.atleast_1d(short)
        else:
            yield np.zeros(0, np.uint64)


def text_ngrams(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Distinct word n-gram hashes of every text in order."""
    data, offsets = text_buffers(texts)
    for start, end in chunks(offsets):
        yield from ngrams(*word_hashes(data, offsets[start:end + 1]), n)
