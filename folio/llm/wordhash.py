"""Vectorised 64-bit hashes of the words of many texts.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All work is on the UTF-8 bytes
of a batch of texts, so the cost per byte is a few array operations and no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

U64 = np.uint64
BLANKS = b" \t\n\v\f\r"
#: Bytes hashed at once; it bounds the working arrays to a few megabytes.
BLOCK = 1 << 19

_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.int64).astype(U64) * U64(2) + U64(1)
_BASE = 0x9E3779B97F4A7C15
#: The same with ASCII punctuation left out of the hash.
_LETTER_VALUE = np.where([chr(b).isalnum() or b >= 128 for b in range(256)], _BYTE_VALUE, U64(0))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> U64(32))
    values = values * U64(0xD6E8FEB86659FD93)
    values = values ^ (values >> U64(32))
    values = values * U64(0xD6E8FEB86659FD93)
    return values ^ (values >> U64(32))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, U64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP = _powers(_BASE, BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end (exclusive) of every word in a byte array."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_BLANK[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """64-bit hash of each word data[start:end]; equal words hash equally."""
    hashes = np.zeros(len(starts), U64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        high = ends[last - 1]
        if high - low > BLOCK:  # one word longer than a block
            value = U64(0)
            for at in range(low, high, BLOCK):
                piece = data[at:min(at + BLOCK, high)]
                part = np.sum(values[piece] * _UP[:len(piece)], dtype=U64)
                value = mix(np.array([value + part], U64))[0]
            hashes[first] = value
        else:
            sums = np.zeros(high - low + 1, U64)
            np.cumsum(values[data[low:high]] * _UP[:high - low], out=sums[1:])
            begin = starts[first:last] - low
            hashes[first:last] = (sums[ends[first:last] - low] - sums[begin]) * _DOWN[begin]
        first = last
    return mix(hashes)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive word hashes (order counts)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, U64)
    total = np.zeros(count, U64)
    for k in range(size):
        total += words[k:k + count] * _UP[k + 1]
    return mix(total)


def batches(texts: Iterable[str | None], size: int = BLOCK, folded: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of consecutive texts, in groups of about `size` bytes.

    Yields (first text, end text, hashes of all their words, word offsets),
    where text first+i has the words offsets[i]:offsets[i+1]. A null text has
    no words. `folded` ignores case and ASCII punctuation at a word's end.
    """
    group: list[bytes] = []
    first = held = 0
    for at, text in enumerate(texts):
        text = text or ""
        group.append((text.lower() if folded else text).encode("utf-8", "surrogatepass"))
        held += len(group[-1]) + 1
        if held >= size:
            yield (first, at + 1, *_hashed(group, folded))
            group, first, held = [], at + 1, 0
    if group:
        yield (first, first + len(group), *_hashed(group, folded))


def _hashed(group: list[bytes], folded: bool) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join(group), np.uint8)
    starts, ends = word_bounds(data)
    limits = np.cumsum([0] + [len(text) + 1 for text in group])
    return hash_words(data, starts, ends, _LETTER_VALUE if folded else _BYTE_VALUE), np.searchsorted(starts, limits)
