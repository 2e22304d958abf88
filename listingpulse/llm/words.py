"""Words of whole texts: their rules as SQL, and as 64-bit hashes in numpy arrays.

Two word rules are in use. ``TERM`` words are runs of letters, digits and non-ASCII
characters; ``SPACED`` words are whatever stands between white space. Both see A-Z
as a-z and leave other letters alone.

Inside tasks, many texts are hashed at once: a polynomial prefix sum over the bytes
gives every word's hash as a difference, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TERM_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_BYTES = np.arange(256, dtype=np.uint8)
_FOLD = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
TERM = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

PIECE_BYTES = 2 << 20
#: Bytes of text that a task turns into arrays of hashes at once, which take some 30 times as much memory.
GROUP_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def terms(text: Column) -> Column:
    """All ``TERM`` words of a text, in order; null has none.

    Letters beyond A-Z may change case too, which no ASCII word can notice: the one
    letter that would become ASCII, the Kelvin sign, is kept out.
    """
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u2126")))
    return F.array_remove(F.split(plain, TERM_BREAKS), "")


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


class _Powers:
    """Powers of the base and of its inverse, for texts up to the longest seen."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            up = np.full(n, _BASE, np.uint64)
            down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return cls.up[:n], cls.down[:n]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base of polynomial hashes, and of its inverse."""
    return _Powers.of(n)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def text_groups(column: pa.Array, limit: int = 16 << 20) -> Iterator[tuple[int, int]]:
    """Splits a column's rows into ranges of at most ``limit`` bytes, or one longer text."""
    _, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def hash_words(
    data: np.ndarray, offsets: np.ndarray, rule: np.ndarray, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hashes of all words, how many words stand before each text, and hashes of word beginnings.

    ``prefixes`` asks for hashes of each word's first so many bytes; a shorter word
    gives that of the whole word. Equal words have equal hashes in every text.
    """
    hashes, starts, short = [], [], [[] for _ in prefixes]
    edges = offsets[:-1][np.diff(offsets) > 0]
    at = 0
    while at < len(data):
        end = min(len(data), at + PIECE_BYTES)
        while end < len(data) and rule[_FOLD[data[end]]] and rule[_FOLD[data[end - 1]]]:  # not inside a word
            more = ~rule[_FOLD[data[end : end + 4096]]]
            end = min(len(data), end + (int(more.argmax()) if more.any() else 4096))
        text = _FOLD[data[at:end]]
        inside = rule[text]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        new = edges[np.searchsorted(edges, at) : np.searchsorted(edges, end)] - at
        first[new] = inside[new]
        new = new[new > 0]
        last[new - 1] = inside[new - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _Powers.of(len(text) + 1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        hashes.append(mixed((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        for k, n in enumerate(prefixes):
            short[k].append(mixed((sums[np.minimum(first + n, last)] - sums[first]) * down[first]))
        at = end
    joined = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return joined(hashes), np.searchsorted(joined(starts), offsets), [joined(x) for x in short]


def shingles(hashes: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within texts, and how many stand before each text.

    A text with fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(before)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(len(counts)), runs)
    at = before[:-1][owner] + np.arange(offsets[-1]) - offsets[:-1][owner]
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    left = before[1:][owner] - at
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + np.where(left > k, padded[at + k], np.uint64(0))
    return mixed(out), offsets
