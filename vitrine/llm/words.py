"""Words of many texts at once, as flat arrays.

A batch of texts is one UTF-8 byte buffer.  Word boundaries come from a table of
separator bytes (all separators are ASCII, so multi-byte characters always stay
inside a word), and every word gets a 64-bit hash from prefix products, without a
Python loop over words.  ``text_slices`` cuts a column into runs of rows of a few
megabytes, so memory stays bounded whatever the batch holds; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_PRIME = 0x9E3779B97F4A7C15
_SPACES = (0x20, *range(0x09, 0x0E))
_NOT_ALNUM = (*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))


class ByteClass(NamedTuple):
    """Which bytes belong to words, and a random 64-bit value per byte (0 for separators)."""

    in_word: np.ndarray
    value: np.ndarray


@lru_cache
def byte_class(separators: tuple[int, ...], fold_case: bool) -> ByteClass:
    value = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        value[65:91] = value[97:123]
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    value[~in_word] = 0
    return ByteClass(in_word, value)


#: Words between white space; and runs of ASCII letters, digits and all non-ASCII characters.
SPACED = byte_class(_SPACES, False)
SPACED_FOLDED = byte_class(_SPACES, True)
ALNUM_FOLDED = byte_class(_NOT_ALNUM, True)
#: Runs of ASCII letters and digits alone; they hash as in ``ALNUM_FOLDED``.
ASCII_FOLDED = byte_class((*_NOT_ALNUM, *range(0x80, 0x100)), True)


class Words(NamedTuple):
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text i."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def text(self) -> np.ndarray:
        """For every word the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``size`` bytes of text: (rows, bytes, offsets)."""
    data, offsets = text_buffer(batch.column(column))
    row = 0
    while row < len(batch):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
               offsets[row:end + 1] - offsets[row])
        row = end


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, at least n of each."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        for k, base in enumerate((_PRIME, pow(_PRIME, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def split_words(data: np.ndarray, offsets: np.ndarray, kind: ByteClass) -> Words:
    """All words of the texts in a buffer."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind.in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    begins[cuts] = inside[cuts]  # a text's end also ends its last word
    start = np.flatnonzero(begins)
    ends = ~inside
    ends[offsets[1:]] = True
    ends[1:] &= inside[:-1]
    ends[0] = False
    end = np.flatnonzero(ends)
    first = np.searchsorted(start, offsets)
    return Words(first, start, end, span_hashes(data, start, kind))


def span_hashes(data: np.ndarray, start: np.ndarray, kind: ByteClass) -> np.ndarray:
    """Hash of the bytes from each start up to the next one, by their values in ``kind``."""
    if not len(start):
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(data))
    return mix(np.add.reduceat(kind.value[data] * power[:len(data)], start) * inverse[start])


def windows(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of k consecutive words of one text."""
    n = len(words.hash)
    if n < k:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = words.hash[:n - k + 1].copy()
    for j in range(1, k):
        total = mix(total * np.uint64(_PRIME) + words.hash[j:n - k + 1 + j])
    last = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(np.arange(n - k + 1) + k <= last[:n - k + 1])
    return at, total[at]


def repeated_keys(keys: np.ndarray) -> np.ndarray:
    """For every key whether it occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def later_copies(keys: np.ndarray) -> np.ndarray:
    """For every key whether an equal one stands before it."""
    order = np.argsort(keys, kind="stable")
    found = np.zeros(len(keys), bool)
    found[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    return found
