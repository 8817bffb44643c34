"""Counts that describe a text's surface: words, symbols, repetition, case."""

from __future__ import annotations

import numpy as np

from vitrine.llm.words import (SPACED, byte_class, later_copies, mix, repeated_keys, split_words,
                               windows)

STATS_SCHEMA = ("n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, "
                "n_dup_lines bigint, n_repeat_words bigint, n_echoes bigint, n_distinct bigint, "
                "n_upper bigint, n_digits bigint, n_marks bigint")

_LINES = byte_class((0x0A,), False)
_SYMBOLS, _UPPER, _DIGITS, _MARKS = range(4)
_CLASSES = np.zeros((4, 256), bool)
_CLASSES[_SYMBOLS, list(b"#*$%&|<>")] = True
_CLASSES[_UPPER, 65:91] = True
_CLASSES[_DIGITS, 48:58] = True
_CLASSES[_MARKS, list(b"!?")] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def text_stats(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of ``STATS_SCHEMA`` for every text of a buffer; an empty text has zeros.

    ``n_dup_lines``: lines with a word that equal an earlier line.  ``n_repeat_words``:
    words inside a three-word window that occurs more than once.  ``n_echoes``: words
    equal to the one before them.
    """
    words = split_words(data, offsets, SPACED)
    owner = words.text()
    salt = mix(np.arange(1, len(offsets), dtype=np.uint64))
    in_word = SPACED.in_word[data] & ((data & 0xC0) != 0x80)

    lines = split_words(data, offsets, _LINES)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_owner = lines.text()
    copied = filled & later_copies(mix(lines.hash ^ salt[line_owner]))

    at, triple = windows(words, 3)
    again = at[repeated_keys(mix(triple ^ salt[owner[at]]))]
    covered = np.zeros(len(owner), bool)
    for k in range(3):
        covered[again + k] = True
    echo = np.zeros(len(owner), bool)
    echo[1:] = (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])
    repeated = later_copies(mix(words.hash ^ salt[owner]))
    n_words = np.diff(words.first)
    return {
        "n_words": n_words,
        "word_chars": _per_text(in_word, offsets),
        "n_symbols": _per_text(_CLASSES[_SYMBOLS][data], offsets),
        "n_lines": _per_text(filled, lines.first),
        "n_dup_lines": _per_text(copied, lines.first),
        "n_repeat_words": _per_text(covered, words.first),
        "n_echoes": _per_text(echo, words.first),
        "n_distinct": n_words - _per_text(repeated, words.first),
        "n_upper": _per_text(_CLASSES[_UPPER][data], offsets),
        "n_digits": _per_text(_CLASSES[_DIGITS][data], offsets),
        "n_marks": _per_text(_CLASSES[_MARKS][data], offsets),
    }
