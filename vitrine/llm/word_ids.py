"""Token ids of whole texts by a tokenizer that never joins text across white space.

Each distinct word of a run of texts is encoded once; the ids of the texts are then put
together as flat arrays.  This gives the tokenizer's own ids of the whole text, takes a
fraction of its time, and needs memory for one run of texts, not for their tokens' strings.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from vitrine.llm.words import SPACED, split_words

VOCABULARY = "word_bpe_49k.json"
_REMEMBERED = 1 << 20  # words; about 150 MB


def read_vocabulary(folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Ids of words, remembered from one run of texts to the next."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        found = self._tokenizer.encode_batch([w.decode() for w in words], add_special_tokens=False)
        ids = [np.array(e.ids, np.uint32) for e in found]
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self._ends = np.r_[self._ends, self._ends[-1] + np.cumsum([len(x) for x in ids])]
        self._ids = np.concatenate([self._ids, *ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets of the ids) of the UTF-8 texts that ``offsets`` delimit in ``data``."""
        words = split_words(data, offsets, SPACED)
        _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        raw = data.tobytes()
        distinct = [raw[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
        if len(self._known) > _REMEMBERED:
            self._forget()
        if new := [w for w in distinct if w not in self._known]:
            self._learn(new)
        entry = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))[which]
        begin = self._ends[entry]
        size = self._ends[entry + 1] - begin
        after = np.r_[0, np.cumsum(size)]
        ids = self._ids[np.arange(after[-1]) + np.repeat(begin - after[:-1], size)]
        return ids, after[words.first]


@lru_cache(2)
def load_encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(vocabulary)
