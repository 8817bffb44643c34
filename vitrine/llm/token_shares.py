"""Token counts of the sections of a document.

A text is encoded once, as a whole, so the counts add up to what training will see.
Sections are its lines.  A token that crosses the border of two sections belongs to the
one that holds most of its bytes, or to the earlier one if they hold equally many.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.inputs import read_corpus

RANKS = "byte_bpe_50k.tiktoken"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2000,}")


@lru_cache(2)
def load_encoding(ranks: bytes):
    """(encoding, bytes per token id) of a rank file; kept for all tasks of a worker."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def encode_whole(encoding, text: str) -> list[int]:
    """Ids of a text, also with white space so long that the split pattern would fail on it.

    The pattern takes a run of white space as one piece, but leaves its last character to
    the word after it.  Long runs are taken out in the same way and encoded by themselves.
    """
    ids, done = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def allocate(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens per section.  Both divide the same bytes from 0 without gaps."""
    starts = np.r_[0, token_ends[:-1]]
    home = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    for t in np.flatnonzero(home != last):
        edges = np.r_[starts[t], section_ends[home[t]:last[t]], token_ends[t]]
        home[t] += int(np.argmax(np.diff(edges)))
    return np.bincount(home, minlength=len(section_ends))


def count_section_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Tokens of every section: doc_id, section (from 0), start, end, n_tokens.

    ``start`` and ``end`` are code points of the text, a line's end belongs to the line.
    A null or empty text has one empty section.  Repeated rows are each answered.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        encoding, sizes = load_encoding(ranks)
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = batch.slice(at, 200)
                owner, columns = [], ([], [], [], [])
                for i, text in enumerate(rows.column("_text").to_pylist()):
                    data = np.frombuffer((text or "").encode(), np.uint8)
                    ends = np.flatnonzero(data == 10) + 1
                    if not len(ends) or ends[-1] < len(data):
                        ends = np.r_[ends, len(data)]
                    ids = np.array(encode_whole(encoding, text or ""), np.int64)
                    counts = allocate(np.cumsum(sizes[ids]), ends) if len(ids) else np.zeros(1, np.int64)
                    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][np.r_[0, ends]]
                    owner.append(np.full(len(ends), i))
                    for column, values in zip(columns, (np.arange(len(ends)), chars[:-1], chars[1:], counts)):
                        column.append(values)
                section, start, end, counts = map(np.concatenate, columns)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id").take(pa.array(np.concatenate(owner))),
                    "section": section, "start": start, "end": end, "n_tokens": counts})

    return docs.select("doc_id", F.col("text").alias("_text")).mapInArrow(
        run, f"doc_id {kind}, section bigint, start bigint, end bigint, n_tokens bigint")


def read_ranks(folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def run_section_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every line of every document."""
    return count_section_tokens(read_corpus(spark, base_dir, "documents"), read_ranks())
