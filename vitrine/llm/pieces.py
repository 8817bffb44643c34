"""SentencePiece BPE encoding and decoding, all words of a batch at a time.

No piece of the vocabulary crosses the start of a word, so each distinct word of a batch
is encoded once.  All of them lie in one array of symbols.  A round finds the best
mergeable pair of every word, merges its occurrences from the left, closes the gaps and
retires words that have no pair left; it ends when none remains.
"""

from __future__ import annotations

import os
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.inputs import read_corpus
from vitrine.llm.words import byte_class, mix, span_hashes, text_slices

MODEL = "piece_bpe_32k.model"
_SPACE = "▁"
_ANY_BYTE = byte_class((), False)
_SLICE_BYTES = 1 << 20  # of text encoded at once, which bounds a worker's memory


class Vocabulary(NamedTuple):
    """``pair`` (sorted left id << 32 | right id) merges to ``merged``; lower ``order`` first.

    ``alone``: ids whose merge may open a pair of equal or better order, so that only the
    leftmost of a word is merged in a round.  ``char``: id by code point, else -1.
    """

    pair: np.ndarray
    merged: np.ndarray
    order: np.ndarray
    alone: np.ndarray
    char: np.ndarray
    byte: np.ndarray
    text: np.ndarray
    text_start: np.ndarray
    is_byte: np.ndarray
    spaced: np.ndarray
    bos: int
    eos: int
    widest_space: int


def load_vocabulary(path: str) -> Vocabulary:
    """Read a BPE model with byte fallback that keeps white space and adds a space in front."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if "".join(model.encode(" a  b", out_type=str)) != f"{_SPACE * 2}a{_SPACE * 2}b":
        raise ValueError(f"{path}: only models that keep white space as it is are supported")
    size = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(size)]
    is_byte = np.array([model.is_byte(i) for i in range(size)])
    special = np.array([model.is_control(i) or model.is_unknown(i) for i in range(size)])
    if is_byte.sum() != 256:
        raise ValueError(f"{path}: the model has no byte fallback")
    scores = np.array([model.get_score(i) for i in range(size)])
    normal = {names[i]: i for i in range(size) if not is_byte[i] and not special[i]}
    if any(_SPACE in n.lstrip(_SPACE) for n in normal):
        raise ValueError(f"{path}: a piece crosses the start of a word")
    pairs, alone = {}, np.zeros(size, bool)
    for name, i in normal.items():
        for cut in range(1, len(name)):
            left, right = normal.get(name[:cut]), normal.get(name[cut:])
            for part in (left, right):
                if part is not None and scores[i] >= scores[part]:
                    alone[part] = True
            if left is not None and right is not None:
                pairs[left << 32 | right] = i
    keys = np.array(sorted(pairs), np.int64)
    char = np.full(0x110000, -1, np.int32)
    for name, i in normal.items():
        if len(name) == 1:
            char[ord(name)] = i
    char[ord(" ")] = char[ord(_SPACE)]
    byte = np.zeros(256, np.int64)
    byte[[int(names[i][3:5], 16) for i in np.flatnonzero(is_byte)]] = np.flatnonzero(is_byte)
    shown = [bytes([int(n[3:5], 16)]) if is_byte[i] else b"" if model.is_control(i)
             else " ⁇ ".encode() if model.is_unknown(i) else n.replace(_SPACE, " ").encode()
             for i, n in enumerate(names)]
    return Vocabulary(
        keys, np.array([pairs[k] for k in keys.tolist()]), np.unique(-scores, return_inverse=True)[1],
        alone, char, byte, np.frombuffer(b"".join(shown), np.uint8),
        np.r_[0, np.cumsum([len(x) for x in shown])], is_byte,
        np.array([n.startswith(_SPACE) for n in names]), model.bos_id(), model.eos_id(),
        max((len(n) for n in normal if not n.strip(_SPACE)), default=1))


def _gather(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices start[0], start[0] + 1, ... of all spans, one after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def merge_words(v: Vocabulary, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge symbols (ids, or -1 - code point) of words 0, 1, ... ; returns both arrays merged."""
    done: list[tuple[np.ndarray, np.ndarray]] = []
    never = len(v.order)
    while len(symbol):
        key = (symbol[:-1] << 32) | symbol[1:]
        place = np.minimum(np.searchsorted(v.pair, key), len(v.pair) - 1)
        fits = (v.pair[place] == key) & (word[1:] == word[:-1])
        merged = np.where(fits, v.merged[place], -1)
        order = np.r_[np.where(fits, v.order[merged], never), never]
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        length = np.diff(np.r_[first, len(word)])
        best = np.minimum.reduceat(order, first)
        take = np.flatnonzero((order == np.repeat(best, length)) & (order < never))
        if len(take):
            # Of pairs that overlap, every other one from the left; of risky ones, the leftmost.
            new_run = np.r_[True, np.diff(take) > 1]
            rank = np.arange(len(take))
            in_run = rank - np.maximum.accumulate(np.where(new_run, rank, 0))
            leftmost = np.r_[True, word[take[1:]] != word[take[:-1]]]
            risky = np.repeat(np.logical_or.reduceat(v.alone[merged[take]], np.flatnonzero(leftmost)),
                              np.diff(np.r_[np.flatnonzero(leftmost), len(take)]))
            take = take[np.where(risky, leftmost, in_run % 2 == 0)]
            symbol[take] = merged[take]
        keep = np.ones(len(symbol), bool)
        keep[take + 1] = False
        ended = np.repeat(best == never, length)
        done.append((symbol[ended], word[ended]))
        keep &= ~ended
        symbol, word = symbol[keep], word[keep]
    if not done:
        return symbol, word
    symbol, word = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    return symbol[order], word[order]


def _to_bytes(v: Vocabulary, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the ids of their UTF-8 bytes."""
    lost = np.flatnonzero(symbol < 0)
    if not len(lost):
        return symbol, word
    spelled = [v.byte[list(chr(-1 - c).encode())] for c in symbol[lost].tolist()]
    size = np.ones(len(symbol), np.int64)
    size[lost] = [len(s) for s in spelled]
    out = np.repeat(symbol, size)
    out[out < 0] = np.concatenate(spelled)
    return out, np.repeat(word, size)


def encode(v: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, offsets) of texts that each start with the added space, with begin and end ids."""
    space = data == 0x20
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = space[1:] & ~space[:-1]
    begins[offsets] = True
    if b" " * (v.widest_space + 1) in data.tobytes():
        # Long white space merges from the left to widest pieces, so it may be cut there.
        place = np.arange(len(data))
        in_run = place - np.maximum.accumulate(np.where(begins[:-1] | ~space, place, 0))
        begins[:-1] |= space & (in_run > 0) & (in_run % v.widest_space == 0)
    start = np.flatnonzero(begins[:-1])
    n_words = np.diff(np.searchsorted(start, offsets))
    code, distinct = pd.factorize(span_hashes(data, start, _ANY_BYTE))
    first = np.zeros(len(distinct), np.int64)
    first[code[::-1]] = np.arange(len(code))[::-1]
    size = np.diff(np.r_[start, len(data)])[first]
    chars = np.frombuffer(data[_gather(start[first], size)].tobytes().decode().encode("utf-32-le"), np.uint32)
    heads = (data & 0xC0) != 0x80
    n_chars = np.add.reduceat(heads.astype(np.int64), start)[first] if len(start) else size
    known = v.char[chars]
    ids, word = _to_bytes(v, *merge_words(
        v, np.where(known >= 0, known, -1 - chars.astype(np.int64)), np.repeat(np.arange(len(first)), n_chars)))
    n_ids = np.bincount(word, minlength=len(first))
    flat = ids[_gather((np.cumsum(n_ids) - n_ids)[code], n_ids[code])]
    word_end = np.r_[0, np.cumsum(n_ids[code])][np.r_[0, np.cumsum(n_words)]]
    bounds = word_end + 2 * np.arange(len(offsets))
    out = np.empty(bounds[-1], np.int64)
    edge = np.zeros(len(out), bool)
    edge[bounds[:-1]] = edge[bounds[1:] - 1] = True
    out[~edge] = flat
    out[bounds[1:] - 1] = v.eos
    out[bounds[:-1]] = v.bos
    return out, bounds


def decode(v: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Texts (UTF-8) of lists of ids."""
    length = np.diff(v.text_start)[ids]
    data = v.text[_gather(v.text_start[ids], length)]
    bounds = np.r_[0, np.cumsum(length)][offsets]
    spelled = np.r_[0, np.cumsum(v.is_byte[ids])][offsets]
    whole, texts = data.tobytes(), []
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        text, shown = whole[a:b], ids[offsets[k]:offsets[k + 1]]
        if text[:1] == b" " and v.spaced[shown[np.argmax(length[offsets[k]:offsets[k + 1]] > 0)]]:
            text, a = text[1:], a + 1
        if spelled[k + 1] > spelled[k]:
            text = _mend(text)
        texts.append(text)
    return texts


def _mend(text: bytes) -> bytes:
    """Each byte that belongs to no character becomes a replacement character."""
    out = []
    while text:
        try:
            out.append(text.decode())
            break
        except UnicodeDecodeError as e:
            out += [text[:e.start].decode(), "�"]
            text = text[e.start + 1:]
    return "".join(out).encode()


def encode_column(v: Vocabulary, batch: pa.RecordBatch, column: str = "_text"):
    """(rows, ids, offsets) of runs of rows; null and empty texts have no words."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    texts = pc.replace_substring(texts, _SPACE, " ")
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.if_else(pc.equal(texts, nothing), nothing,
                       pc.binary_join_element_wise(space, texts, nothing))
    for rows, data, offsets in text_slices(
            pa.RecordBatch.from_arrays([texts, pa.array(range(len(batch)))], ["t", "row"]), "t", _SLICE_BYTES):
        yield (batch.slice(rows.column("row")[0].as_py(), len(rows)), *encode(v, data, offsets))


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def digest_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    A null or empty text has the begin and end ids only.  Repeated rows are each answered.
    """
    v = load_vocabulary(path)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for rows, ids, offsets in encode_column(v, batch):
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_tokens": np.diff(offsets),
                    "ids_sha256": [sha256(raw[4 * a:4 * b]).hexdigest()
                                   for a, b in zip(offsets[:-1], offsets[1:])],
                    "decoded_sha256": [sha256(t).hexdigest() for t in decode(v, ids, offsets)]})

    return docs.select("doc_id", F.col("text").alias("_text")).mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every text, ready for training: doc_id, ids."""
    v = load_vocabulary(path)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for rows, ids, offsets in encode_column(v, batch):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"),
                    "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))})

    return docs.select("doc_id", F.col("text").alias("_text")).mapInArrow(
        run, f"doc_id {kind}, ids array<int>")


def run_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids and round trip of every document, as digests."""
    return digest_pieces(read_corpus(spark, base_dir, "documents"), model_path())
