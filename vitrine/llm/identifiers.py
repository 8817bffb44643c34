"""Personal identifiers in texts, also disguised ones, with offsets into the source.

Four kinds are found: e-mail addresses, IP addresses, payment card numbers and phone
numbers.  A second look undoes disguises: characters that only look like ASCII, digits
written as words, and "at" and "dot" in place of their signs.  Rewriting keeps, for every
character it puts out, the source span it came from, so spans found in the rewritten text
map back to the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.inputs import read_corpus
from vitrine.llm.words import ASCII_FOLDED, SLICE_BYTES, split_words, text_slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place in KINDS, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like ASCII letters.
_LOOKALIKES = str.maketrans("аеорсухіјѕԁԛԝАВЕКМНОРСТХІЈЅοαΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                            "aeopcyxijsdqwABEKMHOPCTXIJSoaABEZHIKMNOPTYX")
_DIGIT_WORDS = {w: str(n) for n, w in enumerate(
    "zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_DIGIT_WORD = "|".join(_DIGIT_WORDS)
#: The white space before a match is added to it later; looking for it here would take a
#: long run of it apart at every place.
_DISGUISE = re.compile(
    rf"(?P<digits>\b(?:{_DIGIT_WORD})(?:[ -]+(?:{_DIGIT_WORD}|[0-9]))+\b)"
    r"|(?P<at>[\[({<]\s*+at\s*+[\])}>]\s*+)"
    r"|(?P<bare_at>(?<=\s)at\s++(?=[\w-]+(?:\s*+[\[({<]\s*+dot\s*+[\])}>]\s*+|\s++dot\s++)\w))"
    r"|(?P<dot>[\[({<]\s*+dot\s*+[\])}>]\s*+)|(?P<bare_dot>(?<=\s)dot\s++(?=\w))", re.IGNORECASE)
_WORD_END = re.compile(r"\w")


def _word_hashes(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return np.sort(split_words(data, np.array([0, len(data)]), ASCII_FOLDED).hash)


#: Every disguise has one of these words, or "at" in brackets, or lead bytes of look-alikes:
#: Greek, Cyrillic, full-width forms.
_CUES = _word_hashes(" ".join(["dot", *_DIGIT_WORDS]))
_AT = _word_hashes("at")
_CUE_BYTES = np.zeros(256, bool)
_CUE_BYTES[[*range(0xCE, 0xD5), 0xEF]] = True
_BRACKETS = np.zeros(256, bool)
_BRACKETS[[*b"[({<"]] = True
_PLAIN_BYTES = np.zeros(256, bool)
_PLAIN_BYTES[[*b"0123456789@"]] = True


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with a host after it takes the local part before it, back to the last address."""
    free = 0
    for m in _HOST.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free


def find_identifiers(text: str) -> list[Span]:
    """Plain identifiers, leftmost and without overlap within a kind, by start."""
    spans: list[Span] = []
    if "@" in text:
        spans += [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return sorted(spans)


def plain_form(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text without disguises, or None if it has none.

    With it come the places, in the new text and in the source, from which both run in
    step.  A replaced stretch is one step of its own.
    """
    straight = text.translate(_LOOKALIKES)
    if not straight.isascii():  # full-width forms stand at a fixed distance from ASCII
        straight = re.sub("[！-～]", lambda m: chr(ord(m[0]) - 0xFEE0), straight)
    parts, new_at, old_at, done, size = [], [0], [0], 0, 0
    for m in _DISGUISE.finditer(straight):
        kind, start = m.lastgroup, m.start()
        sign = {"at": "@", "bare_at": "@", "dot": ".", "bare_dot": "."}.get(kind)
        if sign:
            while start > done and straight[start - 1].isspace():
                start -= 1
            apart = start < m.start()  # by white space that isn't part of the match before
            if kind == "bare_at" and not apart or kind == "bare_dot" and not (
                    apart and start and _WORD_END.match(straight, start - 1)):
                continue
        else:
            sign = "".join(_DIGIT_WORDS.get(w.lower(), w) for w in re.findall(r"\w+", m[0]))
        parts += [straight[done:start], sign]
        size += start - done
        new_at += [size, size + len(sign)]
        old_at += [start, m.end()]
        size, done = size + len(sign), m.end()
    if not parts and straight == text:
        return None
    return "".join([*parts, straight[done:]]), new_at, old_at


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show, or show whole, only without disguises.

    None lies within one of ``plain`` of its kind; it may reach beyond one.
    """
    form = plain_form(text)
    if form is None:
        return []
    new, new_at, old_at = form

    def source(place: int, is_end: bool) -> int:
        k = bisect_right(new_at, place) - 1
        if k % 2 and place > new_at[k]:  # inside a replaced stretch: take all of it
            return old_at[k + 1] if is_end else old_at[k]
        if is_end and place == new_at[k] and k % 2:
            return old_at[k]
        return old_at[k] + place - new_at[k]

    found = [(source(a, False), kind, source(b, True)) for a, kind, b in find_identifiers(new)]
    of_kind = [[(x, y) for x, k, y in plain if k == kind] for kind in range(len(KINDS))]

    def covered(start: int, kind: int, end: int) -> bool:
        """Those of a kind don't overlap, so only the last one that begins before can cover."""
        k = bisect_right(of_kind[kind], start, key=lambda span: span[0]) - 1
        return k >= 0 and end <= of_kind[kind][k][1]

    return [span for span in found if not covered(*span)]


def render(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def _worth_reading(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts that may hold plain identifiers, and texts that may hold disguised ones."""
    words = split_words(data, offsets, ASCII_FOLDED)
    owner = words.text()

    def with_word(known: np.ndarray) -> np.ndarray:
        flags = np.zeros(len(offsets) - 1, bool)
        near = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
        flags[owner[known[near] == words.hash]] = True
        return flags

    def with_byte(table: np.ndarray) -> np.ndarray:
        flags = np.zeros(len(offsets) - 1, bool)
        flags[np.searchsorted(offsets, np.flatnonzero(table[data]), "right") - 1] = True
        return flags

    cue = with_word(_CUES) | with_word(_AT) & with_byte(_BRACKETS) | with_byte(_CUE_BYTES)
    return with_byte(_PLAIN_BYTES), cue


def scan_batch(batch: pa.RecordBatch, text: str = "_text") -> Iterator[tuple]:
    """(rows, plain spans, disguised spans) of runs of rows."""
    for rows, data, offsets in text_slices(batch, text, SLICE_BYTES):
        plain, cue = _worth_reading(data, offsets)
        base: list[list[Span]] = [[] for _ in range(len(rows))]
        more: list[list[Span]] = [[] for _ in range(len(rows))]
        for i in np.flatnonzero(plain | cue):
            source = rows.column(text)[int(i)].as_py()
            base[i] = find_identifiers(source)
            if cue[i]:
                more[i] = find_disguised(source, base[i])
        yield rows, base, more


def locate_identifiers(docs: DataFrame) -> DataFrame:
    """Identifiers of every document, from ``doc_id`` and ``text``.

    Returns doc_id, the number of plain identifiers of each kind, ``base_sha256`` of their
    spans, and ``spans`` with the disguised ones too, as kind:start:end in code points.
    A null or empty text has none; repeated rows are each answered.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for rows, base, more in scan_batch(batch):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"),
                    **{f"n_{name}": pa.array([sum(k == j for _, k, _ in b) for b in base], pa.int64())
                       for j, name in enumerate(KINDS)},
                    "base_sha256": [sha256(render(b).encode()).hexdigest() for b in base],
                    "spans": [render(b + m) for b, m in zip(base, more)]})

    return docs.select("doc_id", F.col("text").alias("_text")).mapInArrow(
        run, f"doc_id {kind}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
             "base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """The text with every identifier replaced by its kind in brackets; overlaps become one."""
    parts, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """The documents with identifiers masked in ``text``; other columns stay as they are."""
    @F.pandas_udf("string")
    def masked(texts):
        batch = pa.RecordBatch.from_arrays([pa.Array.from_pandas(texts, type=pa.string())], ["_text"])
        out = []
        for rows, base, more in scan_batch(batch):
            for i, source in enumerate(rows.column("_text").to_pylist()):
                out.append(mask(source, base[i] + more[i]) if base[i] or more[i] else source)
        return texts.__class__(out, index=texts.index, dtype=object)

    return docs.withColumn("text", masked("text"))


def run_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal identifiers of every document."""
    return locate_identifiers(read_corpus(spark, base_dir, "documents"))
