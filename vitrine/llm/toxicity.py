"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Labels are given per document, so tokens are labelled by evidence: a word or stem that
is far commoner in toxic training texts than in clean ones is toxic there, and nothing is
toxic in a clean text.  The chain runs over stretches of tokens near such terms; all
other tokens are outside by definition.  Forward-backward marginals are summed to an
expected number of toxic tokens, which a logistic curve turns into the document's score.
Tokens whose marginal exceeds one half are reported with their offsets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.inputs import map_texts, read_corpus, training_fold
from vitrine.llm.words import ALNUM_FOLDED, Words, mix, split_words, text_buffer

FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3
#: The chain is trained on at most this many texts of each class, taken by hash order.
MAX_TEXTS_PER_CLASS = 1200
#: Tokens on either side of a term that belong to its stretch.
REACH = 4


#: Beginnings of a word, in bytes, that count as terms beside the word itself: languages
#: that build long words share the stem of an insult, not the word.
STEMS = (4, 5, 6, 7, 8)


class Terms(NamedTuple):
    """Words and stems tied to toxic texts.

    ``hash`` is sorted; ``tie`` tells how strongly each one is tied.  ``door`` marks the
    low bits of the four-byte beginnings that any term has, to pass over other words fast.
    """

    hash: np.ndarray
    tie: np.ndarray
    door: np.ndarray


class Chain(NamedTuple):
    """``to_toxic``, ``to_clean``, ``stay``: log weights of transitions, staying clean is 0."""

    terms: Terms
    weight: np.ndarray
    bias: float
    to_toxic: float
    to_clean: float
    stay: float
    slope: float = 1.0
    offset: float = 0.0


class Stretches(NamedTuple):
    """Tokens near terms, stretch after stretch; ``order`` has the longest first.

    ``term`` is the index of a token's strongest term, or -1.
    """

    token: np.ndarray
    start: np.ndarray
    length: np.ndarray
    order: np.ndarray
    term: np.ndarray


def stem_hashes(data: np.ndarray, words: Words, tokens: np.ndarray, longest: int = STEMS[-1]):
    """Per stem length: (which of ``tokens`` are as long, hashes of their beginnings)."""
    start, size = words.start[tokens], (words.end - words.start)[tokens]
    total = np.zeros(len(tokens), np.uint64)
    for j in range(longest):
        byte = data[np.minimum(start + j, len(data) - 1)]
        total = mix(total + ALNUM_FOLDED.value[byte] * (size > j))
        if j + 1 in STEMS:
            yield size > j, total


def stretches(data: np.ndarray, words: Words, terms: Terms) -> Stretches:
    """Cut the words of all texts to the stretches around terms."""
    everything = np.arange(len(words.hash))
    (_, opening), = stem_hashes(data, words, everything, STEMS[0]) if len(data) else ((0, words.hash),)
    maybe = np.flatnonzero(terms.door[(opening & np.uint64(0xFFFF)).astype(np.int64)])
    best, strength = np.full(len(maybe), -1), np.zeros(len(maybe))
    if len(maybe) and len(terms.hash):
        for long_enough, h in [*stem_hashes(data, words, maybe), (True, words.hash[maybe])]:
            place = np.minimum(np.searchsorted(terms.hash, h), len(terms.hash) - 1)
            better = long_enough & (terms.hash[place] == h) & (terms.tie[place] > strength)
            best[better], strength[better] = place[better], terms.tie[place[better]]
    at = maybe[best >= 0]
    text = np.searchsorted(words.first, at, "right")
    edge = np.zeros(len(everything) + 1, np.int64)
    np.add.at(edge, np.maximum(at - REACH, words.first[text - 1]), 1)
    np.add.at(edge, np.minimum(at + REACH + 1, words.first[np.minimum(text, len(words.first) - 1)]), -1)
    token = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
    begins = np.ones(len(token), bool)
    begins[1:] = (np.diff(token) > 1) | np.isin(token[1:], words.first)
    start = np.flatnonzero(begins)
    length = np.diff(np.r_[start, len(token)])
    term = np.full(len(everything), -1)
    term[at] = best[best >= 0]
    return Stretches(token, start, length, np.argsort(-length, kind="stable"), term[token])


def forward_backward(chain: Chain, s: Stretches) -> tuple[np.ndarray, ...]:
    """Per token: emission, and the toxic-to-clean ratios of forward and backward messages."""
    emit = np.exp(chain.bias + np.r_[chain.weight, 0.0][s.term])
    enter, leave, stay = np.exp([chain.to_toxic, chain.to_clean, chain.stay])
    ahead, behind = emit.copy(), np.ones(len(emit))
    start, length = s.start[s.order], s.length[s.order]
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), "left")  # stretches longer than t
    for t in range(1, longest):
        i = start[:active[t]] + t
        ahead[i] = emit[i] * (enter + ahead[i - 1] * stay) / (1 + ahead[i - 1] * leave)
    for t in range(longest - 2, -1, -1):
        i = start[:active[t + 1]] + t
        later = emit[i + 1] * behind[i + 1]
        behind[i] = (leave + stay * later) / (1 + enter * later)
    return emit, ahead, behind


def marginals(chain: Chain, s: Stretches) -> np.ndarray:
    _, ahead, behind = forward_backward(chain, s)
    return ahead * behind / (1 + ahead * behind)


def one_of_near_copies(words: Words) -> np.ndarray:
    """Indices of texts, one for each pair of smallest word hashes: near copies share both."""
    filled = np.flatnonzero(np.diff(words.first))
    if not len(filled):
        return filled
    start = words.first[:-1][filled]
    low = [np.minimum.reduceat(mix(words.hash + np.uint64(k)), start) for k in (1, 2)]
    return filled[np.unique(mix(low[0]) ^ low[1], return_index=True)[1]]


def find_terms(data: np.ndarray, words: Words, toxic: np.ndarray, tie: float = 4.0) -> Terms:
    """Terms whose share of toxic texts is at least ``exp(tie)`` times that of clean texts."""
    used = np.zeros(len(toxic), bool)
    used[one_of_near_copies(words)] = True
    owner = words.text()
    tokens = np.flatnonzero(used[owner])
    bad_total, good_total = (used & toxic).sum(), (used & ~toxic).sum()
    found: dict[int, float] = {}
    for long_enough, h in [*stem_hashes(data, words, tokens), (True, words.hash[tokens])]:
        h, o = h[long_enough].ravel(), owner[tokens][long_enough].ravel()
        order = np.lexsort((o, h))
        h, o = h[order], o[order]
        once = np.ones(len(h), bool)
        once[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
        h, bad = h[once], toxic[o[once]]
        if len(h):
            term, first = np.unique(h, return_index=True)
            a = np.add.reduceat(bad.astype(float), first)
            b = np.diff(np.r_[first, len(h)]) - a
            gap = np.log((a + 0.5) / (bad_total + 1)) - np.log((b + 0.5) / (good_total + 1))
            keep = (a >= max(3, 0.006 * bad_total)) & (gap > min(tie, np.log(good_total + 1)))
            found.update(zip(term[keep].tolist(), gap[keep].tolist()))
    known = np.array(sorted(found), np.uint64)
    door = np.zeros(1 << 16, bool)
    for long_enough, h in [*stem_hashes(data, words, tokens), (True, words.hash[tokens])]:
        hit = tokens[long_enough & np.isin(h, known)]
        for _, opening in stem_hashes(data, words, hit, STEMS[0]):
            door[(opening & np.uint64(0xFFFF)).astype(np.int64)] = True
    return Terms(known, np.array([found[k] for k in known.tolist()]), door)


def fit_chain(texts: list[str], toxic: np.ndarray, toxic_share: float, steps: int = 150) -> Chain:
    """Train on a bounded list of texts; ``toxic_share`` is the true share of toxic texts."""
    toxic = toxic.astype(bool)
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    words = split_words(data, offsets, ALNUM_FOLDED)
    terms = find_terms(data, words, toxic)
    s = stretches(data, words, terms)
    owner = words.text()[s.token]
    truth = toxic[owner] & (s.term >= 0)
    theta = np.r_[np.zeros(len(terms.hash)), -1.0, -1.0, 0.0, 0.0]
    inside = np.ones(len(s.token), bool)
    inside[s.start] = False
    after = np.flatnonzero(inside)
    pairs = np.array([(~truth[after - 1] & truth[after]).sum(), (truth[after - 1] & ~truth[after]).sum(),
                      (truth[after - 1] & truth[after]).sum()])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1 if len(s.token) else 1):
        chain = Chain(terms, theta[:-4], *theta[-4:])
        emit, ahead, behind = forward_backward(chain, s)
        enter, leave, stay = np.exp(theta[-3:])
        p = ahead * behind / (1 + ahead * behind)
        later, before = emit[after] * behind[after], ahead[after - 1]
        joint = np.stack([enter * later, before * leave, before * stay * later])
        joint /= 1 + joint.sum(0)
        gap = truth - p
        slope = np.r_[np.bincount(s.term[s.term >= 0], gap[s.term >= 0], len(terms.hash)), gap.sum(),
                      pairs - joint.sum(1)] - 0.5 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    chain = Chain(terms, theta[:-4], *theta[-4:])
    x = evidence(np.bincount(owner, marginals(chain, s), len(texts)))
    weight = np.where(toxic, toxic_share / max(toxic.sum(), 1),
                      (1 - toxic_share) / max((~toxic).sum(), 1)) * len(texts)
    curve = np.zeros(2)
    design = np.column_stack([x, np.ones(len(x))])
    for _ in range(30):  # Newton steps of a logistic regression with a small penalty
        p = 1 / (1 + np.exp(-design @ curve))
        hessian = design.T @ (design * (weight * p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        curve += np.linalg.solve(hessian, design.T @ (weight * (toxic - p)) - 0.1 * curve)
    return chain._replace(slope=max(curve[0], 0.0), offset=curve[1])


def evidence(expected: np.ndarray) -> np.ndarray:
    """Grows with the expected number of toxic tokens, most of all up to one."""
    return 2 * np.minimum(expected, 1) + 0.3 * np.log1p(expected)


def tag(chain: Chain, data: np.ndarray, offsets: np.ndarray) -> dict:
    """Score and toxic spans (code points, ends exclusive) of every text of a buffer."""
    words = split_words(data, offsets, ALNUM_FOLDED)
    s = stretches(data, words, chain.terms)
    p = marginals(chain, s)
    owner = words.text()[s.token]
    x = evidence(np.bincount(owner, p, len(offsets) - 1))
    spans: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
    toxic = np.flatnonzero(p > 0.5)
    if len(toxic):
        chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]  # code points before every byte
        begin = chars[offsets[owner[toxic]]]
        starts, ends = chars[words.start[s.token[toxic]]] - begin, chars[words.end[s.token[toxic]]] - begin
        for k, start, end in zip(toxic.tolist(), starts.tolist(), ends.tolist()):
            spans[owner[k]].append({"start": start, "end": end, "probability": float(p[k])})
    return {"score": 1 / (1 + np.exp(-(chain.slope * x + chain.offset))),
            "spans": pa.array(spans, _SPANS)}


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))


def learn_chain(docs: DataFrame, labels: DataFrame,
                max_texts: int = MAX_TEXTS_PER_CLASS) -> Chain | None:
    """Train on at most ``max_texts`` labelled texts of each class; None if a class is absent."""
    usable = labels.where(training_fold(FOLDS, HELD_OUT) & F.col("toxic").isin(0, 1))
    counts = dict(usable.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return None
    chosen = [usable.where(F.col("toxic") == k).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts) for k in (0, 1)]
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .select("text", "toxic").collect())
    return fit_chain([r["text"] for r in rows], np.array([r["toxic"] for r in rows]),
                     counts[1] / (counts[0] + counts[1]))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, spans.

    ``docs``: doc_id, text.  ``labels``: doc_id, toxic; only training folds are learnt
    from, null labels never.  Null and empty texts get the score of a text without toxic
    tokens; without usable labels every score is 0.
    """
    chain = learn_chain(docs, labels)

    def per_slice(data: np.ndarray, offsets: np.ndarray) -> dict:
        if chain is None:
            n = len(offsets) - 1
            return {"score": np.zeros(n), "spans": pa.array([[]] * n, _SPANS)}
        return tag(chain, data, offsets)

    scored = map_texts(docs, per_slice, "score double, "
                       "spans array<struct<start: bigint, end: bigint, probability: double>>")
    return scored.select("doc_id", (~training_fold(FOLDS, HELD_OUT)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")


def run_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    return score_toxicity(read_corpus(spark, base_dir, "documents"),
                          read_corpus(spark, base_dir, "labels"))
