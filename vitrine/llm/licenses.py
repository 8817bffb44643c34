"""License notices in texts, by votes of word pairs on diagonals.

Every pair of neighbouring words of every text is joined to the places where license
templates have it.  A pair at word p that stands at place q of a template votes for the
diagonal p - q.  A full run of votes on one diagonal is an exact quote; neighbouring
diagonals are merged, so stretches with words added, left out or changed are found as well.
Such a stretch is then compared with the template word by word: words that name the license
and its version must be there, and of the others a few may differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.inputs import read_corpus
from vitrine.llm.words import ALNUM_FOLDED, split_words, text_buffer, text_slices, windows

#: Short phrases that count wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that may be quoted with small changes, but not in the words between asterisks.
NOTICES = {
    "apache-2.0": "Licensed under the *Apache* License, Version *2*.0",
    "mit": "Released under the *MIT* License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                "software and associated documentation files",
    "gpl-3.0": "licensed under the *GNU General Public* License, version *3*",
    "gpl-text": "This program is free software: you can redistribute it and/or modify it under the terms "
                "of the *GNU General Public* License as published by the Free Software Foundation",
    "cc-by-nc": "Licensed under *CC BY-NC*",
    "cc-by-sa": "Licensed under *CC BY-SA*",
    "cc-text": "This work is licensed under a *Creative Commons Attribution* International License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "mpl-2.0": "This Source Code Form is subject to the terms of the *Mozilla Public* License, v. *2*.0",
}
#: Pairs of two such words are too common to vote for a notice.
_COMMON = frozenset("a and any are as by can for free in is it of or the this to under with you".split())
#: A quote must have this share of a notice's words.
MIN_COVERAGE = 0.75
_NEVER = 1 << 20


class Template(NamedTuple):
    """Words of a template by hash, and its pairs that vote, as (place, hash).

    ``fixed`` words must be quoted; before a ``tight`` one no word may be added.
    ``changes``: how many words of a quote may be changed, added or left out.
    """

    words: list[int]
    fixed: list[bool]
    tight: list[bool]
    pairs: list[tuple[int, int]]
    changes: int


def read_template(text: str, exact: bool) -> Template:
    words = split_words(*text_buffer(pa.array([text])), ALNUM_FOLDED)
    source = text.encode()
    plain = [source[a:b].decode().lower() for a, b in zip(words.start, words.end)]
    fixed = [source[:a].count(b"*") % 2 == 1 for a in words.start]
    tight = [f and (before or word.isdigit()) for f, before, word in zip(fixed, [False, *fixed], plain)]
    at, pair = windows(words, 2)
    pairs = [(k, h) for k, h in zip(at.tolist(), pair.view(np.int64).tolist())
             if exact or not {plain[k], plain[k + 1]} <= _COMMON]
    return Template(words.hash.view(np.int64).tolist(), fixed, tight, pairs,
                    0 if exact else int((1 - MIN_COVERAGE) * len(plain)))


def count_changes(found: list[int], template: Template) -> int:
    """Fewest words changed, added or left out in any stretch of ``found`` that quotes the template."""
    skip = [_NEVER if f else 1 for f in template.fixed]
    add = [_NEVER if t else 1 for t in [*template.tight[1:], False]]
    costs = [0]
    for s in skip:
        costs.append(costs[-1] + s)
    best = costs[-1]
    for word in found:
        before, costs = costs, [0]
        for i, (wanted, s, a) in enumerate(zip(template.words, skip, add)):
            costs.append(min(before[i] + (0 if word == wanted else s), costs[i] + s, before[i + 1] + a))
        best = min(best, costs[-1])
    return best


def word_pairs(docs: DataFrame, voting: np.ndarray, reach: int) -> DataFrame:
    """Hash and place of every word pair: doc_id, place, pair, near.

    ``near`` is filled for ``voting`` pairs: the place of the first word in reach, then the
    hashes of all words in reach, 0 outside the text.  One more row for each document has a
    null pair and its number of words as the place.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    around = np.arange(-reach, reach + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "_text"):
                words = split_words(data, offsets, ALNUM_FOLDED)
                at, pair = windows(words, 2)
                pair = pair.view(np.int64)
                owner = words.text()[at]
                place = at - words.first[owner]
                votes = np.isin(pair, voting)
                spots = at[votes][:, None] + around
                inside = ((spots >= words.first[owner[votes]][:, None])
                          & (spots < words.first[owner[votes] + 1][:, None]))
                near = np.zeros((len(spots), len(around) + 1), np.int64)
                near[:, 0] = place[votes] - reach
                near[:, 1:][inside] = words.hash.view(np.int64)[spots[inside]]
                ends = np.r_[0, np.cumsum(votes * near.shape[1])].astype(np.int32)
                ids = rows.column("doc_id")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.take(pa.array(owner)), "place": place, "pair": pair,
                    "near": pa.ListArray.from_arrays(ends, near.ravel())})
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids, "place": np.diff(words.first), "pair": pa.nulls(len(rows), pa.int64()),
                    "near": pa.nulls(len(rows), pa.list_(pa.int64()))})

    return docs.select("doc_id", F.col("text").alias("_text")).mapInArrow(
        run, f"doc_id {kind}, place bigint, pair bigint, near array<bigint>")


def template_pairs(spark: SparkSession, phrases: list[tuple[str, Template]],
                   notices: list[tuple[str, Template]]) -> DataFrame:
    """Places of word pairs in templates: a few hundred rows, as the templates are given by hand.

    ``least``: a quote has at least so many of the pairs, as each change breaks two at most.
    """
    rows = [(pair, label, exact, at, t.changes, max(1, len(t.pairs) - 2 * t.changes))
            for exact, templates in ((True, phrases), (False, notices))
            for label, t in templates for at, pair in t.pairs]
    return spark.createDataFrame(
        rows, "pair bigint, label string, exact boolean, spot bigint, changes bigint, least bigint")


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """License phrases and notices of every document, from ``doc_id`` and ``text``.

    Returns doc_id, n_words, places of the phrases (n_base, first_word, last_word),
    base_labels, labels with those of notices, and a score: the best coverage of a
    template, by words.  A null or empty text has no words and no labels.  Rows with the same
    doc_id count as one document.  Phrases need at least two words.
    """
    exact = [(label, read_template(text, True)) for text, label in phrases.items()]
    loose = {label: read_template(text, False) for label, text in notices.items()}
    voting = np.unique(np.array([h for t in loose.values() for _, h in t.pairs], np.int64))
    reach = 4 + max((t.changes for t in loose.values()), default=0)
    templates = F.broadcast(template_pairs(docs.sparkSession, exact, list(loose.items())))
    votes = (word_pairs(docs, voting, reach).join(templates, "pair", "left")
             .where("label is not null or pair is null")
             .select("doc_id", "place", "label", "exact", "spot", "changes", "least",
                     F.when(~F.col("exact"), F.col("near")).alias("near"),
                     (F.col("place") - F.col("spot")).alias("diagonal"))
             .repartition("doc_id"))
    # Headers have no label; their diagonal is null and the place is the number of words.
    lines = votes.groupBy("doc_id", "label", "exact", "changes", "least", "diagonal").agg(
        F.max("place").alias("place"), F.collect_set("spot").alias("spots"),
        F.flatten(F.collect_list("near")).alias("near"))
    by_template = Window.partitionBy("doc_id", "exact", "label").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_template) > F.col("changes")

    @F.pandas_udf("double")
    def coverage(labels: pd.Series, near: pd.Series) -> pd.Series:
        """Share of the notice's words that a stretch quotes; 0 if too many differ."""
        shares = []
        for label, values in zip(labels, near):
            if values is None:
                shares.append(None)
                continue
            runs = np.asarray(values, np.int64).reshape(-1, 2 * reach + 3)
            places = runs[:, :1] + np.arange(2 * reach + 2)
            found = np.zeros(places.max() - places.min() + 1, np.int64)
            found[places - places.min()] = runs[:, 1:]
            changed = count_changes(found.tolist(), loose[label])
            shares.append(1 - changed / len(loose[label].words) if changed <= loose[label].changes else 0.0)
        return pd.Series(shares, dtype=float)

    quotes = (lines.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("quote", F.sum("_new").over(by_template))
              .groupBy("doc_id", "label", "exact", "least", "quote")
              .agg(F.min("diagonal").alias("start"), F.max("place").alias("place"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("spots")))).alias("covered"),
                   F.flatten(F.collect_list("near")).alias("near"))
              .where("label is null or covered >= least")
              .withColumn("coverage", F.when(F.col("exact"), 1.0).otherwise(
                  coverage("label", F.when(~F.col("exact"), F.col("near"))))))
    whole = F.col("exact")
    valid = F.col("coverage") > 0

    def joined(condition):
        return F.concat_ws(",", F.sort_array(F.collect_set(F.when(condition, F.col("label")))))

    return quotes.groupBy("doc_id").agg(
        F.coalesce(F.max(F.when(F.col("label").isNull(), F.col("place"))), F.lit(0)).alias("n_words"),
        F.count_if(whole).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).alias("first_word"),
        F.max(F.when(whole, F.col("start"))).alias("last_word"),
        joined(whole).alias("base_labels"), joined(valid).alias("labels"),
        F.coalesce(F.max(F.when(valid, F.col("coverage"))), F.lit(0.0)).alias("score"))


def run_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return find_licenses(read_corpus(spark, base_dir, "documents"))
