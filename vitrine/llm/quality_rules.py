"""Quality rules whose cutoffs carry a statistical guarantee.

A rule rejects a text when a share (of symbols, repeated words and so on) exceeds a
cutoff.  Cutoffs are not set by hand: for each length class and rule, those of a fixed grid
are allowed whose rate of rejecting good texts is provably small, and of these the one is
taken that tells bad texts from good ones best.
"Provably" means an exact binomial test on all labelled good texts, with the error
level divided by the number of (class, rule, cutoff) hypotheses.  A class with too few
labels to prove anything gets no cutoff, so nothing is rejected there.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.inputs import map_texts, read_corpus
from vitrine.llm.stats import STATS_SCHEMA, text_stats
from vitrine.operators.lineage import materialized

#: Upper ends, in words, of all length classes but the last.
LENGTH_CLASSES = (150, 400, 1500)
#: Cutoffs tried, strictest first.
GRID = tuple(float(x) for x in np.round(np.geomspace(0.01, 0.95, 24), 4))
MAX_FALSE_REJECTION = 0.08
CONFIDENCE = 0.95


def rules() -> dict[str, Column]:
    """Share per rule, from the counts of ``stats``; null only for a text without words."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return {
        "symbols": F.try_divide(F.col("n_symbols"), chars),
        "marks": F.try_divide(F.col("n_marks"), words),
        "capitals": F.try_divide(F.col("n_upper"), chars),
        "repeats": F.try_divide(F.col("n_repeat_words"), words),
        "echoes": F.try_divide(F.col("n_echoes"), words),
        "copied_lines": F.try_divide(F.col("n_dup_lines"), F.col("n_lines")),
    }


def length_class() -> Column:
    return sum((F.col("n_words") > end).cast("int") for end in LENGTH_CLASSES)


def rate_is_below(rejected: int, total: int, rate: float, error: float) -> bool:
    """Exact binomial test: is P(at most ``rejected`` of ``total`` | ``rate``) at most ``error``?"""
    if total == 0 or rejected >= rate * total:
        return False
    terms = [lgamma(total + 1) - lgamma(k + 1) - lgamma(total - k + 1)
             + k * log(rate) + (total - k) * log1p(-rate) for k in range(rejected + 1)]
    top = max(terms)
    return top + log(sum(exp(t - top) for t in terms)) <= log(error)


def learn_cutoffs(labelled: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                  confidence: float = CONFIDENCE) -> dict[int, dict[str, float]]:
    """Cutoff per length class and rule, from counts of texts with ``quality`` 0 or 1.

    One aggregation over all labelled rows returns two rows per length class.
    """
    found = rules()
    shares = labelled.select("quality", length_class().alias("_class"), *(v.alias(k) for k, v in found.items()))
    above = [F.count_if(F.col(name) > cut).alias(f"{name}_{k}")
             for name in found for k, cut in enumerate(GRID)]
    error = (1 - confidence) / ((len(LENGTH_CLASSES) + 1) * len(found) * len(GRID))
    rows = {(r["_class"], r["quality"]): r for r in shares.groupBy("_class", "quality")
            .agg(F.count(F.lit(1)).alias("_n"), *above).collect()}
    cutoffs: dict[int, dict[str, float]] = {}
    for number in {c for c, quality in rows if quality == 1 and (c, 0) in rows}:
        good, bad = rows[number, 1], rows[number, 0]
        for name in found:
            gains = {cut: bad[f"{name}_{k}"] / bad["_n"] - good[f"{name}_{k}"] / good["_n"]
                     for k, cut in enumerate(GRID)
                     if rate_is_below(good[f"{name}_{k}"], good["_n"], max_false_rejection / len(found), error)}
            best = max(gains, key=lambda cut: (gains[cut], cut), default=None)
            if best is not None and gains[best] > 0:
                cutoffs.setdefault(number, {})[name] = best
    return cutoffs


def passes(cutoffs: dict[int, dict[str, float]]) -> Column:
    """Whether no rule of the text's length class rejects it."""
    bad = F.lit(False)
    for number, per_rule in cutoffs.items():
        for name, cut in per_rule.items():
            bad = bad | ((length_class() == number) & F.coalesce(rules()[name] > cut, F.lit(False)))
    return ~bad


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, fixed base rule and learnt verdict of every text.

    ``docs``: doc_id, text.  ``labels``: doc_id, quality (1 good, 0 bad); null labels are
    not used.  A null or empty text has zero counts and fails the base rule.  Repeated doc_ids
    each get their own row.  Without labels only the base rule rejects.
    """
    counts = materialized(map_texts(docs, text_stats, STATS_SCHEMA))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labelled = counts.where(~failed).join(
        labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    cutoffs = learn_cutoffs(labelled)
    return counts.select("*", failed.alias("base_failed"), (~failed & passes(cutoffs)).alias("kept"))


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the quality rules on every document."""
    return judge_quality(read_corpus(spark, base_dir, "documents"),
                         read_corpus(spark, base_dir, "labels"))
