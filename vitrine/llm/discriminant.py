"""Quality classifier: regularised quadratic discriminant over text statistics.

Both classes are Gaussian in log-ratios of a text's counts.  Means and covariances come
from sums over all labelled training rows, so fitting passes two small rows to the
driver at any corpus size.  Each covariance is shrunk towards the pooled one and then
towards its diagonal; the score is the logistic of the difference in log density, with
Mahalanobis distances from Cholesky factors computed once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.inputs import map_texts, read_corpus, training_fold
from vitrine.llm.stats import text_stats
from vitrine.llm.words import text_slices
from vitrine.operators.lineage import materialized

FEATURES = ("length", "word_length", "symbols", "marks", "capitals", "repeats", "echoes",
            "variety", "copied_lines")
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3


def features(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Transformed statistics of every text; all are finite, also for empty texts."""
    s = {k: v.astype(float) for k, v in text_stats(data, offsets).items()}
    words, chars = s["n_words"] + 1, s["word_chars"] + 5

    def ratio(count: str, total: np.ndarray) -> np.ndarray:
        return np.log((s[count] + 0.02 * total) / total)

    return dict(zip(FEATURES, (
        np.log(words), np.log(chars / words), ratio("n_symbols", chars), ratio("n_marks", words),
        ratio("n_upper", chars), ratio("n_repeat_words", words), ratio("n_echoes", words),
        np.log((s["n_distinct"] + 1) / words) / np.log(words + 2),
        ratio("n_dup_lines", s["n_lines"] + 1))))


class Gaussian(NamedTuple):
    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) @ self.inverse_factor.T
        return self.log_scale - 0.5 * np.einsum("ij,ij->i", z, z)


class Discriminant(NamedTuple):
    good: Gaussian
    bad: Gaussian

    def score(self, x: np.ndarray) -> np.ndarray:
        gap = self.good.log_density(x) - self.bad.log_density(x)
        return 1 / (1 + np.exp(-np.clip(gap, -500, 500)))


def _gaussian(n: float, mean: np.ndarray, cov: np.ndarray, pooled: np.ndarray, share: float,
              shrink: float, floor: float) -> Gaussian:
    weight = n / (n + shrink)
    cov = weight * cov + (1 - weight) * pooled
    cov = (1 - floor) * cov + floor * np.diag(np.diag(pooled)) + 1e-6 * np.eye(len(mean))
    factor = np.linalg.cholesky(cov)
    return Gaussian(mean, np.linalg.inv(factor), np.log(share) - np.log(np.diag(factor)).sum())


def fit(labelled: DataFrame, shrink: float = 20.0, floor: float = 0.02) -> Discriminant | None:
    """Fit on rows with the feature columns and ``quality`` 0 or 1; None if a class is absent."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
    sums = [F.sum(f).alias(f) for f in FEATURES] + [
        F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p{i}_{j}") for i, j in pairs]
    rows = {r["quality"]: r for r in labelled.where("quality in (0, 1)").groupBy("quality")
            .agg(F.count(F.lit(1)).alias("n"), *sums).collect()}
    if len(rows) < 2:
        return None
    moments = {}
    for label, row in rows.items():
        mean = np.array([row[f] for f in FEATURES]) / row["n"]
        second = np.zeros((len(FEATURES),) * 2)
        for i, j in pairs:
            second[i, j] = second[j, i] = row[f"p{i}_{j}"] / row["n"]
        moments[label] = (row["n"], mean, second - np.outer(mean, mean))
    total = sum(m[0] for m in moments.values())
    pooled = sum(m[0] * m[2] for m in moments.values()) / total
    good, bad = (_gaussian(*moments[k], pooled, moments[k][0] / total, shrink, floor)
                 for k in (1, 0))
    return Discriminant(good, bad)


def _scored(model: Discriminant | None, columns: list[np.ndarray]) -> np.ndarray:
    """Without a model every text scores 1: nothing is known against it."""
    return model.score(np.column_stack(columns)) if model else np.ones(len(columns[0]))


def learn(docs: DataFrame, labels: DataFrame) -> tuple[Discriminant | None, DataFrame]:
    """The classifier, and the features of every document it was offered."""
    table = materialized(map_texts(docs, features, ", ".join(f"{f} double" for f in FEATURES)))
    train = labels.where(training_fold(FOLDS, HELD_OUT)).select("doc_id", "quality")
    return fit(table.join(train, "doc_id")), table


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document: doc_id, held_out, score, predicted.

    ``docs``: doc_id, text.  ``labels``: doc_id, quality; only the training folds are
    learnt from, null labels never.  Null texts count as empty; every row gets a score.
    """
    model, table = learn(docs, labels)

    def run(batches):
        for b in batches:
            score = _scored(model, [b.column(f).to_numpy() for f in FEATURES])
            yield pa.RecordBatch.from_pydict({"doc_id": b.column("doc_id"), "score": score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return table.mapInArrow(run, f"doc_id {kind}, score double").select(
        "doc_id", (~training_fold(FOLDS, HELD_OUT)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject, with all their columns."""
    model, _ = learn(docs, labels)

    @F.pandas_udf("double")
    def score(texts):
        batch = pa.RecordBatch.from_arrays([pa.Array.from_pandas(texts, type=pa.string())], ["text"])
        found = [_scored(model, list(features(data, offsets).values()))
                 for _, data, offsets in text_slices(batch)]
        return texts.__class__(np.concatenate(found) if found else [], dtype=float)

    return docs.where(score("text") >= THRESHOLD)


def run_quality_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_corpus(spark, base_dir, "documents"),
                         read_corpus(spark, base_dir, "labels"))
