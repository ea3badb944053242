"""Severity of toxic language by cumulative-link ordinal regression.

A text's features are the words it uses and the beginnings of longer words,
so inflected and compound forms of an insult are recognised. Grades are
ordered; one set of weights serves all of them and each step to a higher
grade has its own threshold: P(grade > k) = sigmoid(weights . x - t_k) with
t_0 < t_1 < ... A text's expected severity is the sum of these chances.

The model is fitted on the driver, on a bounded sample of labelled texts of
which only the chosen features are gathered. Scoring covers every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tokens import release_token_ids
from reelhouse.session import stored

WORD = re.compile(r"[^\W\d_]+")
# Beginnings of words that count as features; "..." marks that the word goes on.
STEMS = range(4, 10)


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "..." for n in STEMS if n < len(word))]


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def feature_rows(texts: DataFrame, keep: set[str] | None = None) -> DataFrame:
    """``id``, ``grade`` and the distinct ``features`` of each text (only
    those in ``keep``, if given)."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_token_ids()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [{f for w in words_of(t.as_py()) for f in features(w)} for t in part.column(2)]
                lists = [sorted(x if keep is None else x & keep) for x in found]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(lists, pa.list_(pa.string()))],
                                                 names=["id", "grade", "features"])

    return texts.select("id", "grade", "text").mapInArrow(extract, "id long, grade int, features array<string>")


@dataclass
class SeverityModel:
    """Weights by feature, and one rising threshold per step between grades."""

    weights: dict[str, float]
    thresholds: list[float]

    def severity(self, found: set[str]) -> float:
        score = sum(self.weights[f] for f in sorted(found))
        return float(sum(1 / (1 + np.exp(np.clip(t - score, -50, 50))) for t in self.thresholds))


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, n_features: int, steps: int = 600,
                penalty: float = 1e-5, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of the grades.
    ``rows`` lists each text's features. Full-batch Adam; the gaps between
    thresholds are kept positive by fitting their logarithms."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    col = np.array([c for r in rows for c in r], np.int64)
    top = max(int(grades.max(initial=0)), 1)
    n, value = max(len(rows), 1), np.zeros(n_features + top)
    value[n_features] = 1.0
    first, second = np.zeros_like(value), np.zeros_like(value)

    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -50, 50)))

    def thresholds(v: np.ndarray) -> np.ndarray:
        return v[n_features] + np.concatenate([[0], np.cumsum(np.exp(v[n_features + 1:]))])

    for step in range(1, steps + 1):
        cuts = np.concatenate([[-np.inf], thresholds(value), [np.inf]])
        score = np.bincount(row, value[col], len(rows))
        # P(grade) is the chance to pass the cut below it less that to pass the one above.
        below, above = sigmoid(score - cuts[grades]), sigmoid(score - cuts[grades + 1])
        chance = np.maximum(below - above, 1e-12)
        slope_below, slope_above = below * (1 - below) / chance, above * (1 - above) / chance
        by_score = slope_below - slope_above
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grades, -slope_below)
        np.add.at(by_cut, grades + 1, slope_above)
        by_cut = by_cut[1:-1]
        gaps = np.exp(value[n_features + 1:])
        gain = np.concatenate([np.bincount(col, by_score[row], n_features),
                               [by_cut.sum()], np.cumsum(by_cut[::-1])[::-1][1:] * gaps]) / n
        gain[:n_features] -= penalty * value[:n_features]
        first = 0.9 * first + 0.1 * gain
        second = 0.999 * second + 0.001 * gain ** 2
        value += rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return value[:n_features], thresholds(value)


def fit_severity(texts: DataFrame, max_features: int = 5000, min_evidence: float = 5.0) -> SeverityModel:
    """Fit on ``texts`` (``id``, ``grade`` from 0, ``text``), a bounded sample.

    Features are chosen by how much more often graded texts hold them:
    ``min_evidence`` standard errors, and at most ``max_features``. Where
    grades are only 0 and 1, graded texts are ranked further by how many of
    the chosen features they hold, in three equal parts.
    """
    texts = stored(texts.select(F.col("id").cast("long"), F.col("grade").cast("int"), "text")
                   .where("grade is not null"), "labelled-texts")
    total, toxic = texts.agg(F.count("*"), F.coalesce(F.sum((F.col("grade") > 0).cast("int")), F.lit(0))).first()
    if toxic in (0, total):
        return SeverityModel({}, [50.0 if toxic == 0 else -50.0])
    held = feature_rows(texts).select("grade", F.explode("features").alias("feature"))
    share = F.col("n") / total
    evidence = (F.col("bad") / toxic - share) / F.sqrt(share * (1 - share) / toxic + 1e-12)
    chosen = [r.feature for r in held.groupBy("feature").agg(
        F.count("*").alias("n"), F.sum((F.col("grade") > 0).cast("int")).alias("bad"))
        .where("bad >= 3").where(evidence >= min_evidence).orderBy(evidence.desc(), "feature").limit(max_features).collect()]
    number = {f: k for k, f in enumerate(chosen)}
    rows = sorted(feature_rows(texts, set(chosen)).collect(), key=lambda r: (r.id is None, r.id, r.features))
    found = [[number[f] for f in r.features] for r in rows]
    grades = np.array([r.grade for r in rows], np.int64)
    if grades.max() == 1:
        sizes = np.array([len(f) for f in found])
        cuts = np.quantile(sizes[grades == 1], [1 / 3, 2 / 3])
        grades = np.where(grades == 1, 1 + (sizes[:, None] > cuts).sum(axis=1), 0)
        grades = np.unique(grades, return_inverse=True)[1]
    weights, thresholds = fit_ordinal(found, grades, len(chosen))
    return SeverityModel(dict(zip(chosen, weights.tolist())), thresholds.tolist())


def severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_severity``, from 0 to the highest grade. Null
    and empty texts have the severity of a text without known features."""
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        release_token_ids()
        known: dict[str, list[str]] = {}

        def of(text: str | None) -> float:
            found: set[str] = set()
            for word in words_of(text):
                if word not in known:
                    known[word] = [f for f in features(word) if f in model.weights]
                found.update(known[word])
            return model.severity(found)

        return pd.Series([of(t) for t in texts], dtype="float64")

    return docs.withColumn("expected_severity", score(F.col(text_col).cast("string")))


def labelled_sample(docs: DataFrame, labels: DataFrame, grade: Column, max_rows: int = 20_000) -> DataFrame:
    """``id``, ``grade`` and ``text`` of at most ``max_rows`` labelled
    documents, chosen by a hash of their id. Both tables name it ``doc_id``.
    Of several grades for an id, the highest counts, and of several texts, the
    first in their order."""
    some = (labels.select(F.col("doc_id").alias("id"), grade.alias("grade")).where("id is not null and grade is not null")
            .groupBy("id").agg(F.max("grade").alias("grade")).orderBy(F.xxhash64("id")).limit(max_rows))
    return (docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text")).join(F.broadcast(some), "id")
            .groupBy("id").agg(F.max("grade").alias("grade"), F.min("text").alias("text")))


def severity_verdicts(docs: DataFrame, labels: DataFrame, reject_from: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_severity`` and ``kept``: false from
    ``reject_from`` on. The model is fitted on labelled documents first.

    Every row gets a verdict, repeated rows and null ids included. Null and
    empty texts are kept. Columns of ``docs`` with these two names are replaced."""
    model = fit_severity(labelled_sample(docs, labels, F.col("toxic")))
    return severity(docs, model).withColumn("kept", F.col("expected_severity") < reject_from)
