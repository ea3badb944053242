"""Severity grades: the fit itself, and held-out accuracy on labelled documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.toxicity import SeverityModel, fit_ordinal, fit_severity, labelled_sample, severity


def test_fit_recovers_ordered_thresholds():
    rng = np.random.default_rng(2)
    weights, cuts = np.array([2.0, -1.0, 0.0, 3.0]), np.array([0.5, 2.0, 4.0])
    rows = [np.flatnonzero(rng.random(4) < 0.5).tolist() for _ in range(20_000)]
    latent = np.array([weights[r].sum() for r in rows]) + rng.logistic(size=len(rows))
    got, thresholds = fit_ordinal(rows, (latent[:, None] > cuts).sum(axis=1), 4, penalty=0)
    assert np.abs(got - weights).max() < 0.2 and np.abs(thresholds - cuts).max() < 0.2


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    model = fit_severity(labelled_sample(docs, labels.where(~held_out), F.col("toxic")))
    assert model.thresholds == sorted(model.thresholds) and len(model.thresholds) > 1
    rows = severity(docs.join(labels.where(held_out), "doc_id"), model).select("toxic", "expected_severity").collect()
    caught = [r.expected_severity >= 0.5 for r in rows if r.toxic]
    wrong = [r.expected_severity >= 0.5 for r in rows if not r.toxic]
    assert sum(caught) >= 0.9 * len(caught) and sum(wrong) <= 0.01 * len(wrong)


def test_odd_rows_and_empty_tables(documents):
    """The insults here are made up for the test."""
    rows = [(k, "you grumblewort" if k % 4 == 0 else "you are kind") for k in range(80)]
    graded = documents(rows).select(F.col("doc_id").alias("id"), (F.col("doc_id") % 4 == 0).cast("int").alias("grade"), "text")
    model = fit_severity(graded)
    odd = documents([(1, None), (2, ""), (None, "Grumbleworts!"), (3, "kind " * 100_000), (3, "kind " * 100_000)])
    out = [(r.doc_id, r.expected_severity >= 0.5) for r in severity(odd, model).collect()]
    assert sorted(out, key=str) == sorted([(1, False), (2, False), (None, True), (3, False), (3, False)], key=str)
    assert severity(documents([]), model).collect() == []
    assert fit_severity(graded.limit(0)).severity(set()) == pytest.approx(0)
    assert SeverityModel({}, [50.0]).severity(set()) < 0.5


def test_repeated_documents_and_labels_do_not_grow_the_sample(spark, documents):
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 1), (None, 1), (4, None)], "doc_id long, toxic int")
    docs = documents([(1, "b"), (1, "a")] * 50 + [(2, None), (3, "c"), (4, "d")]).selectExpr("*", "'x' as grade")
    got = sorted(map(tuple, labelled_sample(docs, labels, F.col("toxic")).collect()))
    assert got == [(1, 1, "a"), (2, 0, None), (3, 1, "c")]
    assert labelled_sample(docs, labels, F.col("toxic"), max_rows=2).count() == 2
