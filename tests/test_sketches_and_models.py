"""Approximate reports against exact counts, sampling rules, held-out model
accuracy, and brute-force checks of probe parsing."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duck
from reelhouse import api
from reelhouse.plans import results as R


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_files(spark, sf):
    got = {r["library_id"]: (r["approx_paths"], r["n_rows"]) for r in api.approx_distinct_files(spark, sf).collect()}
    exact = dict(((lib, (n, rows)) for lib, n, rows in duck(sf).sql("""
        WITH r AS (SELECT path, coalesce(library_id, (
            SELECT l.library_id FROM libraries l
            WHERE starts_with(regexp_replace(f.path, '/+', '/', 'g'),
                              rtrim(regexp_replace(l.root, '/+', '/', 'g'), '/') || '/')
            ORDER BY length(l.root) DESC LIMIT 1)) AS library_id
          FROM file_listing f WHERE entry_type <> 'dir')
        SELECT library_id, count(DISTINCT path), count(*) FROM r GROUP BY library_id""").fetchall()))
    assert set(got) == set(exact)
    for lib, (approx, rows) in got.items():
        n, n_rows = exact[lib]
        assert rows == n_rows and abs(approx - n) <= 0.03 * n


def test_approx_top_errors(spark, sf):
    failed = R.dedup_results(spark.read.parquet(f"{sf}/job_results.parquet")).where("status = 'error'")
    exact = Counter(r["l"] for r in failed.select(R.error_line(F.col("error")).alias("l")).collect())
    total = sum(exact.values())
    got = {r["error_line"]: r["approx_count"] for r in api.approx_top_errors(spark, sf).collect()}
    assert len(got) <= 10
    for line, c in got.items():
        assert abs(c - exact[line]) <= 0.005 * total
    heavy = [line for line, c in exact.items() if c > 0.01 * total]
    top = [line for line, _ in exact.most_common(10)]
    assert all(line in got for line in heavy if line in top)


def test_misra_gries_bounds():
    counts = {"a": 50, "b": 30, "c": 10, "d": 5, "e": 5}
    kept = R.misra_gries(counts, 2)
    assert set(kept) <= {"a", "b"}
    for k, v in kept.items():
        assert counts[k] - sum(counts.values()) / 3 <= v <= counts[k]


def test_approx_stage_quantiles_ranks(spark, sf):
    d = R.step_durations(spark.read.parquet(f"{sf}/job_results.parquet"))
    values = {}
    for r in d.collect():
        values.setdefault((r["stage"], r["codec_type"]), []).append(r["d"])
    for r in api.approx_stage_quantiles(spark, sf).collect():
        xs = sorted(values[(r["stage"], r["codec_type"])])
        assert r["n"] == len(xs)
        for q, v in ((0.5, r["p50_s"]), (0.9, r["p90_s"]), (0.99, r["p99_s"])):
            assert v in xs
            rank = sum(1 for x in xs if x <= v) / len(xs)
            lower = sum(1 for x in xs if x < v) / len(xs)
            assert lower - 0.01 <= q <= rank + 0.01


def test_review_sample(spark, sf):
    a = api.review_sample(spark, sf, k=5, seed=3).collect()
    b = api.review_sample(spark, sf, k=5, seed=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    per_lib = Counter(r["library_id"] for r in api.pending_files(spark, sf).collect())
    got = Counter(r["library_id"] for r in a)
    assert got == Counter({lib: min(5, n) for lib, n in per_lib.items()})


def test_failure_risk_ranks_files_not_seen(spark, sf):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from reelhouse.models import forecast as M
    from reelhouse.sources.tables import MediaTables

    t = MediaTables(spark, sf)
    files = api.scan_files(spark, sf).join(t.libraries.select("library_id", "policy_id"), "library_id", "left")
    examples = M.risk_examples(R.file_status(t.results), files, api.explode_tracks(spark, sf))
    held = M.fit_failure_risk(examples.where(~M.is_held_out())).transform(examples.where(M.is_held_out()))
    held = held.withColumn("label", F.when(F.col("ok"), 0.0).otherwise(1.0))
    assert BinaryClassificationEvaluator().evaluate(held) > 0.6
    risks = api.failure_risk_model(spark, sf).collect()
    assert {r["path"] for r in risks} == {r["path"] for r in api.pending_files(spark, sf).collect()}
    assert all(0 <= r["risk"] <= 1 for r in risks)


def _brute_tracks(doc):
    """Tracks of a probe document by plain Python parsing."""
    def no_dups(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)
    try:
        obj = json.loads(doc, object_pairs_hook=no_dups)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("streams"), list):
        return None
    return [(i, t) for i, t in enumerate(obj["streams"]) if isinstance(t, dict)]


def test_ingest_probes_brute_force(spark, sf):
    rows = spark.read.parquet(f"{sf}/probes.parquet").dropDuplicates(["probe_id"]).collect()
    want = set()
    for r in rows:
        tracks = _brute_tracks(r["probe_json"]) if r["exit_code"] == 0 and r["probe_json"] else None
        for pos, t in tracks or []:
            idx = t.get("index")
            idx = idx if isinstance(idx, int) and not isinstance(idx, bool) else None
            ct = t.get("codec_type") if isinstance(t.get("codec_type"), str) else None
            want.add((r["probe_id"], pos, idx, ct, len(tracks)))
    got = {(r["probe_id"], r["track_pos"], r["stream_index"], r["codec_type"], r["n_tracks"])
           for r in api.ingest_probes(spark, sf).collect()}
    assert got == want


def test_failure_risks_read_the_tracks_once(spark):
    # Files, tracks and outcomes are made up for this test.
    from reelhouse.models import forecast

    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(kind):
        read.add(1)
        return kind

    files = spark.range(40).select(F.concat(F.lit("/m/"), "id").alias("path"), F.lit(1).alias("library_id"),
                                   F.lit(1).alias("policy_id"), (F.col("id") * 1000).alias("size_bytes"))
    tracks = files.select("path", F.lit(0).alias("track_pos"), seen.asNondeterministic()(F.lit("video")).alias("codec_type"),
                          F.create_map(F.lit("codec_name"), F.lit("h264")).alias("attrs"))
    statuses = files.select(F.lit("r1").alias("run_id"), "path", (F.col("size_bytes") % 3000 == 0).alias("ok"))
    risks = forecast.failure_risks(files.limit(10), statuses, files, tracks).collect()
    assert len(risks) == 10 and all(0 < r["risk"] < 1 for r in risks)
    assert read.value == 40
