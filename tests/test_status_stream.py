"""The status stream gives the batch answer whatever the order of arrival."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from compare import diff, spark_rows
from reelhouse import api
from reelhouse.plans import results as R
from reelhouse.sources.tables import SCHEMAS
from reelhouse.streaming import feeds
from tables import ts


def test_reports_arriving_newest_first_and_twice(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    results = spark.read.parquet(f"{root}/job_results.parquet")
    cuts = results.approxQuantile("result_id", [0.2, 0.5, 0.8], 0.01)
    slices = [results.where(F.col("result_id") > cuts[2]),
              results.where((F.col("result_id") > cuts[1]) & (F.col("result_id") <= cuts[2])),
              results.where(F.col("result_id") > cuts[2]),
              results.where((F.col("result_id") > cuts[0]) & (F.col("result_id") <= cuts[1])),
              results.where(F.col("result_id") <= cuts[0])]
    landing, now = tmp_path / "landing", time.time() - 100
    landing.mkdir()
    for k, part in enumerate(slices):
        part.toPandas().astype({"stream_index": "Int32", "gpu_id": "Int32", "out_bytes": "Int64"}).to_parquet(
            landing / f"part-{k}.parquet", coerce_timestamps="us")
        os.utime(landing / f"part-{k}.parquet", (now + k, now + k))
    paths = feeds.StreamPaths(str(landing), str(tmp_path / "checkpoint"), str(tmp_path / "output"))
    got, want = feeds.file_status_stream(spark, paths), api.file_status(spark, root)
    columns = want.columns
    assert spark_rows(got, columns) == spark_rows(want, columns), diff(spark_rows(got, columns), spark_rows(want, columns))


def test_changed_file_runs_are_dealt_out_once(spark, tmp_path, monkeypatch):
    """Also with a repeated report, a lost step and a track type that is missing."""
    columns = SCHEMAS["job_results"].fieldNames()
    base = dict.fromkeys(columns) | {"run_id": "r", "attempt": 1, "worker": "w", "started_at": ts(), "ended_at": ts(1), "logged_at": ts(2)}
    reports = [{"result_id": 1, "path": "/a", "stage": "transcode", "codec_type": "video", "status": "ok"},
               {"result_id": 1, "path": "/a", "stage": "transcode", "codec_type": "video", "status": "ok"},
               {"result_id": 2, "path": "/a", "stage": "publish", "status": "ok"},
               {"result_id": 3, "path": "/b", "stage": "transcode", "codec_type": "audio"}]
    spark.createDataFrame([tuple((base | r)[c] for c in columns) for r in reports], SCHEMAS["job_results"]) \
        .coalesce(1).write.parquet(str(tmp_path / "landing"))
    plans, status = [], R.file_status

    def planned(*args):
        out = status(*args)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(R, "file_status", planned)
    paths = feeds.StreamPaths(*(str(tmp_path / name) for name in ("landing", "checkpoint", "output")))
    got = {(r["path"], r["ok"], r["failed_stage"], r["error"], r["n_steps"])
           for r in feeds.file_status_stream(spark, paths).collect()}
    assert got == {("/a", True, None, None, 2), ("/b", False, "transcode", "lost", 1)}
    assert plans and all(plan.count("Exchange ") == 1 for plan in plans), plans[0]
