"""Saving subtitle tracks as SRT files beside their media files."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.jobs.media import _run
from reelhouse.jobs.moves import move
from reelhouse.plans.transcode import COMMON_ARGS


def extract_one(path: str, tracks: list, runner, timeout: float, run_id: str) -> list[tuple]:
    """Save the tracks of one file with a single encoder call, as reading the
    file takes longest. Each is written under a temporary name and then moved
    to its own, so no file is replaced and none is left half-written."""
    wanted, rows = [], []
    for t in tracks:
        if os.path.lexists(t["target_path"]):
            rows.append((path, t["track_pos"], t["target_path"], "exists", None))
        else:
            folder, name = os.path.split(t["target_path"])
            wanted.append((t, f"{folder}/.{name}__subtitles({run_id}).srt"))
    if not wanted:
        return rows
    args = [*COMMON_ARGS, "-i", path]
    for t, temp in wanted:
        index = t["track_pos"] if pd.isna(t["stream_index"]) else t["stream_index"]
        args += ["-map", f"0:{int(index)}", "-c:s", "srt", temp]
    code, _, err = _run(runner, args, timeout)
    for t, temp in wanted:
        status, error = "ok", None
        try:
            if code:
                raise OSError(err or f"exit code {code}")
            move(temp, t["target_path"])
        except OSError as e:
            status, error = "error", str(e)
            if os.path.exists(temp):
                os.unlink(temp)
        rows.append((path, t["track_pos"], t["target_path"], status, error))
    return rows


def extract_subtitles(spark: SparkSession, subtitles: DataFrame, runner, run_id: str, results_dir: str,
                      timeout: float = 3600.0, partitions: int = 256) -> DataFrame:
    """Save every track of a written list (``api.extract_subtitles_run``) as an
    SRT file, one result row per track, appended to ``results_dir`` and read
    back. A target that is there already is left as it is ('exists')."""
    def run(batches):
        for b in batches:
            rows = [row for path, tracks in zip(b["path"], b["tracks"])
                    for row in extract_one(path, list(tracks), runner, timeout, run_id)]
            yield pd.DataFrame(rows, columns=["path", "track_pos", "target_path", "status", "error"])

    per_file = subtitles.groupBy("path").agg(F.array_sort(F.collect_list(
        F.struct("track_pos", "stream_index", "target_path"))).alias("tracks"))
    out = per_file.repartition(partitions, "path").mapInPandas(
        run, "path string, track_pos int, target_path string, status string, error string")
    out.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(results_dir)
    return spark.read.parquet(results_dir).where(F.col("run_id") == run_id)
