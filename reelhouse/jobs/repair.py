"""Putting files back in order: after crashed runs, and after runs to undo.

Both jobs carry out a plan that was written as a table. They move files and
never replace one, and a job that was stopped can run again over the same
plan. No job deletes anything: files that are no longer needed are listed by
the repair plan, or set aside under a hidden name, for their owner to remove.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.jobs.media import move_files
from reelhouse.jobs.moves import move, stands


def write_repair_plan(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write ``api.repair_interrupted_runs`` to ``out_dir`` and read it back."""
    from reelhouse import api

    api.repair_interrupted_runs(spark, root).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def repair_files(spark: SparkSession, plan: DataFrame, results_dir: str, partitions: int = 256) -> DataFrame:
    """Publish and restore what a written repair plan says, one result row per
    move (see ``move_files``). Files whose action is 'delete' stay; they are
    not needed once all moves are 'ok'."""
    return move_files(spark, plan.where(F.col("action").isin("publish", "restore")), results_dir, partitions)


def aside_path(path: str, run_id: str) -> str:
    """Where the output of an undone run is kept: a hidden name beside it."""
    folder, name = os.path.split(path)
    return f"{folder}/.{name}__undone({run_id})"


def undo_one(path: str, archive: str, output: str | None, run_id: str) -> tuple[str, str | None]:
    """Put the original back under its name, after setting the output aside."""
    try:
        if stands(archive, path):
            if output and stands(output, archive):
                move(output, aside_path(output, run_id))
            move(archive, path)
        elif not stands(path, archive):
            raise FileNotFoundError(f"original missing: {archive}")
        return "ok", None
    except OSError as e:
        return "error", str(e)


def write_undo_plan(spark: SparkSession, root: str, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Write ``api.undo_run`` to ``out_dir`` and read it back."""
    from reelhouse import api

    api.undo_run(spark, root, run_id).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def undo_files(spark: SparkSession, plan: DataFrame, results_dir: str, partitions: int = 256) -> DataFrame:
    """Carry out the rows of a written undo plan whose status is 'undo': one
    result row per file (path, run_id, status, error), appended to
    ``results_dir`` and read back. ``still_published`` takes that table."""
    def run(batches):
        for b in batches:
            rows = [(path, run, *undo_one(path, archive, output if isinstance(output, str) else None, run))
                    for path, run, archive, output in zip(b["path"], b["run_id"], b["archive_path"], b["removed_path"])]
            yield pd.DataFrame(rows, columns=["path", "run_id", "status", "error"])

    out = (plan.where("status = 'undo'").select("path", "run_id", "archive_path", "removed_path")
           .repartition(partitions, "path").mapInPandas(run, "path string, run_id string, status string, error string"))
    out.withColumn("undone_at", F.current_timestamp()).write.mode("append").parquet(results_dir)
    return spark.read.parquet(results_dir)


def still_published(ledger: DataFrame, undone: DataFrame) -> DataFrame:
    """The rows of a publish ledger (``api.publish_outputs``) that no undo took back."""
    return ledger.join(undone.where("status = 'ok'").select("path", "run_id"), ["path", "run_id"], "left_anti")
