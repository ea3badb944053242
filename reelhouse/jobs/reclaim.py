"""Freeing the space of kept originals, after a plan written as a table.

No original is deleted: each moves to a folder that its owner can empty after
a last look, and an empty file takes its place as the marker. A job that was
stopped can run again over the same plan.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.jobs.moves import move, stands


def write_reclaim_plan(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write ``api.reclaim_originals_run`` to ``out_dir`` and read it back."""
    from reelhouse import api

    api.reclaim_originals_run(spark, root).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def outputs_to_probe(plan: DataFrame) -> DataFrame:
    """``path`` of the outputs that have to be probed before their originals can go."""
    return plan.where("reason = 'unprobed'").select(F.col("output_path").alias("path"))


def reclaim_one(marker: str, output: str, held: str) -> tuple[str, str | None]:
    """Move an original to ``held`` and leave an empty file under its name, if
    the output is still there."""
    try:
        if os.path.lexists(marker) and os.path.getsize(marker) == 0:
            return "ok", None
        if not stands(output, marker) or os.path.getsize(output) == 0:
            raise FileNotFoundError(f"output missing: {output}")
        os.makedirs(os.path.dirname(held), exist_ok=True)
        move(marker, held)
        with open(marker, "xb"):
            pass
        return "ok", None
    except OSError as e:
        return "error", str(e)


def reclaim_files(spark: SparkSession, plan: DataFrame, hold_dir: str, results_dir: str, partitions: int = 256) -> DataFrame:
    """Carry out the rows of a written plan that have no reason to stay: one
    result row per original (marker_path, status, error, freed_bytes), appended
    to ``results_dir`` and read back.

    The originals keep their whole paths below ``hold_dir``, which has to lie
    on their file system. Its owner frees the space by emptying it.
    """
    def run(batches):
        for b in batches:
            rows = []
            for marker, output, size in zip(b["marker_path"], b["output_path"], b["freed_bytes"]):
                status, error = reclaim_one(marker, output, f"{hold_dir}/{marker.lstrip('/')}")
                rows.append((marker, status, error, size if status == "ok" else 0))
            yield pd.DataFrame(rows, columns=["marker_path", "status", "error", "freed_bytes"])

    out = (plan.where("reason is null").select("marker_path", "output_path", "freed_bytes")
           .repartition(partitions, "marker_path")
           .mapInPandas(run, "marker_path string, status string, error string, freed_bytes long"))
    out.withColumn("reclaimed_at", F.current_timestamp()).write.mode("append").parquet(results_dir)
    return spark.read.parquet(results_dir)
