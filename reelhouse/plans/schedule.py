"""Spreading a run over workers so that all finish at about the same time.

Files are ranked by their expected encode time over the whole table and dealt
to the workers in turn, there and back: 0, 1, 2, 2, 1, 0, 0, ... The totals of
two workers then differ by no more than the longest single file, as each
difference in one round is made up for in the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ranks import with_global_rank


def dealt_worker(rank: Column, workers: int) -> Column:
    """The worker that gets the file of a rank (from 0)."""
    place = F.pmod(rank, F.lit(2 * workers))
    return F.least(place, F.lit(2 * workers - 1) - place).cast("int")


def balanced(loads: DataFrame, gpus: int = 4, workers_per_gpu: int = 1) -> DataFrame:
    """``loads`` (path, load_s) with ``worker_id`` and ``gpu_id``.

    There are ``workers_per_gpu`` workers for each GPU, or that many without
    one when ``gpus`` is 0; ``gpu_id`` is then null."""
    if gpus < 0 or workers_per_gpu < 1:
        raise ValueError("a run needs at least one worker, and no negative number of GPUs")
    ranked = with_global_rank(loads, F.col("load_s").desc(), F.col("path").asc())
    worker = dealt_worker(F.col("rank"), max(gpus, 1) * workers_per_gpu)
    gpu = F.floor(F.col("worker_id") / workers_per_gpu).cast("int") if gpus else F.lit(None).cast("int")
    return (ranked.withColumn("worker_id", worker).withColumn("gpu_id", gpu)
            .select("path", "worker_id", "gpu_id", "load_s"))


def file_loads(pending: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per pending file, the sum of its planned tracks' ``predicted_s``; 0 when
    nothing is encoded."""
    sums = tracks.groupBy("path").agg(F.sum("predicted_s").alias("load_s"))
    return (pending.select("path").join(sums, "path", "left")
            .select("path", F.coalesce("load_s", F.lit(0.0)).alias("load_s")))
