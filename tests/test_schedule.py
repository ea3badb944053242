"""Balanced schedules: predictions for every planned track, equal loads, and
the scheduled GPU in each encode and its result."""

from __future__ import annotations

import json
import os
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from reelhouse import api
from reelhouse.models import forecast
from reelhouse.plans import schedule

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def totals(rows, workers):
    loads = Counter({k: 0.0 for k in range(workers)})
    for r in rows:
        loads[r["worker_id"]] += r["load_s"]
    return loads


@pytest.mark.parametrize("gpus, per_gpu", [(4, 1), (3, 2), (0, 5), (1, 1), (50, 2)])
def test_worker_totals_differ_by_one_file_at_most(spark, gpus, per_gpu):
    # Many equal loads, some without any, and one that outweighs all others.
    loads = [(f"/f{k}", float(k % 7 * 3)) for k in range(90)] + [("/big", 900.0)]
    table = spark.createDataFrame(loads, "path string, load_s double")
    rows = schedule.balanced(table, gpus, per_gpu).collect()
    workers = max(gpus, 1) * per_gpu
    found = totals(rows, workers)
    assert sorted((r["path"], r["load_s"]) for r in rows) == sorted(loads) and set(found) == set(range(workers))
    assert max(found.values()) - min(found.values()) <= 900
    assert all(r["gpu_id"] == (r["worker_id"] // per_gpu if gpus else None) for r in rows)
    without = [r for r in schedule.balanced(table.where("load_s < 900"), gpus, per_gpu).collect()]
    found = totals(without, workers)
    assert max(found.values()) - min(found.values()) <= 18
    with pytest.raises(ValueError):
        schedule.balanced(table, -1)


def test_whole_schedule(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    tracks = api.transcode_time_model(spark, sf)
    planned = {(r["path"], r["codec_type"], r["stream_index"]): r["action"] for r in api.decide_copy(spark, sf).collect()}
    rows = tracks.collect()
    assert {(r["path"], r["codec_type"], r["stream_index"]): r["action"] for r in rows} == planned
    assert all((r["predicted_s"] > 0) == (r["action"] == "transcode") for r in rows)
    sums = Counter()
    for r in rows:
        sums[r["path"]] += r["predicted_s"]
    dealt = api.schedule_run(spark, sf).collect()
    assert {r["path"] for r in dealt} == {r["path"] for r in api.pending_files(spark, sf).collect()}
    assert all(r["load_s"] == pytest.approx(sums[r["path"]], rel=1e-9) for r in dealt)
    found = totals(dealt, 4)
    assert max(found.values()) - min(found.values()) <= max(r["load_s"] for r in dealt) + 1e-6


def test_predictions_for_files_not_seen(spark, data_dir):
    history = spark.read.parquet(os.path.join(data_dir, "sf0.01", "encode_history.parquet"))
    held = forecast.held_out_encode_times(history)
    error = F.abs(F.ln("encode_s") - F.ln("predicted_s"))
    for r in held.groupBy("codec_type").agg(F.avg(error).alias("off"), (F.sum("predicted_s") / F.sum("encode_s")).alias("share"),
                                            F.stddev(F.ln("encode_s")).alias("spread")).collect():
        assert r["off"] < 0.35 and r["off"] < r["spread"] / 2 and 0.9 < r["share"] < 1.1


class PrintingEncoder:
    """A made-up encoder that records its arguments and prints a warning for some files."""

    def __call__(self, args, timeout):
        with open(args[-1], "w", encoding="utf-8") as f:
            f.write(" ".join(args))
        return 0, "", "deprecated pixel format used\nsecond line\n" if any("odd" in a for a in args) else ""
