"""Spark results against the independent DuckDB formulations."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from reelhouse import api
from reelhouse.plans import catalog, pending, results

# Each query with the module that holds its reference SQL (<NAME>_SQL).
CASES = {
    "split_path": catalog, "scan_files": catalog, "storage_by_scan": catalog,
    "listing_quality": catalog, "folder_tree_sizes": catalog, "listing_changes": catalog,
    "filter_hidden": pending, "skip_processed": pending, "filter_extension": pending,
    "dedup_results": results, "file_status": results, "run_summary": results,
    "error_breakdown": results, "worker_failure_rates": results, "gpu_busy_time": results,
    "stage_durations": results, "file_run_history": results, "resume_after_stop": results,
    "retry_recovery": results, "publish_outputs": results,
}


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    for cand in (os.path.join(data_dir, "odd"), odd):
        if os.path.isdir(cand):
            out.append(cand)
            break
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_dir, name):
    for folder in _folders(data_dir):
        df = getattr(api, name)(spark, folder)
        cols = df.columns
        got = spark_rows(df, cols)
        want = duck_rows(duck(folder), getattr(CASES[name], name.upper() + "_SQL"), cols)
        assert got == want, (folder, diff(got, want))
