"""The run forecast against a direct computation from the plan and the log."""

from __future__ import annotations

import os

import duckdb
import pytest

from reelhouse import api


def test_forecast_matches_plan_and_history(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    libs = {r["path"]: r["library_id"] for r in api.pending_files(spark, sf).collect()}
    want = {}
    for r in api.decide_copy(spark, sf).collect():
        key = (libs[r["path"]], r["codec_type"])
        n, enc, cp = want.get(key, (0, 0, 0))
        want[key] = (n + 1, enc + (r["action"] == "transcode"), cp + (r["action"] == "copy"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    mean = dict(con.sql(f"""
        SELECT codec_type, avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6)
        FROM (SELECT DISTINCT * FROM read_parquet('{sf}/job_results.parquet'))
        WHERE stage = 'transcode' AND status = 'ok' AND ended_at IS NOT NULL
        GROUP BY codec_type""").fetchall())
    got = {(r["library_id"], r["codec_type"]): r for r in api.run_forecast(spark, sf).collect()}
    assert set(got) == set(want)
    for key, (n, enc, cp) in want.items():
        row = got[key]
        assert (row["n_tracks"], row["n_encode"], row["n_copy"]) == (n, enc, cp)
        m = mean.get(key[1])
        if m is None:
            assert row["mean_step_s"] is None and row["expected_hours"] is None
        else:
            assert row["mean_step_s"] == pytest.approx(m, rel=1e-9)
            assert row["expected_hours"] == pytest.approx(n * m / 3600, rel=1e-9)
