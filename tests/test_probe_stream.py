"""The probe stream quarantines what the batch query does, and its tracks equal the batch table."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from compare import diff, spark_rows
from reelhouse.plans import probes as P
from reelhouse.streaming import feeds


def test_tracks_and_quarantine_equal_the_batch_tables(spark, data_dir, tmp_path):
    probes = spark.read.parquet(f"{data_dir}/sf0.001/probes.parquet")
    middle = probes.agg(F.timestamp_micros(F.avg(F.unix_micros("probed_at")).cast("long"))).first()[0]
    landing, now = tmp_path / "landing", time.time() - 100
    landing.mkdir()
    for k, part in enumerate([probes.where(F.col("probed_at") <= middle), probes.where(F.col("probed_at") > middle)]):
        part.coalesce(1).write.parquet(str(tmp_path / f"slice-{k}"))
        written = next((tmp_path / f"slice-{k}").glob("*.parquet"))
        (landing / f"{k}.parquet").write_bytes(written.read_bytes())
        os.utime(landing / f"{k}.parquet", (now + k, now + k))
    tracks, bad = feeds.probe_ingest_stream(
        spark, feeds.StreamPaths(str(landing), str(tmp_path / "checkpoint"), str(tmp_path / "output")))
    for got, want in ((tracks, P.ingest_probes(probes)), (bad, P.probe_quarantine(probes))):
        got, want = spark_rows(got, want.columns), spark_rows(want, want.columns)
        assert want and got == want, diff(got, want)


def test_a_batch_is_parsed_once_for_all_sinks(spark, tmp_path, monkeypatch):
    # Documents made up for this test: tracks beside other elements, no elements, no JSON, no tracks.
    docs = ['{"streams": [{"index": 0, "codec_type": "video"}, 7, {"index": 1}]}', '{"streams": []}', "{", '{"streams": [7]}']
    rows = [(k, f"/m/{k}.mkv", 1_760_000_000 + k, doc) for k, doc in enumerate(docs)]
    probes = spark.createDataFrame(rows, "probe_id long, path string, s long, probe_json string").select(
        "probe_id", "path", F.timestamp_seconds("s").alias("probed_at"), F.lit(0).alias("exit_code"), "probe_json",
        F.lit(None).cast("string").alias("stderr"))
    probes.coalesce(1).write.parquet(str(tmp_path / "landing"))
    want = [spark_rows(df, df.columns) for df in (P.ingest_probes(probes), P.probe_quarantine(probes))]
    parsed, parse = [], P.with_streams
    monkeypatch.setattr(P, "with_streams", lambda df: parsed.append(1) or parse(df))
    tracks, bad = feeds.probe_ingest_stream(
        spark, feeds.StreamPaths(*(str(tmp_path / name) for name in ("landing", "checkpoint", "output"))))
    columns = (P.TRACK, ["probe_id", "path", "probed_at", "reason", "is_latest"])
    assert [spark_rows(df, c) for df, c in zip((tracks, bad), columns)] == want
    assert len(parsed) == len(list((tmp_path / "output" / "tracks").glob("batch=*")))
