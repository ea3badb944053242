"""Freeing kept originals: every reason to keep one, and the job on a real folder."""

from __future__ import annotations

import json
import os

from reelhouse.jobs import reclaim as R
from tables import policy, ts, write_tables

RULES = [{"codec_type": "video", "temp_file_extension": "mkv"}, {"codec_type": "audio", "temp_file_extension": "mka"}]
FILM = ("video", "audio", "subtitle")
# name: (published at, size and time of the output or None, then of either film: probe time, types, seconds)
CASES = {
    "good": (5, (7, 5), (1, FILM, "60.4"), (6, ("video", "audio"), 61), None),
    "silent": (5, (7, 5), (1, ("video",), "60"), (5, ("video",), "60"), None),
    "unpublished": (None, (7, 5), (1, FILM, "60"), (6, ("video",), "60"), "unpublished"),
    "missing": (5, None, (1, FILM, "60"), None, "missing"),
    "empty": (5, (0, 5), (1, FILM, "60"), (6, ("video",), "60"), "empty"),
    "never_probed": (5, (7, 5), (1, FILM, "60"), None, "unprobed"),
    "probed_before": (5, (7, 5), (1, FILM, "60"), (4, ("video", "audio"), "60"), "unprobed"),
    "changed_since": (5, (7, 9), (1, FILM, "60"), (6, ("video", "audio"), "60"), "unprobed"),
    "unreadable": (5, (7, 5), (1, FILM, "60"), (6, None, None), "unreadable"),
    "lost_sound": (5, (7, 5), (1, FILM, "60"), (6, ("video",), "60"), "tracks"),
    "twice": (5, (7, 5), (1, FILM, "60"), (6, ("video", "audio", "audio"), "60"), "tracks"),
    "unasked": (5, (7, 5), (1, FILM, "60"), (6, FILM, "60"), "tracks"),
    "cut_off": (5, (7, 5), (1, FILM, "60"), (6, ("video", "audio"), "58.9"), "duration"),
    "no_duration": (5, (7, 5), (1, FILM, None), (6, ("video", "audio"), "60"), "duration"),
    "late_probe": (5, (7, 5), (5, FILM, "60"), (6, ("video", "audio"), "60"), "duration"),
}


def make(spark, scratch):
    lib = f"{scratch}/lib"
    os.makedirs(lib)
    listing, results, probes = [], [], []

    def listed(name, size, hour):
        listing.append((2026091402, ts(1), 1, f"{lib}/{name}", "file", size, ts(hour)))
        with open(f"{lib}/{name}", "wb") as f:
            f.write(name.encode()[:1] * size)

    def probed(name, at, types, seconds):
        doc = None if types is None else json.dumps(
            {"streams": [{"codec_type": t} for t in types], "format": {} if seconds is None else {"duration": seconds}})
        probes.append((len(probes), f"{lib}/{name}", ts(at), 0 if doc else 1, doc, None))

    for k, (name, (published, output, old, new, _)) in enumerate(CASES.items()):
        listed(f".{name}.avi", 9, 0)
        probed(f"{name}.avi", *old)
        if output:
            listed(f"{name}.mkv", *output)
        if new:
            probed(f"{name}.mkv", *new)
        if published:
            results.append((k, "r", f"{lib}/{name}.avi", "publish", None, None, 1, "ok", None, ts(published), ts(published),
                            "w", None, None, ts(published)))
    for ext in ("avi", "mp4"):  # two originals of one output, and a marker that is empty already
        listed(f".shared.{ext}", 9, 0)
        results.append((100, "r", f"{lib}/shared.{ext}", "publish", None, None, 1, "ok", None, ts(5), ts(5), "w", None, None, ts(5)))
    listed("shared.mkv", 7, 5)
    listed(".freed.avi", 0, 0)
    root = write_tables(spark, f"{scratch}/tables", libraries=[(1, "films", lib, 1, True)],
                        policies=[(1, policy(["avi", "mkv"], "mkv", RULES))], listing=listing,
                        results=[(k, *r[1:]) for k, r in enumerate(results)])
    from reelhouse.sources.tables import SCHEMAS
    spark.createDataFrame(probes, SCHEMAS["probes"]).write.mode("overwrite").parquet(f"{root}/probes.parquet")
    return lib, root


def test_reasons_and_job(spark, scratch):
    lib, root = make(spark, scratch)
    plan = R.write_reclaim_plan(spark, root, f"{scratch}/plan")
    got = {os.path.basename(r["marker_path"]): (r["reason"], r["freed_bytes"]) for r in plan.collect()}
    want = {f".{name}.avi": (case[-1], 0 if case[-1] else 9) for name, case in CASES.items()}
    assert got == want | {".shared.avi": ("shared", 0), ".shared.mp4": ("shared", 0)}
    assert {os.path.basename(r["path"]) for r in R.outputs_to_probe(plan).collect()} == {
        "never_probed.mkv", "probed_before.mkv", "changed_since.mkv"}

    # An earlier job was stopped after it had moved one original, and another's output is gone.
    held = f"{scratch}/held"
    os.makedirs(f"{held}{lib}")
    os.rename(f"{lib}/.good.avi", f"{held}{lib}/.good.avi")
    os.rename(f"{lib}/silent.mkv", f"{lib}/elsewhere.mkv")
    rows = {os.path.basename(r["marker_path"]): r["status"] for r in
            R.reclaim_files(spark, plan, held, f"{scratch}/first", partitions=2).collect()}
    assert rows == {".good.avi": "ok", ".silent.avi": "error"}
    assert os.path.getsize(f"{lib}/.good.avi") == 0 and os.path.getsize(f"{lib}/.silent.avi") == 9
    os.rename(f"{lib}/elsewhere.mkv", f"{lib}/silent.mkv")
    for attempt in ("second", "third"):
        again = R.reclaim_files(spark, plan, held, f"{scratch}/{attempt}", partitions=2).collect()
        assert {r["status"] for r in again} == {"ok"} and sum(r["freed_bytes"] for r in again) == 18
    assert os.path.getsize(f"{lib}/.silent.avi") == 0 and os.path.getsize(f"{held}{lib}/.silent.avi") == 9
