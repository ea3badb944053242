"""Repairing crashed runs and undoing published ones: the plans clause by
clause, and the jobs on a real folder, stopped and run again."""

from __future__ import annotations

import os

import pytest

from reelhouse import api
from reelhouse.jobs import repair as R
from tables import policy, ts, write_tables

RULES = [{"codec_type": "video", "temp_file_extension": "mkv"}]

# name: (size, hours since the first; the repair the name calls for)
CRASHED = {
    # An archived original whose output was merged twice: the later one is published.
    ".a.avi": (9, 0, None), "a__merged(r1).mkv": (5, 1, ("delete", None)), "a__merged(r2).mkv": (5, 2, ("publish", "a.mkv")),
    # Equal times: the greater path.
    ".t.avi": (9, 0, None), "t__merged(r1).mkv": (5, 1, ("delete", None)), "t__merged(r2).mkv": (5, 1, ("publish", "t.mkv")),
    # An original without any output, and one whose policy would not take it again.
    ".b.avi": (9, 0, ("restore", "b.avi")), ".n.txt": (9, 0, None),
    # Its name is taken.
    ".c.avi": (9, 0, None), "c.avi": (9, 0, None),
    # The original still stands; and a merged file that nothing explains.
    "d.avi": (9, 0, None), "d__merged(r1).mkv": (5, 1, ("delete", None)), "e__merged(r1).mkv": (5, 1, None),
    ".d__transcoding(r1)__video.mkv": (5, 1, ("delete", None)),
    # Published in good order.
    ".f.avi": (9, 0, None), "f.mkv": (5, 1, None),
}


def make(spark, scratch, names, results=()):
    lib = f"{scratch}/lib"
    os.makedirs(lib, exist_ok=True)
    for name in names:
        with open(f"{lib}/{name}", "w", encoding="utf-8") as f:
            f.write(name)
    root = write_tables(
        spark, f"{scratch}/tables", libraries=[(1, "films", lib, 1, True)], policies=[(1, policy(["avi", "mkv"], "mkv", RULES))],
        listing=[(2026091402, ts(1), 1, f"{lib}/{n}", "file", size, ts(hour)) for n, (size, hour, *_) in names.items()],
        results=results)
    return lib, root


def test_repair_plan_and_job(spark, scratch):
    lib, root = make(spark, scratch, CRASHED)
    plan = R.write_repair_plan(spark, root, f"{scratch}/plan")
    got = {os.path.basename(r["source_path"]): (r["action"], r["target_path"] and os.path.basename(r["target_path"]))
           for r in plan.collect()}
    assert got == {name: what for name, (_, _, what) in CRASHED.items() if what}

    # One move was made before the job stopped, another place was taken meanwhile.
    os.rename(f"{lib}/.b.avi", f"{lib}/b.avi")
    with open(f"{lib}/t.mkv", "w", encoding="utf-8") as f:
        f.write("new")
    for attempt in ("first", "second"):
        rows = R.repair_files(spark, plan, f"{scratch}/{attempt}", partitions=2).collect()
        assert {os.path.basename(r["source_path"]): r["status"] for r in rows} == {
            "a__merged(r2).mkv": "ok", ".b.avi": "ok", "t__merged(r2).mkv": "error"}
    held = {n: open(f"{lib}/{n}", encoding="utf-8").read() for n in os.listdir(lib)}
    assert held["a.mkv"] == "a__merged(r2).mkv" and held["b.avi"] == ".b.avi" and held["t.mkv"] == "new"
    assert len(held) == len(CRASHED) + 1  # nothing is lost


def publish(path, run, hour):
    return (abs(hash((path, run))) % 10 ** 9, run, path, "publish", None, None, 1, "ok", None, ts(hour), ts(hour + 1), "w1",
            None, None, ts(hour + 1))


def test_undo_plan_and_job(spark, scratch):
    names = {".a.avi": (9, 0), "a.mkv": (5, 1), ".b.mkv": (9, 0), "b.mkv": (5, 1), ".c.avi": (0, 0), "c.mkv": (5, 1),
             ".d.avi": (9, 0), "d.avi": (9, 0), "d.mkv": (5, 1), ".e.avi": (9, 0), ".e.mp4": (9, 0), "e.mkv": (5, 1),
             ".g.avi": (9, 0)}
    lib = f"{scratch}/lib"
    done = [("a.avi", "r1"), ("a.avi", "r2"), ("b.mkv", "r2"), ("c.avi", "r2"), ("d.avi", "r2"), ("e.avi", "r2"),
            ("e.mp4", "r1"), ("g.avi", "r2"), ("h.avi", "r2")]
    rows = [publish(f"{lib}/{n}", run, 1) for n, run in done]
    lib, root = make(spark, scratch, names, [*rows, rows[0], publish("/elsewhere/x.avi", "r2", 1)])
    got = {os.path.basename(r["path"]): (r["status"], r["removed_path"] and os.path.basename(r["removed_path"]))
           for r in api.undo_run(spark, root, "r2").collect()}
    assert got == {"a.avi": ("undo", "a.mkv"), "b.mkv": ("undo", "b.mkv"), "c.avi": ("empty", None), "d.avi": ("occupied", None),
                   "e.avi": ("shared", None), "g.avi": ("undo", None), "h.avi": ("missing", None), "x.avi": ("unknown", None)}
    assert {os.path.basename(r["path"]) for r in api.undo_run(spark, root).collect()} == {*got, "e.mp4"}

    plan = R.write_undo_plan(spark, root, f"{scratch}/plan", "r2")
    os.rename(f"{lib}/a.mkv", R.aside_path(f"{lib}/a.mkv", "r2"))  # where an earlier job stopped
    for attempt in ("first", "second"):
        undone = R.undo_files(spark, plan, f"{scratch}/{attempt}", partitions=2)
        assert {(os.path.basename(r["path"]), r["status"]) for r in undone.collect()} == {
            ("a.avi", "ok"), ("b.mkv", "ok"), ("g.avi", "ok")}
    held = {n: open(f"{lib}/{n}", encoding="utf-8").read() for n in os.listdir(lib)}
    assert [held[n] for n in ("a.avi", "b.mkv", "g.avi")] == [".a.avi", ".b.mkv", ".g.avi"]
    assert held[".b.mkv__undone(r2)"] == "b.mkv" and len(held) == len(names)
    left = R.still_published(api.publish_outputs(spark, root), undone)
    assert {(os.path.basename(r["path"]), r["run_id"]) for r in left.collect()} == {
        (n, run) for n, run in [*done, ("x.avi", "r2")] if (n, run) not in {("a.avi", "r2"), ("b.mkv", "r2"), ("g.avi", "r2")}}


def test_savings_per_library(spark, scratch):
    names = {".a.avi": (90, 0), ".a.mp4": (10, 0), "a.mkv": (40, 1), ".b.avi": (None, 0), "b.mkv": (5, 1), ".c.avi": (7, 0)}
    _, root = make(spark, scratch, names)
    assert [tuple(r) for r in api.transcode_savings(spark, root).collect()] == [(1, 2, 1, 100, 40, 60, 0.6)]
    _, root = make(spark, f"{scratch}/2", {".a.avi": (0, 0), "a.mkv": (4, 1)})
    assert [tuple(r) for r in api.transcode_savings(spark, root).collect()] == [(1, 1, 0, 0, 4, -4, None)]
