"""Subtitles that a run would lose: which are listed, and how they are saved."""

from __future__ import annotations

import json
import os
import sys

from pyspark import cloudpickle

from reelhouse import api
from reelhouse.jobs import subtitles as S
from tables import policy, write_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def subtitle(index, codec="subrip", **tags):
    return {"codec_type": "subtitle"} | ({} if index is None else {"index": index}) | (
        {} if codec is None else {"codec_name": codec}) | ({"tags": tags} if tags else {})


class SubtitleWriter:
    """A made-up encoder that writes each SRT output it is asked for; it fails for some files."""

    def __call__(self, args, timeout):
        if "bad" in args[args.index("-i") + 1]:
            return 1, "", "cannot read"
        for k, a in enumerate(args):
            if a == "-map":
                with open(args[k + 4], "w", encoding="utf-8") as f:
                    f.write(args[k + 1])
        return 0, "", ""


def test_listed_and_saved_once(spark, scratch):
    lib = f"{scratch}/lib"
    os.makedirs(lib)
    video = {"index": 0, "codec_type": "video"}
    docs = {
        "a.avi": [video, subtitle(3, language=" ENG"), subtitle(None, None), subtitle(4, "hdmv_pgs_subtitle"), subtitle(2)],
        "a.mkv": [video, subtitle(1)], "bad.avi": [video, subtitle(1)], "c.txt": [subtitle(0)],
        "keep.mp4": [subtitle(5), subtitle(6), {"codec_type": "Subtitle"}]}
    other = f"{scratch}/lib2"
    rules = [{"codec_type": "video", "temp_file_extension": "mkv"}]
    root = write_tables(
        spark, f"{scratch}/tables", libraries=[(1, "films", lib, 1, True), (2, "more", other, 2, True)],
        policies=[(1, policy(["avi", "mkv"], "mkv", rules)),
                  (2, policy(["mp4"], "mkv", rules + [{"codec_type": "subtitle", "temp_file_extension": "mks"}]))],
        listing=[(f"{other if n == 'keep.mp4' else lib}/{n}",) for n in docs] + [(f"{lib}/a.avi.4.srt",)],
        probes=[(f"{other if n == 'keep.mp4' else lib}/{n}", json.dumps({"streams": d})) for n, d in docs.items()])
    todo = api.extract_subtitles_run(spark, root)
    got = sorted((os.path.basename(r["path"]), r["track_pos"], r["stream_index"], r["language"], os.path.basename(r["target_path"]))
                 for r in todo.collect())
    # The fifth track of a.avi was saved before, and the policy of keep.mp4 keeps its first.
    assert got == [("a.avi", 1, 3, " ENG", "a.avi.1.srt"), ("a.avi", 2, None, None, "a.avi.2.srt"),
                   ("a.mkv", 1, 1, None, "a.mkv.1.srt"), ("bad.avi", 1, 1, None, "bad.avi.1.srt"),
                   ("keep.mp4", 1, 6, None, "keep.mp4.1.srt")]

    with open(f"{lib}/a.avi.2.srt", "w", encoding="utf-8") as f:
        f.write("by hand")
    here = todo.where(f"path like '{lib}/%'")
    status = {os.path.basename(r["target_path"]): (r["status"], r["error"]) for r in
              S.extract_subtitles(spark, here, SubtitleWriter(), "r1", f"{scratch}/results", partitions=2).collect()}
    assert status == {"a.avi.1.srt": ("ok", None), "a.avi.2.srt": ("exists", None), "a.mkv.1.srt": ("ok", None),
                      "bad.avi.1.srt": ("error", "cannot read")}
    assert {n: open(f"{lib}/{n}", encoding="utf-8").read() for n in os.listdir(lib)} == {
        "a.avi.1.srt": "0:3", "a.avi.2.srt": "by hand", "a.mkv.1.srt": "0:1"}
