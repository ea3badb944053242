"""The side-effect jobs on a small folder tree: walk, probe, plan, run,
publish, and a second run that finds nothing to do."""

from __future__ import annotations

import json
import os
import sys
import time

import pytest
from pyspark import cloudpickle
from reelhouse.plans import probes as PR
from reelhouse.plans.policy import PolicyBook


# The fake tools run inside Python tasks; ship this module with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RULES = [{"codec_type": "video", "copy_if": {"codec_name": "^hevc$"}, "temp_file_extension": "mkv"},
         {"codec_type": "audio", "copy_if": {"codec_name": "^opus$"}, "temp_file_extension": "mka"}]


def _tree(root):
    doc = json.dumps({"streams": [{"index": 0, "codec_type": "video", "codec_name": "h264"},
                                  {"index": 1, "codec_type": "audio", "codec_name": "aac"}]})
    files = {"show/a.avi": doc, "show/b.mkv": doc, "show/broken.mkv": doc, "show/.hidden.mkv": doc,
             "show/notes.txt": "", "show/sub/c.mp4": doc}
    for rel, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/lib/{rel}"), exist_ok=True)
        with open(f"{root}/lib/{rel}", "w", encoding="utf-8") as f:
            f.write(text)


def test_probe_tables_are_written_once_per_probe(spark, data_dir, scratch):
    from reelhouse.jobs import catalog as CJ
    from reelhouse.plans import probes as PR
    from reelhouse.sources.tables import MediaTables

    sf = os.path.join(data_dir, "sf0.001")
    tracks, quarantine = CJ.write_probe_tables(spark, sf, f"{scratch}/tracks", f"{scratch}/quarantine")
    probes = MediaTables(spark, sf).probes
    assert tracks.count() == PR.ingest_probes(probes).count()
    assert tracks.select("probe_id", "track_pos").distinct().count() == tracks.count()
    assert quarantine.count() == PR.probe_quarantine(probes).count()


def _plan(folder, name, final):
    stem = name.rsplit(".", 1)[0]
    return {"path": f"{folder}/{name}", "archive_path": f"{folder}/.{name}", "final_path": f"{folder}/{final}",
            "merged_path": f"{folder}/{stem}__merged(R).mkv", "mux_mode": "mux", "mux_args": [f"{folder}/{stem}__merged(R).mkv"],
            "tracks": [{"codec_type": "video", "stream_index": 0, "temp_path": f"{folder}/.{stem}__t.mkv",
                        "args": [f"{folder}/.{stem}__t.mkv"]}]}


class CountingEncoder:
    """A made-up encoder that writes its last argument and counts its calls."""

    calls = 0

    def __call__(self, args, timeout):
        self.calls += 1
        with open(args[-1], "w", encoding="utf-8") as f:
            f.write("encoded")
        return 0, "", ""
