"""Property checks of track selection on generated probe layouts.

For random files with random tracks, the kept track of every (file, rule)
equals a brute-force ranking written directly from the selection rule, and
the result does not depend on row order or partitioning.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.plans import probes as PR
from reelhouse.plans.policy import PolicyBook
from reelhouse.plans.selection import Selection
from reelhouse.sources.tables import POLICIES, PROBES
from tables import policy

PREFER = {"codec_name": "^hevc$", "tags": {"language": "jpn"}}
PRIORITY = ["tags.language"]
RULES = [{"codec_type": "video", "select_prefer": PREFER, "select_priority": PRIORITY,
          "temp_file_extension": "mkv"},
         {"codec_type": "audio", "temp_file_extension": "mka"}]

track = st.fixed_dictionaries(
    {"codec_type": st.sampled_from(["video", "audio", "subtitle"]),
     "codec_name": st.sampled_from(["hevc", "h264", "HEVC", "aac"]),
     "language": st.sampled_from(["jpn", "eng", "JPN", None]),
     "index": st.one_of(st.none(), st.integers(0, 6))})
layouts = st.lists(st.lists(track, min_size=0, max_size=5), min_size=1, max_size=6)


def _doc(tracks):
    out = []
    for t in tracks:
        d = {"codec_type": t["codec_type"], "codec_name": t["codec_name"]}
        if t["index"] is not None:
            d["index"] = t["index"]
        if t["language"] is not None:
            d["tags"] = {"language": t["language"]}
        out.append(d)
    return json.dumps({"streams": out})


def _brute(files):
    """(path, codec_type) -> track_pos of the kept track."""
    kept = {}
    for path, tracks in files.items():
        for rule in ("video", "audio"):
            cands = [(pos, t) for pos, t in enumerate(tracks) if t["codec_type"] == rule]
            if not cands:
                continue
            if rule == "audio" or len(cands) == 1:
                kept[(path, rule)] = cands[0][0]
                continue

            def key(c):
                pos, t = c
                lang = t["language"] is not None and re.search("jpn", t["language"]) is not None
                codec = re.search("^hevc$", t["codec_name"]) is not None
                score = (int(lang), int(codec))
                return (tuple(-s for s in score), t["index"] if t["index"] is not None else 0, pos)

            kept[(path, rule)] = min(cands, key=key)[0]
    return kept


def _select(spark, book, files, shuffle_seed=None):
    t0 = dt.datetime(2026, 9, 14, tzinfo=dt.timezone.utc)
    rows = [(i + 1, path, t0, 0, _doc(tracks), None) for i, (path, tracks) in enumerate(files.items())]
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(rows)
    probes = spark.createDataFrame(rows, PROBES)
    if shuffle_seed is not None:
        probes = probes.repartition(3)
    pending = spark.createDataFrame([(p, 1, 1) for p in files], "path string, library_id int, policy_id int")
    sel = Selection(pending, PR.explode_tracks(probes), book)
    return {(r["path"], r["codec_type"]): r["track_pos"] for r in sel.select_best_track().collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(layouts=layouts, seed=st.integers(0, 1000))
def test_selection_matches_brute_force_in_any_order(spark, layouts, seed):
    book = _book(spark)
    files = {f"/lib/f{i}.mkv": tracks for i, tracks in enumerate(layouts)}
    want = _brute(files)
    assert _select(spark, book, files) == want
    assert _select(spark, book, files, shuffle_seed=seed) == want


_BOOK = {}


def _book(spark):
    if "b" not in _BOOK:
        doc = policy(["mkv"], "mkv", RULES)
        _BOOK["b"] = PolicyBook(spark.createDataFrame(
            [(1, "p1", doc, dt.datetime(2026, 9, 14, tzinfo=dt.timezone.utc))], POLICIES))
    return _BOOK["b"]
