"""Hand-traced cases for pending files, selection, copying, classification,
flattening, policy validation and the mux plan."""

from __future__ import annotations

import json

import pytest

from reelhouse import api
from tables import policy, probe_doc, ts, write_tables

# Recorded lectures, made up for these tests: the speaker's microphone wins
# over the room's, in one of the two teaching languages.
VIDEO_RULE = {"codec_type": "video", "select_prefer": {"tags": {"title": "(?i)slides"}},
              "copy_if": {"codec_name": "^(av1|vp9)$", "pix_fmt": "^yuv420p$"},
              "ffmpeg_parameter": {"c": "libsvtav1", "preset": "6"}, "temp_file_extension": "mkv"}
AUDIO_RULE = {"codec_type": "audio",
              "select_prefer": {"sample_rate": "^48000$", "tags": {"language": "^(deu|eng)$", "title": "(?i)speaker"}},
              "select_priority": ["tags.language", "tags.title"],
              "copy_if": {"codec_name": "^(flac|wavpack)$"},
              "ffmpeg_parameter": {"c": "flac", "compression_level": "8"}, "temp_file_extension": "mka"}


def audio(index, rate, lang, title=None, codec="pcm_s16le"):
    tags = {"language": lang}
    if title is not None:
        tags["title"] = title
    return {"index": index, "codec_type": "audio", "codec_name": codec, "sample_rate": rate, "tags": tags}


def video(index, codec="av1", pix_fmt="yuv420p", w=1920, h=1080):
    t = {"index": index, "codec_type": "video", "codec_name": codec, "coded_width": w, "coded_height": h}
    if codec is None:
        del t["codec_name"]
    if pix_fmt is not None:
        t["pix_fmt"] = pix_fmt
    return t


@pytest.fixture(scope="module")
def pending_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("pending"))
    files = ["/lib/f1/a.mkv",
             "/lib/f2/a.MKV", "/lib/f2/b", "/lib/f2/c.", "/lib/f2/d.txt",
             "/lib/f3/a.mkv", "/lib/f3/.a.avi",
             "/lib/f4/a.mp4", "/lib/f4/.a.b.mkv",
             "/lib/f5/a.b.mkv", "/lib/f5/.a.mkv",
             "/lib/f6/a.mkv", "/lib/f6/sub/.a.mkv",
             "/lib/f7/.sorted/a.mkv", "/lib/f7/_b.mkv",
             "/lib/f8/[x] a.mkv", "/lib/f8/.[x] a.mkv"]
    # An older scan lists a file that is gone now, and the latest scan lists
    # one file twice (a folder read twice).
    old = [(2026081702, ts(0), 1, "/lib/f9/gone.mkv", "file", 5, ts(-9))]
    dup = [(2026091402, ts(1), None, "/lib/f1/a.mkv", "file", 100, ts(-100))]
    return write_tables(
        spark, root,
        libraries=[(1, "lib", "/lib/", 1, True)],
        policies=[(1, policy(["mkv", "mp4"], "mkv", [VIDEO_RULE]))],
        listing=[(f,) for f in files] + old + dup)


def test_pending_files(spark, pending_root):
    got = {r["path"] for r in api.pending_files(spark, pending_root).collect()}
    assert got == {"/lib/f1/a.mkv", "/lib/f5/a.b.mkv", "/lib/f6/a.mkv", "/lib/f7/.sorted/a.mkv",
                   "/lib/f7/_b.mkv"}


def test_scan_files_resolves_root_library(spark, pending_root):
    rows = api.scan_files(spark, pending_root).collect()
    assert len(rows) == 17 and {r["library_id"] for r in rows} == {1}
    parts = {r["path"]: (r["folder"], r["stem"], r["ext"]) for r in rows}
    assert parts["/lib/f2/c."] == ("/lib/f2/", "c", "")
    assert parts["/lib/f3/.a.avi"] == ("/lib/f3/", ".a", "avi")


@pytest.fixture(scope="module")
def selection_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("selection"))
    no_priority = dict(AUDIO_RULE)
    del no_priority["select_priority"]
    cases = {
        # The language outranks the title, and both outrank the sample rate.
        "language": [audio(0, "44100", "deu", "Room"), audio(1, "48000", "fra", "Speaker")],
        "both": [audio(0, "48000", "fra"), audio(1, "44100", "eng", "Speaker 2")],
        "tie": [audio(0, "48000", "deu", "speaker A"), audio(1, "48000", "eng", "Speaker B")],
        "rate": [audio(0, "44100", "deu", "Speaker"), audio(1, "48000", "deu", "Speaker")],
        "nothing": [audio(0, "44100", "fra", "Hall"), audio(1, "96000", "ita")],
        # Without priorities, only the number of matches counts.
        "q_count": [audio(0, "44100", "deu", "Hall"), audio(1, "48000", "fra", "Speaker")],
        # Copy decisions of the video rule; a missing attribute is no obstacle.
        "fits": [video(0)], "other_format": [video(0, "av1", "gray")], "no_format": [video(0, "vp9", None)],
        "other_codec": [video(0, "h264", None)], "no_codec": [video(0, None, None)],
        "empty_rule": [video(0, "h264", "yuv420p")], "absent_rule": [video(0)],
        # Mux plans.
        "muxed": [video(0), audio(1, "48000", "deu", codec="flac")], "lone_video": [video(0)],
        "lone_audio": [audio(0, "48000", "deu")], "ogg": [audio(0, "48000", "deu", codec="opus")],
    }
    libs = [(1, "lectures", "/a", 1, True), (2, "plain", "/q", 2, True), (3, "empty_copy", "/e", 3, True),
            (4, "no_copy", "/n", 4, True), (5, "ogg", "/o", 5, True)]
    empty_copy = dict(VIDEO_RULE, copy_if={})
    no_copy = {k: v for k, v in VIDEO_RULE.items() if k != "copy_if"}
    ogg_rule = {"codec_type": "audio", "copy_if": {"codec_name": "^opus$"}, "temp_file_extension": "ogg"}
    pols = [(1, policy(["mkv"], "mkv", [VIDEO_RULE, AUDIO_RULE])),
            (2, policy(["mkv"], "mkv", [VIDEO_RULE, no_priority])),
            (3, policy(["mkv"], "mkv", [empty_copy])),
            (4, policy(["mkv"], "mkv", [no_copy])),
            (5, policy(["ogg"], "ogg", [ogg_rule]))]
    prefix = {"q_count": "/q", "empty_rule": "/e", "absent_rule": "/n", "ogg": "/o"}
    listing, probes = [], []
    for name, tracks in cases.items():
        path = f"{prefix.get(name, '/a')}/{name}.{'ogg' if name == 'ogg' else 'mkv'}"
        listing.append((path,))
        probes.append((path, probe_doc(*tracks)))
    listing.append(("/a/failed.mkv",))
    probes.append(("/a/failed.mkv", None))
    return write_tables(spark, root, libraries=libs, policies=pols, listing=listing, probes=probes)


def _by_path(df, *cols):
    return {r["path"].rsplit("/", 1)[1].split(".")[0]: tuple(r[c] for c in cols) for r in df.collect()}


def test_select_best_track(spark, selection_root):
    best = _by_path(api.select_best_track(spark, selection_root).where("codec_type = 'audio'"),
                    "stream_index")
    expected = {"language": 0, "both": 1, "tie": 0, "rate": 1, "nothing": 0, "q_count": 1}
    assert {k: best[k][0] for k in expected} == expected


def test_score_tracks(spark, selection_root):
    rows = api.score_tracks(spark, selection_root).where("codec_type = 'audio'").collect()
    scores = {(r["path"].rsplit("/", 1)[1].split(".")[0], r["stream_index"]): list(r["score"]) for r in rows}
    assert scores["language", 0] == [1, 0, 0] and scores["language", 1] == [0, 1, 1]
    assert scores["rate", 0] == [1, 1, 0] and scores["rate", 1] == [1, 1, 1]
    assert scores["q_count", 0] == [1] and scores["q_count", 1] == [2]


def test_decide_copy(spark, selection_root):
    action = _by_path(api.decide_copy(spark, selection_root).where("codec_type = 'video'"), "action")
    copied = {k for k, (a,) in action.items() if a == "copy"}
    assert {"fits", "no_format", "no_codec", "empty_rule"} <= copied
    assert not {"other_format", "other_codec", "absent_rule"} & copied


def test_plan_mux_and_errors(spark, selection_root):
    plan = _by_path(api.plan_transcode_run(spark, selection_root, run_id="R"),
                    "mux_mode", "n_selected", "selected", "is_error")
    assert plan["muxed"] == ("mux", 2, "video:0:copy,audio:1:copy", False)
    assert plan["lone_video"] == ("rename", 1, "video:0:copy", False)
    assert plan["lone_audio"] == ("mux", 1, "audio:0:transcode", False)
    assert plan["ogg"] == ("rename", 1, "audio:0:copy", False)
    assert plan["failed"] == ("none", 0, "", True)
    mux = {r["path"]: list(r["mux_args"]) for r in api.plan_mux(spark, selection_root, run_id="R").collect()}
    assert mux["/a/muxed.mkv"] == ["-hide_banner", "-loglevel", "warning", "-y",
                                   "-i", "/a/.muxed__transcoding(R)__video.mkv",
                                   "-i", "/a/.muxed__transcoding(R)__audio.mka",
                                   "-map", "0", "-map", "1", "-c:v", "copy", "-c:a", "copy", "-c:s", "copy",
                                   "/a/muxed__merged(R).mkv"]


def test_transcode_args(spark, selection_root):
    args = {r["path"]: list(r["args"]) for r in
            api.transcode_args(spark, selection_root, run_id="R").where("codec_type = 'video'").collect()}
    assert args["/a/other_format.mkv"][-7:] == ["-map", "0:0", "-c:v", "libsvtav1", "-preset:v", "6",
                                                "/a/.other_format__transcoding(R)__video.mkv"]
    assert args["/a/fits.mkv"][-5:] == ["-map", "0:0", "-c:v", "copy", "/a/.fits__transcoding(R)__video.mkv"]
    assert args["/a/fits.mkv"][:4] == ["-hide_banner", "-loglevel", "warning", "-y"]


@pytest.fixture(scope="module")
def shapes_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shapes"))
    sizes = [(4000, 300), (4000, 301), (4000, 420), (4000, 421), (4000, 600), (4000, 601),
             (4000, 900), (4000, 901), (4000, 1260), (4000, 1261), (720, 1280), (512, 512)]
    listing, probes = [], []
    for i, (w, h) in enumerate(sizes):
        path = f"/v/s{i}.mkv"
        listing.append((path,))
        probes.append((path, probe_doc(video(0, w=w, h=h))))
    listing.append(("/v/z.mkv",))
    probes.append(("/v/z.mkv", probe_doc(video(0, w=0, h=0), video(1, w=1920, h=1080))))
    return write_tables(spark, root, libraries=[(1, "v", "/v", 1, False)],
                        policies=[(1, policy(["mkv"], "mkv", [VIDEO_RULE]))],
                        listing=listing, probes=probes)


def test_classification(spark, shapes_root):
    got = {r["path"]: (r["shape"], r["resolution"])
           for r in api.sort_by_resolution_run(spark, shapes_root).collect()}
    expect = ["lo_res", "360p", "360p", "480p", "480p", "720p", "720p", "1080p", "1080p", "hi_res"]
    for i, res in enumerate(expect):
        assert got[f"/v/s{i}.mkv"] == ("horizontal", res)
    assert got["/v/s10.mkv"] == ("vertical", "720p")
    assert got["/v/s11.mkv"] == ("square", "512x512")
    assert "/v/z.mkv" not in got
    target = {r["path"]: r["target_path"] for r in api.sort_by_resolution_run(spark, shapes_root).collect()}
    assert target["/v/s11.mkv"] == "/v/.sorted/square/512x512/s11.mkv"


def test_flatten_json(spark, tmp_path):
    deep = "bottom"
    for _ in range(30):
        deep = {"x": deep}
    doc = probe_doc({"index": 0, "codec_type": "video", "n": None, "ok": True, "r": 1.5,
                     "tags": {"a": {"b": {"c": "deep"}}, "far": deep, "list": [1, {"x": 1}], "empty": {}},
                     "tags.title": "dotted"})
    root = write_tables(spark, str(tmp_path), libraries=[(1, "v", "/v", 1, True)],
                        policies=[(1, policy(["mkv"], "mkv", [VIDEO_RULE]))],
                        listing=[("/v/a.mkv",)], probes=[("/v/a.mkv", doc)])
    got = {r["key"]: r["value"] for r in api.flatten_json(spark, root).collect()}
    assert got == {"index": "0", "codec_type": "video", "n": "", "ok": "true", "r": "1.5",
                   "tags.a.b.c": "deep", "tags.title": "dotted",
                   ".".join(["tags.far", *"x" * 30]): "bottom"}


def test_the_later_of_two_equal_dotted_keys_counts(spark, tmp_path):
    tracks = {"last": [{"a": {"b": "nested"}, "a.b": "later"}],
              "first": ["no track", {"a.b": "early", "z": [1], "a": {"b": "nested", "c": "{}"}}],
              "deep": [{"x": {"y.z": 1, "y": {"z": 2}}, "x.y": {"z": 3}, "x.y.z": 4, "a\".b": {"": 5}}],
              "deep_first": [{"x.y.z": 4, "x.y": {"z": 3}, "x": {"y": {"z": 2}, "y.z": 1}}]}
    root = write_tables(spark, str(tmp_path), libraries=[(1, "v", "/v", 1, True)],
                        policies=[(1, policy(["mkv"], "mkv", [VIDEO_RULE]))], listing=[(f"/v/{k}.mkv",) for k in tracks],
                        probes=[(f"/v/{k}.mkv", probe_doc(*t)) for k, t in tracks.items()])
    got = {(r["path"][3:-4], r["key"]): r["value"] for r in api.flatten_json(spark, root).collect()}
    assert got == {("last", "a.b"): "later", ("first", "a.b"): "nested", ("first", "a.c"): "{}",
                   ("deep", "x.y.z"): "4", ("deep", "a\".b."): "5", ("deep_first", "x.y.z"): "1"}


def test_tracks_and_preferences(spark, selection_root):
    """Grouped tracks, the audit of preferences, and the choice that ignores them."""
    groups = {(r["path"], r["codec_type"]): (r["n_tracks"], r["positions"]) for r in api.group_tracks(spark, selection_root).collect()}
    assert groups["/a/both.mkv", "audio"] == (2, [0, 1])
    assert groups["/a/muxed.mkv", "audio"] == (1, [1]) and groups["/a/muxed.mkv", "video"] == (1, [0])
    assert not [k for k in groups if k[0] == "/a/failed.mkv"]
    first = _by_path(api.select_first_track(spark, selection_root).where("codec_type = 'audio'"), "track_pos")
    assert {k: first[k] for k in ("both", "rate", "muxed")} == {"both": (0,), "rate": (0,), "muxed": (1,)}
    audit = {(r["path"], r["track_pos"], r["key"]): (r["pattern"], r["matched"]) for r in api.match_preferences(spark, selection_root).collect()}
    assert audit["/a/language.mkv", 0, "tags.language"] == ("^(deu|eng)$", True)
    assert audit["/a/language.mkv", 0, "tags.title"] == ("(?i)speaker", False)
    assert audit["/a/both.mkv", 0, "tags.title"] == ("(?i)speaker", False)  # the track has no title
    assert audit["/a/both.mkv", 1, "sample_rate"] == ("^48000$", False)
    assert len([k for k in audit if k[0] == "/a/both.mkv"]) == 6


def test_changed_policy(spark, selection_root):
    """Under the fifth policy, a film's only sound track is kept, and its pictures are not."""
    diff = _by_path(api.policy_change_impact(spark, selection_root, library_id=1, policy_id=5),
                    "old_selected", "new_selected", "old_mux_mode", "new_mux_mode", "changed")
    assert diff["muxed"] == ("video:0:copy,audio:1:copy", "audio:1:transcode", "mux", "rename", True)
    assert diff["failed"] == ("", "", "none", "none", False)
    assert "ogg" not in diff  # another library's file


@pytest.fixture(scope="module")
def progress_root(spark, tmp_path_factory):
    """Three libraries, of which one is closed and one has a policy that is not valid."""
    files = ["/lib/a/x.avi", "/lib/a/x.mp4", "/lib/a/y.mp4", "/lib/a/z.mkv", "/lib/a/n.txt",
             "/lib/b/k.avi", "/lib/b/k.mkv", "/lib/b/.done.avi", "/lib/b/done.mkv", "/lib/b/.lost.mp4",
             "/lib/b/.w__transcoding(R)__video.mkv", "/shut/a.avi", "/bad/a.avi", "/bad/.a.avi"]
    published = [(k, "R", path, "publish", None, None, 1, "ok", None, ts(at), ts(at), "w", None, None, ts(at))
                 for k, (path, at) in enumerate([("/lib/a/y.mp4", -5), ("/lib/a/z.mkv", -200), ("/lib/a/x.avi", 3)])]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("progress")),
        libraries=[(1, "films", "/lib", 1, True), (2, "shut", "/shut", 1, False), (3, "bad", "/bad", 2, True), (4, "none", "/n", 9, True)],
        policies=[(1, policy(["avi", "mp4", "mkv"], "mkv", [VIDEO_RULE])), (2, "{}")],
        listing=[(f,) for f in files], results=published)


def test_progress_and_readiness(spark, progress_root):
    folders = {r["folder"]: (r["library_id"], r["n_media"], r["n_pending"], r["n_done"], r["done_share"])
               for r in api.folder_progress(spark, progress_root).collect()}
    assert folders == {"/lib/a/": (1, 4, 4, 0, 0.0), "/lib/b/": (1, 3, 2, 1, 1 / 3)}
    ready = {r["library_id"]: (r["policy_valid"], r["n_current"], r["n_pending"], r["ready"])
             for r in api.library_readiness(spark, progress_root).collect()}
    assert ready == {1: (True, 11, 6, True), 2: (True, 1, 0, False), 3: (False, 2, 0, False), 4: (False, 0, 0, False)}


def test_collisions_orphans_and_repeated_plans(spark, progress_root):
    hits = {r["final_path"]: (r["n_claims"], r["sources"], r["occupied"]) for r in api.target_collisions(spark, progress_root).collect()}
    assert hits == {"/lib/a/x.mkv": (2, ["/lib/a/x.avi", "/lib/a/x.mp4"], False),
                    "/lib/b/k.mkv": (2, ["/lib/b/k.avi", "/lib/b/k.mkv"], hits["/lib/b/k.mkv"][2])}
    orphans = [tuple(r) for r in api.orphan_markers(spark, progress_root).collect()]
    assert orphans == [("/lib/b/.lost.mp4", 1, "/lib/b/lost.mkv")]
    again = [(r["path"], r["run_id"]) for r in api.published_still_pending(spark, progress_root).collect()]
    assert again == [("/lib/a/y.mp4", "R")]


def test_policy_validation(spark, tmp_path):
    good = json.loads(policy(["mkv"], "mkv", [VIDEO_RULE]))
    docs = {
        1: json.dumps(good),
        2: "{not json",
        3: json.dumps({**good, "input": {"extension": []}}),
        4: json.dumps({"input": good["input"], "output": {"stream": good["output"]["stream"]}}),
        5: json.dumps({**good, "output": {"stream": [], "extension": "mkv"}}),
        6: json.dumps({**good, "output": {"stream": [{"codec_type": "video"}], "extension": "mkv"}}),
        7: json.dumps({**good, "output": {"stream": [dict(VIDEO_RULE, copy_if={"codec_name": "^(a"})],
                                          "extension": "mkv"}}),
        8: json.dumps({**good, "output": {"stream": [dict(AUDIO_RULE, select_priority=["a", "a"])],
                                          "extension": "mkv"}}),
        9: '{"input": {"extension": ["mkv"]}, "input": {"extension": ["mp4"]}}',
        10: json.dumps(good) + " more", 11: json.dumps(good) * 2, 12: f"{json.dumps(good)}, {json.dumps(good)}",
    }
    root = write_tables(spark, str(tmp_path), policies=list(docs.items()))
    got = {r["policy_id"]: r["reason"] for r in api.policy_validation(spark, root).collect()}
    assert got == {1: None, 2: "parse", 3: "input.extension", 4: "output.extension",
                   5: "output.stream", 6: "rule", 7: "pattern", 8: "priority", 9: "parse", 10: "parse", 11: "parse", 12: "parse"}


def test_joins_with_policies_are_planned_as_broadcasts(spark, pending_root, selection_root):
    """No large side is dealt out by library or by rule."""
    for df in (api.pending_files(spark, pending_root), api.select_best_track(spark, selection_root)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin [library_id" not in plan and "SortMergeJoin [policy_id" not in plan


def test_catalog_counts_conflicting_rows_of_a_scan_as_versions(spark, tmp_path):
    rows = [(1, ts(1), 1, "/v/a.mkv", "file", 5, ts(0)), (1, ts(1), 1, "/v/a.mkv", "file", 6, ts(0)),
            (1, ts(1), 1, "/v/a.mkv", "file", 6, ts(0)), (2, ts(2), 1, "/v/a.mkv", "file", 7, ts(3)),
            (1, ts(1), 1, "/v/b.mkv", "file", None, ts(0))]
    root = write_tables(spark, str(tmp_path), libraries=[(1, "v", "/v", 1, True)], listing=rows)
    got = {r["path"]: (r["first_scan"], r["last_scan"], r["size_bytes"], r["present"], r["n_versions"])
           for r in api.catalog_upsert(spark, root).collect()}
    assert got == {"/v/a.mkv": (1, 2, 7, True, 3), "/v/b.mkv": (1, 1, None, False, 1)}


def test_match_value_counts_tracks_per_pattern(spark, selection_root):
    """Against a plain search over the same tracks."""
    import re

    tracks = [(r["codec_type"], dict(r["attrs"])) for r in api.explode_tracks(spark, selection_root).collect()]
    rows = api.match_value(spark, selection_root).collect()
    assert {(r["section"], r["key"]) for r in rows} >= {("copy_if", "pix_fmt"), ("select_prefer", "tags.language")}
    kinds = {"tags.title": None, "pix_fmt": "video", "sample_rate": "audio", "tags.language": "audio"}
    for r in rows:
        kind = kinds.get(r["key"]) or ("video" if "slides" in r["pattern"] or "av1" in r["pattern"] else "audio")
        values = [attrs[r["key"]] for codec_type, attrs in tracks if codec_type == kind and r["key"] in attrs]
        assert (r["n_with_key"], r["n_matched"]) == (len(values), sum(bool(re.search(r["pattern"], v)) for v in values))


def test_leftovers_of_names_with_line_breaks(spark, tmp_path):
    name = "/v/two\nlines__merged(x)__merged(R)"
    root = write_tables(spark, str(tmp_path), libraries=[(1, "v", "/v", 1, True)],
                        policies=[(1, policy(["mkv"], "mkv", [VIDEO_RULE]))], listing=[(name + ".mkv",), ("/v/a__merged(R).b.mkv",)])
    assert [(r["path"], r["base_stem"]) for r in api.stale_merged_files(spark, root).collect()] == [
        (name + ".mkv", "two\nlines__merged(x)")]


def test_a_publish_is_not_redone_after_a_later_failure_report(spark, tmp_path):
    def step(k, path, attempt, status):
        return (k, "r1", path, "publish", None, None, attempt, status, None, ts(k), ts(k), "w", None, None, ts(k))
    root = write_tables(spark, str(tmp_path), results=[step(1, "/v/a", 1, "ok"), step(2, "/v/a", 2, "error"), step(3, "/v/b", 1, "error")])
    assert [(r["path"], r["stop_stage"]) for r in api.resume_after_stop(spark, root).collect()] == [("/v/b", "publish")]
