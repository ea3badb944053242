"""The pending feed: scans in several files, held until complete, and restarts."""

from __future__ import annotations

from reelhouse.plans.policy import PolicyBook
from reelhouse.streaming import feeds
from tables import policy, ts, write_tables

RULES = [{"codec_type": "video", "temp_file_extension": "mkv"}]


def test_scan_is_held_until_all_its_files_have_landed(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables", libraries=[(1, "films", "/lib", 1, True)],
                        policies=[(1, policy(["avi"], "mkv", RULES))])
    libraries = spark.read.parquet(f"{root}/libraries.parquet")
    book = PolicyBook(spark.read.parquet(f"{root}/policies.parquet"))
    paths = feeds.StreamPaths(f"{scratch}/landing", f"{scratch}/checkpoint", f"{scratch}/output")
    schema = feeds.SCHEMAS["file_listing"]

    def land(scan, *names):
        rows = [(scan, ts(scan), 1, f"/lib/{n}", "file", 1, ts()) for n in names]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(paths.landing)

    def emitted():
        return sorted((r["path"], r["first_scan"]) for r in
                      feeds.pending_feed_stream(spark, paths, libraries, book, files_per_batch=1).collect())

    land(1, "a.avi", "b.avi")
    assert emitted() == []
    land(1, ".b.avi", "c.avi")  # the marker that hides b.avi comes in a later file
    land(2, "b.avi")
    feeds.mark_complete(spark, paths.landing, 1)
    assert emitted() == [("/lib/a.avi", 1), ("/lib/c.avi", 1)]
    land(2, "a.avi", "d.avi")
    feeds.mark_complete(spark, paths.landing, 2)
    want = [("/lib/a.avi", 1), ("/lib/b.avi", 2), ("/lib/c.avi", 1), ("/lib/d.avi", 2)]
    assert emitted() == want and emitted() == want
