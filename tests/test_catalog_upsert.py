"""The catalog: scans applied one by one, and how much a small one rewrites."""

from __future__ import annotations

import os

from reelhouse.jobs import catalog as J
from tables import ts


def test_small_scan_rewrites_a_small_part(spark, scratch):
    def row(scan, path, size):
        return (scan, ts(scan), 1, path, "file", size, ts())

    rows = [row(1, f"/lib/f{k}/{n}.avi", 1) for k in range(300) for n in range(3)]
    rows += [row(2, "/lib/f7/0.avi", 2), row(2, "/lib/f7/new.avi", 5)]
    listing = spark.createDataFrame(rows, "scan_id long, scanned_at timestamp, library_id int, path string, "
                                          "entry_type string, size_bytes long, mtime timestamp")
    libraries = spark.createDataFrame([(1, "films", "/lib", 1, True)],
                                      "library_id int, name string, root string, policy_id int, enabled boolean")
    first = J.apply_scan(spark, None, listing, libraries, 1, f"{scratch}/v1")
    second = J.apply_scan(spark, first, listing, libraries, 2, f"{scratch}/v2")
    assert len([n for n in os.listdir(f"{scratch}/v2/rows") if n.startswith("bucket=")]) == 1
    for _ in range(2):  # a scan applied again changes nothing
        got = {r["path"]: (r["first_scan"], r["last_scan"], r["size_bytes"], len(r["versions"]))
               for r in J.read_catalog(spark, second).collect()}
        assert len(got) == 901 and got["/lib/f7/0.avi"] == (1, 2, 2, 2) and got["/lib/f7/new.avi"] == (2, 2, 5, 1)
        assert got["/lib/f7/1.avi"] == (1, 1, 1, 1) == got["/lib/f8/0.avi"]
        second = J.apply_scan(spark, second, listing, libraries, 2, f"{scratch}/v3")


def test_a_scan_is_read_once(spark, scratch):
    """Also with rows that repeat, lack a library or a size, or lie below no root."""
    rows = [(1, ts(1), 1, "/lib/a.avi", "file", 1, ts()), (1, ts(1), 1, "/lib/a.avi", "file", 1, ts()),
            (1, ts(1), None, "/lib/b/b.avi", "file", None, ts()), (1, ts(1), None, "/other/c.avi", "file", 3, ts()),
            (1, ts(1), 1, "/lib/b", "dir", None, ts())]
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    schema = ("scan_id long, scanned_at timestamp, library_id int, path string, "
              "entry_type string, size_bytes long, mtime timestamp")
    listing = spark.createDataFrame(rows, schema).mapInPandas(counted, schema)
    libraries = spark.createDataFrame([(1, "films", "/lib", 1, True), (2, "b", "/lib//b/", 1, True)],
                                      "library_id int, name string, root string, policy_id int, enabled boolean")
    version = J.apply_scan(spark, None, listing, libraries, 1, f"{scratch}/v1")
    assert seen.value == len(rows)
    assert {(r["path"], r["library_id"], r["size_bytes"], len(r["versions"])) for r in J.read_catalog(spark, version).collect()} \
        == {("/lib/a.avi", 1, 1, 1), ("/lib/b/b.avi", 2, None, 1), ("/other/c.avi", None, 3, 1)}
