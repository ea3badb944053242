"""Small hand-built installations written as Parquet for golden tests."""

from __future__ import annotations

import datetime as dt
import json

from reelhouse.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 9, 14, 2, 0, tzinfo=dt.timezone.utc)


def ts(hours: float = 0.0) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def policy(extensions, out_ext, rules) -> str:
    return json.dumps({"input": {"extension": extensions},
                       "output": {"stream": rules, "extension": out_ext}})


def probe_doc(*tracks) -> str:
    return json.dumps({"streams": list(tracks), "format": {}})


def write_tables(spark, root: str, libraries=(), policies=(), listing=(), probes=(), results=()):
    """Write the five tables below ``root`` with their declared schemas.

    ``listing`` rows may give (path,) or (path, size) for files of the
    single scan 2026091402; full tuples are written as they are.
    """
    lib_rows = [tuple(r) for r in libraries]
    pol_rows = [(pid, f"p{pid}", doc, ts()) for pid, doc in policies]
    lst = []
    for r in listing:
        if len(r) <= 2:
            path, size = r[0], (r[1] if len(r) > 1 else 100)
            lst.append((2026091402, ts(1), None, path, "file", size, ts(-100)))
        else:
            lst.append(tuple(r))
    prb = [(i + 1, path, ts(2 + i / 1000), 0 if doc is not None else 1, doc, None)
           for i, (path, doc) in enumerate(probes)]
    for name, rows in (("libraries", lib_rows), ("policies", pol_rows), ("file_listing", lst),
                       ("probes", prb), ("job_results", [tuple(r) for r in results])):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{root}/{name}.parquet")
    return root
