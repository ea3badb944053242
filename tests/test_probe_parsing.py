"""Each probe document is parsed once, whatever is asked of it."""

from __future__ import annotations

import os

import pytest

from reelhouse import api
from reelhouse.plans import probes as PR


@pytest.mark.parametrize("query", ["ingest_probes", "explode_tracks", "latest_probes", "probe_quarantine", "group_tracks"])
def test_one_parse_in_the_plan(spark, data_dir, query):
    plan = getattr(api, query)(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_stored_documents_are_not_parsed(spark):
    """Who only wants the latest document's text does not pay for parsing it."""
    rows = [(1, "/a", 10, 0, '{"streams": []}'), (2, "/a", 20, 1, "broken"), (3, "/b", 10, 0, None)]
    probes = spark.createDataFrame(rows, "probe_id long, path string, probed_at long, exit_code int, probe_json string")
    latest = PR.latest_rows(probes).select("path", "probe_json")
    assert "parseJson" not in latest._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in latest.collect()} == {("/a", "broken"), ("/b", None)}
