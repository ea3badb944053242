"""URL verdicts against plain Python rules and set membership."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.url_filter import BloomCascade, filtered_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def expected(url, bad):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
        path = path.split("?")[0].split("#")[0]
    fit = [r for r in RULES for d, p in [r.split("/", 1)]
           if (host == d or host.endswith("." + d)) and path.startswith("/" + p)]
    rule = max(fit, key=len, default=None)
    return host, path, rule, RULES[rule] if rule else ("block" if "bad" in host else "allow")


def test_verdicts(spark):
    rng = random.Random(4)
    hosts = ["net", "a.example.net", "EXAMPLE.com", "x.example.com", "bad.example.com", "subnet", "y.org", "bad.org", "ÄBad.de", ""]
    urls = [f"{rng.choice(['http', 'HTTPS', 'a b'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/1', '/de/x?u=://y/en/', '/fr/#a', '?q=/de/', '#/', '/de'])}"
            for _ in range(300)] + [None, "", "no scheme/en/", "://", "http://bad.org/" + "x" * 100_000]
    pages = spark.createDataFrame([(k % 290, u) for k, u in enumerate(urls)] + [(None, urls[0])],
                                  "page_id long, url string").selectExpr("*", "1 as key", "2 as host", "3 as listed")
    got = filtered_urls(pages, RULES, F.col("key").contains("bad")).collect()
    want = [(k % 290, *expected(u, {"bad"})) for k, u in enumerate(urls)] + [(None, *expected(urls[0], {"bad"}))]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    joined = filtered_urls(pages, RULES, F.col("key").contains("bad"), max_level_bits=0).collect()
    assert sorted(map(tuple, joined), key=repr) == sorted(want, key=repr)
    assert filtered_urls(pages.limit(0), RULES, F.lit(True)).collect() == []


@pytest.mark.parametrize("step", [1, 7, 10_001])
def test_cascade_is_exact(spark, step):
    """All keys listed, some, or none but the first."""
    keys = spark.range(10_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % step == 0).alias("listed"))
    cascade = BloomCascade(keys)
    assert cascade.complete
    assert keys.where(cascade.listed(F.col("key")) != F.col("listed")).count() == 0
