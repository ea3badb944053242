"""Archives: exact round trips, revisits, and the merged order of captures."""

from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import queries, warc


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def by_page(df):
    return {r["page_id"]: r for r in df.collect()}


def test_payloads_come_back_whatever_line_breaks_they_hold(spark):
    # Made-up payloads around the separators of the format.
    breaks = ["\r", "\n", "\r\n", "\r\n\r", "\r\n\r\n", "\r\r\n\r\n", "\n\r\n\r\n\r\n", ""]
    texts = [a + middle + b for a in breaks for b in breaks for middle in ("", "é", "x\r\n\r\nWARC/1.1\r\ny")]
    got = by_page(warc.archived(pages(spark, [(k, f"http://a.example/{k}", t) for k, t in enumerate(texts)]).coalesce(2)))
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        assert (got[k]["payload_bytes"], got[k]["payload_digest"]) == (len(text.encode()), hashlib.sha1(text.encode()).hexdigest())


def test_copies_revisit_the_largest_id(spark):
    long, short = "ä" * 500, "b" * 999
    rows = [(1, "http://a.example", long), (7, None, long), (3, "bad url\r\nX: 1", long), (4, "", short), (5, "x", short),
            (6, "http://b.example", None), (8, "http://[", "c" * 5000), (8, "http://[", "c" * 5000), (None, "u", long)]
    got = warc.archived(pages(spark, rows)).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"], r["payload_bytes"]) for r in got) == [
        (0, "revisit", 7, 1000), (1, "revisit", 7, 1000), (3, "revisit", 7, 1000), (4, "response", None, 999),
        (5, "response", None, 999), (6, "response", None, 0), (7, "response", None, 1000), (8, "response", None, 5000),
        (8, "response", None, 5000)]
    assert warc.archived(pages(spark, [])).count() == 0


def test_whole_table(spark, data_dir):
    got = by_page(queries.archived_pages(spark, f"{data_dir}/sf0.01"))
    raw = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").collect()
    last = {}
    for r in raw:
        last[r["html"]] = max(r["page_id"], last.get(r["html"], -1))
    assert len(got) == len(raw)
    for r in raw:
        payload = (r["html"] or "").encode()
        other = last[r["html"]] if len(payload) >= 1000 and last[r["html"]] != r["page_id"] else None
        assert tuple(got[r["page_id"]])[:5] == (r["page_id"], len(payload), hashlib.sha1(payload).hexdigest(),
                                                "response" if other is None else "revisit", other)


def test_captures_of_a_url_stand_together_oldest_first(spark, scratch):
    dice = random.Random(3)
    # Half of all captures are of one page.
    rows = [(k, dice.choice(["http://www.big.example/", f"https://{dice.choice('abc')}.example/{k % 9}"]), f"v{k}")
            for k in range(600)]
    taken = F.timestamp_seconds(F.lit(1_700_000_000) + F.pmod(F.xxhash64("page_id"), F.lit(10_000_000)))
    warc.write_archives(pages(spark, rows).repartition(7), f"{scratch}/archives", taken)
    index = warc.capture_index(spark, f"{scratch}/archives")
    got = [(r["url_key"], r["captured_at"]) for r in index.collect()]
    assert got == sorted(got) and len(got) == 600 and got[0][0] == "example,a)/0"
    sizes = index.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 4 and max(r["count"] for r in sizes) <= 2 * 600 / len(sizes)
    # The archives are plain WARC files to other programs.
    text = b"".join(gzip.decompress(p.read_bytes()) for p in Path(f"{scratch}/archives").glob("*.gz"))
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.count(b"WARC-Record-ID") == 600


@pytest.mark.parametrize("k", [1, 2, 3, 5, 8, 13])
def test_loser_tree(k):
    dice = random.Random(k)
    runs = [sorted(f"{dice.random()}" for _ in range(dice.choice([0, 1, 9]))) for _ in range(k)]
    assert [runs[r][p] for r, p in warc.merged(runs)] == sorted(sum(runs, []))


def test_url_keys():
    assert warc.url_key("HTTP://WWW.Example.com:80/A?b=1#c") == "com,example)/A?b=1"
    assert warc.url_key("https://m.example.com:8443") == "com,example,m:8443)/"
    assert warc.url_key("no url") == "no%20url"
