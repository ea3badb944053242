"""Web archives: WARC files of pages, and one index of all their captures.

Pages become WARC/1.1 records. A record ends in two line breaks, so Spark's
text writer, told to put these between rows, writes whole archives: packed
with gzip, into any store, and without half-written files when an executor is
lost. A payload that several pages have is kept once, as a response; the
others become revisits, which hold its digest and length only.

The index is made from the archives alone. Each task reads its archives from
start to end and gives runs of captures, sorted by URL key and time. An
external merge puts the runs in one order: regular samples of them fix the
borders of ranges, each run is cut there, and each range's cuts are merged
through a loser tree. So the captures of a URL stand together, oldest first,
however many archives they came from.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import small_side, stored, work_path

# Two line breaks end a record, and also the head of a record.
END = "\r\n\r\n"
LEAST_SHARED_BYTES = 1000
RUN_CAPTURES = 100_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("place string, url_key string, captured_at string, page_id long, record_type string, payload_bytes long, "
           "payload_digest string, refers_to long, archive string")
KINDS = {"string": pa.string(), "long": pa.int64()}
FIELDS = [tuple(field.split()) for field in CAPTURE.split(", ")]


# ---------------------------------------------------------------------------
# Writing


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> None:
    """Write a record for each page to archives below ``path``.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id is the response and the others revisit it; pages that share that
    id too are all responses. A page without an id revisits one with an id. A
    null payload is empty. A page without a URL is known by its record's name.
    Control characters and spaces in a URL become ``%20``. ``captured_at`` is
    the time of capture; by default, that of writing.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
        F.date_format(F.coalesce(captured_at if captured_at is not None else F.current_timestamp(), F.current_timestamp()),
                      "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
        F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    shared = stored(rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest")
                    .agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
                    .drop("n"), "shared-payloads")
    rows = rows.join(small_side(shared), "digest", "left")
    revisit = F.col("original").isNotNull() & (F.col("id").isNull() | (F.col("id") < F.col("original")))

    def name(c: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))

    def header(field: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{field}: "), F.lit(value) if isinstance(value, str) else value)

    http = F.concat_ws("\r\n", F.lit("HTTP/1.1 200 OK"), header("Content-Type", "text/html; charset=utf-8"),
                       header("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    # Fields that are null stay out.
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<"), name("id"), F.lit(">"))), header("WARC-Date", F.col("time")),
        header("WARC-Target-URI", F.regexp_replace(F.coalesce("url", name("id")), r"[\x00-\x20\x7F]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, header("WARC-Profile", REVISIT)),
        F.when(revisit, header("WARC-Refers-To", F.concat(F.lit("<"), name("original"), F.lit(">")))),
        header("Content-Type", "application/http;msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string")))
    (rows.select(F.concat(head, F.lit(END), block).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


# ---------------------------------------------------------------------------
# Reading


def records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """Archive, head and block of each record, from the archives' text as it
    lies between double line breaks. A record's length says how many pieces
    belong to it, so a block may hold double line breaks itself."""
    archive, head, held, missing = None, None, [], 0
    for name, piece in pieces:
        if name != archive:
            archive, head = name, None
        if head is None:
            # What a block's own last line break left over may stand before a head.
            text = piece.lstrip(b"\r\n")
            if not text.startswith(b"WARC/"):
                continue
            head = fields(text)
            held, missing = [], int(head["content-length"])
            if missing:
                continue
            yield archive, head, b""
            head = None
            continue
        held.append(piece)
        missing -= len(piece)
        if missing > 0:
            held.append(END.encode())
            missing -= len(END)
        if missing <= 0:
            # A block that ends in line breaks may end inside a separator.
            block = b"".join(held)
            yield archive, head, block[:len(block) + missing]
            head = None


def fields(head: bytes) -> dict[str, str]:
    """The fields of a record's or a message's head, by their lower-case names."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def url_key(url: str) -> str:
    """A URL with its host's names turned round, so that a domain's pages stand
    together: ``http://www.example.com/a?b#c`` becomes ``com,example)/a?b``."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        host = None
    if not host:
        return quote(url, safe="%/:?&=;,+@!*()~")
    names = ",".join(reversed(re.sub(r"^www\d*\.", "", host).split(".")))
    usual = {"http": 80, "https": 443}.get(parts.scheme.lower())
    key = names + (f":{port}" if port and port != usual else "") + ")" + (parts.path or "/")
    return quote(key + (f"?{parts.query}" if parts.query else ""), safe="%/:?&=;,+@!*()~")


def page_number(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix("urn:page:")
    return int(number) if number else None


def capture(archive: str, number: int, head: dict[str, str], block: bytes) -> tuple:
    """The index entry of a record, in the order of ``CAPTURE``. The digest and
    length of a response are those of the payload as read."""
    http, _, payload = block.partition(END.encode())
    revisit = head["warc-type"] == "revisit"
    key, time = url_key(head["warc-target-uri"]), head["warc-date"]
    return (f"{key} {time} {archive} {number:012d}", key, time, page_number(head["warc-record-id"]), head["warc-type"],
            int(fields(http)["content-length"]) if revisit else len(payload),
            head["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
            page_number(head.get("warc-refers-to")), archive)


def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures of a task's archives in sorted runs, each row with its ``run``."""
    pieces = ((name.as_py(), text.as_py()) for batch in batches for name, text in zip(*batch.columns))
    found, archive, number, run = [], None, 0, 0

    def row(captures: list[tuple]) -> pa.RecordBatch:
        captures.sort()
        columns = [pa.array(values, KINDS[kind]) for values, (_, kind) in zip(zip(*captures), FIELDS)]
        first = f"{captures[0][-1]} {run}"
        return pa.RecordBatch.from_arrays([pa.array([first] * len(captures)), *columns], names=["run", *(n for n, _ in FIELDS)])

    for name, head, block in records(pieces):
        number = number + 1 if name == archive else 0
        archive = name
        found.append(capture(name, number, head, block))
        if len(found) == RUN_CAPTURES:
            yield row(found)
            found, run = [], run + 1
    if found:
        yield row(found)


# ---------------------------------------------------------------------------
# Merging


def merged(runs: list[list[str]]) -> Iterator[tuple[int, int]]:
    """Run and place of each of the runs' keys, in ascending order. Each run is
    sorted.

    A loser tree: every inner node keeps the run that lost the match played
    there, so the next key is found by replaying the matches on one path.
    """
    k, last = len(runs), "\U0010FFFF"  # above every key
    keys = [run[0] if run else last for run in runs]
    places, tree = [0] * k, [-1] * k

    def replay(winner: int) -> int:
        node = (winner + k) // 2
        while node:
            other = tree[node]
            # While the tree is built, the first to come to a node waits there.
            if other < 0:
                tree[node] = winner
                return -1
            if keys[other] < keys[winner]:
                tree[node], winner = winner, other
            node //= 2
        return winner

    winner = max(replay(run) for run in range(k))
    for _ in range(sum(map(len, runs))):
        yield winner, places[winner]
        places[winner] += 1
        keys[winner] = runs[winner][places[winner]] if places[winner] < len(runs[winner]) else last
        winner = replay(winner)


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures in one order, by URL key, time and place in the archives.
    The partitions of the result follow each other in that order.

    ``runs`` is a stored table of sorted runs. Only the borders of the ranges
    pass through the driver; regular samples keep each range below twice the
    average, also where one URL has most of the captures.
    """
    spark = runs.sparkSession
    n = runs.count()
    ranges = max(1, min(n, max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // (4 * RUN_CAPTURES))))
    step = max(1, n // (ranges * 50))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0)[(step // 2 - seen) % step::step]], names=["place"])
            seen += batch.num_rows

    samples = sorted(r["place"] for r in runs.select("place").mapInArrow(sample, "place string").collect())
    borders = [samples[len(samples) * k // ranges] for k in range(1, ranges)] if samples else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each range that a stretch of a run has captures in."""
        for batch in batches:
            names = batch.column(0).to_pylist()
            starts = [k for k in range(len(names)) if not k or names[k] != names[k - 1]]
            for start, end in zip(starts, [*starts[1:], len(names)]):
                places = batch.column(1).slice(start, end - start).to_pylist()
                cuts = [0, *(bisect_left(places, border) for border in borders), len(places)]
                used = [k for k in range(ranges) if cuts[k] < cuts[k + 1]]
                values = pa.StructArray.from_arrays(batch.slice(start, end - start).columns[1:], [n for n, _ in FIELDS])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()),
                     pa.ListArray.from_arrays(pa.array([*(cuts[k] for k in used), len(places)], pa.int32()), values)],
                    names=["range", "captures"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [block.values for batch in batches for block in batch.column(1)]
        if not blocks:
            return
        starts = np.cumsum([0, *map(len, blocks)])
        order = np.fromiter((starts[run] + place for run, place in merged([b.field("place").to_pylist() for b in blocks])),
                            np.int64, starts[-1])
        whole = pa.concat_arrays(blocks).take(pa.array(order))
        for first in range(0, len(whole), 20_000):
            yield pa.RecordBatch.from_struct_array(whole.slice(first, 20_000))

    return (runs.select("run", *(name for name, _ in FIELDS))
            .mapInArrow(cut, f"range int, captures array<struct<{CAPTURE.replace(' ', ':').replace(',:', ',')}>>")
            .repartitionById(ranges, "range").mapInArrow(merge, CAPTURE))


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in the archives below ``path``, in the order of URL key and
    time: ``url_key``, ``captured_at``, ``page_id``, ``record_type``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload, also for
    revisits), ``refers_to`` and ``archive``."""
    pieces = (spark.read.option("lineSep", END).text(path)
              .select(F.col("_metadata.file_name").alias("archive"), F.col("value").cast("binary")))
    runs = stored(pieces.mapInArrow(sorted_runs, f"run string, {CAPTURE}"), "capture-runs")
    return merge_runs(runs).drop("place")


def archived(pages: DataFrame, captured_at: Column | None = None) -> DataFrame:
    """Write ``pages`` to archives below the checkpoint root and return the
    index of their captures; see ``write_archives`` and ``capture_index``. An
    empty table gives no captures."""
    path = work_path(pages.sparkSession, "archives")
    write_archives(pages, path, captured_at)
    return capture_index(pages.sparkSession, path)
