"""Near-duplicate documents by one-permutation MinHash.

Each document becomes the set of its distinct word shingles, hashed to 64
bits. Documents with equal sets are one *node*; everything after that works
on nodes, so a passage copied a million times costs one comparison.

1. One-permutation hashing: a set's hashes are split into bins by their high
   bits and the smallest of each bin is kept. An empty bin takes the value of
   the first filled bin on a random path of its own (optimal densification),
   which keeps the chance of agreement at the Jaccard similarity.
2. Bins are read in bands; nodes that agree on a whole band share a bucket.
3. A bucket proposes a star: one hub against the other members. The hub is
   the member that meets most others over all its buckets, as the original of
   a family of edited copies does. Pairs that cannot be similar enough are
   passed over (see ``alike``); the others are confirmed on the full sets.
4. Stars can miss a link between two members that are both unlike the hub.
   Buckets whose members are not yet in one component therefore go through
   further rounds with more hubs each, chosen at random; a bucket with no more members than
   hubs compares all members of different components. Rounds end when every
   bucket is settled, so no proposed link is lost, and pairs within a group
   that is already connected are never made.

With 42 bands of 6 bins a pair at similarity 0.8 shares no bucket with a
chance of 3 in a million; more similar pairs, less often still.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tokens import release_token_ids
from reelhouse.session import small_side, stored

BANDS, ROWS = 42, 6
BINS = BANDS * ROWS
SIGN_WORDS, PARITY_WORDS = -(-BINS // 64), 16
HUBS_FACTOR = 16

LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
               dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered while there are not too many."""

    LIMIT = 50_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's ``words``-word shingles. ASCII
    letters count in lower case; words end at ASCII white space. A text with
    fewer words is one shingle; a text without words has none."""
    found = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    width = min(words, len(h))
    n = len(h) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = mixed(total * ODD[0] + h[k:k + n])
    return np.unique(total)


def fill_order(bins: int) -> np.ndarray:
    """For each bin, all bins in a random order of its own."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)


def bands_of(hashes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of a sorted, non-empty set of hashes, and its signs: one bit
    of each bin, then for each of some classes of hashes whether the set holds
    an odd number of them."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    filled, first = np.unique(bins.astype(np.int64), return_index=True)
    sketch, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    sketch[filled], full[filled] = hashes[first], True
    empty = np.flatnonzero(~full)
    if len(empty):
        donors = order[empty]
        sketch[empty] = sketch[donors[np.arange(len(empty)), full[donors].argmax(axis=1)]]
    rows = sketch.reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = mixed(key * ODD[1] + rows[:, k])
    bits = np.zeros((SIGN_WORDS + PARITY_WORDS) * 64, np.uint8)
    bits[:BINS] = mixed(sketch + np.arange(BINS, dtype=np.uint64) * ODD[2]) & np.uint64(1)
    classes = (hashes % np.uint64(PARITY_WORDS * 64)).astype(np.int64)
    bits[SIGN_WORDS * 64:] = np.bincount(classes, minlength=PARITY_WORDS * 64) & 1
    return key, np.packbits(bits).view(np.uint64)


def lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: ``_id``, ``text_key``, ``n_shingles``, ``node`` (16-byte digest of the
    set; null without words), ``bands`` and ``signs``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_token_ids()
        known, order, none = WordHashes(), fill_order(BINS), (np.empty(0, np.uint64),) * 2
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, sizes, nodes, bands = batch.slice(start, 500), [], [], []
                for text in part.column(2):
                    hashes = shingle_set(text.as_py(), words, known)
                    sizes.append(len(hashes))
                    nodes.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
                    bands.append(bands_of(hashes, order) if len(hashes) else none)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), *map(lists, zip(*bands))],
                    names=["_id", "text_key", "n_shingles", "node", "bands", "signs"])

    return docs.select("_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sketch, "_id long, text_key long, n_shingles long, node binary, bands array<long>, signs array<long>")


def full_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node`` and ``shingles`` of the wanted nodes. ``nodes`` names one
    document of each (``node``, ``_id``)."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_token_ids()
        known = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [shingle_set(text.as_py(), words, known) for text in part.column(0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), lists(sets)],
                    names=["node", "shingles"])

    # The texts stay where they are as long as the list of nodes is small.
    texts = docs.alias("d").join(small_side(nodes.select("_id")).alias("n"), F.expr("d._id <=> n._id"), "left_semi").select("text")
    found = texts.mapInArrow(expand, "node binary, shingles array<long>")
    # A repeated id brings other texts along: keep wanted nodes, once each.
    return (found.join(nodes.select("node"), "node", "left_semi")
            .groupBy("node").agg(F.any_value("shingles").alias("shingles")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node of an undirected edge list
    (``a``, ``b``); ``root`` is the smallest node of its component.

    Large-star and small-star steps alternate until the edges form stars;
    the number of steps grows with the logarithm of the longest path."""
    def smallest(pairs: DataFrame) -> DataFrame:
        low = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        return pairs.join(low, "a")

    def tally(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    before = None
    while (now := tally(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = smallest(large)
        small = small.select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a != b").distinct(), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def alike(percent: int) -> Column:
    """Whether rows ``h`` and ``m`` (``n``, ``signs``) may have the wanted similarity.

    Sets of similarity p differ in at most (a + b) (1 - p) / (1 + p) hashes,
    and each hash in which they differ changes one parity: this test never
    errs, and tells most for sets of up to some 2,000 shingles. Of the bins'
    bits, half of the share of unlike bins differs, give or take; there is
    room for 4.5 standard deviations.
    """
    def differing(words: range) -> Column:
        return reduce(add, [F.bit_count(F.get("h.signs", k).bitwiseXOR(F.get("m.signs", k))) for k in map(F.lit, words)])

    unlike = (1 - percent / 100) / 2
    near_size = F.least("h.n", "m.n") * 100 >= F.greatest("h.n", "m.n") * percent
    near_parity = (differing(range(SIGN_WORDS, SIGN_WORDS + PARITY_WORDS)) * (100 + percent)
                   <= (F.col("h.n") + F.col("m.n")) * (100 - percent))
    near_bins = differing(range(SIGN_WORDS)) <= BINS * unlike + 4.5 * (BINS * unlike * (1 - unlike)) ** 0.5
    return near_size & near_parity & near_bins


def proposals(members: DataFrame, hubs: int, turn: int, percent: int) -> DataFrame:
    """Pairs to compare (``hub``, ``member``), each once. ``members`` has ``bucket``, ``node``,
    ``n`` (shingles), ``signs``, ``root``, ``met`` (members of all the node's
    buckets) and ``size`` (members of this one). Larger buckets get one hub
    for each of ``hubs`` random classes of members."""
    priority = F.xxhash64("node", F.lit(turn))
    hub = F.struct((-F.col("met") if hubs == 1 else priority).alias("first"), priority.alias("second"),
                   "node", "n", "root", "signs")
    chosen = (members.where(F.col("size") > hubs)
              .groupBy("bucket", F.pmod(F.xxhash64("node", F.lit(-turn)), F.lit(hubs)))
              .agg(F.min(hub).alias("hub")).select("bucket", "hub.node", "hub.n", "hub.root", "hub.signs"))
    if hubs > 1:
        chosen = chosen.unionByName(members.where(F.col("size") <= hubs).select("bucket", "node", "n", "root", "signs"))
    h, m = chosen.alias("h"), members.alias("m")
    return (h.join(m, (F.col("h.bucket") == F.col("m.bucket")) & (F.col("h.root") != F.col("m.root")) & alike(percent))
            .groupBy(F.least("h.node", "m.node").alias("a"), F.greatest("h.node", "m.node").alias("b"))
            .agg(F.any_value("h.node").alias("hub"))
            .select("hub", F.when(F.col("hub") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("member")))


def confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The links (``a``, ``b``) among ``pairs``: those whose full sets have
    the wanted similarity. Only the sets of paired nodes are built.

    Members get their sets first. All pairs of one hub then meet as wide
    rows, which adaptive execution sees and splits where a hub has very many.
    """
    pairs = stored(pairs, "pairs")
    paired = pairs.select(F.explode(F.array("hub", "member")).alias("node"))
    named = stored(nodes.select("node", "_id").join(paired, "node", "left_semi"), "paired-nodes")
    sets = stored(full_sets(docs, named, words), "shingle-sets")
    of_members = sets.select(F.col("node").alias("member"), F.col("shingles").alias("sm")).join(small_side(pairs), "member")
    of_hubs = (sets.join(pairs.select(F.col("hub").alias("node")), "node", "left_semi")
               .select(F.col("node").alias("hub"), F.col("shingles").alias("sh")))
    shared = F.size(F.array_intersect("sh", "sm"))
    return (of_members.join(of_hubs, "hub")
            .where(shared * 100 >= (F.size("sh") + F.size("sm") - shared) * percent)
            .select(F.col("hub").alias("a"), F.col("member").alias("b")))


def grouped(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Per document: ``_id``, ``text_key``, ``n_shingles`` and ``root``, the
    same for all documents that links connect; null without words."""
    docs = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(sketches(docs, words), "sketches")
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.min("_id").alias("_id"), F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands"),
                  F.any_value("signs").alias("signs")))
    nodes = stored(nodes, "nodes")
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    places = banded.join(shared, "bucket").groupBy("node").agg(
        F.sum("size").alias("met"), F.collect_list(F.struct("bucket", "size")).alias("places"))
    nodes = stored(nodes.drop("bands").join(places, "node"), "nodes-in-buckets")

    links, roots, hubs, turn = None, None, 1, 1
    members = nodes.select("node", "n", "signs", "met", F.col("node").alias("root"), F.inline("places"))
    while not members.isEmpty():
        found = stored(confirmed(proposals(members, hubs, turn, percent), docs, nodes, words, percent), "confirmed")
        if not found.isEmpty():
            roots = stored(components(found if links is None else links.unionByName(found)), "roots")
            links = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
            members = (members.drop("root").join(roots, "node", "left")
                       .withColumn("root", F.coalesce("root", "node")))
        if hubs > 1:
            members = members.where(F.col("size") > hubs)
        open_buckets = (members.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
                        .where("lo != hi").select("bucket"))
        members = stored(members.join(open_buckets, "bucket", "left_semi"), "open-buckets")
        hubs, turn = hubs * HUBS_FACTOR, turn + 1

    rows = rows.select("_id", "text_key", "n_shingles", "node")
    if roots is None:
        return rows.withColumnRenamed("node", "root")
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).drop("node")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links of at least ``percent`` % Jaccard
    similarity) and ``kept`` (it holds that id itself).

    Null or empty texts have no shingles and are linked with nothing. Null
    ids count as larger than all others and a document whose component has
    none but null ids is kept. Rows that repeat an id all get an answer.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = grouped(docs, id_col, text_col, words, percent)
    least = rows.where("root is not null").groupBy("root").agg(F.min("_id").alias("component_id"))
    component = F.when(F.col("root").isNull(), F.col("_id")).otherwise(F.col("component_id"))
    return (rows.join(least, "root", "left")
            .select(F.col("_id").alias("doc_id"), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one
    with the smallest id. Documents without words all stay; of the others, rows
    that repeat both id and text become one."""
    rows = grouped(docs, id_col, text_col, words, percent)
    first = F.min(F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "text_key")).alias("first")
    wanted = rows.where("root is not null").groupBy("root").agg(first).select("first._id", "first.text_key")
    wanted = wanted.unionByName(rows.where("root is null").select("_id", "text_key"))

    # Without nulls in its keys, the join leaves equal rows in one partition, so texts are shuffled once.
    def keys(number: Column, text_key: Column) -> list[Column]:
        return [text_key.alias("key"), F.coalesce(number, F.lit(0)).alias("number"), number.isNull().alias("unnamed")]

    text = F.col(text_col).cast("string")
    worded = F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.where(worded).select(F.struct("*").alias("doc"), *keys(F.col(id_col).cast("long"), F.xxhash64(text)))
    wanted = wanted.select(*keys(F.col("_id"), F.col("text_key")))
    return (keyed.join(wanted, ["key", "number", "unnamed"], "left_semi").dropDuplicates(["key", "number", "unnamed"])
            .select("doc.*").unionByName(docs.where(~worded)))
