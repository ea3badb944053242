"""The trie of shared beginnings of conversations.

Conversations that begin alike can share the work done on their common turns.
Each distinct beginning is a node; its figures tell how many conversations
share it and what that saves.

A turn is known by a digest of its role and text, and a conversation by the
row of its digests. Conversations are sorted by these rows and dealt out in
ranges, so those with a common beginning are neighbours. Each task then joins
neighbours with a union-find structure, longest common beginning first: every
merge of two groups makes a branching node, and the turns between two such
nodes form a chain.

A range's first and last conversation may share beginnings with other ranges.
Only these open nodes, a few for each range, are put together afterwards: what
hangs below them is already summed up, and one small task adds the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import small_side, stored

DIGEST = 16
WORD = r"[^\x20\x09-\x0D]+"
FIGURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = ("open boolean, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, words long, ends string, ends_sha256 string")
NAMES = [field.split()[0] for field in NODES.split(", ")]
ARROW = [{"boolean": pa.bool_(), "binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[field.split()[1]]
         for field in NODES.split(", ")]


def conversations_of(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` as an array of (role, text), from one row
    per turn with the columns conv_id, turn, role and text.

    Turns stand in the order of their number, null first; those with equal
    numbers by role and text. A null role or text becomes empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return (turns.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"),
                role.alias("role"), text.alias("text")))).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two rows of digests have in common at their start."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * DIGEST] == b[:middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


class Forest:
    """The trie of one range of sorted conversations.

    ``keys`` holds the distinct rows of digests in ascending order, with the
    ids of the conversations that have each and the words in its turns.
    Groups of neighbours are known by their first member, and each has the
    node that all its members share so far.
    """

    def __init__(self, keys: list[bytes], ids: list[list[int]], words: list[list[int]]):
        self.keys, self.ids, self.words = keys, ids, words
        self.group = list(range(len(keys)))
        self.last = list(range(len(keys)))
        self.depth = [len(k) // DIGEST for k in keys]
        self.members = [len(x) for x in ids]
        self.smallest = [x[0] for x in ids]
        self.ends = list(ids)
        # Of the nodes right below: number, leaves and savings of the finished
        # ones, and the rows of all, which still lack their parent.
        self.below = [(0, 0, 0)] * len(keys)
        self.waiting: list[list[int]] = [[] for _ in keys]
        self.rows: list[list] = []

    def find(self, k: int) -> int:
        while self.group[k] != k:
            self.group[k] = k = self.group[self.group[k]]
        return k

    def is_open(self, k: int) -> bool:
        return k == 0 or self.last[k] == len(self.keys) - 1

    def close(self, k: int, above: int) -> tuple[tuple[int, int, int], list[int]]:
        """Write the nodes of a group from its depth up to ``above``, which
        stays out; returns what the node there takes over from them."""
        is_open, key, n, conv = self.is_open(k), self.keys[k], self.members[k], self.smallest[k]
        (children, leaves, saved), waiting, ends = self.below[k], self.waiting[k], self.ends[k]
        if not is_open:
            leaves = leaves or 1
        for depth in range(self.depth[k], above, -1):
            words = self.words[k][depth - 1] if depth else 0
            name = open_name(key, depth) if is_open else None
            for row in waiting:
                self.rows[row][2] = name
                self.rows[row][5] = None if is_open else conv
            if not is_open:
                saved += (n - 1) * words
            text = ",".join(map(str, ends))
            self.rows.append([is_open, name, None, conv, depth, None, n, children, leaves, saved, words,
                              text if is_open else None,
                              None if is_open else hashlib.sha256(text.encode()).hexdigest()])
            waiting, ends = [len(self.rows) - 1], []
            children, leaves, saved = (0, 0, 0) if is_open else (1, leaves, saved)
        return (children, leaves, saved), waiting

    def merge(self, left: int, right: int, depth: int) -> None:
        """Join two neighbouring groups whose members share ``depth`` turns."""
        below, waiting = self.close(right, depth)
        if self.depth[left] > depth:
            self.below[left], self.waiting[left] = self.close(left, depth)
            self.ends[left], self.depth[left] = [], depth
        self.below[left] = tuple(x + y for x, y in zip(self.below[left], below))
        self.waiting[left].extend(waiting)
        self.group[right], self.last[left] = left, self.last[right]
        self.members[left] += self.members[right]
        self.smallest[left] = min(self.smallest[left], self.smallest[right])

    def grown(self) -> list[list]:
        """All nodes, as rows of ``NODES``."""
        edges = sorted((-shared_turns(a, b), k) for k, (a, b) in enumerate(zip(self.keys, self.keys[1:])))
        for depth, k in edges:
            self.merge(self.find(k), self.find(k + 1), -depth)
        self.close(0, -1)
        return self.rows


def open_name(key: bytes, depth: int) -> bytes:
    """What the node of a beginning is called in every range that has it."""
    return hashlib.blake2b(key[:depth * DIGEST], digest_size=DIGEST).digest()


def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range, from sorted rows of (id, key, words)."""
    keys, ids, words = [], [], []
    for batch in batches:
        for conv_id, key, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if keys and keys[-1] == key:
                ids[-1].append(conv_id)
            else:
                keys.append(key)
                ids.append([conv_id])
                words.append(counts)
    rows = Forest(keys, ids, words).grown() if keys else []
    for first in range(0, len(rows), 20_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows[first:first + 20_000]), ARROW)], names=NAMES)


def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The open nodes of all ranges, one row for each, with what hangs below
    them added up from the deepest to the root."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    nodes = {row["node"]: row for row in rows}
    for row in sorted(rows, key=lambda r: -r["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        if above := nodes.get(row["parent"]):
            row["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    if rows:
        yield pa.RecordBatch.from_pydict(
            {"node": pa.array([r["node"] for r in rows], pa.binary())}
            | {name: pa.array([r.get(name) for r in rows], pa.int64()) for name in FIGURES})


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, joined by commas, from rows sorted by node."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for name, text in zip(*batch.columns):
            if name.as_py() != node:
                if digest:
                    yield done()
                node, digest = name.as_py(), hashlib.sha256(text.as_py().encode())
            else:
                digest.update(b"," + text.as_py().encode())
    if digest:
        yield done()


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row for each distinct beginning of ``conversations``, whose turns
    are an array of (role, text); see ``conversations_of``.

    A beginning's members are the conversations that start with it. Returned
    are ``conv_id``, the smallest member; ``depth``, its number of turns;
    ``parent_conv_id``, the ``conv_id`` of the beginning one turn shorter;
    ``n_convs``, its members; ``n_children``, the beginnings one turn longer;
    ``n_leaves``, the beginnings at or below it that nothing continues;
    ``saved_tokens``, the words in last turns that need not be processed again,
    at and below it; and ``ends_sha256``, of the comma-joined ids of the
    members that end here, ascending.

    A null role or text counts as empty, and null turns as none. Every row is
    a conversation of its own, repeated ones too; those without an id are left
    out. An empty table has no beginnings, not even the empty one. Other columns
    are ignored.
    """
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = F.coalesce(F.col(turns_col), F.array().cast(conversations.schema[turns_col].dataType))

    def digest(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))

    keyed = stored(conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("key"),
        F.transform(turns, lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(WORD))).alias("words")),
        "conversation-keys")
    nodes = stored(keyed.repartitionByRange(parts, "key", "id").sortWithinPartitions("key", "id")
                   .mapInArrow(grow, NODES), "trie-nodes")

    shared = (nodes.where("open").groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in FIGURES[3:]]))
    figures = ", ".join(f"{name} long" for name in FIGURES)
    shared = stored(shared.repartition(1).mapInArrow(put_together, f"node binary, {figures}"), "open-nodes")

    # The ids that end in an open node lie in consecutive ranges, in ascending order.
    ends = (nodes.where("open and ends != ''").select("node", "ends")
            .repartition("node").sortWithinPartitions("node", F.substring_index("ends", ",", 1).cast("long"))
            .mapInArrow(joined_digests, "node binary, ends_sha256 string"))
    open_nodes = (shared.join(ends, "node", "left")
                  .select(*FIGURES, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
    parents = small_side(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    return (nodes.where("not open").join(parents, "parent", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
            .select(*FIGURES, "ends_sha256").unionByName(open_nodes))
