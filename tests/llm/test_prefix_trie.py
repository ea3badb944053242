"""The trie of conversations against one built by brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from reelhouse.llm import prefix_trie as T

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"
COLUMNS = [*T.FIGURES, "ends_sha256"]


def brute_force(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations:
        sequence = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(sequence) + 1):
            members[sequence[:d]].append((conv_id, len(sequence)))

    def below(node):
        return [n for n in members if n[:len(node)] == node]

    def words(node):
        return len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    rows = []
    for node, found in members.items():
        parent = min(i for i, _ in members[node[:-1]]) if node else None
        under = below(node)
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(i) for i in sorted(i for i, size in found if size == len(node)))
        rows.append((min(i for i, _ in found), len(node), parent, len(found),
                     sum(len(n) == len(node) + 1 for n in under), sum(n not in parents for n in under),
                     sum((len(members[n]) - 1) * words(n) for n in under), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=repr)


# Invented chat turns.
TURNS = [("user", "Hello there"), ("user", "What is new?"), ("assistant", "Not much, and you"), (None, None), ("user", "")]


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_random_conversations_in_any_number_of_ranges(spark, parts):
    dice = random.Random(parts)
    rows = [(k, [dice.choice(TURNS[:3]) for _ in range(dice.choice([0, 1, 2, 3, 5]))]) for k in range(150)]
    rows += [(k, [TURNS[0]] * 12) for k in range(200, 260)]  # many copies, over several ranges
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        assert found(T.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_conversations(spark):
    rows = [(5, None), (3, []), (9, TURNS), (9, TURNS), (2, [("", ""), ("user", "")]), (1, [TURNS[3]] * 300)]
    assert found(T.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)
    assert found(T.prefix_trie(spark.createDataFrame([(None, TURNS)], SCHEMA))) == []
    assert found(T.prefix_trie(spark.createDataFrame([], SCHEMA))) == []


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, -1, None, None), (1, 2, "assistant", "z"), (2, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in T.conversations_of(table).collect()}
    assert got == {1: [("user", "a"), ("", ""), ("assistant", "z"), ("user", "c")], 2: [("", "x")]}
