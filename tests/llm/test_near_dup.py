"""Near duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from reelhouse.llm.near_dup import near_duplicates, one_of_each


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = max(1, len(found) - words + 1) if found else 0
    return frozenset(tuple(found[i:i + words]) for i in range(n))


def expected(rows, words, percent):
    """(doc_id, set size, smallest id reachable, kept) by comparing every pair."""
    sets = [shingles(t, words) for _, t in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[top(i)] = top(j)
    out = []
    for i, (doc, _) in enumerate(rows):
        ids = [r[0] for k, r in enumerate(rows) if top(k) == top(i) and r[0] is not None]
        low = min(ids, default=None)
        out.append((doc, len(sets[i]), low, doc == low))
    return sorted(out, key=repr)


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("words", [4, 5])
def test_equals_brute_force(documents, words):
    """Families of copies with ever more edits, so that similarities lie on both sides of the limit."""
    rng = random.Random(words)
    rows = []
    for family in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 30, 120]))]
        for k in range(rng.choice([1, 4, 25])):
            base = edited(rng, base, 1) if k % 2 else base
            rows.append((len(rows) * 7 % 1009, " ".join(edited(rng, base, k % 4))))
    rng.shuffle(rows)
    assert got(near_duplicates(documents(rows), words=words)) == expected(rows, words, 80)


def test_odd_rows(documents):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one two"), (6, "ONE two"), (7, "one  TWO "),
            (9, long), (8, long + " more"), (8, long + " more"), (8, "another text under the same id"),
            (None, "no id and no twin here"), (None, "ÄPFEL one two three four"), (12, "Äpfel one two three four")]
    assert [r for r in got(near_duplicates(documents(rows))) if r[0] is not None] == [
        r for r in expected(rows, 5, 80) if r[0] is not None]
    assert len(got(near_duplicates(documents(rows)))) == len(rows)


def test_empty_table_and_clashing_columns(documents):
    assert got(near_duplicates(documents([]))) == []
    docs = documents([(1, "a b c"), (2, "a b c")]).selectExpr(
        "*", "1 as node", "2 as bucket", "3 as root", "4 as _id", "5 as component_id")
    assert got(near_duplicates(docs)) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_one_document_of_each_group_stays(documents):
    rows = [(5, "a b c d e"), (3, "A b c d e"), (3, "A b c d e"), (None, "a b c d e"), (7, "other words"), (8, None), (9, ""),
            (3, "same id, other text"), (None, "only without an id")]
    kept = sorted(((r.doc_id, r.text) for r in one_of_each(documents(rows)).collect()), key=repr)
    assert kept == sorted([(3, "A b c d e"), (7, "other words"), (8, None), (9, ""), (3, "same id, other text"),
                           (None, "only without an id")], key=repr)
