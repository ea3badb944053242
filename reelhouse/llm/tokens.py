"""Token ids of many texts, and running positions over distributed rows."""

from __future__ import annotations

import os
import sys
from itertools import chain
from types import ModuleType

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"

def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TokenIds(dict):
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer never joins white space to what stands before it, so a
    text may be cut before any space or line break and encoded piece by piece,
    except inside a longer run of white space; texts where a cut would fall
    there are encoded whole.
    So are texts that hold one of the vocabulary's added tokens, such as
    ``<|endoftext|>``, which the tokenizer takes out before it looks for words.
    The dict maps a word, as it follows a space or with the line break that it
    follows, to its number. Of more than ``LIMIT`` words, only those that were
    used again stay.
    """

    LIMIT = 1_000_000
    # New words are encoded in lines of so many, which costs half as much as one by one.
    LINE = 200

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level vocabularies write a space and a line break as these letters.
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[number for token, number in vocabulary.items() if token.startswith(("\u0120", "\u010A"))]] = True
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.heads: dict[str, int] = {}
        self.new: list[str] = []
        # Number 0 stands for the end of a text.
        self.ids, self.first, self.size = np.array([self.end_id], np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64)
        self.opens, self.closes, self.uses = np.zeros(1, bool), np.zeros(1, bool), np.zeros(1, np.int64)

    def thin_out(self) -> None:
        """Forget the words that were used once; all, if that is too few."""
        words = [(word, k) for word, k in self.items() if self.uses[k] > 1]
        if len(words) > self.LIMIT // 2:
            return self.forget()
        old = np.array([0, *(k for _, k in words)], np.int64)
        ids, first, size, opens, closes = self.ids, self.first[old], self.size[old], self.opens[old], self.closes[old]
        self.forget()
        ends = np.cumsum(size)
        self.update((word, k) for k, (word, _) in enumerate(words, 1))
        self.ids = ids[np.repeat(first - (ends - size), size) + np.arange(ends[-1])]
        self.first, self.size, self.opens, self.closes = ends - size, size, opens, closes
        self.uses = np.zeros(len(old), np.int64)

    def number(self, piece: str) -> int:
        self.new.append(piece)
        return len(self.size) + len(self.new) - 1

    def __missing__(self, word: str) -> int:
        value = self[word] = self.number(word if word[:1] == "\n" else " " + word)
        return value

    def head(self, word: str) -> int:
        """The number of a word that begins a text."""
        if word not in self.heads:
            self.heads[word] = self.number(word)
        return self.heads[word]

    def encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some pieces in a row, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, size.sum()), size

    def learn(self) -> None:
        """Encode the new pieces; ``opens`` and ``closes`` mark those with
        white space next to the cuts before and after them."""
        new, n = self.new, len(self.new)
        # A word after white space, and with no other, begins at the one id with a space or line break.
        word = np.fromiter((x[:1] in (" ", "\n") and x[1:].split() == [x[1:]] for x in new), bool, n)
        words, others = np.flatnonzero(word), np.flatnonzero(~word)
        opens, closes = np.zeros(n, bool), np.zeros(n, bool)
        opens[others] = [not new[k][1:2].strip() for k in others]
        closes[others] = [not new[k][-1:].strip() for k in others]
        lines = ["".join([new[k] for k in words[a:a + self.LINE]]) for a in range(0, len(words), self.LINE)]
        word_ids, _ = self.encoded(lines)
        starts = np.flatnonzero(self.spaced[word_ids])
        other_ids, other_size = self.encoded([new[k] for k in others])
        size, first = np.empty(n, np.int64), np.empty(n, np.int64)
        size[words], first[words] = np.diff(np.append(starts, len(word_ids))), starts
        size[others], first[others] = other_size, len(word_ids) + np.cumsum(other_size) - other_size
        self.ids, self.first, self.size, self.opens, self.closes, self.uses, self.new = (
            np.concatenate([self.ids, word_ids, other_ids]), np.concatenate([self.first, len(self.ids) + first]),
            np.concatenate([self.size, size]), np.concatenate([self.opens, opens]),
            np.concatenate([self.closes, closes]), np.concatenate([self.uses, np.zeros(n, np.int64)]), [])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, each text closed by the end id; where each text
        begins (one more entry than texts); and the number of the words."""
        if len(self) > self.LIMIT:
            self.thin_out()
        rows = []
        for text in texts:
            if text and any(token in text for token in self.added):
                rows.append(np.array([self.number(text), 0]))
                continue
            head, *rest = (text or "").replace("\n", " \n").split(" ")
            row = np.empty(len(rest) + 2, np.int64)
            row[0], row[-1] = self.head(head), 0
            row[1:-1] = np.fromiter(map(self.__getitem__, rest), np.int64, len(rest))
            rows.append(row)
        if self.new:
            self.learn()
        words = np.concatenate([np.empty(0, np.int64), *rows])
        inside = np.flatnonzero(self.closes[words[:-1]] & self.opens[words[1:]])
        if len(inside):
            for k in np.unique(np.searchsorted(np.cumsum([len(r) for r in rows]), inside, side="right")):
                rows[k] = np.array([self.number(texts[k]), 0])
            self.learn()
            words = np.concatenate(rows)
        self.uses += np.bincount(words, minlength=len(self.uses))
        size = self.size[words]
        ends = np.concatenate([[0], np.cumsum(size)])
        flat = self.ids[np.repeat(self.first[words] - ends[:-1], size) + np.arange(ends[-1])]
        return flat, ends[np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)], words


def worker_token_ids(path: str, end_id: int) -> TokenIds:
    """This Python worker's encoder, with the words it learnt in earlier tasks.

    Spark sends the code anew with every task, so what shall last from one to
    the next is kept in a module of its own."""
    kept = sys.modules.setdefault("_kept_token_ids", ModuleType("_kept_token_ids")).__dict__
    if kept.get("key") != (path, end_id):
        kept.update(key=(path, end_id), encoder=TokenIds(path, end_id))
    return kept["encoder"]


def release_token_ids() -> None:
    """Forget this Python worker's encoder and its words. Spark hands workers on
    from job to job, so other work that needs much memory calls this first."""
    if "_kept_token_ids" in sys.modules:
        sys.modules["_kept_token_ids"].__dict__.clear()


def portions(texts, most_chars: int = 2_000_000):
    """Consecutive (first row, texts) portions with a bounded total length,
    but for a single longer text."""
    start, held, chars = 0, [], 0
    for k, text in enumerate(texts):
        value = text.as_py()
        if held and chars + len(value or "") > most_chars:
            yield start, held
            start, held, chars = k, [], 0
        held.append(value)
        chars += len(value or "")
    if held:
        yield start, held


def with_starts(rows: DataFrame, part: str, order: list[str], size: str) -> DataFrame:
    """``rows`` with ``start``: the total of ``size`` over all rows before, in
    the order of ``part`` and then ``order``. Only one row per part, not the
    rows, meets in a single task."""
    whole = rows.groupBy(part).agg(F.sum(size).alias("_sum"))
    before: Column = F.sum("_sum").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    parts = whole.select(part, F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.sum(size).over(Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("start", F.coalesce(inside, F.lit(0))).join(parts, part)
            .withColumn("start", F.col("start") + F.col("_before")).drop("_before"))
