"""Packing documents into training sequences along a space-filling curve.

A document's words are projected at random to a few dimensions, and the
cell it falls in is numbered along a Hilbert curve, so documents with close
numbers use similar words. Documents are laid end to end in the order of the
curve and cut every ``length`` ids. Sequences thus hold neighbours, and only
the last one of all has room left.

The ids are made once and stored. The order and every document's place come
from a narrow table without them, and the ids then move once, to be cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tokens import portions, tokenizer_path, with_starts, worker_token_ids
from reelhouse.session import stored

DIMENSIONS, BITS = 3, 10


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of cell numbers, each below
    2**bits. Consecutive places are neighbouring cells."""
    x = np.array(cells, np.int64).T.copy()
    n = len(x)
    # Undo the turns and reflections of each level, from the coarsest.
    for level in range(bits - 1, 0, -1):
        q = 1 << level
        for i in range(n):
            high = x[i] & q != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(high, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] ^= swap
    # The corners of a level are visited in Gray code.
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> level & 1
    return key


def tokenized(docs: DataFrame, model: str, end_id: int) -> DataFrame:
    """``doc_id``, its place on the ``curve``, its number of ids ``n``, and its
    ``ids`` in two bytes each where the vocabulary allows."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_token_ids(model, end_id)
        vocabulary = max(tokens.tokenizer.get_vocab_size(), end_id + 1)
        width = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
        # A fixed random direction for each id places texts by the ids they use.
        directions = np.random.default_rng(11).standard_normal((vocabulary, DIMENSIONS)).astype(np.float32)
        for batch in batches:
            for first, texts in portions(batch.column(1)):
                flat, starts, _ = tokens.encode(texts)
                n = np.diff(starts)
                mean = np.add.reduceat(directions[flat], starts[:-1], axis=0) / n[:, None]
                cells = ((np.tanh(4 * mean) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
                offsets = pa.py_buffer((starts * width.itemsize).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(hilbert_keys(cells)), pa.array(n),
                     pa.Array.from_buffers(pa.binary(), len(n), [None, offsets, pa.py_buffer(flat.astype(width))])],
                    names=["doc_id", "curve", "n", "ids"])

    return docs.mapInArrow(encode, "doc_id long, curve long, n long, ids binary")


def packed_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document that lies in one sequence: ``doc_id``,
    ``start`` (the document's ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` (the piece's place in its sequence).

    Each text is closed by ``end_id``; null and empty texts are that id alone.
    Null and repeated ids are kept as they are. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(tokenized(docs, tokenizer_path(tokenizer), end_id)
                  .withColumn("row", F.monotonically_increasing_id()), "token-ids")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = stored(rows.select("row", "curve", "n").repartitionByRange(parts, "curve", "row")
                   .withColumn("part", F.spark_partition_id()), "curve-order")
    places = with_starts(order, "part", ["curve", "row"], "n").select("row", F.col("start").alias("place"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, sizes, places, ids = batch.columns
            n, place = sizes.to_numpy(), places.to_numpy()
            first, last = place // length, (place + n - 1) // length
            row = np.repeat(np.arange(len(n)), last - first + 1)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1),
                                                                    last - first + 1)
            begin = np.maximum(sequence * length, place[row])
            size = np.minimum((sequence + 1) * length, (place + n)[row]) - begin
            # All texts' ids in a row; pieces follow each other without gaps.
            data = b"".join(x.as_py() for x in ids)
            wide = np.frombuffer(data, "<u2" if len(data) == 2 * n.sum() else "<u4").astype("<u4")
            for a in range(0, len(row), 20_000):
                part = slice(a, a + 20_000)
                ends = np.concatenate([[0], np.cumsum(size[part])])
                at = size[:a].sum()
                offsets = pa.py_buffer((ends * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(row[part])), pa.array((begin - place[row])[part]), pa.array(size[part]),
                     pa.Array.from_buffers(pa.binary(), len(ends) - 1,
                                           [None, offsets, pa.py_buffer(wide[at:at + ends[-1]])]),
                     pa.array(n[row][part]), pa.array(sequence[part]), pa.array((begin % length)[part])],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return rows.join(places, "row").select("doc_id", "n", "place", "ids").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_digest(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``packed_pieces`` with ``ids_crc32`` in place of the ids."""
    return packed_pieces(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
