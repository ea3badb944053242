"""Token ids of a corpus in searchable, compressed files.

Documents are tokenized in ascending order of their id. Each task writes one
Parquet file, a shard. Its rows are blocks of consecutive documents, and a
block keeps its ids as a wavelet matrix: one plane of bits for each bit of
an id, from the highest, each plane ordered by the planes above it. With a
count of ones before every 512th bit, a block tells the id at any place, how
often an id occurs, and where, without unpacking the rest.

Files are written by Spark, so a lost executor leaves no half-written shard,
and they may lie in any store that Spark reads.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tokens import portions, tokenizer_path, with_starts, worker_token_ids
from reelhouse.session import work_path

BLOCK_TOKENS = 1 << 20
STEP = 512


class WaveletMatrix:
    """A sequence of non-negative integers as ranked bit planes."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length, self.planes = length, planes
        ones = [np.bitwise_count(p.view("<u8")).reshape(-1, STEP // 64).sum(axis=1) for p in planes]
        self.before = [np.concatenate([[0], np.cumsum(x)]).astype(np.int64) for x in ones]
        self.zeros = [length - int(x[-1]) for x in self.before]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        values, planes = np.asarray(values, np.uint32), []
        depth = int(values.max(initial=1)).bit_length()
        values = values.astype(np.uint16) if depth <= 16 else values
        for shift in range(depth - 1, -1, -1):
            ones = (values & (1 << shift)).astype(bool)
            plane = np.zeros(-(-len(ones) // STEP) * STEP // 8, np.uint8)
            plane[:-(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            planes.append(plane)
            values = np.concatenate([np.compress(~ones, values), np.compress(ones, values)])
        return cls(len(values), planes)

    def to_bytes(self) -> bytes:
        return struct.pack("<QB", self.length, len(self.planes)) + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, depth = struct.unpack_from("<QB", data)
        planes = np.frombuffer(data, np.uint8, offset=9).reshape(depth, -1)
        return cls(length, [p.copy() for p in planes])

    def values(self) -> np.ndarray:
        """The whole sequence, by undoing the planes' orders from the lowest."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.length, kind)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            back = np.empty_like(out)
            # Places are a good deal faster here than masks.
            back[np.flatnonzero(~ones)], back[np.flatnonzero(ones)] = out[:zeros], out[zeros:] | kind(1 << shift)
            out = back
        return out.astype(np.uint32)

    def ones_before(self, level: int, places: np.ndarray) -> np.ndarray:
        """Rank: ones of a plane before each place."""
        plane, places = self.planes[level], np.asarray(places, np.int64)
        total = self.before[level][places // STEP].copy()
        words = np.concatenate([plane.view("<u8"), np.zeros(STEP // 64, np.uint64)])
        first = places // STEP * (STEP // 64)
        for k in range(STEP // 64):
            left = np.clip(places - (first + k) * 64, 0, 64)
            mask = np.where(left == 64, ~np.uint64(0), (np.uint64(1) << (left % 64).astype(np.uint64)) - np.uint64(1))
            total += np.bitwise_count(words[first + k] & mask)
        return total

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at some places."""
        places, out = np.asarray(places, np.int64), np.zeros(len(places), np.uint32)
        for level, plane in enumerate(self.planes):
            one = (plane[places // 8] >> (places % 8).astype(np.uint8)) & 1 == 1
            ranks = self.ones_before(level, places)
            places = np.where(one, self.zeros[level] + ranks, places - ranks)
            out = out << np.uint32(1) | one
        return out

    def run(self, value: int) -> tuple[int, int]:
        """Where equal values lie below the lowest plane: all stand together."""
        start, end = 0, self.length
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ranks = self.ones_before(level, np.array([start, end]))
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = (int(x) for x in self.zeros[level] + ranks)
            else:
                start, end = start - int(ranks[0]), end - int(ranks[1])
        return start, end

    def count(self, value: int) -> int:
        start, end = self.run(value)
        return end - start

    def places(self, value: int) -> np.ndarray:
        """Select: every place of a value, ascending."""
        start, end = self.run(value)
        found = np.arange(start, end)
        for level in range(len(self.planes) - 1, -1, -1):
            if not len(found):
                break
            one = value >> (len(self.planes) - 1 - level) & 1
            # The k-th one (or zero) of a plane lies where its rank first exceeds k.
            wanted = found - self.zeros[level] if one else found
            low, high = np.zeros(len(found), np.int64), np.full(len(found), self.length)
            while (low < high).any():
                middle = (low + high) // 2
                ranks = self.ones_before(level, middle + 1)
                enough = (ranks if one else middle + 1 - ranks) > wanted
                low, high = np.where(enough, low, middle + 1), np.where(enough, middle, high)
            found = low
        return np.sort(found)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every text to ``path``, each text closed by ``end_id``.

    Documents with equal ids stand side by side, null ids first. Null and
    empty texts hold the end id alone. An empty table gives no blocks.
    """
    model = tokenizer_path(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, block = worker_token_ids(model, end_id), TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        names: list[int | None] = []
        ends: list[np.ndarray] = []
        held = 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "ends": pa.array([np.concatenate(ends)], pa.list_(pa.int64())),
                "matrix": pa.array([WaveletMatrix.of(np.concatenate(ids)).to_bytes()], pa.binary())})

        for batch in batches:
            for first, texts in portions(batch.column(1)):
                flat, starts, _ = tokens.encode(texts)
                names += batch.column(0).slice(first, len(texts)).to_pylist()
                ids.append(flat)
                ends.append(starts[1:] + held)
                held += len(flat)
                if held >= BLOCK_TOKENS:
                    yield packed()
                    ids, names, ends, held, block = [], [], [], 0, block + 1
        if names:
            yield packed()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, "part int, block int, doc_ids array<long>, ends array<long>, matrix binary")
     .write.option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers)."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, ends, matrix = (c[row] for c in batch.columns)
                data = WaveletMatrix.from_bytes(matrix.as_py()).values().astype("<u4", copy=False)
                ends = ends.values.to_numpy()
                begins = np.concatenate([[0], ends[:-1]])
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(begins + start.as_py()), pa.array(ends - begins),
                     pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(data)])],
                    names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", F.element_at("ends", -1).alias("n"))
    starts = with_starts(sizes, "part", ["block"], "n").select("part", "block", "start")
    return (blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "ends", "matrix")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary"))


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``doc_id`` and ``place`` (within the document) of each occurrence of an
    id; blocks are searched without being unpacked."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, ends, matrix in zip(*batch.columns):
                found, ends = WaveletMatrix.from_bytes(matrix.as_py()).places(token), ends.values.to_numpy()
                row = np.searchsorted(ends, found, side="right")
                yield pa.RecordBatch.from_arrays(
                    [names.values.take(pa.array(row)), pa.array(found - np.concatenate([[0], ends])[row])],
                    names=["doc_id", "place"])

    return (spark.read.parquet(path).select("doc_ids", "ends", "matrix")
            .mapInArrow(search, "doc_id long, place long"))


def token_file_digest(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to token files below the checkpoint root, read them back,
    and return per document ``doc_id``, ``start``, ``n_tokens`` and the
    ``ids_crc32`` of its ids."""
    path = work_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer)
    return (read_documents(docs.sparkSession, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
