"""Approximate nearest neighbours by cross-polytope hashing.

A table turns all vectors by a pseudo-random rotation, made of sign flips
and fast Hadamard transforms, and files each under the signed axis it lies
nearest to. A query looks under the axes nearest to itself, not just the
first, and ranks what it finds by the exact inner product. Only directions
count in a table, while longer vectors have large products at wide angles
too. Vectors well beyond the usual length thus have tables of their own,
where a query looks under more axes.

Equal vectors are searched and found as one. Buckets are compared in blocks
of bounded size, so a crowded bucket is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stored

BLOCK = 8192
# Three quarters of the vectors are at most of the usual length. Those over 1.1
# times as long are looked for under twice as many axes, those over 1.6 times
# under all.
USUAL, LONG, LONGEST = 0.75, 1.1, 1.6


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Rows turned by three rounds of random signs and a Hadamard transform."""
    n, size = len(vectors), 1 << (vectors.shape[1] - 1).bit_length()
    out = np.zeros((n, size))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(1000 + table).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        out, step = out * flip, 1
        while step < size:
            pairs = out.reshape(n, -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            step *= 2
    return out


def axes(vectors: np.ndarray, table: int, probes: int | None) -> np.ndarray:
    """The nearest signed axes of each row, nearest first; all without ``probes``."""
    turned = rotated(vectors, table)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def filed(vectors: DataFrame, tables: range, probes: int | None) -> DataFrame:
    """``key``, ``low``, ``embedding`` with ``table`` and ``axis``, once for
    each of ``probes`` axes in each table."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                x = matrix(part.column(2))
                for table in tables:
                    found = axes(x, table, probes)
                    row = pa.array(np.repeat(np.arange(len(x)), found.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(row) for c in part.columns), pa.array(np.full(len(row), table, np.int32)),
                         pa.array(found.ravel().astype(np.int32))], names=["key", "low", "embedding", "table", "axis"])

    return vectors.select("key", "low", "embedding").mapInArrow(
        place, "key string, low long, embedding array<float>, table int, axis int")


def in_blocks(rows: DataFrame, sizes: DataFrame, own: str, other: str) -> DataFrame:
    """``rows`` dealt into the blocks of their own side, and copied for each
    block of the other side of their bucket."""
    return (rows.join(sizes, ["table", "axis"])
            .withColumn(own, F.pmod(F.xxhash64("key"), F.col(f"{own}s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
            .select("table", "axis", "row_block", "query_block", "key", "low", "embedding"))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int,
                    searches: list[tuple[Column, range, int | None]]) -> DataFrame:
    """``query``, ``key`` and ``score`` of the ``k`` nearest found vectors.
    ``searches``: which vectors to file in which tables, and the axes to probe there."""
    rows = reduce(DataFrame.unionByName, [filed(vectors.where(part), tables, 1) for part, tables, _ in searches])
    asked = reduce(DataFrame.unionByName, [filed(queries, tables, probes) for _, tables, probes in searches])
    rows, asked = stored(rows, "filed-vectors"), stored(asked, "filed-queries")

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("table", "axis").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = blocks(rows, "row_blocks").join(blocks(asked, "query_blocks"), ["table", "axis"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query": [], "key": [], "low": [], "score": []}
        if left.num_rows and right.num_rows:
            left, right = left.combine_chunks(), right.combine_chunks()
            x, low = matrix(left["embedding"].chunk(0)), left["low"].to_numpy()
            for start in range(0, right.num_rows, 256):
                part = right.slice(start, 256)
                q = matrix(part["embedding"].combine_chunks())
                near = q @ x.T
                limit = np.partition(near, -k, axis=1)[:, -k] if len(x) > k else np.full(len(q), -np.inf)
                row, col = np.nonzero(near >= (limit - 1e-9 * np.abs(limit))[:, None] if len(x) > k else near > -np.inf)
                # Summed row by row, a pair has the same score in every block.
                score = (q[row] * x[col]).sum(axis=1)
                order = np.lexsort((low[col], -score, row))
                row, col, score = row[order], col[order], score[order]
                first = np.searchsorted(row, row)
                keep = np.arange(len(row)) - first < k
                found["query"].append(part["key"].take(pa.array(row[keep])).combine_chunks())
                found["key"].append(left["key"].take(pa.array(col[keep])).combine_chunks())
                found["low"].append(pa.array(low[col[keep]]))
                found["score"].append(pa.array(score[keep]))
        types = {"query": pa.string(), "key": pa.string(), "low": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.chunked_array(parts, types[name]) for name, parts in found.items()})

    names = ["table", "axis", "row_block", "query_block"]
    pairs = (in_blocks(rows, sizes, "row_block", "query_block").groupBy(*names)
             .cogroup(in_blocks(asked, sizes, "query_block", "row_block").groupBy(*names))
             .applyInArrow(compare, "query string, key string, low long, score double"))
    # Several tables may find the same pair, always with the same score.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "low", "key")
    return pairs.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place", "low")


def smallest_ids(members: DataFrame, k: int) -> DataFrame:
    """The ``k`` smallest ids of each ``key``, first within 16 parts of it, so
    that no task sees all copies of a common vector."""
    part = F.pmod(F.xxhash64("vec_id"), F.lit(16))
    for keys in (["key", part], ["key"]):
        order = Window.partitionBy(*keys).orderBy("vec_id")
        members = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")
    return members


def nearest_neighbours(embeddings: DataFrame, is_query, k: int = 20, tables: int = 3, probes: int = 40,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found vectors of each query, by inner product:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores
    are ordered by ``vec_id``. ``is_query`` is a condition on ``vec_id``.

    A vector that is null, empty, zero, or holds a null, NaN or infinity takes
    no part, nor does a row without id; a repeated row counts once, and a
    query never finds its own id. More ``tables`` or ``probes`` (signed axes
    looked up in each, of twice the dimension's next power of two) find more
    of the true neighbours and compare more vectors. Vectors much longer than
    most are looked for more widely.
    """
    vector = F.col(vector_col).cast("array<float>")
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    key = F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(n), "embedding")), 16, "0") for n in (1, 2)])
    rows = stored(rows.withColumn("key", key), "sound-vectors")
    members = rows.select("key", "vec_id").distinct()
    vectors = stored(rows.groupBy("key").agg(F.min("vec_id").alias("low"), F.any_value("embedding").alias("embedding")),
                     "distinct-vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    usual, longest = vectors.agg(F.percentile_approx(length, USUAL, 10_000), F.max(length)).first()
    searches = [(F.lit(True), range(tables), probes)]
    if longest and longest > LONG * usual:
        searches = [(length <= LONG * usual, range(tables), probes),
                    ((length > LONG * usual) & (length <= LONGEST * usual), range(tables, 2 * tables), 2 * probes),
                    (length > LONGEST * usual, range(2 * tables, 2 * tables + 1), None)]
    asked = stored(members.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("key").alias("query")), "queries")
    queries = vectors.join(asked.select(F.col("query").alias("key")).distinct(), "key", "left_semi")
    found = stored(nearest_vectors(queries, vectors, k + 1, searches), "nearest-vectors")
    # Where the probed buckets hold too few vectors, all of them are searched.
    full = found.groupBy(F.col("query").alias("key")).agg(F.count("*").alias("n")).where(F.col("n") > k)
    few = stored(queries.join(full, "key", "left_anti"), "short-of-neighbours")
    if not few.isEmpty():
        rest = nearest_vectors(few, vectors, k + 1, [(F.lit(True), range(1), None)])
        found = found.join(full.select(F.col("key").alias("query")), "query", "left_semi").unionByName(rest)
    # One more than asked for, as a query may find itself.
    spread = found.join(smallest_ids(members, k + 1), "key")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    spread = spread.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(spread, "query").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
