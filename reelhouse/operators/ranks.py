"""Exact order statistics per group, without putting a group in one task.

A window ordered within ``partitionBy(group)`` sorts each group in a single
task; when one group holds a third of all rows, that task holds a third of
the data. Here the rows are range-partitioned on (group, value) instead, so
a large group spans as many tasks as its size needs. After a sort within
each partition every row gets a consecutive row id, and a small table of
per-(partition, group) counts turns those into global ranks: the row of
rank k in a group lies in the partition where the group's running count
first reaches k. Only that table (partitions x groups rows) and the picked
rows (groups x percentiles) are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialize, small_side


def ranked_partitions(df: DataFrame, keys: list[str], value: str,
                      partitions: int | None = None) -> DataFrame:
    """``keys``, ``value``, ``_part`` and ``_row``: rows sorted by (keys,
    value) across partitions, ``_row`` increasing by one along each
    partition. Stored once, so the row ids stay fixed for every later use and
    a lost executor recomputes from the stored copy."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.select(*keys, value)
               .repartitionByRange(n, *keys, value)
               .sortWithinPartitions(*keys, value)
               .select(*keys, value, F.spark_partition_id().alias("_part"),
                       F.monotonically_increasing_id().alias("_row")))
    return materialize(ordered)


def partition_counts(ordered: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per (partition, group): first row id, rows, sum and max of ``value``,
    and ``_before``, the group's rows in earlier partitions."""
    per_part = (ordered.groupBy("_part", *keys)
                .agg(F.min("_row").alias("_first"), F.count("*").alias("_c"),
                     F.sum(value).alias("_sum"), F.max(value).alias("_max")))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return (per_part
            .withColumn("_before", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
            .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))


def nearest_rank_percentiles(df: DataFrame, keys: list[str], value: str,
                             percents: list[int]) -> tuple[DataFrame, DataFrame]:
    """Exact nearest-rank percentiles of ``value`` per group of ``keys``.

    The p-th percentile is the smallest value with at least p% of the group
    at or below it: the value of rank ceil(n * p / 100). Returns
    ``(percentiles, stats)``: ``percentiles`` has the keys and one column
    ``p<p>`` per percent; ``stats`` has the keys, ``n``, ``total`` (sum of
    ``value``) and ``max``. Null keys form groups of their own.
    """
    ordered = ranked_partitions(df, keys, value)
    counts = partition_counts(ordered, keys, value)
    pct = F.explode(F.array(*[F.lit(int(p)) for p in percents])).alias("_pct")
    rank = F.expr("(_n * _pct + 99) div 100")
    targets = (counts.select("_part", "_first", "_before", "_c", "_n", pct)
               .withColumn("_k", rank)
               .where((F.col("_k") > F.col("_before")) & (F.col("_k") <= F.col("_before") + F.col("_c")))
               .select("_part", (F.col("_first") + F.col("_k") - F.col("_before") - 1).alias("_row"),
                       "_pct"))
    picked = ordered.join(small_side(targets), ["_part", "_row"]).select(*keys, "_pct", value)
    percentiles = (picked.groupBy(*keys).pivot("_pct", [int(p) for p in percents])
                   .agg(F.first(value)))
    percentiles = percentiles.select(*keys, *[F.col(str(int(p))).alias(f"p{int(p)}") for p in percents])
    stats = counts.groupBy(*keys).agg(F.sum("_c").alias("n"), F.sum("_sum").alias("total"),
                                      F.max("_max").alias("max"))
    return percentiles, stats


def with_global_rank(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``rank``: its rows' places, from 0, in one order over the
    whole table. Rows are dealt out by ranges of that order and counted per
    range, so no task holds more than its range. Stored once."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                          .withColumn("_part", F.spark_partition_id())
                          .withColumn("_row", F.monotonically_increasing_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy("_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
              .select("_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (ordered.join(small_side(starts), "_part")
            .withColumn("rank", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift"))
