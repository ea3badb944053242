"""Incremental catalog maintenance: upsert scans into a stored catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from reelhouse.plans import catalog as C
from reelhouse.session import stored, work_path


def scan_ids(listing: DataFrame) -> list:
    """The distinct scan ids in ascending order (one value per scan)."""
    return [r[0] for r in listing.select("scan_id").distinct().orderBy("scan_id").collect()]


# The catalog lies in so many parts, told apart by the files' folders.
BUCKETS = 256
# Where each bucket of a version lies.
PARTS = "bucket int, part string"


def bucket_of(path) -> Column:
    """The part of the catalog that holds a path; a folder's files share it."""
    return F.pmod(F.xxhash64(F.regexp_extract(path, "(?s)^(.*)/", 1)), F.lit(BUCKETS)).cast("int")


def read_catalog(spark: SparkSession, version: str) -> DataFrame:
    """All rows of one version of the catalog."""
    parts = [r["part"] for r in spark.read.schema(PARTS).parquet(f"{version}/parts").select("part").distinct().collect()]
    return spark.read.parquet(*parts).select(*C.CATALOG_COLUMNS)


def apply_scan(spark: SparkSession, version: str | None, listing: DataFrame,
               libraries: DataFrame, scan_id, out_dir: str) -> str:
    """Upsert one scan into a version of the catalog (none for an empty one)
    and write the new version to ``out_dir``.

    Only the buckets that the scan has files in are read and written. The list
    ``parts`` of a version says where each bucket lies, if need be in the
    folders of older versions, so these have to stay. Nothing written before is
    changed, so a scan that was cut off can simply be applied again.
    """
    # Kept on disk, as each use would else read and sort the scan anew.
    paths = C.scan_paths(listing.where(F.col("scan_id") == F.lit(scan_id))).persist(StorageLevel.DISK_ONLY)
    try:
        batch = stored(C.scan_batch(paths, libraries), "scan-batch")
        touched = {r["bucket"] for r in paths.select(bucket_of("path").alias("bucket")).distinct().collect()}
    finally:
        paths.unpersist()
    old = [] if version is None else spark.read.schema(PARTS).parquet(f"{version}/parts").collect()
    replaced = [r["part"] for r in old if r["bucket"] in touched]
    current = spark.read.schema(batch.schema).parquet(*replaced) if replaced else None
    # A bucket becomes one file, or several of even size if it is large.
    (C.upsert_catalog(current, batch).withColumn("bucket", bucket_of("path"))
     .hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{out_dir}/rows"))
    parts = [(r["bucket"], r["part"]) for r in old if r["bucket"] not in touched]
    parts += [(b, f"{out_dir}/rows/bucket={b}") for b in sorted(touched)]
    spark.createDataFrame(parts, PARTS).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/parts")
    return out_dir


def build_catalog(spark: SparkSession, tables, base_dir: str | None = None) -> DataFrame:
    """Apply every scan in scan order and return the finished catalog.

    Versions are written below ``base_dir`` (default: a fresh folder under
    the checkpoint root). Reading each version back cuts the lineage, so a
    lost executor recomputes one step, never the whole history.
    """
    base = base_dir or work_path(spark, "catalog")
    ids = scan_ids(tables.listing)
    current = None
    for i, sid in enumerate(ids):
        current = apply_scan(spark, current, tables.listing, tables.libraries, sid,
                             f"{base}/v{i:05d}")
    if current is None:
        raise ValueError("the listing holds no scans")
    return C.finish_catalog(read_catalog(spark, current), ids[-1])


def write_probe_tables(spark: SparkSession, root: str, tracks_dir: str,
                       quarantine_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the track table (every distinct valid probe, once per probe_id)
    and the quarantine of unusable probes with their reasons, and return
    both as stored tables."""
    from reelhouse.plans import probes as PR
    from reelhouse.sources.tables import MediaTables

    probes = MediaTables(spark, root).probes
    PR.ingest_probes(probes).write.mode("errorifexists").parquet(tracks_dir)
    PR.probe_quarantine(probes).write.mode("errorifexists").parquet(quarantine_dir)
    return spark.read.parquet(tracks_dir), spark.read.parquet(quarantine_dir)


def write_sort_catalog(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the resolution sorter's plan as a catalog partitioned by shape
    and resolution, so a reader of one class touches only its folder."""
    from reelhouse import api

    api.sort_by_resolution_run(spark, root).write.partitionBy("shape", "resolution") \
        .mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
