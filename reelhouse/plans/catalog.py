"""The file catalog: current files, per-scan views and the upserted catalog.

``file_listing`` holds one row per entry a crawler saw, per scan. It repeats
rows (a folder read twice) and may list a path twice in one scan with
different values. Everything here reduces it with keyed windows and hash
aggregates that shuffle on the path, so no step depends on a folder or a
library fitting in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.paths import (ancestor_folders, collapse_slashes, normalized_root,
                                       with_path_parts)
from reelhouse.session import small_side


def version_order():
    """Order among rows that list one path in one scan with different
    values: the greatest mtime, then the greatest size; the rest only makes
    the choice deterministic."""
    return [F.col("mtime").desc_nulls_last(), F.col("size_bytes").desc_nulls_last(),
            F.col("library_id").asc_nulls_last(), F.col("scanned_at").desc_nulls_last()]


def latest_scan_id(listing: DataFrame):
    """The largest scan_id of the listing (one scalar aggregate).

    Used as a literal so the filter on scan_id reaches the Parquet scan:
    row groups (or scan_id partitions) of older scans are skipped.
    """
    return listing.agg(F.max("scan_id")).first()[0]


def entries(listing: DataFrame) -> DataFrame:
    """Rows that are not directories (files and symlinks)."""
    return listing.where(F.col("entry_type") != "dir")


def one_per_path(rows: DataFrame, keys=("path",)) -> DataFrame:
    """Reduce rows to one per key: exact repeats once, conflicting rows to
    the greatest mtime, then the greatest size.

    ``row_number() == 1`` is planned with a partial window group limit
    before the shuffle, so repeats are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*version_order())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def library_roots(libraries: DataFrame) -> DataFrame:
    """Normalised root prefixes ('/srv/music/') of every library."""
    return libraries.select(
        F.concat(normalized_root("root"), F.lit("/")).alias("_root_prefix"),
        F.col("library_id").alias("_root_library"))


def root_library(paths: DataFrame, libraries: DataFrame) -> DataFrame:
    """(path, root_library_id) for distinct paths: the library whose
    normalised root followed by '/' begins the path with runs of '/'
    collapsed; the longest root wins when roots nest.

    An equi-join of every '/'-ending prefix of the path against the roots,
    so it never compares each path with each root.
    """
    prefixes = (paths.select("path").distinct()
                .select("path", F.explode(ancestor_folders(collapse_slashes("path"))).alias("_prefix")))
    roots = small_side(library_roots(libraries))
    return (prefixes.join(roots, prefixes["_prefix"] == roots["_root_prefix"])
            .groupBy("path")
            .agg(F.max_by("_root_library", F.length("_root_prefix")).alias("root_library_id")))


def resolve_library(rows: DataFrame, libraries: DataFrame) -> DataFrame:
    """Fill a null library_id with the path's root library.

    Only rows without a library are joined; the rest pass through, so the
    bulk of the table is never shuffled for this.
    """
    known = rows.where(F.col("library_id").isNotNull())
    unknown = rows.where(F.col("library_id").isNull())
    resolved = (unknown.join(root_library(unknown, libraries), "path", "left")
                .withColumn("library_id", F.col("root_library_id"))
                .drop("root_library_id"))
    return known.unionByName(resolved.select(*rows.columns))


def scan_files(listing: DataFrame, libraries: DataFrame, scan_id=None) -> DataFrame:
    """The current file set: non-directory entries of one scan (the latest
    by default), one row per path, with library and path parts."""
    if scan_id is None:
        scan_id = latest_scan_id(listing)
    rows = entries(listing).where(F.col("scan_id") == F.lit(scan_id))
    current = resolve_library(one_per_path(rows), libraries)
    return with_path_parts(current).select(
        "path", "library_id", "size_bytes", "mtime", "folder", "file_name", "stem", "ext")


def split_path(listing: DataFrame) -> DataFrame:
    """Folder, file name, stem and extension of every distinct listed path."""
    paths = entries(listing).select("path").distinct()
    return with_path_parts(paths).select("path", "folder", "file_name", "stem", "ext")


def scan_versions(listing: DataFrame, libraries: DataFrame) -> DataFrame:
    """Every scan reduced to one row per path, library resolved."""
    return resolve_library(one_per_path(entries(listing), ("scan_id", "path")), libraries)


def storage_by_scan(listing: DataFrame, libraries: DataFrame) -> DataFrame:
    """Per scan and library: files, total bytes and empty files."""
    return (scan_versions(listing, libraries)
            .groupBy("scan_id", "library_id")
            .agg(F.count("*").alias("n_files"),
                 F.sum("size_bytes").alias("total_bytes"),
                 F.count_if(F.col("size_bytes") == 0).alias("empty_files")))


def scan_sequence(listing: DataFrame) -> DataFrame:
    """(scan_id, prev_scan_id, next_scan_id) over the distinct scans.

    One row per scan, so the unpartitioned window sees only as many rows as
    there have been scans.
    """
    w = Window.orderBy("scan_id")
    return (listing.select("scan_id").distinct()
            .select("scan_id", F.lag("scan_id").over(w).alias("prev_scan_id"),
                    F.lead("scan_id").over(w).alias("next_scan_id")))


def listing_changes(listing: DataFrame) -> DataFrame:
    """Files added, removed or modified between consecutive scans.

    Each path's scans are read in order once: a row is new where the path was
    missing from the scan before, and gone where the next scan lacks it.
    """
    rows = one_per_path(entries(listing), ("scan_id", "path")).select(
        "scan_id", "path", "size_bytes", "mtime")
    by_path = Window.partitionBy("path").orderBy("scan_id")
    seen = (rows.join(small_side(scan_sequence(listing)), "scan_id")
            .withColumn("old", F.lag(F.struct("scan_id", "size_bytes", "mtime")).over(by_path))
            .withColumn("later_scan", F.lead("scan_id").over(by_path)))
    was_there = F.col("old.scan_id").eqNullSafe(F.col("prev_scan_id"))
    same = F.col("size_bytes").eqNullSafe(F.col("old.size_bytes")) & F.col("mtime").eqNullSafe(F.col("old.mtime"))
    arrival = F.when(~was_there, "added").when(~same, "modified")
    gone = F.when(~F.col("later_scan").eqNullSafe(F.col("next_scan_id")), "removed")
    events = F.array(F.struct("scan_id", F.when(F.col("prev_scan_id").isNotNull(), arrival).alias("change")),
                     F.struct(F.col("next_scan_id").alias("scan_id"),
                              F.when(F.col("next_scan_id").isNotNull(), gone).alias("change")))
    return (seen.select("path", "size_bytes", "mtime", F.explode(events).alias("e"))
            .where("e.change is not null")
            .select("e.scan_id", "path", "e.change", "size_bytes", "mtime"))


def listing_quality(listing: DataFrame) -> DataFrame:
    """Per scan: rows, distinct paths, exact repeats, conflicting paths and
    rows without a library. Two hash aggregates, both combined map-side."""
    distinct_rows = listing.groupBy(*listing.columns).agg(F.count("*").alias("_copies"))
    per_path = (distinct_rows.groupBy("scan_id", "path")
                .agg(F.sum("_copies").alias("_rows"), F.count("*").alias("_variants"),
                     F.sum(F.when(F.col("library_id").isNull(), F.col("_copies")).otherwise(0))
                     .alias("_no_library")))
    return (per_path.groupBy("scan_id")
            .agg(F.sum("_rows").alias("n_rows"),
                 F.count("*").alias("n_paths"),
                 (F.sum("_rows") - F.sum("_variants")).alias("n_repeats"),
                 F.count_if(F.col("_variants") >= 2).alias("n_conflicts"),
                 F.sum("_no_library").alias("n_no_library")))


def folder_tree_sizes(files: DataFrame) -> DataFrame:
    """Per folder at any depth: files beneath it and their total size.

    Each file contributes one row per ancestor folder; the root folder
    receives every file, which the map-side partial aggregate absorbs.
    """
    return (files.select(F.explode(ancestor_folders("folder")).alias("folder"), "size_bytes")
            .groupBy("folder")
            .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes"))
            .select("folder",
                    (F.length("folder") - F.length(F.replace("folder", F.lit("/"), F.lit(""))) - 1)
                    .cast("int").alias("depth"),
                    "n_files", "total_bytes"))


def approx_distinct_files(listing: DataFrame, libraries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct paths per library over all scans (HyperLogLog++,
    a fixed-size sketch per group), with the exact row count."""
    rows = resolve_library(entries(listing).select("path", "library_id"), libraries)
    return (rows.groupBy("library_id")
            .agg(F.approx_count_distinct("path", rsd).alias("approx_paths"),
                 F.count("*").alias("n_rows")))


# ---------------------------------------------------------------------------
# Catalog upsert

CATALOG_COLUMNS = ["path", "library_id", "first_scan", "last_scan", "size_bytes", "mtime", "versions"]


def scan_paths(listing: DataFrame) -> DataFrame:
    """The files of one or more scans, one row per path: its latest row, with
    its first scan and every version seen."""
    # Versions are counted over all rows, conflicting ones of a scan included.
    rows = entries(listing)
    latest = Window.partitionBy("path").orderBy(F.col("scan_id").desc(), *version_order())
    return (rows
            .withColumn("first_scan", F.min("scan_id").over(Window.partitionBy("path")))
            .withColumn("versions", F.collect_set(F.struct("size_bytes", "mtime"))
                        .over(Window.partitionBy("path")))
            .withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
            .withColumnRenamed("scan_id", "last_scan").select(*CATALOG_COLUMNS))


def scan_batch(paths: DataFrame, libraries: DataFrame) -> DataFrame:
    """Catalog rows of the paths that ``scan_paths`` found.

    Filling in libraries uses ``paths`` three times, so keep them first."""
    return resolve_library(paths, libraries).select(*CATALOG_COLUMNS)


def upsert_catalog(catalog: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of catalog rows into the catalog, keyed by path.

    Newer scans replace library, size and time; first sighting keeps the
    smaller scan; versions are a set union, so applying the same scan twice
    changes nothing and the order of batches only matters through scan_id.
    """
    if catalog is None:
        return batch
    old = catalog.select(*[F.col(c).alias("o_" + c) for c in CATALOG_COLUMNS])
    new = batch.select(*[F.col(c).alias("n_" + c) for c in CATALOG_COLUMNS])
    merged = old.join(new, old["o_path"] == new["n_path"], "full")
    take_new = F.col("n_path").isNotNull() & (
        F.col("o_path").isNull() | (F.col("n_last_scan") >= F.col("o_last_scan")))

    def pick(c):
        return F.when(take_new, F.col("n_" + c)).otherwise(F.col("o_" + c)).alias(c)

    return merged.select(
        F.coalesce("n_path", "o_path").alias("path"),
        pick("library_id"),
        F.least("o_first_scan", "n_first_scan").alias("first_scan"),
        F.greatest("o_last_scan", "n_last_scan").alias("last_scan"),
        pick("size_bytes"), pick("mtime"),
        F.array_union(F.coalesce("o_versions", "n_versions"),
                      F.coalesce("n_versions", "o_versions")).alias("versions"))


def finish_catalog(catalog: DataFrame, latest_scan) -> DataFrame:
    """The published catalog columns: presence in the latest scan and the
    number of distinct (size, mtime) versions seen."""
    return catalog.select(
        "path", "library_id", "first_scan", "last_scan", "size_bytes", "mtime",
        (F.col("last_scan") == F.lit(latest_scan)).alias("present"),
        F.size("versions").cast("int").alias("n_versions"))

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return. Each is an
# independent formulation over the raw tables, used by the tests; they
# favour clarity over speed and compare rows pairwise where the Spark plans
# use keyed joins.

# Current files: latest scan, one row per path, library resolved by root.
SCAN_FILES_CTE = r"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY mtime DESC NULLS LAST,
           size_bytes DESC NULLS LAST, library_id ASC NULLS LAST, scanned_at DESC NULLS LAST) AS rn
    FROM file_listing
    WHERE entry_type <> 'dir' AND scan_id = (SELECT max(scan_id) FROM file_listing)
  ) WHERE rn = 1
),
roots AS (
  SELECT library_id AS root_library,
         rtrim(regexp_replace(root, '/+', '/', 'g'), '/') || '/' AS prefix
  FROM libraries
),
resolved AS (
  SELECT l.path, l.size_bytes, l.mtime,
         coalesce(l.library_id, (
           SELECT r.root_library FROM roots r
           WHERE starts_with(regexp_replace(l.path, '/+', '/', 'g'), r.prefix)
           ORDER BY length(r.prefix) DESC LIMIT 1)) AS library_id
  FROM latest l
),
parts AS (
  SELECT *, regexp_extract(path, '(?s)^(.*/)', 1) AS folder FROM resolved
),
named AS (
  SELECT *, substr(path, length(folder) + 1) AS file_name FROM parts
),
scan_files AS (
  SELECT path, library_id, size_bytes, mtime, folder, file_name,
         CASE WHEN contains(file_name, '.')
              THEN left(file_name, length(file_name) - length(regexp_extract(file_name, '\.([^.]*)$', 1)) - 1)
              ELSE file_name END AS stem,
         CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '\.([^.]*)$', 1)
              ELSE '' END AS ext
  FROM named
)
"""

SCAN_FILES_SQL = "WITH " + SCAN_FILES_CTE + "SELECT * FROM scan_files"

SPLIT_PATH_SQL = r"""
WITH p AS (SELECT DISTINCT path FROM file_listing WHERE entry_type <> 'dir'),
f AS (SELECT path, regexp_extract(path, '(?s)^(.*/)', 1) AS folder FROM p),
n AS (SELECT *, substr(path, length(folder) + 1) AS file_name FROM f)
SELECT path, folder, file_name,
       CASE WHEN contains(file_name, '.')
            THEN left(file_name, length(file_name) - length(regexp_extract(file_name, '\.([^.]*)$', 1)) - 1)
            ELSE file_name END AS stem,
       CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '\.([^.]*)$', 1) ELSE '' END AS ext
FROM n
"""

STORAGE_BY_SCAN_SQL = r"""
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY scan_id, path ORDER BY mtime DESC NULLS LAST,
           size_bytes DESC NULLS LAST, library_id ASC NULLS LAST, scanned_at DESC NULLS LAST) AS rn
    FROM file_listing WHERE entry_type <> 'dir'
  ) WHERE rn = 1
),
roots AS (
  SELECT library_id AS root_library,
         rtrim(regexp_replace(root, '/+', '/', 'g'), '/') || '/' AS prefix
  FROM libraries
),
r AS (
  SELECT v.scan_id, v.path, v.size_bytes,
         coalesce(v.library_id, (
           SELECT x.root_library FROM roots x
           WHERE starts_with(regexp_replace(v.path, '/+', '/', 'g'), x.prefix)
           ORDER BY length(x.prefix) DESC LIMIT 1)) AS library_id
  FROM v
)
SELECT scan_id, library_id, count(*) AS n_files, sum(size_bytes) AS total_bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_files
FROM r GROUP BY scan_id, library_id
"""

LISTING_QUALITY_SQL = r"""
WITH d AS (
  SELECT scan_id, scanned_at, library_id, path, entry_type, size_bytes, mtime, count(*) AS copies
  FROM file_listing GROUP BY ALL
),
p AS (
  SELECT scan_id, path, sum(copies) AS n, count(*) AS variants,
         sum(CASE WHEN library_id IS NULL THEN copies ELSE 0 END) AS no_lib
  FROM d GROUP BY scan_id, path
)
SELECT scan_id, sum(n)::BIGINT AS n_rows, count(*) AS n_paths,
       (sum(n) - sum(variants))::BIGINT AS n_repeats,
       count(*) FILTER (WHERE variants >= 2) AS n_conflicts,
       sum(no_lib)::BIGINT AS n_no_library
FROM p GROUP BY scan_id
"""

FOLDER_TREE_SIZES_SQL = "WITH " + SCAN_FILES_CTE + r""",
anc AS (
  SELECT substr(folder, 1, i) AS folder, size_bytes
  FROM scan_files, range(1, length(folder) + 1) t(i)
  WHERE substr(folder, i, 1) = '/'
)
SELECT folder, (length(folder) - length(replace(folder, '/', '')) - 1)::INT AS depth,
       count(*) AS n_files, sum(size_bytes) AS total_bytes
FROM anc GROUP BY folder
"""

LISTING_CHANGES_SQL = r"""
WITH v AS (
  SELECT scan_id, path, size_bytes, mtime FROM (
    SELECT *, row_number() OVER (PARTITION BY scan_id, path
                                 ORDER BY mtime DESC NULLS LAST, size_bytes DESC NULLS LAST) AS rn
    FROM file_listing WHERE entry_type <> 'dir'
  ) WHERE rn = 1
),
pairs AS (
  SELECT scan_id, prev FROM (
    SELECT scan_id, lag(scan_id) OVER (ORDER BY scan_id) AS prev
    FROM (SELECT DISTINCT scan_id FROM file_listing)
  ) WHERE prev IS NOT NULL
),
cur AS (SELECT p.scan_id, v.path, v.size_bytes, v.mtime FROM pairs p JOIN v ON v.scan_id = p.scan_id),
old AS (SELECT p.scan_id, v.path, v.size_bytes, v.mtime FROM pairs p JOIN v ON v.scan_id = p.prev)
SELECT coalesce(c.scan_id, o.scan_id) AS scan_id, coalesce(c.path, o.path) AS path,
       CASE WHEN o.path IS NULL THEN 'added' WHEN c.path IS NULL THEN 'removed'
            ELSE 'modified' END AS change,
       CASE WHEN c.path IS NULL THEN o.size_bytes ELSE c.size_bytes END AS size_bytes,
       CASE WHEN c.path IS NULL THEN o.mtime ELSE c.mtime END AS mtime
FROM cur c FULL JOIN old o ON c.scan_id = o.scan_id AND c.path = o.path
WHERE o.path IS NULL OR c.path IS NULL
   OR c.size_bytes IS DISTINCT FROM o.size_bytes OR c.mtime IS DISTINCT FROM o.mtime
"""
