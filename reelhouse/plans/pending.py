"""Which current files a run would process, and views around that set.

A file is pending when it is current (``scan_files``), in an enabled
library whose policy is valid, has an extension the policy accepts, is not
hidden, and is not yet processed. A processed file leaves an archive marker
``.<stem>.<ext>`` in its folder; a marker hides every file of that folder
whose stem is a dot-delimited prefix of the marker name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.paths import marker_stems
from reelhouse.plans import policy as P
from reelhouse.plans.catalog import SCAN_FILES_CTE
from reelhouse.session import small_side


def filter_extension(files: DataFrame, libraries: DataFrame, book: P.PolicyBook) -> DataFrame:
    """Files whose non-empty last extension is in their library policy's
    input list, compared exactly. Disabled libraries are kept."""
    lists = small_side(libraries.select("library_id", "policy_id")
                       .join(book.extensions, "policy_id"))
    return (files.join(lists, "library_id")
            .where((F.col("ext") != "") & F.array_contains("extensions", F.col("ext")))
            .drop("extensions", "policy_id"))


def filter_hidden(files: DataFrame) -> DataFrame:
    """Files whose own name does not start with '.'."""
    return files.where(~F.col("file_name").startswith("."))


def marker_keys(files: DataFrame) -> DataFrame:
    """(folder, stem) pairs hidden by the markers among ``files``."""
    return (files.where(F.col("file_name").startswith("."))
            .select("folder", F.explode(marker_stems("file_name")).alias("stem"))
            .distinct())


def skip_processed(files: DataFrame) -> DataFrame:
    """Files without a marker for their stem in their own folder.

    An anti join on (folder, stem): the key includes the stem, so a folder
    holding a large share of all files is still spread over many tasks.
    """
    return files.join(marker_keys(files), ["folder", "stem"], "left_anti")


def runnable_libraries(libraries: DataFrame, book: P.PolicyBook) -> DataFrame:
    """Enabled libraries whose policy is valid: (library_id, policy_id)."""
    return (libraries.where("enabled").select("library_id", "policy_id")
            .join(book.valid_policies, "policy_id", "left_semi"))


def media_files(files: DataFrame, libraries: DataFrame, book: P.PolicyBook) -> DataFrame:
    """Current files of runnable libraries that the extension and hidden
    filters keep, with the library's policy_id."""
    libs = small_side(runnable_libraries(libraries, book))
    return filter_hidden(filter_extension(files, libraries, book)).join(libs, "library_id")


def pending_files(files: DataFrame, libraries: DataFrame, book: P.PolicyBook) -> DataFrame:
    """Files a run would process now."""
    media = media_files(files, libraries, book)
    return (media.join(marker_keys(files), ["folder", "stem"], "left_anti")
            .select("path", "library_id", "policy_id", "folder", "stem", "ext"))


def folder_progress(files: DataFrame, libraries: DataFrame, book: P.PolicyBook) -> DataFrame:
    """Per folder: media files, how many are pending and how many are done."""
    media = media_files(files, libraries, book)
    marked = marker_keys(files).withColumn("_done", F.lit(True))
    flagged = media.join(marked, ["folder", "stem"], "left")
    return (flagged.groupBy("folder")
            .agg(F.min("library_id").alias("library_id"),
                 F.count("*").alias("n_media"),
                 F.count_if(F.col("_done").isNull()).alias("n_pending"),
                 F.count_if(F.col("_done")).alias("n_done"))
            .withColumn("done_share", F.col("n_done") / F.col("n_media")))


def library_readiness(files: DataFrame, libraries: DataFrame, book: P.PolicyBook) -> DataFrame:
    """Per library: enabled, policy validity and current/pending counts."""
    validation = book.validation.select("policy_id", "valid", "reason")
    current = files.groupBy("library_id").agg(F.count("*").alias("n_current"))
    pending = (pending_files(files, libraries, book)
               .groupBy("library_id").agg(F.count("*").alias("n_pending")))
    return (libraries.join(validation, "policy_id", "left")
            .join(current, "library_id", "left")
            .join(pending, "library_id", "left")
            .select("library_id", "enabled", "policy_id",
                    F.coalesce("valid", F.lit(False)).alias("policy_valid"),
                    F.when(F.col("valid").isNull(), "missing").otherwise(F.col("reason")).alias("reason"),
                    F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
                    F.coalesce("n_pending", F.lit(0)).cast("long").alias("n_pending"),
                    (F.col("enabled") & F.coalesce("valid", F.lit(False))).alias("ready")))


def stale_merged_files(files: DataFrame, libraries: DataFrame, book: P.PolicyBook) -> DataFrame:
    """Leftover merged outputs: stems ending in '__merged(...)'."""
    stale = (files.where(F.col("stem").rlike(r"(?s)__merged\(.*\)\z"))
             .withColumn("base_stem", F.regexp_extract("stem", r"(?s)^(.*)__merged\(", 1)))
    originals = files.select("folder", F.col("stem").alias("base_stem"), F.col("path").alias("_other"))
    present = (stale.join(originals, ["folder", "base_stem"])
               .where(F.col("_other") != F.col("path"))
               .select("path").distinct().withColumn("original_present", F.lit(True)))
    pending = pending_files(files, libraries, book).select("path").withColumn("pending", F.lit(True))
    return (stale.join(present, "path", "left").join(pending, "path", "left")
            .select("path", "library_id", "base_stem",
                    F.coalesce("original_present", F.lit(False)).alias("original_present"),
                    F.coalesce("pending", F.lit(False)).alias("pending")))


def archive_markers(files: DataFrame, libraries: DataFrame, book: P.PolicyBook) -> DataFrame:
    """Markers of originals in libraries with a valid policy, and the output
    that policy expects of each: marker_path, library_id, expected_output,
    size_bytes."""
    out_ext = small_side(libraries.select("library_id", "policy_id")
                         .join(book.valid_policies, "policy_id", "left_semi")
                         .join(book.out_exts, "policy_id"))
    name = F.col("file_name")
    return (files.where(name.startswith(".") & (F.instr(F.substring(name, 2, 1 << 30), ".") > 0)
                        & (F.instr(name, "__transcoding(") == 0))
            .join(out_ext, "library_id")
            .withColumn("_orig", F.regexp_extract(name, r"(?s)^\.(.*)\.[^.]*$", 1))
            .select(F.col("path").alias("marker_path"), "library_id",
                    F.concat("folder", "_orig", F.lit("."), "out_ext").alias("expected_output"), "size_bytes"))


def orphan_markers(files: DataFrame, libraries: DataFrame, book: P.PolicyBook) -> DataFrame:
    """Archive markers whose published output is missing from the listing."""
    current = files.select(F.col("path").alias("expected_output"))
    return archive_markers(files, libraries, book).join(current, "expected_output", "left_anti").select(
        "marker_path", "library_id", "expected_output")


def transcode_savings(files: DataFrame, libraries: DataFrame, book: P.PolicyBook) -> DataFrame:
    """Per library: processed files, the sizes of their originals and outputs,
    and what was saved. An output's original size is the sum of all its
    markers; files with an unknown size are counted apart."""
    outputs = files.select(F.col("path").alias("expected_output"), F.col("size_bytes").alias("output_size"))
    per_file = (archive_markers(files, libraries, book).groupBy("expected_output")
                .agg(F.collect_set("library_id").alias("libraries"), F.sum("size_bytes").alias("original_size"),
                     F.bool_or(F.col("size_bytes").isNull()).alias("unknown"))
                .join(outputs, "expected_output")
                .withColumn("unknown", F.col("unknown") | F.col("output_size").isNull()))

    def known(c: str) -> F.Column:
        return F.coalesce(F.sum(F.when(~F.col("unknown"), F.col(c))), F.lit(0)).cast("long")

    return (per_file.select(F.explode("libraries").alias("library_id"), "original_size", "output_size", "unknown")
            .groupBy("library_id")
            .agg(F.count("*").alias("n_files"), F.count_if("unknown").alias("n_unknown"),
                 known("original_size").alias("original_bytes"), known("output_size").alias("output_bytes"))
            .withColumn("saved_bytes", F.col("original_bytes") - F.col("output_bytes"))
            .withColumn("saved_share", F.try_divide("saved_bytes", "original_bytes")))


def hidden_folder_media(files: DataFrame, libraries: DataFrame, book: P.PolicyBook) -> DataFrame:
    """Media files inside hidden folders and whether a run would take them."""
    comps = F.split(F.col("folder"), "/")
    hidden = F.filter(comps, lambda c: c.startswith("."))
    kept = filter_extension(filter_hidden(files), libraries, book)
    pending = pending_files(files, libraries, book).select("path").withColumn("pending", F.lit(True))
    return (kept.withColumn("_hidden", hidden).where(F.size("_hidden") > 0)
            .join(pending, "path", "left")
            .select("path", "library_id", F.col("_hidden")[0].alias("hidden_dir"),
                    F.coalesce("pending", F.lit(False)).alias("pending")))


def review_sample(pending: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """min(k, n) distinct pending paths per library, uniformly at random.

    The order key is a seeded hash of the path, so the sample does not
    depend on partitioning or row order. ``row_number() <= k`` gets a
    partial per-partition limit before the shuffle, so a large library
    sends at most k rows per partition.
    """
    key = F.xxhash64(F.lit(seed), F.col("path"))
    w = Window.partitionBy("library_id").orderBy(key, F.col("path"))
    return (pending.select("path", "library_id").distinct()
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
            .select("path", "library_id"))

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return. Each is an
# independent formulation over the raw tables, used by the tests; they
# favour clarity over speed and compare rows pairwise where the Spark plans
# use keyed joins.

FILTER_HIDDEN_SQL = "WITH " + SCAN_FILES_CTE + """
SELECT path, file_name FROM scan_files WHERE NOT starts_with(file_name, '.')
"""

SKIP_PROCESSED_SQL = "WITH " + SCAN_FILES_CTE + """
SELECT f.path, f.folder, f.stem FROM scan_files f
WHERE NOT EXISTS (
  SELECT 1 FROM scan_files m
  WHERE m.folder = f.folder AND starts_with(m.file_name, '.' || f.stem || '.'))
"""

FILTER_EXTENSION_SQL = "WITH " + SCAN_FILES_CTE + r""",
lists AS (
  SELECT l.library_id,
         list_transform(list_filter(json_extract(p.policy_json, '$.input.extension[*]'),
                                    lambda x: json_type(x) = 'VARCHAR'),
                        lambda x: x ->> '$') AS extensions
  FROM libraries l JOIN policies p USING (policy_id)
  WHERE json_valid(p.policy_json) AND json_type(p.policy_json, '$.input.extension') = 'ARRAY'
)
SELECT f.path, f.library_id, f.ext
FROM scan_files f JOIN lists USING (library_id)
WHERE f.ext <> '' AND list_contains(lists.extensions, f.ext)
"""
