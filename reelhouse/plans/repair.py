"""What crashed runs left behind, and how to put it right.

A run that stops half-way can leave a merged output that was never published,
an original archived as a marker without any output, and temporary tracks.
The plan names one action for each such file. It is made from the listing
alone and holds only while no run is active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans import pending as PD
from reelhouse.plans import policy as P
from reelhouse.session import materialize, small_side


def repair_plan(files: DataFrame, libraries: DataFrame, book: P.PolicyBook) -> DataFrame:
    """One row per file to touch: source_path, action and target_path.

    'publish' moves a merged output to the place that an archived original
    waits for; of several outputs for one place, the latest is taken.
    'restore' gives an archived original its name back when no output exists,
    if its policy would process it again. 'delete' marks merged outputs that
    are not needed, since their original or a published output is there, and
    temporary tracks.
    """
    names = files.select("path", "folder", "file_name", "ext", "mtime")
    orphans = materialize(PD.orphan_markers(files, libraries, book))
    leftovers = materialize(
        PD.stale_merged_files(files, libraries, book).join(names, "path")
        .where(~F.col("file_name").startswith("."))
        .select("path", "mtime", "original_present", F.concat("folder", "base_stem", F.lit("."), "ext").alias("target")))

    awaited = orphans.select(F.col("expected_output").alias("target"), F.lit(True).alias("awaited")).distinct()
    latest = Window.partitionBy("target").orderBy(F.desc("mtime"), F.desc("path"))
    merged = (leftovers.join(awaited, "target", "left")
              .withColumn("chosen", F.col("awaited").isNotNull() & (F.row_number().over(latest) == 1))
              .where(F.col("awaited").isNotNull() | F.col("original_present"))
              .select(F.col("path").alias("source_path"), F.when(F.col("chosen"), "publish").otherwise("delete").alias("action"),
                      F.when(F.col("chosen"), F.col("target")).alias("target_path")))

    accepted = small_side(libraries.select("library_id", "policy_id").join(book.extensions, "policy_id")
                          .select("library_id", "extensions"))
    restored = (orphans.join(leftovers.select(F.col("target").alias("expected_output")), "expected_output", "left_anti")
                .withColumnRenamed("marker_path", "path").join(names, "path").join(accepted, "library_id")
                .where((F.col("ext") != "") & F.array_contains("extensions", F.col("ext")))
                .select(F.col("path").alias("source_path"), F.lit("restore").alias("action"),
                        F.concat("folder", F.expr("substring(file_name, 2)")).alias("target_path"))
                .join(files.select(F.col("path").alias("target_path")), "target_path", "left_anti"))

    temporary = files.where(F.col("file_name").startswith(".") & F.col("file_name").contains("__transcoding(")).select(
        F.col("path").alias("source_path"), F.lit("delete").alias("action"), F.lit(None).cast("string").alias("target_path"))
    return merged.unionByName(restored).unionByName(temporary).select("source_path", "action", "target_path")
