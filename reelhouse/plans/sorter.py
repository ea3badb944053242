"""The resolution sorter: file videos by orientation and resolution.

Each current video file is classified by the coded size of its first video
track and given a target under its library root:
``<root>/.sorted/<shape>/<resolution>/<file name>``. Targets that two files
share are flagged and never moved onto each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.paths import normalized_root
from reelhouse.functions.video import classify_shape, resolution_bucket
from reelhouse.plans.pending import filter_hidden, marker_keys
from reelhouse.plans.probes import _int_attr, first_video_size
from reelhouse.session import small_side

# Extensions the sorter handles, compared exactly.
SORTED_EXTENSIONS = ["mkv", "mp4", "avi", "webm"]
# Folder under each library root that receives sorted files.
SORTED_FOLDER = ".sorted"


def classify_tracks(tracks: DataFrame) -> DataFrame:
    """Shape and resolution class of every video track."""
    videos = tracks.where(F.col("codec_type") == "video").select(
        "path", "track_pos",
        _int_attr(F.col("attrs"), "coded_width").alias("w"),
        _int_attr(F.col("attrs"), "coded_height").alias("h"))
    return videos.select("path", "track_pos", "w", "h",
                         classify_shape("w", "h").alias("shape"),
                         resolution_bucket("w", "h").alias("resolution"))


def resolution_histogram(classified: DataFrame) -> DataFrame:
    return (classified.groupBy("shape", "resolution")
            .agg(F.count("*").alias("n_tracks"), F.count_distinct("path").alias("n_files")))


def filter_dimensions(sizes: DataFrame) -> DataFrame:
    """First-video sizes with both sides positive."""
    return sizes.where((F.col("width") > 0) & (F.col("height") > 0))


def sort_plan(files: DataFrame, tracks: DataFrame, libraries: DataFrame) -> DataFrame:
    """Target path of every current video the sorter would file."""
    candidates = (filter_hidden(files.where(F.col("ext").isin(*SORTED_EXTENSIONS)))
                  .join(marker_keys(files), ["folder", "stem"], "left_anti"))
    sizes = filter_dimensions(first_video_size(tracks))
    roots = small_side(libraries.select("library_id", normalized_root("root").alias("_root")))
    rows = (candidates.select("path", "library_id", "file_name")
            .join(sizes.select("path", "width", "height"), "path")
            .join(roots, "library_id", "left")
            .withColumn("shape", classify_shape("width", "height"))
            .withColumn("resolution", resolution_bucket("width", "height"))
            .withColumn("target_path", F.concat("_root", F.lit(f"/{SORTED_FOLDER}/"), "shape",
                                                F.lit("/"), "resolution", F.lit("/"), "file_name")))
    # Files outside every library have no target and collide with nothing.
    claims = rows.where(F.col("target_path").isNotNull()).groupBy("target_path").agg((F.count("*") > 1).alias("collision"))
    return rows.join(claims, "target_path", "left").withColumn("collision", F.coalesce("collision", F.lit(False))).select(
        "path", "library_id", "width", "height", "shape", "resolution", "target_path", "collision")


def move_list(plan: DataFrame) -> DataFrame:
    """Moves that are safe: no shared target and not already in place."""
    return (plan.where(~F.col("collision") & (F.col("target_path") != F.col("path")))
            .select(F.col("path").alias("source_path"), "target_path", "shape", "resolution"))
