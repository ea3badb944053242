"""Text subtitles that a run's output would lose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans.policy import PolicyBook
from reelhouse.plans.selection import Selection
from reelhouse.session import materialize

# Subtitle formats that hold pictures and cannot become text.
IMAGE_FORMATS = ["hdmv_pgs_subtitle", "dvd_subtitle", "dvb_subtitle", "xsub"]


def lost_subtitles(files: DataFrame, pending: DataFrame, tracks: DataFrame, book: PolicyBook) -> DataFrame:
    """One row per text subtitle track that the plan of a pending file does
    not keep, with the SRT file it would be saved as.

    The target is named after the whole file name, so files that differ only in
    their extension do not meet. Tracks whose target is already listed were
    saved before and are left out."""
    subtitles = materialize(tracks.where(F.col("codec_type") == "subtitle"))
    kept = Selection(pending, subtitles, book).best.select("path", "track_pos")
    codec = F.try_element_at("attrs", F.lit("codec_name"))
    return (subtitles.where(codec.isNull() | ~codec.isin(IMAGE_FORMATS))
            .join(kept, ["path", "track_pos"], "left_anti").join(pending.select("path"), "path", "left_semi")
            .select("path", "track_pos", "stream_index", F.try_element_at("attrs", F.lit("tags.language")).alias("language"),
                    F.concat("path", F.lit("."), F.col("track_pos").cast("string"), F.lit(".srt")).alias("target_path"))
            .join(files.select(F.col("path").alias("target_path")), "target_path", "left_anti")
            .select("path", "track_pos", "stream_index", "language", "target_path"))
