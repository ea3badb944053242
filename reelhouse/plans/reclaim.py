"""Kept originals that are no longer needed.

A processed file's original stays in the library under a hidden name, as the
marker that keeps its output from being processed again. Its space can be
freed once the output proves complete: published, present, and probed since,
with the tracks that its policy asks for and the original's running time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import jsondoc as J
from reelhouse.plans import pending as PD
from reelhouse.plans import policy as P
from reelhouse.plans import probes as PR
from reelhouse.session import materialize, small_side

# Running times in seconds that differ by more are not the same film.
SECONDS_APART = 1.0


def _probed(wanted: DataFrame, probes: DataFrame) -> DataFrame:
    """What the latest probe of each ``path`` says (before the time ``before``,
    where that is given): probed_at, usable, types of the tracks, seconds."""
    w = Window.partitionBy("path", "before").orderBy(*PR.latest_order())
    found = (probes.join(wanted, "path").where(F.col("before").isNull() | (F.col("probed_at") < F.col("before")))
             .withColumn("_rn", F.row_number().over(w)).where("_rn = 1"))
    types = F.transform(F.filter("streams", J.is_object),
                        lambda t: F.coalesce(J.string_value(J.member(t, "codec_type")), F.lit("")))
    return PR.with_streams(found).select(
        "path", "before", "probed_at", F.col("valid").alias("usable"), types.alias("types"),
        F.get_json_object("probe_json", "$.format.duration").try_cast("double").alias("seconds"))


def reclaim_plan(files: DataFrame, libraries: DataFrame, book: P.PolicyBook, ledger: DataFrame,
                 probes: DataFrame) -> DataFrame:
    """One row per kept original that takes space: marker_path, library_id,
    output_path, reason and freed_bytes.

    ``reason`` is null where the original can go, and else the first of these:
    it was never published ('unpublished'), its output is 'missing' or 'empty',
    or 'shared' with another original, was not probed since ('unprobed'), or
    has a probe that is 'unreadable', has the wrong 'tracks', or another
    'duration'.
    """
    every = PD.archive_markers(files, libraries, book)
    shared = every.groupBy("expected_output").agg((F.count("*") > 1).alias("shared"))
    published = ledger.groupBy(F.col("path").alias("original")).agg(F.max("published_at").alias("published_at"))
    outputs = files.select(F.col("path").alias("expected_output"), F.lit(True).alias("listed"),
                           F.col("size_bytes").alias("output_bytes"), F.col("mtime").alias("output_mtime"))
    types = (libraries.select("library_id", "policy_id").join(book.effective_rules, "policy_id")
             .groupBy("library_id").agg(F.collect_set("codec_type").alias("wanted")))
    kept = materialize(
        every.where("size_bytes > 0").withColumn("original", F.regexp_replace("marker_path", r"/\.([^/]*)\z", "/$1"))
        .join(shared, "expected_output").join(published, "original", "left").join(outputs, "expected_output", "left")
        .join(small_side(types), "library_id"))

    # Only originals that pass the cheap tests need their probes read.
    passed = kept.where("published_at is not null and output_bytes > 0 and not shared")
    wanted = passed.select(F.col("expected_output").alias("path"), F.lit(None).cast("timestamp").alias("before"))
    wanted = wanted.unionByName(passed.select(F.col("original").alias("path"), F.col("published_at").alias("before")))
    probed = materialize(_probed(wanted, probes))

    def side(test: str, path: str, name: str) -> DataFrame:
        return probed.where(test).select(F.col("path").alias(path), F.struct("probed_at", "usable", "types", "seconds").alias(name))

    rows = (kept.join(side("before is null", "expected_output", "new"), "expected_output", "left")
            .join(side("before is not null", "original", "old"), "original", "left"))
    fresh = (F.col("new.probed_at") >= F.col("published_at")) & (F.col("new.probed_at") >= F.col("output_mtime"))
    reason = (F.when(F.col("published_at").isNull(), "unpublished").when(F.col("listed").isNull(), "missing")
              .when(F.coalesce("output_bytes", F.lit(0)) == 0, "empty").when(F.col("shared"), "shared")
              .when(~F.coalesce(fresh, F.lit(False)), "unprobed").when(~F.col("new.usable"), "unreadable")
              .when(_wrong_tracks(F.col("new.types"), F.col("old.types"), F.col("wanted")), "tracks")
              .when(~F.coalesce(F.abs(F.col("new.seconds") - F.col("old.seconds")) <= SECONDS_APART, F.lit(False)), "duration"))
    return (rows.withColumn("reason", reason)
            .select("marker_path", "library_id", F.col("expected_output").alias("output_path"), "reason",
                    F.when(F.col("reason").isNull(), F.col("size_bytes")).otherwise(0).cast("long").alias("freed_bytes")))


def _wrong_tracks(new: Column, old: Column, wanted: Column) -> Column:
    """Whether an output lacks a wanted type that its original has, or has a
    type twice or one that is not wanted."""
    needed = F.array_intersect(wanted, F.coalesce(old, F.array().cast("array<string>")))
    return ((F.size(F.array_except(needed, new)) > 0) | (F.size(F.array_distinct(new)) < F.size(new))
            | (F.size(F.array_except(new, wanted)) > 0))
