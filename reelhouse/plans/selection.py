"""Choosing one track per rule and deciding whether it can be copied.

Tracks of pending files are paired with their policy's rules on the track
type (a broadcast hash join: rules are configuration). A rule's
``select_prefer`` patterns give each track a score vector: one slot per
``select_priority`` key, then a count of the other preferences met. The
best track per (file, rule) is a ``row_number()`` window ordered by that
vector, which Spark plans with a window group limit. The copy decision is a
``forall`` over the rule's ``copy_if`` patterns.

A preference key the track lacks scores 0; a ``copy_if`` key the track lacks
passes. An empty ``copy_if`` therefore always copies, and a rule without one
always transcodes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.patterns import PatternSet
from reelhouse.plans import policy as P
from reelhouse.session import small_side

ENTRY = P.ENTRY


def _attr(attrs, key) -> Column:
    return F.try_element_at(attrs, key)


def preference_hits(prefer, attrs, patterns: PatternSet) -> Column:
    """array<struct<key, pattern, matched>> for a rule's preferences; a key
    the track lacks is not matched."""
    return F.transform(prefer, lambda e: F.struct(
        e["key"].alias("key"), e["value"].alias("pattern"),
        F.coalesce(patterns.match(_attr(attrs, e["key"]), e["value"]), F.lit(False)).alias("matched")))


def score_vector(hits, priority) -> Column:
    """Slot i is 1 when priority key i is matched; the last slot counts the
    matched keys the priority list does not name."""
    slots = F.transform(priority, lambda p: F.when(
        F.exists(hits, lambda h: (h["key"] == p) & h["matched"]), 1).otherwise(0))
    rest = F.size(F.filter(hits, lambda h: h["matched"] & ~F.array_contains(priority, h["key"])))
    return F.concat(slots, F.array(rest.cast("int")))


def copy_allowed(copy_if, attrs, patterns: PatternSet) -> Column:
    """True when every copy_if pattern matches the track or names a key the
    track lacks; false when the rule has no copy_if."""
    ok = F.forall(copy_if, lambda e: _attr(attrs, e["key"]).isNull()
                  | F.coalesce(patterns.match(_attr(attrs, e["key"]), e["value"]), F.lit(False)))
    return copy_if.isNotNull() & F.coalesce(ok, F.lit(False))


@dataclass
class Selection:
    """Track selection for a set of files under their policies.

    ``files`` has path, library_id, policy_id (pending files); ``tracks`` is
    ``explode_tracks``; ``book`` holds the evaluated policies.
    """

    files: DataFrame
    tracks: DataFrame
    book: P.PolicyBook

    @property
    def patterns(self) -> PatternSet:
        return self.book.patterns

    @cached_property
    def rules(self) -> DataFrame:
        return small_side(self.book.effective_rules)

    @cached_property
    def paired(self) -> DataFrame:
        """Tracks of the files joined to their rule (one rule per type)."""
        keep = [c for c in ("path", "library_id", "policy_id", "folder", "stem", "ext")
                if c in self.files.columns]
        return (self.tracks.join(self.files.select(*keep), "path")
                .join(self.rules, ["policy_id", "codec_type"]))

    def join_rules(self) -> DataFrame:
        return self.paired.select("path", "track_pos", "stream_index", "codec_type", "rule_pos")

    @cached_property
    def scored(self) -> DataFrame:
        """Paired tracks with preference hits and score (null without prefer)."""
        hits = preference_hits(F.col("prefer"), F.col("attrs"), self.patterns)
        return (self.paired.withColumn("hits", hits)
                .withColumn("score", F.when(F.col("prefer").isNotNull(),
                                            score_vector(F.col("hits"), F.col("priority")))))

    def match_preferences(self) -> DataFrame:
        return (self.scored.where(F.col("prefer").isNotNull())
                .select("path", "track_pos", F.explode("hits").alias("h"))
                .select("path", "track_pos", "h.key", "h.pattern", "h.matched"))

    def score_tracks(self) -> DataFrame:
        return (self.scored.where(F.col("prefer").isNotNull())
                .select("path", "track_pos", "stream_index", "codec_type", "score"))

    @cached_property
    def ranked(self) -> DataFrame:
        """Paired tracks with their rank in (path, codec_type) and group size."""
        has_prefer = F.col("prefer").isNotNull()
        group = Window.partitionBy("path", "codec_type")
        order = group.orderBy(F.when(has_prefer, F.col("score")).desc_nulls_last(),
                              F.when(has_prefer, F.coalesce("stream_index", F.lit(0))).asc_nulls_last(),
                              F.col("track_pos").asc())
        return (self.scored.withColumn("_rank", F.row_number().over(order))
                .withColumn("n_candidates", F.count("*").over(group).cast("int")))

    @cached_property
    def best(self) -> DataFrame:
        """The kept track of each (file, rule), with its rule's columns."""
        return self.ranked.where(F.col("_rank") == 1).drop("_rank")

    def select_best_track(self) -> DataFrame:
        return self.best.select("path", "codec_type", "rule_pos", "track_pos", "stream_index")

    def select_first_track(self) -> DataFrame:
        w = Window.partitionBy("path", "codec_type").orderBy("track_pos")
        return (self.paired.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
                .select("path", "codec_type", "track_pos", "stream_index"))

    @cached_property
    def decided(self) -> DataFrame:
        """Kept tracks with action 'copy' or 'transcode'."""
        action = F.when(copy_allowed(F.col("copy_if"), F.col("attrs"), self.patterns), "copy") \
            .otherwise("transcode")
        return self.best.withColumn("action", action)

    def decide_copy(self) -> DataFrame:
        return self.decided.select("path", "codec_type", "stream_index", "action")

    def preference_misses(self) -> DataFrame:
        """Kept tracks of rules with preferences that meet none of them."""
        return (self.best.where(F.col("prefer").isNotNull()
                                & ~F.exists("hits", lambda h: h["matched"]))
                .select("path", "codec_type", "stream_index", "n_candidates"))

    def copy_share_by_library(self) -> DataFrame:
        return (self.decided.groupBy("library_id", "codec_type")
                .agg(F.count("*").alias("n_tracks"),
                     F.count_if(F.col("action") == "copy").alias("n_copy"),
                     F.count_if(F.col("action") != "copy").alias("n_transcode"))
                .withColumn("n_copy", F.col("n_copy").cast("long"))
                .withColumn("copy_share", F.col("n_copy") / F.col("n_tracks")))


def pattern_stats(tracks: DataFrame, book: P.PolicyBook) -> DataFrame:
    """For each pattern of each rule (valid policies, all rules): how many
    tracks of the rule's type carry the key, and how many values match.

    Tracks are counted per value first, so that each distinct value, and not
    each track, meets the patterns for its key."""
    sections = F.concat(
        F.transform(F.coalesce("prefer", F.array().cast(ENTRY)),
                    lambda e: F.struct(F.lit("select_prefer").alias("section"), e["key"].alias("key"),
                                       e["value"].alias("pattern"))),
        F.transform(F.coalesce("copy_if", F.array().cast(ENTRY)),
                    lambda e: F.struct(F.lit("copy_if").alias("section"), e["key"].alias("key"),
                                       e["value"].alias("pattern"))))
    pats = (book.all_rules.select("policy_id", "rule_pos", "codec_type", F.explode(sections).alias("p"))
            .select("policy_id", "rule_pos", "codec_type", "p.section", "p.key", "p.pattern"))
    patterns = book.patterns
    values = (tracks.select("codec_type", F.explode("attrs").alias("key", "value"))
              .where(F.col("value").isNotNull())
              .join(small_side(pats.select("codec_type", "key").distinct()), ["codec_type", "key"], "left_semi")
              .groupBy("codec_type", "key", "value").agg(F.count("*").alias("n")))
    matched = F.coalesce(patterns.match(F.col("value"), F.col("pattern")), F.lit(False))
    counts = (values.join(small_side(pats), ["codec_type", "key"])
              .groupBy("policy_id", "rule_pos", "section", "key")
              .agg(F.sum("n").alias("n_with_key"), F.sum(F.when(matched, F.col("n"))).alias("n_matched")))
    return (pats.join(counts, ["policy_id", "rule_pos", "section", "key"], "left")
            .select("policy_id", "rule_pos", "section", "key", "pattern",
                    F.coalesce("n_with_key", F.lit(0)).cast("long").alias("n_with_key"),
                    F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched")))
