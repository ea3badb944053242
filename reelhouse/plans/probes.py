"""Probe documents: validation, the latest probe per file and its tracks.

A probe is the JSON metadata a prober wrote for one file. It is valid when
the prober exited 0 and the text is a JSON object (no key repeated in any
object) whose ``streams`` member is an array; every object element of that
array is a track. Parsing is ``try_parse_json`` on executors, so a bad
document is a null value rather than a failed task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import jsondoc as J

def latest_order():
    """A path's latest probe first: greatest probed_at, then probe_id."""
    return [F.col("probed_at").desc(), F.col("probe_id").desc()]


def with_streams(probes: DataFrame) -> DataFrame:
    """Adds ``streams`` (array<variant>, null unless the probe is valid),
    ``reason`` (why it cannot be used, null when usable and non-empty) and
    ``valid``.

    All three come out of one generator over the parsed document. Filters and
    later columns are not pushed through it, so each document is parsed once,
    however often they are used."""
    failed = (F.col("exit_code") != 0) | F.col("probe_json").isNull()

    def read(doc):
        arr = J.as_array(F.try_variant_get(doc, "$.streams", "variant"))
        reason = (F.when(failed, "failed").when(~F.coalesce(J.is_object(doc), F.lit(False)), "parse")
                  .when(arr.isNull(), "no_streams").when(F.size(arr) == 0, "empty"))
        return F.struct(F.when(~failed, arr).alias("streams"), reason.alias("reason"))

    parsed = F.transform(F.array(J.parse_document("probe_json")), read)
    # An array is found in objects only, and a failed probe has none.
    return probes.select("*", F.inline(parsed)).withColumn("valid", F.col("streams").isNotNull())


def distinct_probes(probes: DataFrame) -> DataFrame:
    """One row per probe_id (rows sharing a probe_id are copies)."""
    return probes.dropDuplicates(["probe_id"])


def latest_rows(probes: DataFrame) -> DataFrame:
    """The latest probe of every path as it is stored: greatest probed_at, then
    probe_id. One shuffle by path; copies of a probe tie and either is taken."""
    w = Window.partitionBy("path").orderBy(*latest_order())
    return probes.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_probe(probes: DataFrame) -> DataFrame:
    """``latest_rows`` with their documents parsed."""
    return with_streams(latest_rows(probes))


def _track_elements(df: DataFrame, *keep) -> DataFrame:
    """One row per object element of ``streams``, with its position."""
    return (df.select(*keep, F.posexplode("streams").alias("track_pos", "_t"))
            .where(J.is_object(F.col("_t")))
            .withColumn("track_pos", F.col("track_pos").cast("int")))


def object_count(streams) -> F.Column:
    return F.size(F.filter(streams, lambda e: J.is_object(e))).cast("int")


TRACK = ["probe_id", "path", "probed_at", "track_pos", "stream_index", "codec_type", "codec_name", "n_tracks"]


def _track_columns() -> list:
    """The columns of the track table, from one element ``_t`` of ``streams``."""
    t = F.col("_t")
    return ["probe_id", "path", "probed_at", "track_pos",
            J.int_value(J.member(t, "index")).alias("stream_index"),
            J.string_value(J.member(t, "codec_type")).alias("codec_type"),
            J.string_value(J.member(t, "codec_name")).alias("codec_name"),
            "n_tracks"]


def ingest_probes(probes: DataFrame) -> DataFrame:
    """The track table: one row per object track of every distinct valid probe."""
    valid = with_streams(distinct_probes(probes)).where("valid")
    tracks = _track_elements(valid.withColumn("n_tracks", object_count(F.col("streams"))),
                             "probe_id", "path", "probed_at", "n_tracks")
    return tracks.select(*_track_columns())


def parsed_rows(probes: DataFrame) -> DataFrame:
    """All that a probe tells, small enough to keep: its tracks with the columns
    of the track table, and ``reason``. An element that is no track, and a probe
    without elements, gives a row whose ``track_pos`` is null."""
    elements = (with_streams(probes).withColumn("n_tracks", object_count(F.col("streams")))
                .select("probe_id", "path", "probed_at", "reason", "n_tracks",
                        F.posexplode_outer("streams").alias("_pos", "_t"))
                .withColumn("track_pos", F.when(J.is_object(F.col("_t")), F.col("_pos")).cast("int")))
    return elements.select(*_track_columns(), "reason")


def track_rows(parsed: DataFrame) -> DataFrame:
    """The track table out of ``parsed_rows`` that hold no probe twice. Of probes
    that share a probe_id at different times, the latest counts."""
    latest = F.max("probed_at").over(Window.partitionBy("probe_id"))
    return (parsed.withColumn("_latest", latest).where(F.col("track_pos").isNotNull()
                                                       & F.col("probed_at").eqNullSafe(F.col("_latest")))
            .select(*TRACK))


def probe_quarantine(probes: DataFrame) -> DataFrame:
    """Every distinct probe that cannot be used, with the first reason."""
    distinct = with_streams(distinct_probes(probes))
    w = Window.partitionBy("path").orderBy(*latest_order())
    return (distinct.withColumn("is_latest", F.row_number().over(w) == 1)
            .where(F.col("reason").isNotNull())
            .select("probe_id", "path", "probed_at", "reason", "is_latest"))


def latest_probes(probes: DataFrame) -> DataFrame:
    """Per probed path: its latest probe, usability and probe counts.

    The count of distinct probes is a window over the same path partitions
    as the latest-probe ranking, so the table is shuffled once.
    """
    by_path = Window.partitionBy("path")
    ranked = (probes
              .withColumn("n_probes", F.size(F.collect_set("probe_id").over(by_path)).cast("long"))
              .withColumn("_rn", F.row_number().over(by_path.orderBy(*latest_order())))
              .where("_rn = 1").drop("_rn"))
    return with_streams(ranked).select(
        "path", "probe_id", "probed_at", F.col("valid").alias("usable"), "n_probes",
        F.when(F.col("valid"), object_count(F.col("streams"))).alias("n_tracks"))


def explode_tracks(probes: DataFrame, *keep: str) -> DataFrame:
    """Tracks of each path's latest usable probe, with flattened attributes
    and the columns ``keep`` of the probe."""
    # Only names with a dot can repeat a flattened key; then the text tells which came last.
    usable = latest_probe(probes).where("valid").withColumn(
        "_text", F.when(F.col("probe_json").rlike(J.DOTTED_NAME), F.col("probe_json")))
    t = F.col("_t")
    tracks = _track_elements(usable, "path", "_text", *keep).select(
        "path", "track_pos", *keep, "_t", "_text",
        J.int_value(J.member(t, "index")).alias("stream_index"),
        J.string_value(J.member(t, "codec_type")).alias("codec_type"))
    text = "try_element_at(from_json(_text, 'streams array<string>').streams, track_pos + 1)"
    return (J.with_flattened(tracks, "_t", "_attrs", text)
            .select("path", "track_pos", "stream_index", "codec_type",
                    F.map_from_entries("_attrs").alias("attrs"), *keep))


def flatten_json(tracks: DataFrame) -> DataFrame:
    """Every scalar attribute of every track as (key, value) rows."""
    return tracks.select("path", "track_pos", F.explode("attrs").alias("key", "value"))


def group_tracks(tracks: DataFrame) -> DataFrame:
    """Per file and track type: how many tracks and their positions."""
    return (tracks.groupBy("path", "codec_type")
            .agg(F.count("*").cast("int").alias("n_tracks"),
                 F.array_sort(F.collect_list("track_pos")).alias("positions")))


def probe_layout_changes(probes: DataFrame) -> DataFrame:
    """Files whose two latest usable probes list different track types."""
    valid = with_streams(distinct_probes(probes)).where("valid")
    layout = F.array_join(F.transform(
        F.filter("streams", lambda e: J.is_object(e)),
        lambda e: F.coalesce(J.string_value(J.member(e, "codec_type")), F.lit("?"))), ",")
    w = Window.partitionBy("path").orderBy(*latest_order())
    ranked = (valid.select("path", "probe_id", "probed_at", layout.alias("layout"))
              .withColumn("_rn", F.row_number().over(w)).where("_rn <= 2"))
    return (ranked.groupBy("path")
            .agg(F.max_by("layout", F.when(F.col("_rn") == 2, 1).otherwise(0)).alias("old_layout"),
                 F.max_by("layout", F.when(F.col("_rn") == 1, 1).otherwise(0)).alias("new_layout"),
                 F.max_by("probe_id", F.when(F.col("_rn") == 1, 1).otherwise(0)).alias("new_probe_id"),
                 F.count("*").alias("_n"))
            .where((F.col("_n") == 2) & (F.col("old_layout") != F.col("new_layout")))
            .drop("_n"))


def first_video_size(tracks: DataFrame) -> DataFrame:
    """coded_width and coded_height of each file's first video track, 0 when
    missing or not an integer. A later video track never replaces it."""
    videos = tracks.where(F.col("codec_type") == "video").select(
        "path", "track_pos",
        _int_attr(F.col("attrs"), "coded_width").alias("width"),
        _int_attr(F.col("attrs"), "coded_height").alias("height"))
    first = videos.groupBy("path").agg(
        F.min_by(F.struct("track_pos", "width", "height"), "track_pos").alias("t"))
    return first.select("path", "t.track_pos", "t.width", "t.height")


def _int_attr(attrs, key) -> F.Column:
    """An attribute read as an integer: decimal digits with an optional sign;
    0 when missing or not an integer."""
    v = F.try_element_at(attrs, F.lit(key))
    is_int = v.rlike("^[+-]?[0-9]+$")
    return F.coalesce(F.when(is_int, v.try_cast("int")), F.lit(0))
