"""One function per report or job, each taking ``(spark, root)``.

``root`` is the folder holding the installation's tables as Parquet
(``libraries``, ``policies``, ``file_listing``, ``probes``, ``job_results``,
and for forecasts ``track_sizes`` and ``encode_history``). Each function reads what it needs with declared schemas
and returns a lazy DataFrame; nothing is computed until the caller acts on
it, except the single scalar lookup of the latest scan id, which lets the
scan filter reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import catalog as C
from reelhouse.plans import pending as PD
from reelhouse.plans import policy as P
from reelhouse.plans import probes as PR
from reelhouse.plans import results as R
from reelhouse.plans import schedule as SC
from reelhouse.plans import sorter as S
from reelhouse.plans.reclaim import reclaim_plan
from reelhouse.plans.repair import repair_plan
from reelhouse.plans.selection import Selection, pattern_stats
from reelhouse.plans.subtitles import lost_subtitles
from reelhouse.plans.transcode import TranscodePlan, target_collisions as _target_collisions
from reelhouse.session import materialize
from reelhouse.sources.tables import MediaTables

# Run id used in output names when the caller gives none.
DEFAULT_RUN_ID = "dryrun"


def _t(spark: SparkSession, root: str) -> MediaTables:
    return MediaTables(spark, root)


def _files(t: MediaTables) -> DataFrame:
    return materialize(C.scan_files(t.listing, t.libraries))


# Evaluated policies per (session, policies table version); policies are
# configuration and rarely change, while every planning query needs them.
_BOOKS: dict = {}


def _book(t: MediaTables) -> P.PolicyBook:
    key = (id(t.spark), t.table_path("policies"), t.table_version("policies"))
    if key not in _BOOKS:
        _BOOKS.clear()
        _BOOKS[key] = P.PolicyBook(t.policies)
    return _BOOKS[key]


def _pending(t: MediaTables, files: DataFrame | None = None, book=None,
             stored: bool = True) -> DataFrame:
    """The pending set; stored once (``materialize``) when the caller reads
    it more than once, as the planning queries do."""
    files = files if files is not None else _files(t)
    pending = PD.pending_files(files, t.libraries, book or _book(t))
    return materialize(pending) if stored else pending


def _tracks(t: MediaTables, files: DataFrame | None = None) -> DataFrame:
    """explode_tracks, for the paths of ``files`` only when given.

    The semi join on path comes before the probe documents are parsed, and
    shares its shuffle by path with the latest-probe window, so only the
    probes of those files are parsed and flattened.
    """
    probes = t.probes
    if files is not None:
        probes = probes.join(files.select("path"), "path", "left_semi")
    return PR.explode_tracks(probes)


def _selection(t: MediaTables) -> Selection:
    book = _book(t)
    pending = _pending(t, book=book)
    return Selection(pending, _tracks(t, pending), book)


def _plan(t: MediaTables, run_id: str) -> TranscodePlan:
    book = _book(t)
    pending = _pending(t, book=book)
    return TranscodePlan(pending, _tracks(t, pending), book, run_id)


# --- catalog ---------------------------------------------------------------

def scan_files(spark, root):
    return _files(_t(spark, root))


def split_path(spark, root):
    return C.split_path(_t(spark, root).listing)


def storage_by_scan(spark, root):
    t = _t(spark, root)
    return C.storage_by_scan(t.listing, t.libraries)


def listing_changes(spark, root):
    return C.listing_changes(_t(spark, root).listing)


def listing_quality(spark, root):
    return C.listing_quality(_t(spark, root).listing)


def folder_tree_sizes(spark, root):
    return C.folder_tree_sizes(_files(_t(spark, root)))


def approx_distinct_files(spark, root):
    t = _t(spark, root)
    return C.approx_distinct_files(t.listing, t.libraries)


# --- policies and pending files ---------------------------------------------

def policy_validation(spark, root):
    return _book(_t(spark, root)).validation


def filter_extension(spark, root):
    t = _t(spark, root)
    return PD.filter_extension(_files(t), t.libraries, _book(t)).select("path", "library_id", "ext")


def filter_hidden(spark, root):
    return PD.filter_hidden(_files(_t(spark, root))).select("path", "file_name")


def skip_processed(spark, root):
    return PD.skip_processed(_files(_t(spark, root))).select("path", "folder", "stem")


def pending_files(spark, root):
    return _pending(_t(spark, root), stored=False)


def folder_progress(spark, root):
    t = _t(spark, root)
    return PD.folder_progress(_files(t), t.libraries, _book(t))


def library_readiness(spark, root):
    t = _t(spark, root)
    return PD.library_readiness(_files(t), t.libraries, _book(t))


def stale_merged_files(spark, root):
    t = _t(spark, root)
    return PD.stale_merged_files(_files(t), t.libraries, _book(t))


def orphan_markers(spark, root):
    t = _t(spark, root)
    return PD.orphan_markers(_files(t), t.libraries, _book(t))


def transcode_savings(spark, root):
    t = _t(spark, root)
    return PD.transcode_savings(_files(t), t.libraries, _book(t))


def repair_interrupted_runs(spark, root):
    """What to do with each file that crashed runs left behind."""
    t = _t(spark, root)
    return repair_plan(_files(t), t.libraries, _book(t))


def hidden_folder_media(spark, root):
    t = _t(spark, root)
    return PD.hidden_folder_media(_files(t), t.libraries, _book(t))


def review_sample(spark, root, k: int = 20, seed: int = 0):
    return PD.review_sample(_pending(_t(spark, root), stored=False), k, seed)


def target_collisions(spark, root):
    t = _t(spark, root)
    files = _files(t)
    book = _book(t)
    return _target_collisions(_pending(t, files, book, stored=False), files, book)


# --- probes ------------------------------------------------------------------

def ingest_probes(spark, root):
    return PR.ingest_probes(_t(spark, root).probes)


def probe_quarantine(spark, root):
    return PR.probe_quarantine(_t(spark, root).probes)


def latest_probes(spark, root):
    return PR.latest_probes(_t(spark, root).probes)


def explode_tracks(spark, root):
    return _tracks(_t(spark, root))


def flatten_json(spark, root):
    return PR.flatten_json(_tracks(_t(spark, root)))


def group_tracks(spark, root):
    return PR.group_tracks(_tracks(_t(spark, root)))


def probe_layout_changes(spark, root):
    return PR.probe_layout_changes(_t(spark, root).probes)


def codec_inventory(spark, root):
    t = _t(spark, root)
    files = _files(t)
    tracks = _tracks(t, files).select("path", "codec_type",
                                      F.try_element_at("attrs", F.lit("codec_name")).alias("codec_name"))
    return (files.select("path", "library_id").join(tracks, "path")
            .groupBy("library_id", "codec_type", "codec_name")
            .agg(F.count("*").alias("n_tracks"), F.count_distinct("path").alias("n_files")))


def unprobed_pending(spark, root):
    t = _t(spark, root)
    files = _files(t)
    pending = _pending(t, files, stored=False).select("path", "library_id")
    mtimes = files.select("path", "mtime")
    latest = PR.latest_probes(t.probes).select("path", "usable", "probed_at")
    reason = (F.when(F.col("usable").isNull(), "never").when(~F.col("usable"), "unusable")
              .when(F.col("probed_at") < F.col("mtime"), "stale"))
    return (pending.join(mtimes, "path").join(latest, "path", "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("path", "library_id", "reason"))


def first_video_size(spark, root):
    return PR.first_video_size(_tracks(_t(spark, root)))


def filter_dimensions(spark, root):
    return S.filter_dimensions(PR.first_video_size(_tracks(_t(spark, root)))).select(
        "path", "width", "height")


def classify_shape(spark, root):
    return S.classify_tracks(_tracks(_t(spark, root)))


def resolution_bucket(spark, root):
    return S.resolution_histogram(S.classify_tracks(_tracks(_t(spark, root))))


def sort_by_resolution_run(spark, root):
    t = _t(spark, root)
    files = _files(t)
    videos = files.where(F.col("ext").isin(*S.SORTED_EXTENSIONS))
    return S.sort_plan(files, _tracks(t, videos), t.libraries)


def write_by_resolution(spark, root):
    return S.move_list(sort_by_resolution_run(spark, root))


# --- selection and planning --------------------------------------------------

def join_rules(spark, root):
    return _selection(_t(spark, root)).join_rules()


def match_preferences(spark, root):
    return _selection(_t(spark, root)).match_preferences()


def score_tracks(spark, root):
    return _selection(_t(spark, root)).score_tracks()


def select_best_track(spark, root):
    return _selection(_t(spark, root)).select_best_track()


def select_first_track(spark, root):
    return _selection(_t(spark, root)).select_first_track()


def decide_copy(spark, root):
    return _selection(_t(spark, root)).decide_copy()


def preference_misses(spark, root):
    return _selection(_t(spark, root)).preference_misses()


def copy_share_by_library(spark, root):
    return _selection(_t(spark, root)).copy_share_by_library()


def extract_subtitles_run(spark, root):
    """Text subtitles that the next run would lose, and the SRT file for each."""
    t = _t(spark, root)
    files = _files(t)
    pending = _pending(t, files)
    return lost_subtitles(files, pending, _tracks(t, pending), _book(t))


def match_value(spark, root):
    t = _t(spark, root)
    return pattern_stats(_tracks(t), _book(t))


def output_paths(spark, root, run_id: str = DEFAULT_RUN_ID):
    return _plan(_t(spark, root), run_id).output_paths()


def transcode_args(spark, root, run_id: str = DEFAULT_RUN_ID):
    return _plan(_t(spark, root), run_id).transcode_args()


def plan_mux(spark, root, run_id: str = DEFAULT_RUN_ID):
    return _plan(_t(spark, root), run_id).plan_mux()


def plan_transcode_run(spark, root, run_id: str = DEFAULT_RUN_ID):
    return _plan(_t(spark, root), run_id).plan_transcode_run()


def run_forecast(spark, root):
    """Expected transcode work of the next run per library and track type."""
    t = _t(spark, root)
    kept = _selection(t).decided.select("library_id", "codec_type", "action")
    return R.run_forecast(kept, t.results)


def transcode_job_plan(spark, root, run_id: str = DEFAULT_RUN_ID):
    """The executable plan: one row per pending file, its tracks carrying
    their encoder arguments, colliding targets flagged."""
    return _plan(_t(spark, root), run_id).job_plan()


def policy_change_impact(spark, root, library_id: int = 6, policy_id: int = 2,
                         run_id: str = DEFAULT_RUN_ID):
    """How the plan of one library's pending files changes under another
    valid policy."""
    t = _t(spark, root)
    book = _book(t)
    book.require_valid([policy_id])
    pending = _pending(t, book=book).where(F.col("library_id") == library_id)
    tracks = _tracks(t, pending)
    old = TranscodePlan(pending, tracks, book, run_id).file_plan()
    swapped = pending.withColumn("policy_id", F.lit(policy_id).cast("int"))
    new = TranscodePlan(swapped, tracks, book, run_id).file_plan()
    return (old.select("path", F.col("selected").alias("old_selected"),
                       F.col("mux_mode").alias("old_mux_mode"))
            .join(new.select("path", F.col("selected").alias("new_selected"),
                             F.col("mux_mode").alias("new_mux_mode")), "path")
            .select("path", "old_selected", "new_selected", "old_mux_mode", "new_mux_mode",
                    ((F.col("old_selected") != F.col("new_selected"))
                     | (F.col("old_mux_mode") != F.col("new_mux_mode"))).alias("changed")))


# --- worker results ----------------------------------------------------------

def dedup_results(spark, root):
    return R.dedup_results(_t(spark, root).results)


def _status(t):
    return R.file_status(t.results)


def file_status(spark, root):
    return _status(_t(spark, root)).drop("_start", "_end")


def run_summary(spark, root):
    return R.run_summary(_status(_t(spark, root)))


def error_breakdown(spark, root):
    return R.error_breakdown(_status(_t(spark, root)))


def worker_failure_rates(spark, root):
    return R.worker_failure_rates(_t(spark, root).results)


def gpu_busy_time(spark, root):
    return R.gpu_busy_time(_t(spark, root).results)


def stage_durations(spark, root):
    return R.stage_durations(_t(spark, root).results)


def approx_stage_quantiles(spark, root):
    return R.approx_stage_quantiles(_t(spark, root).results)


def approx_top_errors(spark, root, k: int = 10):
    failed = R.dedup_results(_t(spark, root).results).where(F.col("status") == "error")
    return R.approx_top_errors(failed, k)


def file_run_history(spark, root):
    return R.file_run_history(_status(_t(spark, root)))


def retry_recovery(spark, root):
    return R.retry_recovery(_status(_t(spark, root)))


def resume_after_stop(spark, root):
    return R.resume_after_stop(_t(spark, root).results)


def _ledger_rows(t: MediaTables, run_id_col="run_id"):
    """Publish ledger rows from the result log, with the paths the policy
    of the file's root library gives."""
    pubs = R.publish_steps(t.results)
    libs = C.root_library(pubs.select("path"), t.libraries)
    out_ext = _book(t).out_exts
    from reelhouse.functions.paths import with_path_parts
    from reelhouse.plans.transcode import archive_path, final_path
    rows = (with_path_parts(pubs).join(libs, "path", "left")
            .join(t.libraries.select(F.col("library_id").alias("root_library_id"), "policy_id"),
                  "root_library_id", "left")
            .join(out_ext, "policy_id", "left"))
    return rows.select("path", "run_id", final_path().alias("final_path"),
                       archive_path().alias("archive_path"), "published_at")


def publish_outputs(spark, root):
    return _ledger_rows(_t(spark, root))


def undo_run(spark, root, run_id: str | None = None):
    """How to put originals back and which outputs to remove, to undo a run."""
    t = _t(spark, root)
    return R.undo_plan(materialize(_ledger_rows(t)), _files(t), run_id)


def reclaim_originals_run(spark, root):
    """Which kept originals can go, since their outputs prove complete, and
    why the others have to stay."""
    t = _t(spark, root)
    return reclaim_plan(_files(t), t.libraries, _book(t), _ledger_rows(t), t.probes)


def published_still_pending(spark, root):
    t = _t(spark, root)
    files = _files(t)
    latest_scan = C.latest_scan_id(t.listing)
    scan_start = (t.listing.where(F.col("scan_id") == F.lit(latest_scan))
                  .agg(F.min("scanned_at")).first()[0])
    pending = _pending(t, files, stored=False).select("path").join(files.select("path", "mtime"), "path")
    ledger = _ledger_rows(t).select("path", "run_id", "published_at")
    hits = (pending.join(ledger, "path")
            .where((F.col("published_at") < F.lit(scan_start)) & (F.col("published_at") >= F.col("mtime"))))
    return (hits.groupBy("path")
            .agg(F.max_by(F.struct("run_id", "published_at"), F.struct("published_at", "run_id")).alias("l"))
            .select("path", "l.run_id", "l.published_at"))


def _planned_times(t: MediaTables, pending: DataFrame) -> DataFrame:
    from reelhouse.models.forecast import planned_encode_times
    tracks = PR.explode_tracks(t.probes.join(pending.select("path"), "path", "left_semi"), "probe_id")
    return planned_encode_times(Selection(pending, tracks, _book(t)).decided, t.track_sizes, t.encode_history)


def transcode_time_model(spark, root):
    """Every track the next run keeps, with the seconds its encode will take."""
    t = _t(spark, root)
    return _planned_times(t, _pending(t)).select(
        "path", "library_id", "policy_id", "codec_type", "track_pos", "stream_index", "action", "predicted_s")


def schedule_run(spark, root, gpus: int = 4, workers_per_gpu: int = 1):
    """The worker and GPU of every pending file, with equal loads."""
    t = _t(spark, root)
    pending = _pending(t)
    return SC.balanced(SC.file_loads(pending, _planned_times(t, pending)), gpus, workers_per_gpu)


def failure_risk_model(spark, root):
    """The chance that the next run of each pending file fails."""
    from reelhouse.models.forecast import failure_risks
    t = _t(spark, root)
    files = _files(t)
    pending = _pending(t, files)
    policies = t.libraries.select("library_id", "policy_id")
    return failure_risks(pending, _status(t), files.join(policies, "library_id", "left"), _tracks(t, files))


def catalog_upsert(spark, root):
    """Apply every scan, in scan order, as an upsert into the file catalog.

    Each version of the catalog is written below the checkpoint folder and
    read back, so every step starts from stored data with a short lineage.
    """
    from reelhouse.jobs.catalog import build_catalog
    return build_catalog(spark, _t(spark, root))
