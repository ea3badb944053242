"""The worker result log: per-file outcomes, run reports and step statistics.

Workers report one row per step: each kept track's transcode, then the mux,
then the publish. Reports may be delivered twice (same result_id) or days
late, and a lost worker leaves a null status. A step can be retried
(attempt 2); the highest attempt of each (run, file, stage, track type) is
the one that counts.

Per-file work is keyed by (run_id, path). One backfill run holds a large
share of all rows, so nothing here groups by run alone before a map-side
partial aggregate has reduced the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.ranks import nearest_rank_percentiles
from reelhouse.session import small_side

STAGE_ORDER = {"transcode": 0, "mux": 1, "publish": 2}


def _stage_rank(stage) -> Column:
    expr = None
    for name, rank in STAGE_ORDER.items():
        expr = F.when(stage == name, rank) if expr is None else expr.when(stage == name, rank)
    return expr.otherwise(len(STAGE_ORDER))


def seconds_between(start, end) -> Column:
    """end - start in seconds as a double, microsecond exact."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def dedup_results(results: DataFrame, keys=("result_id",)) -> DataFrame:
    """One row per result_id (copies of a report are identical).

    Reports that lie together by other columns, as by run and file, need no
    shuffle if ``keys`` names these columns too."""
    return results.dropDuplicates([*keys])


def kept_steps(results: DataFrame, keys=("result_id",)) -> DataFrame:
    """Per (run, file, stage, track type) the report of the highest attempt."""
    w = Window.partitionBy("run_id", "path", "stage", "codec_type").orderBy(
        F.col("attempt").desc(), F.col("result_id").desc())
    return (dedup_results(results, keys).withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


def _failing(status) -> Column:
    return status.isNull() | (status == "error")


def _first_failure() -> Column:
    """Struct ordering kept steps for 'first failing step': stage order,
    then track type with nulls last."""
    return F.struct(_stage_rank(F.col("stage")).alias("r"),
                    F.col("codec_type").isNull().alias("n"), F.col("codec_type").alias("c"))


def file_status(results: DataFrame, keys=("result_id",)) -> DataFrame:
    """Per run and file: ok, the failed stage and the first error.

    ``keys`` tell reports apart, see ``dedup_results``."""
    steps = kept_steps(results, keys)
    fail_key = F.when(_failing(F.col("status")), _first_failure())
    failed = F.min_by(F.struct("stage", "status", "error"), fail_key)
    agg = (steps.groupBy("run_id", "path")
           .agg(F.count_if((F.col("stage") == "publish") & (F.col("status") == "ok")).alias("_pub_ok"),
                F.count_if(_failing(F.col("status"))).alias("_n_fail"),
                failed.alias("_f"),
                F.count("*").cast("int").alias("n_steps"),
                F.min("started_at").alias("_start"), F.max("ended_at").alias("_end")))
    ok = (F.col("_pub_ok") > 0) & (F.col("_n_fail") == 0)
    has_fail = F.col("_n_fail") > 0
    return agg.select(
        "run_id", "path", ok.alias("ok"),
        F.when(~ok & has_fail, F.col("_f.stage")).alias("failed_stage"),
        F.when(ok, None).when(has_fail, F.when(F.col("_f.status").isNull(), F.lit("lost"))
                              .otherwise(F.col("_f.error"))).otherwise(F.lit("incomplete")).alias("error"),
        "n_steps", "_start", "_end")


def run_summary(statuses: DataFrame) -> DataFrame:
    """Per run: completed, errored, total, percentages and elapsed seconds.

    Percentages are rounded half up to three places in decimal arithmetic,
    so a value like 12.3445 is not at the mercy of binary floating point.
    """
    agg = (statuses.groupBy("run_id")
           .agg(F.count_if("ok").alias("completed"), F.count_if(~F.col("ok")).alias("errored"),
                F.count("*").alias("total"), F.min("_start").alias("_s"), F.max("_end").alias("_e")))

    def pct(c):
        share = F.try_divide(F.col(c).cast("decimal(20,0)") * F.lit(100), F.col("total").cast("decimal(20,0)"))
        return F.when(F.col("total") > 0, F.round(share, 3).cast("double"))

    return agg.select("run_id", F.col("completed").cast("long"), F.col("errored").cast("long"),
                      "total", pct("completed").alias("pct_completed"),
                      pct("errored").alias("pct_errored"),
                      seconds_between(F.col("_s"), F.col("_e")).alias("elapsed_s"))


def error_line(error) -> Column:
    """The error's text up to its first line break, white space trimmed."""
    first = F.regexp_extract(error, r"^[^\r\n]*", 0)
    return F.regexp_replace(first, r"^\s+|\s+$", "")


def error_breakdown(statuses: DataFrame) -> DataFrame:
    return (statuses.where(~F.col("ok"))
            .groupBy("run_id", "failed_stage", error_line(F.col("error")).alias("error_line"))
            .agg(F.count("*").alias("n_files")))


def worker_failure_rates(results: DataFrame) -> DataFrame:
    return (dedup_results(results).groupBy("worker")
            .agg(F.count("*").alias("n_reports"),
                 F.count_if(F.col("status") == "error").alias("n_error"),
                 F.count_if(F.col("status").isNull()).alias("n_lost"))
            .withColumn("fail_rate", (F.col("n_error") + F.col("n_lost")) / F.col("n_reports")))


def gpu_busy_time(results: DataFrame) -> DataFrame:
    rows = dedup_results(results).where(
        F.col("gpu_id").isNotNull() & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    return (rows.groupBy("run_id", "worker", "gpu_id")
            .agg(F.count("*").alias("n_steps"),
                 F.sum(seconds_between(F.col("started_at"), F.col("ended_at"))).alias("busy_s"),
                 F.min("started_at").alias("first_start"), F.max("ended_at").alias("last_end")))


def step_durations(results: DataFrame) -> DataFrame:
    """Successful steps with their duration in seconds."""
    return (dedup_results(results)
            .where((F.col("status") == "ok") & F.col("ended_at").isNotNull())
            .select("stage", "codec_type",
                    seconds_between(F.col("started_at"), F.col("ended_at")).alias("d")))


def stage_durations(results: DataFrame) -> DataFrame:
    """Exact count, mean, nearest-rank p50/p90 and max per stage and type.

    Durations are whole microseconds, so sums and order are exact; seconds
    are microseconds / 10^6, as everywhere else. The percentiles come from
    a range-partitioned ranking (``nearest_rank_percentiles``), so the
    largest group (video transcodes of the backfill run) is spread over
    many tasks rather than sorted in one.
    """
    micros = (dedup_results(results)
              .where((F.col("status") == "ok") & F.col("ended_at").isNotNull())
              .select("stage", "codec_type",
                      (F.unix_micros("ended_at") - F.unix_micros("started_at")).alias("u")))
    pct, stats = nearest_rank_percentiles(micros, ["stage", "codec_type"], "u", [50, 90])
    pct = pct.select(F.col("stage").alias("_stage"), F.col("codec_type").alias("_type"), "p50", "p90")
    same_group = (stats["stage"].eqNullSafe(pct["_stage"])
                  & stats["codec_type"].eqNullSafe(pct["_type"]))
    second = F.lit(1_000_000.0)
    return (stats.join(pct, same_group, "left")
            .select("stage", "codec_type", "n",
                    (F.col("total") / F.col("n") / second).alias("mean_s"),
                    (F.col("p50") / second).alias("p50_s"), (F.col("p90") / second).alias("p90_s"),
                    (F.col("max") / second).alias("max_s")))


def run_forecast(kept: DataFrame, results: DataFrame) -> DataFrame:
    """Per library and track type: the tracks the next run keeps, how many
    it encodes and how many it copies, and the hours of transcode steps to
    expect at the mean duration past runs measured for that track type
    (null without history), for sizing the run before it starts.

    ``kept`` is the decided track plan (library_id, codec_type, action).
    The history is one row per track type, so it joins as a broadcast.
    """
    history = (step_durations(results).where(F.col("stage") == "transcode")
               .groupBy("codec_type").agg(F.avg("d").alias("mean_step_s")))
    plan = (kept.groupBy("library_id", "codec_type")
            .agg(F.count("*").alias("n_tracks"),
                 F.count_if(F.col("action") == "transcode").alias("n_encode"),
                 F.count_if(F.col("action") == "copy").alias("n_copy")))
    return (plan.join(small_side(history), "codec_type", "left")
            .select("library_id", "codec_type", "n_tracks", "n_encode", "n_copy", "mean_step_s",
                    (F.col("n_tracks") * F.col("mean_step_s") / F.lit(3600.0)).alias("expected_hours")))


def approx_stage_quantiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 per stage and type from a fixed-size quantile
    sketch per group (rank error at most 1/accuracy)."""
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (step_durations(results).groupBy("stage", "codec_type")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("stage", "codec_type", "n", F.col("q")[0].alias("p50_s"),
                    F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s")))


def file_run_history(statuses: DataFrame) -> DataFrame:
    return (statuses.groupBy("path")
            .agg(F.count("*").alias("n_runs"), F.count_if(~F.col("ok")).alias("n_failed"),
                 F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
                 F.max_by("ok", "run_id").alias("last_ok"), F.bool_or("ok").alias("ever_ok")))


def retry_recovery(statuses: DataFrame) -> DataFrame:
    """Per run: files that had failed in an earlier run, and how many of them
    this run recovered. The earlier-failure test is a running window per
    path, so it never compares runs pairwise."""
    w = Window.partitionBy("path").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    flagged = statuses.withColumn("_failed_before", F.max(F.when(~F.col("ok"), 1).otherwise(0)).over(w))
    return (flagged.where(F.col("_failed_before") == 1)
            .groupBy("run_id")
            .agg(F.count("*").alias("n_retried"), F.count_if("ok").alias("n_recovered"))
            .withColumn("recovered_share", F.col("n_recovered") / F.col("n_retried")))


def resume_after_stop(results: DataFrame) -> DataFrame:
    """Files whose latest run did not publish, with the step that stopped them.
    A publish that succeeded counts whatever was reported after it."""
    done = (results.where((F.col("stage") == "publish") & (F.col("status") == "ok"))
            .select("path", F.col("run_id").alias("last_run_id")).distinct())
    steps = kept_steps(results)
    latest = steps.withColumn("_last", F.max("run_id").over(Window.partitionBy("path"))) \
        .where(F.col("run_id") == F.col("_last"))
    fail_key = F.when(_failing(F.col("status")), _first_failure())
    agg = (latest.groupBy("path", "run_id")
           .agg(F.min_by(F.struct("stage", "status", "error"), fail_key).alias("_f"),
                F.count_if(_failing(F.col("status"))).alias("_n_fail")))
    stopped = F.col("_n_fail") > 0
    return (agg.select("path", F.col("run_id").alias("last_run_id"),
                       F.when(stopped, F.col("_f.stage")).alias("stop_stage"),
                       F.when(stopped, F.col("_f.status")).alias("stop_status"),
                       F.when(stopped, F.col("_f.error")).alias("error"))
            .join(done, ["path", "last_run_id"], "left_anti"))


def publish_steps(results: DataFrame) -> DataFrame:
    """(path, run_id, published_at) for each file and run whose highest
    attempt of the publish step succeeded."""
    pubs = dedup_results(results).where(F.col("stage") == "publish")
    w = Window.partitionBy("path", "run_id").orderBy(F.col("attempt").desc(), F.col("result_id").desc())
    return (pubs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .where(F.col("status") == "ok")
            .select("path", "run_id", F.col("ended_at").alias("published_at")))


# ---------------------------------------------------------------------------
# Heavy hitters


def misra_gries(counts, capacity: int):
    """Reduce a {item: count} summary to at most ``capacity`` items by
    subtracting the (capacity+1)-th largest count (Misra-Gries). Estimates
    never exceed the truth and fall short by at most total/(capacity+1)."""
    if len(counts) <= capacity:
        return dict(counts)
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {k: v - cut for k, v in counts.items() if v > cut}


def approx_top_errors(failed_steps: DataFrame, k: int = 10, capacity: int = 1000) -> DataFrame:
    """The k most frequent error lines from mergeable Misra-Gries summaries.

    Each partition keeps at most ``capacity`` counters, so a task's memory
    is bounded whatever the number of distinct lines. Summaries are merged
    by a grouped sum (map-side combined); each partition under-counts a line
    by at most its rows/(capacity+1), so the merged estimate falls short of
    the truth by at most total/(capacity+1). The final top-k is a
    per-partition top-k and a merge (``TakeOrderedAndProject``).
    """
    import pandas as pd

    lines = failed_steps.select(error_line(F.col("error")).alias("error_line"))

    def summarize(batches):
        acc = {}
        for b in batches:
            for key, c in b["error_line"].value_counts(dropna=False).items():
                key = None if pd.isna(key) else key
                acc[key] = acc.get(key, 0) + int(c)
            acc = misra_gries(acc, capacity)
        if acc:
            yield pd.DataFrame({"error_line": list(acc.keys()), "c": list(acc.values())})

    return (lines.mapInPandas(summarize, "error_line string, c long")
            .groupBy("error_line").agg(F.sum("c").alias("approx_count"))
            .orderBy(F.col("approx_count").desc(), F.col("error_line").asc_nulls_last())
            .limit(k))

def undo_plan(ledger: DataFrame, files: DataFrame, run_id: str | None = None) -> DataFrame:
    """How to take back published runs: path, run_id, archive_path,
    removed_path and status, one row per path whose latest publish belongs to
    ``run_id`` (any run by default).

    For 'undo', the archived original can return to its path, and
    ``removed_path`` is the output to remove. Else the status says what is in
    the way: the output's name is 'unknown', the original is 'missing' or
    'empty', its place is 'occupied', or the output is 'shared' with another
    path.
    """
    latest = (ledger.groupBy("path")
              .agg(F.max_by(F.struct("run_id", "final_path", "archive_path"), "run_id").alias("l"))
              .select("path", "l.*"))
    if run_id is not None:
        latest = latest.where(F.col("run_id") == run_id)
    claims = (ledger.where(F.col("final_path").isNotNull()).groupBy("final_path")
              .agg((F.min("path") != F.max("path")).alias("shared")))

    def listed(name: str, flag: str) -> DataFrame:
        return files.select(F.col("path").alias(name), F.lit(True).alias(flag))

    sizes = files.select(F.col("path").alias("archive_path"), F.lit(True).alias("archived"), "size_bytes")
    rows = (latest.join(claims, "final_path", "left").join(sizes, "archive_path", "left")
            .join(listed("path", "back"), "path", "left").join(listed("final_path", "output"), "final_path", "left"))
    status = (F.when(F.col("final_path").isNull(), "unknown").when(F.col("archived").isNull(), "missing")
              .when(F.coalesce("size_bytes", F.lit(0)) == 0, "empty")
              .when(F.col("back").isNotNull() & (F.col("final_path") != F.col("path")), "occupied")
              .when(F.col("shared"), "shared").otherwise("undo"))
    return (rows.withColumn("status", status)
            .select("path", "run_id", "archive_path",
                    F.when((F.col("status") == "undo") & F.col("output").isNotNull(), F.col("final_path")).alias("removed_path"),
                    "status"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return. Each is an
# independent formulation over the raw tables, used by the tests; they
# favour clarity over speed and compare rows pairwise where the Spark plans
# use keyed joins.

DEDUP_RESULTS_SQL = "SELECT DISTINCT * FROM job_results"

# Highest attempt of every (run, file, stage, track type).
_KEPT_CTE = r"""
d AS (SELECT DISTINCT * FROM job_results),
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, path, stage, codec_type
                                 ORDER BY attempt DESC, result_id DESC) AS rn
    FROM d) WHERE rn = 1
),
kf AS (
  SELECT *, CASE stage WHEN 'transcode' THEN 0 WHEN 'mux' THEN 1 WHEN 'publish' THEN 2 ELSE 3 END AS sr,
         (status IS NULL OR status = 'error') AS failing
  FROM k
),
fs AS (
  SELECT run_id, path,
         bool_or(stage = 'publish' AND status = 'ok') AND NOT bool_or(failing) AS ok,
         bool_or(failing) AS any_fail,
         first(stage ORDER BY sr, codec_type NULLS LAST) FILTER (WHERE failing) AS f_stage,
         first(CASE WHEN status IS NULL THEN 'lost' ELSE error END
               ORDER BY sr, codec_type NULLS LAST) FILTER (WHERE failing) AS f_error,
         count(*)::INT AS n_steps,
         min(started_at) AS s, max(ended_at) AS e
  FROM kf GROUP BY run_id, path
),
file_status AS (
  SELECT run_id, path, ok,
         CASE WHEN ok THEN NULL WHEN any_fail THEN f_stage END AS failed_stage,
         CASE WHEN ok THEN NULL WHEN any_fail THEN f_error ELSE 'incomplete' END AS error,
         n_steps, s, e
  FROM fs
)
"""

FILE_STATUS_SQL = "WITH " + _KEPT_CTE + """
SELECT run_id, path, ok, failed_stage, error, n_steps FROM file_status
"""

RUN_SUMMARY_SQL = "WITH " + _KEPT_CTE + """
SELECT run_id, count(*) FILTER (WHERE ok) AS completed, count(*) FILTER (WHERE NOT ok) AS errored,
       count(*) AS total,
       round(100.0 * count(*) FILTER (WHERE ok) / count(*), 3) AS pct_completed,
       round(100.0 * count(*) FILTER (WHERE NOT ok) / count(*), 3) AS pct_errored,
       (epoch_us(max(e)) - epoch_us(min(s))) / 1000000.0 AS elapsed_s
FROM file_status GROUP BY run_id
"""

ERROR_BREAKDOWN_SQL = "WITH " + _KEPT_CTE + r"""
SELECT run_id, failed_stage,
       regexp_replace(regexp_extract(error, '^[^\r\n]*'), '^\s+|\s+$', '', 'g') AS error_line,
       count(*) AS n_files
FROM file_status WHERE NOT ok GROUP BY ALL
"""

FILE_RUN_HISTORY_SQL = "WITH " + _KEPT_CTE + """
SELECT path, count(*) AS n_runs, count(*) FILTER (WHERE NOT ok) AS n_failed,
       min(run_id) AS first_run, max(run_id) AS last_run,
       arg_max(ok, run_id) AS last_ok, bool_or(ok) AS ever_ok
FROM file_status GROUP BY path
"""

RETRY_RECOVERY_SQL = "WITH " + _KEPT_CTE + """,
flagged AS (
  SELECT a.run_id, a.path, a.ok FROM file_status a
  WHERE EXISTS (SELECT 1 FROM file_status b WHERE b.path = a.path AND b.run_id < a.run_id AND NOT b.ok)
)
SELECT run_id, count(*) AS n_retried, count(*) FILTER (WHERE ok) AS n_recovered,
       count(*) FILTER (WHERE ok) / count(*) AS recovered_share
FROM flagged GROUP BY run_id
"""

RESUME_AFTER_STOP_SQL = "WITH " + _KEPT_CTE + """,
last AS (SELECT path, max(run_id) AS run_id FROM d GROUP BY path),
lk AS (SELECT kf.* FROM kf JOIN last USING (path, run_id))
SELECT path, run_id AS last_run_id,
       first(stage ORDER BY sr, codec_type NULLS LAST) FILTER (WHERE failing) AS stop_stage,
       first(status ORDER BY sr, codec_type NULLS LAST) FILTER (WHERE failing) AS stop_status,
       first(error ORDER BY sr, codec_type NULLS LAST) FILTER (WHERE failing) AS error
FROM lk GROUP BY path, run_id
HAVING NOT bool_or(stage = 'publish' AND status = 'ok')
"""

WORKER_FAILURE_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_results)
SELECT worker, count(*) AS n_reports, count(*) FILTER (WHERE status = 'error') AS n_error,
       count(*) FILTER (WHERE status IS NULL) AS n_lost,
       (count(*) FILTER (WHERE status = 'error') + count(*) FILTER (WHERE status IS NULL)) / count(*)
         AS fail_rate
FROM d GROUP BY worker
"""

GPU_BUSY_TIME_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_results)
SELECT run_id, worker, gpu_id, count(*) AS n_steps,
       sum(epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS busy_s,
       min(started_at) AS first_start, max(ended_at) AS last_end
FROM d WHERE gpu_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
GROUP BY run_id, worker, gpu_id
"""

STAGE_DURATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_results),
s AS (
  SELECT stage, codec_type, (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS dur
  FROM d WHERE status = 'ok' AND ended_at IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY stage, codec_type ORDER BY dur) AS rn,
         count(*) OVER (PARTITION BY stage, codec_type) AS n
  FROM s
)
SELECT stage, codec_type, count(*) AS n, avg(dur) AS mean_s,
       min(dur) FILTER (WHERE rn * 100 >= n * 50) AS p50_s,
       min(dur) FILTER (WHERE rn * 100 >= n * 90) AS p90_s,
       max(dur) AS max_s
FROM r GROUP BY stage, codec_type
"""

PUBLISH_OUTPUTS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM job_results),
p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path, run_id
                                 ORDER BY attempt DESC, result_id DESC) AS rn
    FROM d WHERE stage = 'publish'
  ) WHERE rn = 1 AND status = 'ok'
),
roots AS (
  SELECT policy_id, rtrim(regexp_replace(root, '/+', '/', 'g'), '/') || '/' AS prefix FROM libraries
),
lib AS (
  SELECT p.path, p.run_id, p.ended_at,
         (SELECT r.policy_id FROM roots r
          WHERE starts_with(regexp_replace(p.path, '/+', '/', 'g'), r.prefix)
          ORDER BY length(r.prefix) DESC LIMIT 1) AS policy_id
  FROM p
),
ext AS (
  SELECT policy_id, policy_json ->> '$.output.extension' AS out_ext
  FROM policies
  WHERE json_valid(policy_json) AND json_type(policy_json, '$.output.extension') = 'VARCHAR'
),
named AS (
  SELECT l.path, l.run_id, l.ended_at, e.out_ext,
         regexp_extract(l.path, '(?s)^(.*/)', 1) AS folder,
         substr(l.path, length(regexp_extract(l.path, '(?s)^(.*/)', 1)) + 1) AS file_name
  FROM lib l LEFT JOIN ext e USING (policy_id)
),
parts AS (
  SELECT *,
         CASE WHEN contains(file_name, '.')
              THEN left(file_name, length(file_name) - length(regexp_extract(file_name, '\.([^.]*)$', 1)) - 1)
              ELSE file_name END AS stem,
         CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '\.([^.]*)$', 1)
              ELSE '' END AS ext
  FROM named
)
SELECT path, run_id, folder || stem || '.' || out_ext AS final_path,
       folder || '.' || stem || '.' || ext AS archive_path, ended_at AS published_at
FROM parts
"""
