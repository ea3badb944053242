"""Continuous versions of the catalog, probe and result-log jobs.

Each job reads a folder that new Parquet files land in, with the table's
declared schema, and runs as Structured Streaming with a checkpoint, so a
stopped job resumes from its last committed micro-batch. Sinks written from
``foreachBatch`` go to one folder per batch id, overwritten when a batch is
replayed after a failure, which makes every batch's effect exactly-once.

``run_available`` drives a job over everything that has landed and stops
(``Trigger.AvailableNow``), which is how a scheduler would run it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.plans import catalog as C
from reelhouse.plans import pending as PD
from reelhouse.plans import probes as PR
from reelhouse.plans import results as R
from reelhouse.plans.policy import PolicyBook
from reelhouse.sources.tables import SCHEMAS

# Watermark delay for duplicate deliveries: copies of a report or probe are
# identical, event time included, and arrive next to each other in time.
DEDUP_DELAY = "1 hour"
# Reports can be logged up to six days after their step ended; windows stay
# open one day longer than that.
LATE_DELAY = "7 days"


@dataclass
class StreamPaths:
    """Where a streaming job reads and writes: the landing folder, its
    checkpoint and its output folder (all on storage shared by executors)."""

    landing: str
    checkpoint: str
    output: str


def read_landing(spark: SparkSession, table: str, landing: str,
                 files_per_batch: int = 1) -> DataFrame:
    """Stream the files landing in ``landing`` with the table's schema."""
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def run_available(query_builder) -> None:
    """Start a writer, process everything available, then stop."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _batch_dir(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id:09d}"


# ---------------------------------------------------------------------------
# Result log streams


def run_status_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Per run and stage: ok, error and lost step counts, late reports
    included and repeated deliveries counted once.

    Deduplication keys on result_id with the log time, under a watermark,
    so its state is bounded; the counts are a stateful aggregation whose
    changed rows each batch writes, the latest per key being current.
    """
    results = (read_landing(spark, "job_results", paths.landing, files_per_batch)
               .withWatermark("logged_at", DEDUP_DELAY)
               .dropDuplicates(["result_id", "logged_at"]))
    counts = (results.groupBy("run_id", "stage")
              .agg(F.count_if(F.col("status") == "ok").alias("n_ok"),
                   F.count_if(F.col("status") == "error").alias("n_error"),
                   F.count_if(F.col("status").isNull()).alias("n_lost")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).drop("batch") \
            .write.mode("overwrite").parquet(_batch_dir(paths.output, batch_id))

    run_available(counts.writeStream.outputMode("update")
                  .option("checkpointLocation", paths.checkpoint).foreachBatch(write))
    return latest_per_key(spark, paths.output, ["run_id", "stage"])


def hourly_stage_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Steps finished per stage in one-hour event-time windows (ended_at),
    with reports up to six days late still counted in their window."""
    results = (read_landing(spark, "job_results", paths.landing, files_per_batch)
               .where(F.col("ended_at").isNotNull())
               .withWatermark("ended_at", LATE_DELAY)
               .dropDuplicates(["result_id", "ended_at"]))
    counts = (results.groupBy(F.window("ended_at", "1 hour").alias("w"), "stage")
              .agg(F.count_if(F.col("status") == "ok").alias("n_ok"),
                   F.count_if(F.col("status") == "error").alias("n_error"),
                   F.sum("out_bytes").alias("out_bytes"))
              .select(F.col("w.start").alias("window_start"), "stage", "n_ok", "n_error", "out_bytes"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(paths.output, batch_id))

    run_available(counts.writeStream.outputMode("update")
                  .option("checkpointLocation", paths.checkpoint).foreachBatch(write))
    return latest_per_key(spark, paths.output, ["window_start", "stage"])


def latest_per_key(spark: SparkSession, base: str, keys) -> DataFrame:
    """The newest row per key over an update log written one folder per batch."""
    log = spark.read.option("basePath", base).parquet(base)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch")


def file_status_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Keep the per-run, per-file status table current as reports arrive.

    A streaming aggregation by (run_id, path) keeps each file run's reports
    in the state store (a handful of steps per file run). Each micro-batch
    receives the file runs it changed, with all their reports, derives their
    status with the batch ``file_status`` and appends it to an update log;
    the current table is the latest row per key. A batch therefore costs in
    proportion to the file runs it touched. Reports may arrive in any order
    and however late: a copy equals the report that the state already holds.
    """
    results = read_landing(spark, "job_results", paths.landing, files_per_batch)
    step = F.struct("result_id", "stage", "codec_type", "attempt", "status", "error",
                    "started_at", "ended_at")
    runs = results.groupBy("run_id", "path").agg(F.collect_set(step).alias("steps"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Dealt out by run and file once, which serves every step of the status.
        steps = (batch.repartition("run_id", "path")
                 .select("run_id", "path", F.explode("steps").alias("s")).select("run_id", "path", "s.*"))
        (R.file_status(steps, ("run_id", "path", "result_id")).drop("_start", "_end")
         .write.mode("overwrite").parquet(_batch_dir(paths.output, batch_id)))

    run_available(runs.writeStream.outputMode("update")
                  .option("checkpointLocation", paths.checkpoint).foreachBatch(write))
    return latest_per_key(spark, paths.output, ["run_id", "path"])


# ---------------------------------------------------------------------------
# Probe stream


def probe_ingest_stream(spark: SparkSession, paths: StreamPaths,
                        files_per_batch: int = 1) -> tuple[DataFrame, DataFrame]:
    """Append tracks of valid probes exactly once per probe and quarantine
    the rest. Returns (tracks, quarantine) as read back from the sinks;
    ``is_latest`` marks quarantined probes that are their path's latest."""
    probes = (read_landing(spark, "probes", paths.landing, files_per_batch)
              .withWatermark("probed_at", DEDUP_DELAY)
              .dropDuplicates(["probe_id", "probed_at"]))
    tracks_dir, bad_dir, newest_dir = (f"{paths.output}/{name}" for name in ("tracks", "quarantine", "newest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Kept, as each of the three sinks would else read and parse the batch anew.
        rows = PR.parsed_rows(batch).persist()
        try:
            PR.track_rows(rows).write.mode("overwrite").parquet(_batch_dir(tracks_dir, batch_id))
            (rows.where(F.col("reason").isNotNull()).select("probe_id", "path", "probed_at", "reason")
             .write.mode("overwrite").parquet(_batch_dir(bad_dir, batch_id)))
            (rows.groupBy("path").agg(F.max(F.struct("probed_at", "probe_id")).alias("newest"))
             .write.mode("overwrite").parquet(_batch_dir(newest_dir, batch_id)))
        finally:
            rows.unpersist()

    run_available(probes.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write))
    tracks = spark.read.option("basePath", tracks_dir).parquet(tracks_dir).drop("batch")
    bad = spark.read.option("basePath", bad_dir).parquet(bad_dir).drop("batch")
    newest = spark.read.option("basePath", newest_dir).parquet(newest_dir).groupBy("path").agg(F.max("newest").alias("newest"))
    latest = newest.select(F.col("newest.probe_id").alias("probe_id"), F.lit(True).alias("is_latest"))
    return tracks, bad.join(latest, "probe_id", "left").withColumn("is_latest", F.coalesce("is_latest", F.lit(False)))


# ---------------------------------------------------------------------------
# Listing stream

# An empty file of this name and a scan id, put beside the landed files, tells
# that the scan has landed whole. Readers of the folder pass over it.
COMPLETE = "_complete-"


def _names(spark: SparkSession, folder: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def mark_complete(spark: SparkSession, landing: str, scan_id: int) -> None:
    """Say that all files of a scan have landed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{landing}/{COMPLETE}{scan_id}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True).close()


def pending_feed_stream(spark: SparkSession, paths: StreamPaths, libraries: DataFrame,
                        book: PolicyBook, files_per_batch: int = 64) -> DataFrame:
    """Emit each file the first time it is pending as of a scan.

    A scan may land as any number of files. Its rows are held until it is
    marked complete (``mark_complete``); scans are then taken in the order of
    their ids. The pending set as of a scan is anti joined with what earlier
    scans emitted, and written to a folder of its own. A restart goes on with
    the first scan that has no finished folder, so no path is emitted twice.
    """
    held, emitted = f"{paths.output}/held", f"{paths.output}/emitted"

    def hold(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("scan", F.col("scan_id")).write.mode("overwrite").partitionBy("scan")
         .parquet(_batch_dir(held, batch_id)))

    run_available(read_landing(spark, "file_listing", paths.landing, files_per_batch).writeStream
                  .option("checkpointLocation", paths.checkpoint).foreachBatch(hold))

    done = [int(n.partition("=")[2]) for n in _names(spark, emitted) if "_SUCCESS" in _names(spark, f"{emitted}/{n}")]
    complete = sorted(int(n.removeprefix(COMPLETE)) for n in _names(spark, paths.landing) if n.startswith(COMPLETE))
    schema = "path string, first_scan long, library_id int, policy_id int"
    for scan in complete:
        if scan in done:
            continue
        rows = (spark.read.option("basePath", held).parquet(held).where(F.col("scan") == scan)
                .select(*SCHEMAS["file_listing"].fieldNames()))
        new = PD.pending_files(C.scan_files(rows, libraries, scan_id=scan), libraries, book).select(
            "path", F.lit(scan).cast("long").alias("first_scan"), "library_id", "policy_id")
        if done:
            seen = spark.read.schema(schema).parquet(*(f"{emitted}/scan={s}" for s in done))
            new = new.join(seen.select("path"), "path", "left_anti")
        new.write.mode("overwrite").parquet(f"{emitted}/scan={scan}")
        done.append(scan)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{emitted}/scan={s}" for s in done))
