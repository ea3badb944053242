"""Learned estimates for scheduling runs: encode time and failure risk.

Encode times are learnt from the record of past encodes, and predicted for
every track that the next run plans. Seconds grow as a power of a track's
size and of its picture, times a factor for each codec, pixel format and
policy, so their logarithm is a linear function. Names are hashed into a
fixed number of features: no list of them reaches the driver, and a codec
never seen before still gets a prediction.

Rows are held out for evaluation by a hash of the file path, so every track
of a file lands on the same side and the score measures files the model has
not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stored

# Share of files held out for evaluation, by path hash.
HOLDOUT_PERCENT = 20
HASHED_FEATURES = 1024


def is_held_out() -> Column:
    return F.pmod(F.xxhash64("path"), F.lit(100)) < HOLDOUT_PERCENT


# ---------------------------------------------------------------------------
# Encode time

NAMES = ["codec", "pixels_as", "policy"]
SIZES = [f"{what}_{kind}" for what in ("bytes", "picture", "no_bytes", "no_picture") for kind in ("video", "other")]


def encode_features(tracks: DataFrame) -> DataFrame:
    """Adds what the encode-time model looks at, from the columns codec_type,
    codec_name, pix_fmt, coded_width, coded_height, track_bytes and policy_id.

    Video and other tracks have slopes of their own. A size that is missing or
    not positive is told by a feature instead."""
    kind = F.coalesce("codec_type", F.lit("?"))

    def named(c: str) -> Column:
        return F.concat(kind, F.lit(" "), F.coalesce(F.col(c).cast("string"), F.lit("?")))

    rows = tracks.withColumns({"codec": named("codec_name"), "pixels_as": named("pix_fmt"), "policy": named("policy_id")})
    sizes = {"bytes": F.col("track_bytes").cast("double"),
             "picture": F.col("coded_width").cast("double") * F.col("coded_height")}
    for what, value in sizes.items():
        known = F.coalesce(value > 0, F.lit(False))
        for name, here in (("video", kind == "video"), ("other", kind != "video")):
            rows = rows.withColumn(f"{what}_{name}", F.when(here & known, F.ln(value)).otherwise(0.0))
            rows = rows.withColumn(f"no_{what}_{name}", F.when(here & ~known, 1.0).otherwise(0.0))
    return rows


def fit_encode_time(history: DataFrame) -> tuple[PipelineModel, float]:
    """Learn the logarithm of ``encode_s`` from the successful encodes, each
    ``encode_id`` counted once. Also returns the factor from the typical to the
    mean time, as loads are sums."""
    done = encode_features(history.where((F.col("status") == "ok") & (F.col("encode_s") > 0))
                           .dropDuplicates(["encode_id"])).withColumn("label", F.ln("encode_s"))
    hasher = FeatureHasher(inputCols=NAMES + SIZES, outputCol="features", numFeatures=HASHED_FEATURES)
    model = Pipeline(stages=[hasher, LinearRegression(regParam=1e-4, solver="normal")]).fit(done)
    mean = model.transform(done).agg(F.avg(F.exp(F.col("label") - F.col("prediction")))).first()[0]
    return model, float(mean)


def predicted_seconds(tracks: DataFrame, model: PipelineModel, mean_factor: float) -> DataFrame:
    """``tracks`` with ``predicted_s``, the expected seconds of encoding each."""
    out = model.transform(encode_features(tracks))
    return out.select(*tracks.columns, (F.exp("prediction") * mean_factor).alias("predicted_s"))


def planned_encode_times(kept: DataFrame, track_sizes: DataFrame, history: DataFrame) -> DataFrame:
    """Every track a run keeps, with the seconds its encode will take, 0 for copies.

    ``kept`` holds the kept tracks with their ``probe_id``, ``track_pos``,
    ``attrs`` and ``action``. A track's size is read from the row of its probe
    in ``track_sizes``, where there is one."""
    def number(key: str) -> Column:
        return F.try_element_at("attrs", F.lit(key)).try_cast("int")

    sizes = track_sizes.dropDuplicates(["probe_id"])
    tracks = kept.join(sizes, "probe_id", "left").select(
        "path", "library_id", "policy_id", "codec_type", "track_pos", "stream_index", "action",
        F.try_element_at("attrs", F.lit("codec_name")).alias("codec_name"),
        F.try_element_at("attrs", F.lit("pix_fmt")).alias("pix_fmt"),
        number("coded_width").alias("coded_width"), number("coded_height").alias("coded_height"),
        F.get("track_bytes", F.col("track_pos")).alias("track_bytes"))
    return (predicted_seconds(tracks, *fit_encode_time(history))
            .withColumn("predicted_s", F.when(F.col("action") == "copy", 0.0).otherwise(F.col("predicted_s"))))


def held_out_encode_times(history: DataFrame) -> DataFrame:
    """Past encodes of held-out files with ``encode_s`` and ``predicted_s``, by
    a model that has not seen them."""
    model = fit_encode_time(history.where(~is_held_out()))
    held = history.where(is_held_out() & (F.col("status") == "ok")).dropDuplicates(["encode_id"])
    return predicted_seconds(held, *model)


# ---------------------------------------------------------------------------
# Failure risk

RISK_NAMES = ["library", "policy", "video_codec"]
RISK_SIZES = ["past_failures", "past_runs", "n_tracks", "n_video", "n_audio", "n_other", "log_size", "no_probe"]


def file_traits(files: DataFrame, tracks: DataFrame) -> DataFrame:
    """What is known of each file before a run: its tracks, size and policy.
    ``files`` has path, library_id, policy_id and size_bytes."""
    codec = F.try_element_at("attrs", F.lit("codec_name"))
    shape = (tracks.groupBy("path")
             .agg(F.count("*").cast("double").alias("n_tracks"),
                  F.count_if(F.col("codec_type") == "video").cast("double").alias("n_video"),
                  F.count_if(F.col("codec_type") == "audio").cast("double").alias("n_audio"),
                  F.min_by(codec, F.when(F.col("codec_type") == "video", F.col("track_pos"))).alias("video_codec")))
    return (files.join(shape, "path", "left")
            .withColumn("no_probe", F.when(F.col("n_tracks").isNull(), 1.0).otherwise(0.0))
            .fillna(0.0, ["n_tracks", "n_video", "n_audio"]).fillna("?", ["video_codec"])
            .withColumn("n_other", F.col("n_tracks") - F.col("n_video") - F.col("n_audio"))
            .withColumn("log_size", F.log1p(F.coalesce("size_bytes", F.lit(0)).cast("double")))
            .withColumn("library", F.coalesce(F.col("library_id").cast("string"), F.lit("?")))
            .withColumn("policy", F.coalesce(F.col("policy_id").cast("string"), F.lit("?"))))


def past_outcomes(statuses: DataFrame) -> DataFrame:
    """Every run of every file with the file's earlier runs and failures."""
    before = Window.partitionBy("path").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    return statuses.select(
        "run_id", "path", "ok", F.count("*").over(before).cast("double").alias("past_runs"),
        F.coalesce(F.sum(F.when(~F.col("ok"), 1.0).otherwise(0.0)).over(before), F.lit(0.0)).alias("past_failures"))


def fit_failure_risk(examples: DataFrame) -> PipelineModel:
    hasher = FeatureHasher(inputCols=RISK_NAMES + RISK_SIZES, outputCol="features", numFeatures=HASHED_FEATURES)
    return Pipeline(stages=[hasher, LogisticRegression(maxIter=50, regParam=0.01)]).fit(
        examples.withColumn("label", F.when(F.col("ok"), 0.0).otherwise(1.0)))


def risk_examples(statuses: DataFrame, files: DataFrame, tracks: DataFrame) -> DataFrame:
    """Past runs of the files that are still listed, with their traits."""
    return past_outcomes(statuses).join(file_traits(files, tracks), "path")


def failure_risks(pending: DataFrame, statuses: DataFrame, files: DataFrame, tracks: DataFrame) -> DataFrame:
    """The chance that the next run of each pending file fails, riskiest files
    being the ones to run apart: path, library_id, policy_id, past_runs,
    past_failures and ``risk``. Traits and outcomes are stored, as both the fit
    and the prediction read them."""
    statuses = stored(statuses.select("run_id", "path", "ok"), "outcomes")
    traits = stored(file_traits(files, tracks), "traits")
    model = fit_failure_risk(past_outcomes(statuses).join(traits, "path"))
    history = statuses.groupBy("path").agg(F.count("*").cast("double").alias("past_runs"),
                                           F.count_if(~F.col("ok")).cast("double").alias("past_failures"))
    rows = (traits.join(pending.select("path"), "path", "left_semi")
            .join(history, "path", "left").fillna(0.0, ["past_runs", "past_failures"]))
    return model.transform(rows).select("path", "library_id", "policy_id", "past_runs", "past_failures",
                                        vector_to_array("probability")[1].alias("risk"))
