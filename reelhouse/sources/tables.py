"""Declared schemas of the library's tables and readers for them.

Every table is read with its schema declared up front, so a job never infers
types from the data and column pruning and filter pushdown reach the
Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

LIBRARIES = StructType([
    StructField("library_id", IntegerType()),
    StructField("name", StringType()),
    StructField("root", StringType()),
    StructField("policy_id", IntegerType()),
    StructField("enabled", BooleanType()),
])

POLICIES = StructType([
    StructField("policy_id", IntegerType()),
    StructField("name", StringType()),
    StructField("policy_json", StringType()),
    StructField("updated_at", TimestampType()),
])

FILE_LISTING = StructType([
    StructField("scan_id", LongType()),
    StructField("scanned_at", TimestampType()),
    StructField("library_id", IntegerType()),
    StructField("path", StringType()),
    StructField("entry_type", StringType()),
    StructField("size_bytes", LongType()),
    StructField("mtime", TimestampType()),
])

PROBES = StructType([
    StructField("probe_id", LongType()),
    StructField("path", StringType()),
    StructField("probed_at", TimestampType()),
    StructField("exit_code", IntegerType()),
    StructField("probe_json", StringType()),
    StructField("stderr", StringType()),
])

JOB_RESULTS = StructType([
    StructField("result_id", LongType()),
    StructField("run_id", StringType()),
    StructField("path", StringType()),
    StructField("stage", StringType()),
    StructField("codec_type", StringType()),
    StructField("stream_index", IntegerType()),
    StructField("attempt", IntegerType()),
    StructField("status", StringType()),
    StructField("error", StringType()),
    StructField("started_at", TimestampType()),
    StructField("ended_at", TimestampType()),
    StructField("worker", StringType()),
    StructField("gpu_id", IntegerType()),
    StructField("out_bytes", LongType()),
    StructField("logged_at", TimestampType()),
])

TRACK_SIZES = StructType([
    StructField("probe_id", LongType()),
    StructField("track_bytes", ArrayType(LongType())),
])

ENCODE_HISTORY = StructType([
    StructField("encode_id", LongType()),
    StructField("path", StringType()),
    StructField("policy_id", IntegerType()),
    StructField("codec_type", StringType()),
    StructField("codec_name", StringType()),
    StructField("pix_fmt", StringType()),
    StructField("coded_width", IntegerType()),
    StructField("coded_height", IntegerType()),
    StructField("track_bytes", LongType()),
    StructField("status", StringType()),
    StructField("encode_s", DoubleType()),
    StructField("ended_at", TimestampType()),
])

SCHEMAS = {
    "libraries": LIBRARIES,
    "policies": POLICIES,
    "file_listing": FILE_LISTING,
    "probes": PROBES,
    "job_results": JOB_RESULTS,
    "track_sizes": TRACK_SIZES,
    "encode_history": ENCODE_HISTORY,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class MediaTables:
    """The tables of one media library installation, read lazily.

    ``root`` is the folder holding ``libraries``, ``policies``,
    ``file_listing``, ``probes`` and ``job_results`` as Parquet. Forecasts
    of encode times also read ``track_sizes`` and ``encode_history``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table_version(self, name: str) -> int:
        """Modification time of a table's file or folder (milliseconds)."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.table_path(name))
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return int(fs.getFileStatus(path).getModificationTime())

    @cached_property
    def libraries(self) -> DataFrame:
        return read_table(self.spark, self.root, "libraries")

    @cached_property
    def policies(self) -> DataFrame:
        return read_table(self.spark, self.root, "policies")

    @cached_property
    def listing(self) -> DataFrame:
        return read_table(self.spark, self.root, "file_listing")

    @cached_property
    def probes(self) -> DataFrame:
        return read_table(self.spark, self.root, "probes")

    @cached_property
    def results(self) -> DataFrame:
        return read_table(self.spark, self.root, "job_results")

    @cached_property
    def track_sizes(self) -> DataFrame:
        return read_table(self.spark, self.root, "track_sizes")

    @cached_property
    def encode_history(self) -> DataFrame:
        return read_table(self.spark, self.root, "encode_history")
