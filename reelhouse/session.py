"""Spark session settings and shared helpers for bounded side tables."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Settings every job in this package relies on. Timestamps in the tables are
# UTC instants; AQE coalesces the many small shuffle partitions of planning
# queries and splits skewed ones (one inbox folder and one backfill run hold
# a large share of all rows).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Side effects (probing, encoding, moving files) must not run twice at once.
    "spark.speculation": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Largest side table (libraries, policies, rules) that is broadcast or read
# into driver-built expressions. These are configuration tables; anything
# larger is treated as data and joined with a shuffle instead.
SMALL_TABLE_ROWS = 10_000


def ship_code() -> None:
    """Serialise this package's functions by value into Python tasks.

    Pandas UDFs defined here then run on executors that do not have the
    package installed; with it installed this changes nothing.
    """
    import reelhouse
    cloudpickle.register_pickle_by_value(reelhouse)


def build_session(master: str | None = None, app_name: str = "reelhouse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write intermediate tables
    put them below this folder, which every executor can reach.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value and spark.sparkContext.master.split("[")[0] == "local":
        # One process on one machine: every task sees its temporary folder.
        value = tempfile.mkdtemp(prefix="reelhouse-checkpoint-")
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return value.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from there.

    Used for intermediate tables that several later steps read (the current
    file set, the pending set): their plans are computed once instead of
    once per use, and a lost executor recomputes from the stored copy, not
    from the raw listing. On a cluster ``spark.checkpoint.dir`` has to be set.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder below the checkpoint root
    and read back. Later steps start from the files: nothing is computed
    twice, and a lost executor costs only its own tasks. The folder stays
    until the owner of the checkpoint root clears it."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def bounded_rows(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> list:
    """Collect a configuration table, refusing if it is not small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"side table has more than {max_rows} rows; join it instead")
    return rows


def local_table(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A table of rows the driver holds. Made from Arrow data, its size is
    known to the optimizer, which then plans joins with it as broadcasts."""
    columns = {f.name: [r[i] for r in rows] for i, f in enumerate(schema.fields)}
    return spark.createDataFrame(pa.table(columns, schema=to_arrow_schema(schema)), schema)


# Largest estimated size of a side that is broadcast on request.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and column
    statistics); no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Broadcast ``df`` when its estimated size is at most ``max_bytes``,
    else leave it to a shuffle join (AQE may still broadcast it at run time
    once real sizes are known)."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def lit_array(values) -> Column:
    """An array<string> literal (empty arrays keep the string element type)."""
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])
