"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame; ``root`` holds
the tables as Parquet. All but the last return the columns of ``documents``.
``run`` writes each stage's result and hands the stored rows to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import mixing, near_dup, packing, secrets, toxicity
from reelhouse.session import stored


def whole(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row as a struct ``doc``, beside the columns that an operator reads,
    so that no other column can clash with one that the operator adds."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose expected severity stays below the limit; those with a
    null or empty text are among them. Repeated rows stay or go together."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity.severity_verdicts(whole(docs, "doc_id", "text"), labels).where("kept").select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, and all that have no
    words. A row repeated with its id and text stays once."""
    return near_dup.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with live credentials replaced by a mark. Null texts
    stay null, with no ``n_chars``; repeated rows are all kept."""
    cleaned = secrets.redacted(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def in_target_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample whose sources, languages and topics have their target weights.
    Null sources and languages count as categories of their own. Null and empty
    texts are left out; repeated rows are drawn together."""
    return mixing.calibrated(whole(docs, "doc_id", "text", "source", "lang")).where("mix.sampled").select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 2048 tokens; one row per document's piece, with its ids.
    Null and empty texts give a piece of the closing id alone, and each
    repeated row gives pieces of its own."""
    return packing.packed_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", in_target_mix),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, one after the other."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
