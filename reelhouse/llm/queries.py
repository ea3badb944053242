"""The corpus operators applied to whole tables.

Each function takes the session and the folder that holds the tables as
Parquet (``documents``, ``labels``, ``pages``, ``embeddings``) and returns a
DataFrame with one or more rows for every row of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import html_text, mixing, near_dup, neighbours, packing, quality, secrets, token_files, toxicity, url_filter, warc, whitening

# Longest fitting rule wins; hosts on the list are blocked where none fits.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
UNWANTED_HOSTS = r"(^|[.-])(ads?|adult|bets?|casino|pills|porn|spam|track)([.-]|$)"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, and which of them look live. A source
    is an owner; its documents in one language are a repository."""
    return secrets.secret_digest(table(spark, root, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))


def toxicity_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in every document, and whether it is kept."""
    docs = table(spark, root, "documents")
    return toxicity.severity_verdicts(docs, table(spark, root, "labels")).select("doc_id", "expected_severity", "kept")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all."""
    return neighbours.nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dup.near_duplicates(table(spark, root, "documents"), words=4)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    return url_filter.filtered_urls(table(spark, root, "pages"), URL_RULES, F.col("key").rlike(UNWANTED_HOSTS))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extracted_text(table(spark, root, "pages"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's sampling probability under tempered source, language
    and topic weights, and whether it is sampled."""
    return mixing.calibrated(table(spark, root, "documents")).select("doc_id", "source", "lang", "mix.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and quality verdict of every document."""
    return quality.judged(table(spark, root, "documents")).drop("cleaned")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048."""
    return packing.packed_digest(table(spark, root, "documents"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum in the token files, as read back."""
    return token_files.token_file_digest(table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's eight leading principal components at unit variance."""
    return whitening.whitened(table(spark, root, "embeddings"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the archives of all pages hold for each, in the order of the capture index."""
    return warc.archived(table(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")
