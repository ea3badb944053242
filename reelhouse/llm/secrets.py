"""Credentials in texts, told apart from examples that everybody copies.

Texts are searched for credential patterns. Each found value is then judged
by its owners over the whole corpus: a value that several owners and
repositories hold is a documentation example or a public constant; one that
a single owner holds looks live. Strings that only look random count as
secrets just when they belong to one owner.

Everything runs as DataFrame expressions. Only short rows about found values
are shuffled, counted per value before they meet, and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import stored

# Kind: pattern, the group that holds the value, and its shortest length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Looks random: long, with digits and letters in both cases. Needs an owner of its own.
RANDOM = ("random", r"[A-Za-z0-9_-]{24,}", 0, 24)
MIXED = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"

SPAN = "struct<start: int, rank: int, end: int, kind: string, value: bigint>"


def spans(text: Column, kind: str, rank: int, pattern: str, group: int, shortest: int) -> Column:
    """All leftmost matches that do not overlap, as ``SPAN``s in code points.
    What ``split`` leaves between the matches gives their places."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), values.alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.xxhash64(part["value"]).alias("value"))
        wanted = F.length(part["value"]) >= shortest
        if kind == RANDOM[0]:
            wanted = wanted & part["value"].rlike(MIXED)
        return F.struct(end.alias("at"), F.when(wanted, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(parts, begin, step, lambda s: s["found"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def candidates(text: Column) -> Column:
    """Every pattern's spans by start; random-looking strings only outside the others."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    sure = F.concat(*[spans(text, kind, rank, *rule) for rank, (kind, rule) in enumerate(PATTERNS.items())])
    loose = spans(text, RANDOM[0], len(PATTERNS), *RANDOM[1:])
    both = F.transform(F.array(F.struct(sure.alias("sure"), loose.alias("loose"))), lambda x: F.array_sort(F.concat(
        x["sure"], F.filter(x["loose"], lambda r: ~F.exists(
            x["sure"], lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"]))))))
    return F.get(both, F.lit(0))


def public_values(rows: DataFrame, min_owners: int, min_repositories: int) -> DataFrame:
    """``text_key`` and ``public``, the values of that text that many hold.
    ``rows``: ``text_key``, ``found``, ``owner``, ``repository``."""
    held = rows.select("text_key", "owner", "repository", F.explode("found.value").alias("value"))
    # Copies within a repository count once, before anything is counted.
    owners = held.select("value", "owner", "repository").distinct()
    owners = owners.groupBy("value", "owner").agg(F.count("*").alias("n")).groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    wide = owners.where((F.col("owners") >= min_owners) & (F.col("repositories") >= min_repositories)).select("value")
    return (held.select("text_key", "value").distinct().join(wide, "value")
            .groupBy("text_key").agg(F.collect_set("value").alias("public")))


def judged(found: Column, public: Column) -> Column:
    """``found`` with ``live``; random-looking strings that many hold are no secrets."""
    public = F.coalesce(public, F.array().cast("array<bigint>"))
    marked = F.transform(found, lambda s: s.withField("live", ~F.array_contains(public, s["value"])))
    return F.filter(marked, lambda s: s["live"] | (s["kind"] != RANDOM[0]))


def scanned(docs: DataFrame, owner: Column, repository: Column, min_owners: int = 3, min_repositories: int = 3,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id`` and ``found``: its secrets by start, each with
    ``start``, ``end`` (code points, end exclusive), ``kind``, ``value`` (a
    hash) and ``live`` (false for values that many owners hold).

    Null and empty texts hold none. A null owner or repository is one of its
    own kind. Every row gets an answer, repeated rows and null ids included;
    other columns are ignored, and an empty table gives an empty result.
    """
    text = F.col(text_col).cast("string")
    rows = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                              owner.alias("owner"), repository.alias("repository"),
                              candidates(text).alias("found")), "secret-candidates")
    some, none = rows.where(F.size("found") > 0), rows.where(F.size("found") == 0)
    public = public_values(some, min_owners, min_repositories)
    known = some.join(public, "text_key", "left").select("doc_id", judged(F.col("found"), F.col("public")).alias("found"))
    return known.unionByName(none.select("doc_id", judged(F.col("found"), F.lit(None)).alias("found")))


def redacted(docs: DataFrame, owner: Column, repository: Column, min_owners: int = 3, min_repositories: int = 3,
             mark: str = "[secret]", text_col: str = "text") -> DataFrame:
    """``docs`` with live secrets replaced by ``mark``. Only texts that hold
    a candidate are shuffled; the rest pass through. Every row stays, repeated
    ones too; null and empty texts are as they were."""
    key = F.xxhash64(F.col(text_col))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("text_key"), owner.alias("owner"),
                       repository.alias("repository"), candidates(F.col(text_col)).alias("found"))
    narrow = stored(rows.select("text_key", "owner", "repository", "found").where(F.size("found") > 0),
                    "secret-candidates")
    public = public_values(narrow, min_owners, min_repositories)
    text = F.col("doc")[text_col]

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        inside = span["start"] < state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(inside, state["text"]).otherwise(F.concat(state["text"], gap, F.lit(mark))).alias("text"))

    live = F.filter(judged(F.col("found"), F.col("public")), lambda s: s["live"])
    cleaned = F.aggregate(live, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                          lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    some = (rows.where(F.size("found") > 0).join(public, "text_key", "left")
            .select(F.col("doc").withField(text_col, cleaned).alias("doc")))
    return some.unionByName(rows.where(F.size("found") == 0).select("doc")).select("doc.*")


def written(found: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digest(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """``scanned`` as counts per kind, a digest of the sure patterns' spans,
    all spans as text, and how many secrets are live or public examples."""
    def count(test) -> Column:
        return F.size(F.filter("found", test)).cast("long")

    def of_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind).alias(f"n_{kind}")

    sure = F.filter("found", lambda s: s["kind"] != RANDOM[0])
    return scanned(docs, owner, repository).select(
        "doc_id", *map(of_kind, PATTERNS),
        F.sha2(written(sure), 256).alias("base_sha256"), written(F.col("found")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_public"))
