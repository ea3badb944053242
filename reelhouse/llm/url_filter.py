"""URL filtering by rules and by a list kept in a cascade of Bloom filters.

The cascade's first level holds the listed keys. The next holds those other
keys of the corpus that the first lets through by mistake, the one after it
the listed keys that the second lets through, and so on until a level makes
no mistakes. As all keys of the corpus were tried, the answers are exact for
them, and a key is looked up in a few array cells instead of joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import stored

BITS_PER_KEY, HASHES = 10, 5
# A level travels to every task as one array; longer lists are joined instead.
MAX_LEVEL_BITS = 1 << 28

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``; both empty without one or for null."""
    url, pattern = F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def cells(key: Column, level: int, n_words: int) -> list[tuple[Column, Column]]:
    """The word and the bit of each of a key's hashes in a level's filter."""
    places = [F.pmod(F.xxhash64(F.lit(level * HASHES + k), key), F.lit(n_words * 64)) for k in range(HASHES)]
    return [(F.floor(p / 64).cast("int"), F.pmod(p, F.lit(64)).cast("int")) for p in places]


def filter_words(keys: DataFrame, level: int, n_words: int) -> DataFrame:
    """A Bloom filter of ``key`` as one row with an array of 64-bit ``words``."""
    one = F.lit(1).cast("long")
    bits = keys.select(F.explode(F.array(*[F.struct(w.alias("word"), b.alias("bit"))
                                           for w, b in cells(F.col("key"), level, n_words)])).alias("c"))
    set_words = bits.groupBy("c.word").agg(F.bit_or(F.call_function("shiftleft", one, F.col("c.bit"))).alias("bits"))
    every = keys.sparkSession.range(n_words).select(F.col("id").cast("int").alias("word"))
    return (every.join(set_words, "word", "left")
            .agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
                 .alias("cells"))
            .select(F.col("cells.bits").alias("words")))


class BloomCascade:
    """Exact membership of ``key`` for all keys of a known universe, once
    ``complete``; it stays incomplete where a level would grow too large."""

    def __init__(self, keys: DataFrame, max_level_bits: int = MAX_LEVEL_BITS):
        """``keys``: distinct ``key``, and whether it is ``listed``."""
        self.levels: list[tuple[DataFrame, int]] = []
        self.complete = False
        inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
        while n := inside.count():
            n_words = -(-n * BITS_PER_KEY // 64)
            if n_words * 64 > max_level_bits:
                return
            self.levels.append((stored(filter_words(inside, len(self.levels), n_words), "bloom-level"), n_words))
            passed = stored(outside.where(self.passes(F.col("key"), len(self.levels) - 1)), "passed-keys")
            inside, outside = passed, inside
        self.complete = True

    def passes(self, key: Column, level: int) -> Column:
        words, n_words = self.levels[level]
        tests = [F.getbit(F.get(words.scalar(), w), b) == 1 for w, b in cells(key, level, n_words)]
        return reduce(lambda a, b: a & b, tests)

    def listed(self, key: Column) -> Column:
        """Failing an even level means not listed; failing an odd one, listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self.passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and start of path) that fits the host or a
    parent domain of it, as a struct of ``rule`` and ``verdict``; else null."""
    fitting = []
    for rule, verdict in rules.items():
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"),
                                             F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def filtered_urls(pages: DataFrame, rules: dict[str, str], listed: Column, id_col: str = "page_id",
                  url_col: str = "url", max_level_bits: int = MAX_LEVEL_BITS) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule`` (the longest that
    fits, or null) and ``verdict``, "allow" or "block": the rule's, or else
    "block" for hosts on the list. ``listed`` says of a ``key`` (a host)
    whether it is on the list; it is asked once per distinct host.

    Null urls and urls without ``://`` have an empty host and path. Repeated
    rows and null ids are kept; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    keys = stored(rows.select(F.col("host").alias("key")).distinct()
                  .withColumn("listed", F.coalesce(listed, F.lit(False))), "url-keys")
    cascade = BloomCascade(keys, max_level_bits)
    if cascade.complete:
        on_list = cascade.listed(F.col("host"))
    else:
        rows = rows.join(keys, F.col("host") == F.col("key"))
        on_list = F.col("listed")
    rule = rule_for(F.col("host"), F.col("path"), rules)
    by_list = F.when(on_list, "block").otherwise("allow")
    return (rows.withColumn("_rule", rule)
            .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", by_list).alias("verdict")))
