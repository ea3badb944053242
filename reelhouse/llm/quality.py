"""Quality rules that clean lines first and then judge the document.

Each line is checked by itself: navigation and boilerplate phrases, and
signs instead of punctuation between or after words. Failing lines are
removed. A document is rejected when too large a share of its
words went with them, or when document-wide counts fail: too few words, or
too many words inside repeated three-word windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SIGNS = r"[#*$%&|<>]"

# Phrases that belong to a page's frame and not to its text.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|accept (all )?cookies"
    r"|javascript is (disabled|required)|sign (in|up) (to|for)|subscribe to our|click here|read more|share (this|on)"
    r"|skip to (main )?content|back to top|lorem ipsum)\b")
NAVIGATION = r"(?i)^\s*((home|menu|login|contact|about|search|next|previous)\b[\s|>/»·-]*){2,}$"


def words_in(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or
    more. Windows are sorted by hash, so the work grows as n log n."""
    last = F.size(words) - 3
    places = F.sequence(F.lit(0), last)
    windows = F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(pairs: Column) -> Column:
            same = F.filter(pairs, lambda p, k: (p["h"] == F.get(pairs, k - 1)["h"]) | (p["h"] == F.get(pairs, k + 1)["h"]))
            return F.array_sort(F.transform(same, lambda p: p["i"]))

        return held(held(ordered, again), lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))),
            F.lit(0), lambda total, step: total + step))

    counted = held(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(last < 1, 0).otherwise(counted)


def held(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def line_fails(line: Column, max_sign_percent: int) -> Column:
    """Rules for one line that has words."""
    signs = F.regexp_count(line, F.lit(SIGNS)) * 100 > F.size(words_in(line)) * max_sign_percent
    return signs | line.rlike(BOILERPLATE) | line.rlike(NAVIGATION)


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
           max_repeated_percent: int = 50, max_lost_percent: int = 30,
           max_sign_percent: int = 25) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, ``base_failed``, ``lost_words`` (in removed lines),
    ``kept`` and ``cleaned`` (the text without the removed lines).

    Null and empty texts have no words and are rejected. Each row is judged
    by itself, so null or repeated ids, ties and other columns change nothing.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    lines = F.split("text", "\n", -1)
    full = F.filter(lines, lambda x: x.rlike(WORD))
    rows = rows.select(
        "doc_id",
        F.size(words_in(F.col("text"))).cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SIGNS)).cast("long").alias("n_symbols"),
        (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
        held(words_in(F.col("text")), repeated_window_words).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter(lines, lambda x: ~(x.rlike(WORD) & line_fails(x, max_sign_percent))), "\n").alias("cleaned"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent)
    lost = F.col("n_words") - F.size(words_in(F.col("cleaned")))
    return (rows.withColumn("base_failed", failed).withColumn("lost_words", lost)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") * 100 <= F.col("n_words") * max_lost_percent))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "lost_words", "kept", "cleaned"))
