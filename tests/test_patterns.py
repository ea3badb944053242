"""Many patterns give the same matches as patterns compiled row by row."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.functions.patterns import PatternSet, match_value


def test_seven_hundred_patterns(spark):
    patterns = [f"(?i)^title {k}\\b" for k in range(690)] + ["", "é", "\U0001F600", "￿", "2", "^(?!.*comment)", "a|b", "$", "Z"]
    values = ["Title 7 x", "TITLE 70", "comment", "é 12", "", None, "\U0001F600"]
    rows = [(v, p) for v in values for p in [*patterns[::23], *patterns[-9:], "not in the set", None]]
    table = spark.createDataFrame(rows, "v string, p string")
    got = table.select(PatternSet(patterns).match("v", "p").eqNullSafe(match_value("v", F.col("p"))).alias("same"))
    assert got.where("not same").count() == 0 and got.count() == len(rows)
