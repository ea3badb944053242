"""Mixing a corpus to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic. The cells'
token weights are raked: scaled so that the shares of the sources are right,
then those of the languages, then of the topics, and again until all hold
together. A document is then sampled in proportion to its cell's weight per
token, so that the sample holds a stated share of all tokens. Cells too small
for their part are kept whole, and the others make up for them. Only the small
table of cells takes part in the fitting.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stored

MARGINS = ("source", "lang", "topic")
# Rounds of raking in one query, between looks at how far the shares are off.
ROUNDS_AT_ONCE = 3


def form_of(text: Column) -> Column:
    """A coarse topic for corpora without one: the form of the text."""
    size = F.length(text)
    return (F.when(F.regexp_count(text, F.lit(r"\|")) * 40 > size, "tables")
            .when(F.regexp_count(text, F.lit(r"[#*$%&<>]")) * 20 > size, "marked-up")
            .when(size < 1000, "notes").when(size < 10_000, "articles").otherwise("books"))


def with_targets(cells: DataFrame, temper: float, targets: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """``cells`` with the target share of each of its categories: the given
    weight, or else the category's share of all tokens to the power of
    ``temper``, in both cases scaled to a sum of one."""
    for name in MARGINS:
        own = F.sum("tokens").over(Window.partitionBy(name))
        raw = F.pow(own, F.lit(temper))
        if name in targets:
            given = F.create_map(*[F.lit(x) for x in chain.from_iterable(targets[name].items())])
            raw = F.coalesce(given[F.col(name)].cast("double"), F.lit(0.0))
        cells = cells.withColumn(f"{name}_target", raw).withColumn(f"{name}_tokens", own)
    # Weighted by its part of the category, each category counts once in the sum.
    sums = cells.agg(*[F.sum(F.col(f"{n}_target") * F.col("tokens") / F.col(f"{n}_tokens")).alias(n) for n in MARGINS]).first()
    for name in MARGINS:
        cells = cells.withColumn(f"{name}_target", F.col(f"{name}_target") / F.lit(sums[name] or 1.0)).drop(f"{name}_tokens")
    return cells


def raked(cells: DataFrame, tolerance: float = 1e-3, max_rounds: int = 60) -> DataFrame:
    """``cells`` (the margins, ``tokens`` and targets) with ``weight``, shares
    of one whole that meet every target to within ``tolerance`` of it. Targets
    that contradict each other are met as far as ``max_rounds`` bring them."""
    cells = cells.withColumn("weight", F.col("tokens") / F.sum("tokens").over(Window.partitionBy(F.lit(1))))
    for _ in range(0, max_rounds, ROUNDS_AT_ONCE):
        for name in MARGINS * ROUNDS_AT_ONCE:
            share = F.sum("weight").over(Window.partitionBy(name))
            cells = cells.withColumn("weight", F.when(share > 0, F.col("weight") * F.col(f"{name}_target") / share).otherwise(0.0))
        cells = stored(cells, "raked-cells")
        off = [cells.groupBy(name).agg((F.abs(F.sum("weight") - F.first(f"{name}_target"))
                                        / F.greatest(F.first(f"{name}_target"), F.lit(1e-9))).alias("off")) for name in MARGINS]
        worst = off[0].union(off[1]).union(off[2]).agg(F.max("off")).first()[0]
        if worst is None or worst <= tolerance:
            break
    return cells


def scale_for(cells: DataFrame, wanted: float) -> float:
    """The factor for the cells' weights at which they give ``wanted`` tokens,
    none of them more than it holds."""
    scale = 0.0
    while True:
        # Each look finds the cells that the last factor exhausts; there are
        # only ever more of them, so this ends.
        whole = F.col("weight") * F.lit(scale) >= F.col("tokens")
        held, left = cells.agg(F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, F.col("weight")))).first()
        better = (wanted - (held or 0)) / left if left else scale
        if better <= scale * (1 + 1e-9):
            return scale
        scale = better


def calibrated(docs: DataFrame, topic: Column | None = None, temper: float = 0.8,
               targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 0,
               id_col: str = "doc_id", text_col: str = "text", share: float = 0.5) -> DataFrame:
    """``docs`` with a struct ``mix``: ``topic``, ``tokens`` (estimated from
    the text's length), ``probability`` and ``sampled``.

    The sample is expected to hold ``share`` of all tokens in cells with a
    target above zero; the smaller it is, the closer the targets are met. A
    document's probability is its cell's raked weight per token, scaled to that
    size and at most one: a cell with fewer tokens than its part is kept whole,
    and the others keep their proportions. The draw depends on the seed, the id and
    the text only. Null categories are categories of their own; null and empty
    texts hold no tokens and are left out of the mix.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    tokens = F.ceil(F.length(text) / 4)
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"), F.col("lang").alias("lang"),
                       (form_of(text) if topic is None else topic).alias("topic"), tokens.alias("tokens"),
                       F.xxhash64(F.lit(seed), F.col(id_col), text).alias("draw"))
    cells = stored(rows.where("tokens > 0").groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    cells = raked(with_targets(cells, temper, targets or {}))
    cells = cells.where("weight > 0")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    scale = scale_for(cells, share * total)
    rates = cells.select(*[F.col(n).alias(f"_{n}") for n in MARGINS],
                         F.least(F.lit(1.0), F.col("weight") * F.lit(scale) / F.col("tokens")).alias("probability"))
    same = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in MARGINS]
    chance = F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    unit = F.pmod("draw", F.lit(1 << 53)) / F.lit(float(1 << 53))
    return rows.join(rates, same, "left").select("doc.*", F.struct(
        "topic", "tokens", chance.alias("probability"), (unit < chance).alias("sampled")).alias("mix"))
