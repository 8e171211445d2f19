"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix should repeat it. Of all rates whose
words meet each source's target, entropy balancing takes those closest to the documents'
own base rates. They are the base rate times an exponential of the source's multiplier,
and the multipliers solve a convex dual problem by Newton steps. Each step sums over the
documents in Spark; with one constraint per source it is a division per source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.llm.common import stored

# Documents rounded together; larger sources are split by a hash.
_ROUNDED_TOGETHER = 2_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeat: float = 3) -> DataFrame:
    """Target size of every source, from a table with columns ``source, source_size``.

    Sources in code-point order, null last, take the weights in turn and share the total
    size by them. A target stops at ``max_repeat`` times the source's size; the excess goes
    to the others by weight until none is above. Adds ``target``. The table has one row
    per source, so it is small however many documents there are.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int") + 1)
    limit = F.col("source_size") * F.lit(float(max_repeat))
    rows = sizes.withColumn("weight", weight).withColumn("limit", limit)
    # In order of limit per weight the capped sources come first. The common level is what
    # the capped ones leave, shared by the weights of the rest.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", left / heavy).withColumn("rank", F.row_number().over(by_level))
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("rank", "level"))
    level = F.min(free).over(everything)["level"]
    return rows.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), "limit"))).select(
        "source", "source_size", "target"
    )


def balance(masses: DataFrame, targets: DataFrame, max_repeat: float, tolerance: float = 1e-9) -> DataFrame:
    """Solve the dual: columns ``source, source_size, target, multiplier``.

    ``masses`` has the summed size of the documents of each source and base rate
    (``source, base, mass``). A document's rate is ``base * exp(multiplier)``, at most
    ``max_repeat``. Newton steps start where no rate is cut and end when every source's
    words are within ``tolerance`` of its target.
    """
    plain = masses.groupBy("source").agg(F.sum(F.col("mass") * F.col("base")).alias("plain"))
    state = targets.alias("t").join(plain.alias("p"), F.expr("t.source <=> p.source"), "left").select(
        "t.*", F.when(F.col("plain") > 0, F.log(F.col("target") / F.col("plain"))).alias("multiplier")
    )
    for step in range(50):
        state = stored(state, f"mixing-{step}")
        rate = F.col("base") * F.exp("multiplier")
        sums = (
            masses.alias("m")
            .join(state.alias("s"), F.expr("m.source <=> s.source"))
            .groupBy(F.col("s.source").alias("source"))
            .agg(
                F.sum(F.col("mass") * F.least(rate, F.lit(float(max_repeat)))).alias("words"),
                F.sum(F.when(rate < max_repeat, F.col("mass") * rate)).alias("slope"),
            )
        )
        moved = state.alias("s").join(sums.alias("n"), F.expr("s.source <=> n.source"), "left")
        gap = F.col("s.target") - F.col("n.words")
        open_ = (F.col("slope") > 0) & (F.abs(gap) > tolerance * (F.col("s.target") + 1))
        if moved.where(open_).isEmpty():
            break
        state = moved.select(
            "s.source", "s.source_size", "s.target",
            F.when(open_, F.col("multiplier") + gap / F.col("slope")).otherwise(F.col("multiplier")).alias("multiplier"),
        )
    return state


def mix_sources(
    docs: DataFrame, size: Column, id: str = "doc_id", source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), max_repeat: int = 3, base_rate: Column | None = None,
) -> DataFrame:
    """How often the mix repeats every document.

    Returns a row per row of ``docs``: the id and source columns, ``size``, ``source_size``,
    ``target`` (the source's) and ``copies``, 0 to ``max_repeat``. A source's copies together
    come within about one short document of its target. ``size`` must be a non-negative
    integer; a row of size 0 is taken once. ``base_rate`` prefers some documents to others (1
    for all by default). Rows with equal id, source and size get equal copies, a null source is
    a source, and reruns over the same rows agree. Other columns are dropped.
    """
    base = F.lit(1.0) if base_rate is None else base_rate.cast("double")
    sized = docs.select(
        F.col(id).alias("id"), F.col(source).alias("source"), size.cast("bigint").alias("size"), base.alias("base")
    )
    masses = stored(
        sized.groupBy("source", "base")
        .agg(F.sum("size").cast("double").alias("mass"), F.count(F.lit(1)).alias("docs")),
        "mixing-sizes",
    )
    totals = masses.groupBy("source").agg(
        F.sum("mass").cast("bigint").alias("source_size"), F.ceil(F.sum("docs") / _ROUNDED_TOGETHER).alias("parts")
    )
    targets = source_targets(totals.drop("parts"), weights, max_repeat)
    rates = balance(masses, targets, max_repeat).alias("r").join(
        totals.alias("t"), F.expr("r.source <=> t.source")
    ).select("r.*", "t.parts")
    mark = F.xxhash64("id", "size")
    rate = F.least(F.col("base") * F.exp("multiplier"), F.lit(float(max_repeat)))
    rated = sized.alias("d").join(rates.alias("r"), F.expr("d.source <=> r.source")).select(
        "id", "d.source", "size", "source_size", "target", F.coalesce(rate, F.lit(1.0)).alias("rate"),
        mark.alias("mark"), F.pmod(mark, "parts").alias("part"), F.lit(0).cast("bigint").alias("copies"),
    )

    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        """Longest first, each document takes the copies that bring the sum nearest to its due."""
        rows = rows.sort_values(["size", "mark"], ascending=False, ignore_index=True)
        same = (rows[["size", "mark"]].diff().ne(0).any(axis=1)).cumsum().to_numpy() - 1
        firsts, counts = np.unique(same, return_index=True, return_counts=True)[1:]
        copies, due = np.ones(len(firsts), np.int64), 0.0
        units = zip((rows["size"].to_numpy()[firsts] * counts).tolist(), rows["rate"].to_numpy()[firsts].tolist(), strict=True)
        for i, (words, rate) in enumerate(units):
            if words > 0:
                due += words * rate
                copies[i] = min(max(round(due / words), 0), max_repeat)
                due -= words * int(copies[i])
        return rows.assign(copies=copies[same])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rated.schema)
    out = rated.groupBy("source", "part").applyInPandas(rounded, kinds)
    return out.select(
        F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target", "copies"
    )
