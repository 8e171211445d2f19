"""Totals over whole branches of a parent-pointer hierarchy."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrail.session import work_root


def circles(links: DataFrame) -> DataFrame:
    """``id, head`` of every node whose parents lead back to it; ``head`` is the smallest id on the way.

    ``links`` holds one row ``id, up`` per node with a parent. Every round doubles the steps
    that a row looks ahead and drops the nodes whose parents end before that. Once the steps
    outnumber the nodes left, all that remain lead into a circle, and where they arrive is on it.
    """
    state = links.select("id", "up", F.col("id").alias("head")).checkpoint()
    steps, left = 1, state.count()
    while steps < left:
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("head").alias("next_head"))
        state = state.join(ahead, "up").select("id", F.col("next").alias("up"), F.least("head", "next_head").alias("head")).checkpoint()
        steps, left = 2 * steps, state.count()
    return state.join(state.select(F.col("up").alias("id")).distinct(), "id", "left_semi").select("id", "head")


def branch_totals(nodes: DataFrame, id: str, parent: str, totals: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Sum columns over every node and all nodes below it, at any depth.

    ``totals`` maps each column to the aggregate that adds its values up. A parent that is null
    or no node ends the chain. Nodes whose parents run in a circle are all below each other, so
    they share one total, in which each counts once.

    A node first holds its own values. Each round passes what a node holds to the ancestor that
    is as many levels up as the sums reach down, which doubles that reach: a hierarchy of depth d
    takes about log2(d) rounds over one row per node, and no pairs of ancestor and descendant are
    built. A manager with very many reports is summed by partial aggregation.
    """
    work_root(nodes.sparkSession)
    added = [add(c).alias(c) for c, add in totals.items()]
    rows = nodes.select(F.col(id).alias("id"), F.col(parent).alias("up"), *totals).checkpoint()
    links = rows.select("id", "up").join(rows.select(F.col("id").alias("up")), "up", "left_semi").checkpoint()
    heads = circles(links).checkpoint()

    # A circle becomes one node without a parent, named for its smallest id.
    merged = rows.select("id").join(heads, "id", "left").select("id", F.coalesce("head", "id").alias("node")).checkpoint()
    above = links.join(heads, "id", "left_anti").join(heads.select(F.col("id").alias("up"), "head"), "up", "left")
    above = above.select(F.col("id").alias("node"), F.coalesce("head", "up").alias("up")).checkpoint()
    sums = rows.join(merged, "id").groupBy("node").agg(*added).checkpoint()
    while not above.isEmpty():
        passed = sums.join(above, "node").select(F.col("up").alias("node"), *totals)
        sums = sums.union(passed).groupBy("node").agg(*added).checkpoint()
        further = above.select(F.col("node").alias("up"), F.col("up").alias("next"))
        above = above.join(further, "up").select("node", F.col("next").alias("up")).checkpoint()
    return merged.join(sums, "node").select(F.col("id").alias(id), *totals)
