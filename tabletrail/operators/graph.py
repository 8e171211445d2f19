"""Directed property graphs as vertex and edge DataFrames.

Joins carry no broadcast hint: adaptive execution broadcasts the vertex table when
its measured size is under the session threshold, and otherwise splits the
partitions of a hub vertex in the sort-merge join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrail.session import work_root

# Share of a vertex's rank that it passes on along its edges.
DAMPING = 0.85


def graph_vertices(df: DataFrame, id: Column, **attrs: Column) -> DataFrame:
    """Vertex table: ``id`` (bigint) and named attribute columns."""
    return df.select(id.cast("bigint").alias("id"), *[c.alias(n) for n, c in attrs.items()])


def graph_edges(df: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Edge table: ``src, dst, weight``, every row kept (repeats, loops, dangling ends)."""
    return df.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).alias("weight"))


def graph_triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every edge with its end vertices' attributes (prefixed ``src_``/``dst_``; null when absent)."""
    attrs = [c for c in vertices.columns if c != "id"]
    src = vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(src, "src", "left").join(dst, "dst", "left").select(
        "src", "dst", *[c for c in edges.columns if c not in ("src", "dst")],
        *[f"src_{a}" for a in attrs], *[f"dst_{a}" for a in attrs],
    )


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """In- and out-degree of every vertex (0 when it has no edge).

    Edges are counted per endpoint before the join (partial aggregation handles a
    hub vertex), so each join side has one row per vertex.
    """
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (
        vertices.select("id")
        .join(in_deg, "id", "left")
        .join(out_deg, "id", "left")
        .select("id", F.coalesce("in_degree", F.lit(0)).alias("in_degree"), F.coalesce("out_degree", F.lit(0)).alias("out_degree"))
    )


def hierarchy_depth(df: DataFrame, id: str, parent: str) -> DataFrame:
    """Depth and top ancestor of every node of a parent-pointer hierarchy.

    ``depth`` is 0 for a node whose parent is null or not a node, else one more
    than its parent's; ``top`` is the node reached at depth 0. Nodes on a cycle,
    or whose chain runs into one, get null for both.

    Pointer jumping: every round joins the unresolved nodes alone to the state of their
    current ancestors, doubling the hops it covers, so a chain of length L resolves
    in about log2(L) rounds, each one join of a table with one row per node. After
    ceil(log2 n) + 2 rounds a node still unresolved cannot reach a root, which is
    exact for cycles rather than a cap. Each round's state is checkpointed to the
    session's checkpoint folder, cutting the lineage of the loop.
    """
    work_root(df.sparkSession)
    nodes = df.select(F.col(id).alias("node"), F.col(parent).alias("up"))
    known = nodes.select(F.col("node").alias("up")).distinct().withColumn("up_known", F.lit(True))
    linked = nodes.join(known, "up", "left")
    has_up = F.coalesce(F.col("up_known"), F.lit(False))
    state = linked.select(
        "node",
        F.when(has_up, F.col("up")).alias("anc"),
        F.when(has_up, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("hops"),
        F.when(~has_up, F.col("node")).alias("top"),
    ).checkpoint(eager=True)
    n = state.count()
    rounds = math.ceil(math.log2(max(n, 2))) + 2
    for _ in range(rounds):
        pending = state.where("anc is not null")
        if pending.isEmpty():
            break
        ahead = state.select(
            F.col("node").alias("anc"), F.col("anc").alias("anc2"), F.col("hops").alias("hops2"), F.col("top").alias("top2")
        )
        jumped = pending.join(ahead, "anc").select("node", F.col("anc2").alias("anc"), F.col("hops") + F.col("hops2"), F.col("top2"))
        state = state.where("anc is null").union(jumped).checkpoint(eager=True)
    resolved = F.col("anc").isNull() & F.col("top").isNotNull()
    return state.select(
        F.col("node").alias(id),
        F.when(resolved, F.col("hops").cast("int")).alias("depth"),
        F.when(resolved, F.col("top")).alias("top"),
    )


def edge_ends(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct ids of the vertex table and of both ends of all edges, as ``id``."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return vertices.select("id").union(ends).distinct()


def pagerank(vertices: DataFrame, edges: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """``id, pagerank`` of every vertex, ends of edges without a vertex row included.

    Solves ``r(v) = 0.15 + 0.85 * sum(r(u) / out(u))`` over the edges from u to v. Repeated
    edges and loops each count, and a vertex without outgoing edges passes nothing on. Rounds
    go on until none of the ranks moves by more than ``tolerance`` of its value.

    Before each round all ranks are multiplied by the one factor that makes their sum obey
    the equation. This takes out the error that fades slowest, so few rounds are needed.
    Edges between the same two vertices are merged first. Each round's ranks are checkpointed,
    which cuts the lineage and lets adaptive execution split a hub's edges in the join.
    """
    work_root(edges.sparkSession)
    parallel = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out = edges.groupBy(F.col("src").alias("of")).agg(F.count(F.lit(1)).alias("out")).checkpoint()
    shares = parallel.join(out, F.col("src") == F.col("of")).select("src", "dst", (F.col("n") / F.col("out")).alias("share")).checkpoint()
    ranks = edge_ends(vertices, edges).withColumn("pagerank", F.lit(1.0)).checkpoint()
    n = ranks.count()
    change = 1.0 if n else 0.0
    while change > tolerance:
        passed = shares.join(ranks.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), (F.col("pagerank") * F.col("share")).alias("inflow"), F.lit(0.0).alias("old")
        )
        both = passed.union(ranks.select("id", F.lit(0.0), "pagerank"))
        state = both.groupBy("id").agg(F.sum("inflow").alias("inflow"), F.sum("old").alias("old")).checkpoint()
        total, inflow = state.agg(F.sum("old"), F.sum("inflow")).first()
        factor = (1 - DAMPING) * n / (total - DAMPING * inflow)
        new = 1 - DAMPING + DAMPING * factor * F.col("inflow")
        change = state.agg(F.max(F.abs(new - factor * F.col("old")) / new)).first()[0]
        ranks = state.select("id", new.alias("pagerank"))
    return ranks


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component, component_size`` of every vertex, ends of edges without a vertex row included.

    The component is the smallest id that a path of edges in any direction leads to; a vertex
    without edges to others is alone in its own.

    Each round hangs a vertex's larger neighbours on the smallest id next to it, then does the
    same with its smaller neighbours. A chain shrinks by a factor every round, so rounds grow
    with the logarithm of the longest path. The smallest neighbours are checkpointed before
    edges are joined to them: adaptive execution can then split the edges of a hub.
    """
    work_root(edges.sparkSession)

    def hung(links: DataFrame) -> DataFrame:
        """Links (``u, v``) with ``v`` replaced by the smallest id around ``u``, itself included."""
        least = links.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("least")).checkpoint()
        return links.join(least, F.col("u") == F.col("of")).select("u", "v", F.least("u", "least").alias("least"))

    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    links = links.distinct().checkpoint()
    before = None
    while before != (before := _mark(links)):
        both = links.union(links.select("v", "u"))
        larger = hung(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        smaller = hung(larger.distinct())
        links = smaller.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).where("u <> v").distinct().checkpoint()
    found = edge_ends(vertices, edges).join(links.withColumnRenamed("u", "id"), "id", "left").select(
        "id", F.coalesce("v", "id").alias("component")
    )
    sizes = found.groupBy(F.col("component").alias("of")).agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return found.join(sizes, F.col("component") == F.col("of")).select("id", "component", "component_size")


def triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, neighbours, triangles, clustering`` of every vertex, ends of edges without a vertex row included.

    Two vertices are neighbours if any edge joins them; direction, repeats and loops don't
    matter. ``triangles`` counts the pairs of a vertex's neighbours that are neighbours of each
    other, and ``clustering`` is their share of all such pairs, null with fewer than two neighbours.

    Each link belongs to its end with fewer neighbours. Of m links no vertex then owns more than
    sqrt(2 m), so even a hub linked with everyone pairs few of them, and every triangle is found
    once, at the vertex that owns two of its sides.
    """
    work_root(edges.sparkSession)
    links = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    counts = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours")).checkpoint()
    ends = links
    for end in ("a", "b"):
        ends = ends.join(counts.select(F.col("id").alias(end), F.struct("neighbours", "id").alias(f"{end}_size")), end)
    owned = ends.select(F.least("a_size", "b_size")["id"].alias("owner"), F.greatest("a_size", "b_size")["id"].alias("other")).checkpoint()
    pairs = owned.withColumnRenamed("other", "a").join(owned.withColumnRenamed("other", "b"), "owner").where("a < b")
    found = pairs.join(links, ["a", "b"]).select(F.explode(F.array("owner", "a", "b")).alias("id"))
    per_vertex = found.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    near, closed = F.coalesce("neighbours", F.lit(0)), F.coalesce("triangles", F.lit(0))
    return edge_ends(vertices, edges).join(counts, "id", "left").join(per_vertex, "id", "left").select(
        "id", near.alias("neighbours"), closed.alias("triangles"), F.when(near > 1, closed * 2 / (near * (near - 1))).alias("clustering")
    )


def _mark(links: DataFrame) -> tuple:
    """Number and checksum of links, to see whether a round changed any."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
