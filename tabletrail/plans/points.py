"""Two-dimensional point queries over ``map_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabletrail.functions import math as fm
from tabletrail.operators import models, relational
from tabletrail.plans.results import JobResult
from tabletrail.plans.workflows import clustering_workflow
from tabletrail.session import input_mark, stable_work_dir
from tabletrail.sources.tables import read_table


POINT_HYPOTENUSE_SQL = "SELECT point_id, sqrt(X * X + Y * Y) AS hypot FROM map_points"


def point_hypotenuse(spark: SparkSession, base: str) -> DataFrame:
    """Distance of each point from the origin, without intermediate overflow."""
    return read_table(spark, base, "map_points").select("point_id", fm.hypot("X", "Y").alias("hypot"))


# --- k-means clustering -----------------------------------------------------------------------

CLUSTER_KS = (2, 4)
CLUSTER_SEED = 42


def complete_points(spark: SparkSession, base: str) -> DataFrame:
    """Points with both coordinates present, with a feature vector."""
    points = relational.drop_missing(read_table(spark, base, "map_points"), ["X", "Y"])
    return models.assemble_features(points, ["X", "Y"])


def clusterings(spark: SparkSession, base: str) -> dict[int, tuple]:
    """For each k: the fitted model, the complete points and the cluster summary."""
    mark = input_mark(spark, f"{base}/map_points.*")
    paths = {k: stable_work_dir(spark, "kmeans", base, mark, f"k={k}", f"seed={CLUSTER_SEED}", "v1") for k in CLUSTER_KS}
    return clustering_workflow(spark, read_table(spark, base, "map_points"), "point_id", "X", "Y", CLUSTER_KS, CLUSTER_SEED, paths)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def point_clustering_job(spark: SparkSession, base: str):
    """Cluster points at k = 2 and k = 4; report centres, sizes and cost per k."""
    audit = relational.missing_audit(read_table(spark, base, "map_points"), ["X", "Y"]).first()
    table = _union(
        [
            summary.select(F.lit(k).alias("k"), "cluster", "centre_x", "centre_y", "size", "cost")
            for k, (_, _, summary) in clusterings(spark, base).items()
        ]
    )
    return JobResult(table=table, metrics={"dropped_points": audit["dropped_rows"]})


def point_clustering(spark: SparkSession, base: str) -> DataFrame:
    """Centre, size and cost of every cluster at k = 2 and k = 4."""
    return point_clustering_job(spark, base).table


def cluster_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of each complete point under the k = 2 and k = 4 models."""
    return _union(
        [
            models.numbered_clusters(model, points, "point_id", summary).select("point_id", F.lit(k).alias("k"), "cluster")
            for k, (model, points, summary) in clusterings(spark, base).items()
        ]
    )


def cluster_cost(spark: SparkSession, base: str) -> DataFrame:
    """Within-cluster sum of squared distances per k."""
    summaries = _union([s.select(F.lit(k).alias("k"), "cost") for k, (_, _, s) in clusterings(spark, base).items()])
    return summaries.groupBy("k").agg(F.max("cost").alias("cost"))


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Number of points in each cluster per k."""
    return _union([s.select(F.lit(k).alias("k"), "cluster", "size") for k, (_, _, s) in clusterings(spark, base).items()])
