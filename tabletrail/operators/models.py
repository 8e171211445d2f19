"""Spark ML model fitting, scoring and reporting as DataFrames.

Estimators run distributed (tree aggregation for linear models and trees, blocked
solves for ALS). Fitted models are small; only their parameters, never data rows,
come back to the driver. :func:`fit_or_load` saves a fitted model to shared
storage and reuses it, so a job stopped after a long fit resumes from the model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tabletrail.sources import runs


def fit_or_load(
    estimator: Estimator,
    data: DataFrame,
    path: str,
    model_class: type[Model],
    on_fit: Callable[[Model, str], None] | None = None,
) -> tuple[Model, str]:
    """Fit ``estimator`` unless an earlier run under ``path`` saved a complete model.

    Returns the model and its run folder. A fresh fit is saved as
    ``<run>/model``; ``on_fit(model, run)`` may save extras (such as a training
    summary) in the run folder; a commit marker written last makes the run
    usable. A run stopped before its marker is ignored and never removed; the
    next run writes a new folder.
    """
    spark = data.sparkSession
    done = runs.latest_committed(spark, path)
    if done is not None:
        return model_class.load(f"{done}/model"), done
    run = runs.new_run_folder(path)
    model = estimator.fit(data)
    model.write().save(f"{run}/model")
    if on_fit is not None:
        on_fit(model, run)
    runs.commit(spark, run)
    return model, run


# --- features ----------------------------------------------------------------------------


def fit_category_index(df: DataFrame, col: str, out: str) -> StringIndexerModel:
    """Index string labels: most frequent is 0.0, equal counts ordered by text.

    Nulls are ignored when fitting; when transforming, unseen labels and nulls get
    the extra index (``handleInvalid="keep"``) instead of failing the job.
    """
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="keep").fit(df)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Columns to one vector column, in the given order."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


# --- linear regression -------------------------------------------------------------------


def linear_estimator(label: str, max_iter: int = 100, reg_param: float = 0.3, elastic_net: float = 0.8) -> LinearRegression:
    """Elastic-net least squares on standardized features with an intercept."""
    return LinearRegression(
        featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg_param,
        elasticNetParam=elastic_net, standardization=True, fitIntercept=True,
    )


def linear_coefficients(spark: SparkSession, model: LinearRegressionModel, names: Sequence[str]) -> DataFrame:
    """One row per feature plus ``(intercept)``: ``term, coefficient`` in original units."""
    rows = [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def linear_training_summary(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """One row per solver iteration: ``iteration``, ``objective`` and the total count."""
    s = model.summary
    history = list(s.objectiveHistory)
    return spark.createDataFrame(
        [(i, float(v), int(s.totalIterations)) for i, v in enumerate(history)],
        "iteration int, objective double, total_iterations int",
    )


# --- decision tree ------------------------------------------------------------------------


def tree_estimator(label: str, max_depth: int = 5, max_bins: int = 32, seed: int = 42) -> DecisionTreeClassifier:
    """Gini classification tree of bounded depth and bin count."""
    return DecisionTreeClassifier(
        featuresCol="features", labelCol=label, impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed
    )


def feature_importances(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """One row per feature: ``feature, importance`` (non-negative, summing to 1)."""
    imp = model.featureImportances.toArray()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)], "feature string, importance double")


def tree_nodes(spark: SparkSession, model_path: str, names: Sequence[str]) -> DataFrame:
    """Nodes of a saved tree model as a table, one row per node.

    Reads the node table Spark writes when saving a tree model: ids, prediction,
    impurity, gain, training instance count, children, and the split of internal
    nodes: the feature with either a threshold (continuous features go left when
    at most the threshold) or the category values that go left.
    """
    nodes = spark.read.parquet(f"{model_path}/data")
    feature_names = F.array(*[F.lit(n) for n in names])
    split = F.col("split")
    is_leaf = F.col("leftChild") < 0
    return nodes.select(
        F.col("id").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.col("prediction"),
        F.col("impurity"),
        F.when(~is_leaf, F.col("gain")).alias("gain"),
        F.col("rawCount").alias("instance_count"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_child"),
        F.when(~is_leaf, F.get(feature_names, split["featureIndex"])).alias("feature"),
        F.when(~is_leaf & (split["numCategories"] < 0), F.get(split["leftCategoriesOrThreshold"], 0)).alias("threshold"),
        F.when(~is_leaf & (split["numCategories"] >= 0), split["leftCategoriesOrThreshold"]).alias("left_categories"),
    )


def predict_classes(model: DecisionTreeClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``probability`` (estimated chance of class 1.0)."""
    scored = model.transform(df)
    return scored.withColumn("probability", F.get(vector_to_array("probability"), 1))


# --- k-means ------------------------------------------------------------------------------


def kmeans_estimator(k: int, seed: int, max_iter: int = 100) -> KMeans:
    """Euclidean k-means with k-means|| initialisation and a fixed seed."""
    return KMeans(featuresCol="features", predictionCol="prediction", k=k, seed=seed, maxIter=max_iter)


def cluster_summary(model: KMeansModel, points: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """One row per cluster: model ``prediction``, ``cluster`` number, centre, size and cost.

    Clusters are numbered 0..k-1 by their smallest ``key``, which makes the labels
    a property of the clustering rather than of the initialisation. The centre is
    the mean of the cluster's points and ``cost`` the clustering's total squared
    distance of points to their own centre, repeated on every row. Two passes over
    the points: one grouped aggregation, then distances against the k-row centre
    table (broadcast, bounded by k). The result has k rows, like the model's own
    centres, so it is kept on the driver as a local table.
    """
    spark = points.sparkSession
    scored = model.transform(points).select(key, x, y, "prediction")
    stats = scored.groupBy("prediction").agg(
        F.min(key).alias("first_key"), F.avg(x).alias("centre_x"), F.avg(y).alias("centre_y"),
        F.count(F.lit(1)).alias("size"),
    ).collect()
    ordered = sorted(stats, key=lambda r: r["first_key"])
    centres = spark.createDataFrame(
        [(r["prediction"], i, r["centre_x"], r["centre_y"], r["size"]) for i, r in enumerate(ordered)],
        "prediction int, cluster int, centre_x double, centre_y double, size bigint",
    )
    sq = F.pow(F.col(x) - F.col("centre_x"), 2) + F.pow(F.col(y) - F.col("centre_y"), 2)
    cost = scored.join(F.broadcast(centres.select("prediction", "centre_x", "centre_y")), "prediction").agg(
        F.sum(sq).alias("cost")
    ).first()["cost"]
    return centres.withColumn("cost", F.lit(cost).cast("double"))


def numbered_clusters(model: KMeansModel, points: DataFrame, key: str, summary: DataFrame) -> DataFrame:
    """``key, cluster`` for every point, with the numbering of :func:`cluster_summary`."""
    return model.transform(points).join(F.broadcast(summary.select("prediction", "cluster")), "prediction").select(
        key, "cluster"
    )


# --- ALS ------------------------------------------------------------------------------------


def als_estimator(user: str, item: str, rating: str, rank: int = 12, reg_param: float = 0.1,
                  max_iter: int = 20, seed: int = 42, checkpoint_interval: int = 10, blocks: int = 10) -> ALS:
    """Explicit-feedback ALS. Unseen users or items score NaN (``coldStartStrategy="nan"``);
    every ``checkpoint_interval`` rounds the factors are checkpointed to the
    session's checkpoint folder, cutting lineage so a lost executor costs at most
    that many rounds. ``blocks`` sets the user and item block counts, the
    parallelism of each alternating solve."""
    return ALS(
        userCol=user, itemCol=item, ratingCol=rating, rank=rank, regParam=reg_param, maxIter=max_iter,
        implicitPrefs=False, nonnegative=False, coldStartStrategy="nan", seed=seed,
        checkpointInterval=checkpoint_interval, numUserBlocks=blocks, numItemBlocks=blocks,
    )


def solve_blocks(ratings: int) -> int:
    """Block count for ALS: one block for every five million ratings, at least eight.

    Every user block exchanges factors with every item block, so the count follows the
    data and not the cores that a session happens to have."""
    return max(8, -(-ratings // 5_000_000))


def recommend_unrated(model: ALSModel, ratings: DataFrame, user: str, item: str, k: int = 10) -> DataFrame:
    """The ``k`` best items for every user among those the user hasn't rated: ``user, rank, item, predicted_rating``.

    Somebody who rated n items has ``k`` new ones among the best ``k + n``, so that many are
    ranked, and the rated ones are taken out. Users are served in groups of like n, which
    keeps the lists in proportion to the ratings however many one user gave.
    """
    rated = ratings.select(user, item).distinct()
    counted = rated.groupBy(user).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    most = counted.agg(F.max("n")).first()[0] or 0
    groups, low, high = [], 0, 32
    while low < most:
        users = counted.where((F.col("n") > low) & (F.col("n") <= high)).select(user)
        best = model.recommendForUserSubset(users, min(high, most) + k)
        groups.append(best.select(user, F.inline("recommendations")))
        low, high = high, 4 * high
    if not groups:
        return ratings.select(user, F.lit(1).alias("rank"), item, F.lit(0.0).cast("float").alias("predicted_rating")).limit(0)
    new = reduce(DataFrame.union, groups).join(rated, [user, item], "left_anti")
    rank = F.row_number().over(Window.partitionBy(user).orderBy(F.desc("rating"), item))
    return new.withColumn("rank", rank).where(F.col("rank") <= k).select(user, "rank", item, F.col("rating").alias("predicted_rating"))


def latent_factors(model: ALSModel) -> DataFrame:
    """``kind`` ('user' or 'item'), ``id`` and ``features`` of a fitted ALS model."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), "id", "features")
    return users.unionByName(items)


# --- fit, score and audit helpers over plain column names ---------------------------------------


def fit_linear(train: DataFrame, label: str, features: Sequence[str], **params) -> LinearRegressionModel:
    """Assemble ``features`` and fit the elastic-net model (see :func:`linear_estimator`)."""
    return linear_estimator(label, **params).fit(assemble_features(train, features))


def linear_residuals(model: LinearRegressionModel, df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """``df`` with ``prediction`` and ``residual = label - prediction``; row keys are kept."""
    scored = model.transform(assemble_features(df, features)).drop("features")
    return scored.withColumn("residual", F.col(label) - F.col("prediction"))


def fit_tree(train: DataFrame, label: str, features: Sequence[str], **params) -> DecisionTreeClassificationModel:
    """Assemble ``features`` and fit the classification tree (see :func:`tree_estimator`)."""
    return tree_estimator(label, **params).fit(assemble_features(train, features))


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int, **params) -> KMeansModel:
    """Assemble ``features`` and fit k-means with a fixed seed."""
    return kmeans_estimator(k, seed, **params).fit(assemble_features(df, features))


def fit_als(train: DataFrame, user: str, item: str, rating: str, **params) -> ALSModel:
    """Fit explicit-feedback ALS (see :func:`als_estimator`)."""
    return als_estimator(user, item, rating, **params).fit(train)


def drop_cold_start(predictions: DataFrame, prediction: str = "prediction") -> tuple[DataFrame, DataFrame]:
    """Scored rows (prediction present and not NaN) and a one-row audit of the drop:
    ``original_rows, final_rows, dropped_rows``."""
    ok = F.col(prediction).isNotNull() & ~F.isnan(prediction)
    audit = predictions.agg(F.count(F.lit(1)).alias("original_rows"), F.count_if(ok).alias("final_rows")).withColumn(
        "dropped_rows", F.col("original_rows") - F.col("final_rows")
    )
    return predictions.where(ok), audit
