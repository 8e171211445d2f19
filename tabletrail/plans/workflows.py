"""Model workflows over any DataFrame, named by columns.

Each ``train_*`` function prepares rows, splits them and fits (or reloads) a model
saved at ``model_path``; each ``*_workflow`` adds the evaluation of the whole job.
The table-specific jobs in the other plan modules are these workflows applied to
their inputs.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.operators import metrics, models, relational, splits
from tabletrail.plans.results import JobResult
from tabletrail.session import persisted


# --- regression -------------------------------------------------------------------------------


def train_regression(
    spark: SparkSession, df: DataFrame, features: Sequence[str], label: str, split_col: str, split_at: float,
    model_path: str, complete_subset: Sequence[str] | None = None, **params,
):
    """Drop incomplete rows, train on ``split_col <= split_at``, test on the rest.

    Returns ``(model, train, test, run)`` with feature vectors assembled; the
    solver's objective history is saved as ``<run>/history`` beside the model.
    """
    complete = relational.drop_missing(df, complete_subset)
    train, test = splits.threshold_split(complete, split_col, split_at)
    train_f, test_f = models.assemble_features(train, features), models.assemble_features(test, features)

    def save_history(model, run):
        models.linear_training_summary(spark, model).write.mode("errorifexists").parquet(f"{run}/history")

    model, run = models.fit_or_load(
        models.linear_estimator(label, **params), train_f, model_path, models.LinearRegressionModel, save_history
    )
    return model, train_f, test_f, run


def regression_workflow(
    spark: SparkSession, df: DataFrame, features: Sequence[str], label: str, split_col: str, split_at: float,
    model_path: str, **params,
) -> JobResult:
    """Fit an elastic-net model and evaluate it on the held-out rows.

    ``table``: train and test sizes, training RMSE and r², test RMSE and MSE.
    Metrics report the incomplete rows dropped; reports hold the coefficients and
    the objective value per iteration.
    """
    with persisted(df.select(*df.columns)) as rows:
        audit = relational.missing_audit(rows).first()
        model, train_f, test_f, run = train_regression(
            spark, rows, features, label, split_col, split_at, model_path, **params
        )
        tr = metrics.regression_metrics(model.transform(train_f), label, "prediction").first()
        te = metrics.regression_metrics(model.transform(test_f), label, "prediction").first()
    test_mse = te["rmse"] ** 2 if te["rmse"] is not None else None
    table = spark.createDataFrame(
        [(tr["rows"], te["rows"], tr["rmse"], tr["r2"], te["rmse"], test_mse)],
        "train_rows bigint, test_rows bigint, train_rmse double, train_r2 double, test_rmse double, test_mse double",
    )
    return JobResult(
        table=table,
        metrics={"dropped_rows": audit["dropped_rows"], "test_mse_evaluated": te["mse"]},
        reports={
            "training_summary": spark.read.parquet(f"{run}/history"),
            "coefficients": models.linear_coefficients(spark, model, features),
        },
        outputs={"model": run},
    )


# --- classification -------------------------------------------------------------------------


def prepare_classification(
    df: DataFrame, features: Sequence[str], categorical: dict[str, str], required: Sequence[str], key: str,
    test_share: float, seed: int,
) -> DataFrame:
    """Index categorical columns over all rows, drop incomplete rows, assemble
    features and label each row ``train`` or ``test`` by a hash of ``key``.

    ``categorical`` maps a text column to its index column. Indexing comes first,
    so the vocabulary reflects every row with a value.
    """
    indexed = df
    for text, index in categorical.items():
        indexed = models.fit_category_index(indexed, text, index).transform(indexed)
        # A plain number: as a category, an index with more labels than bins would fail the fit.
        indexed = indexed.withMetadata(index, {})
    complete = relational.drop_missing(indexed, list(required))
    labelled = complete.withColumn(
        "part", splits.keyed_part(key, [1 - test_share, test_share], ["train", "test"], seed)
    )
    return models.assemble_features(labelled, features)


def train_classification(data: DataFrame, label: str, model_path: str, **params):
    """Fit (or reload) the tree on the ``train`` part; returns ``(model, run)``."""
    return models.fit_or_load(
        models.tree_estimator(label, **params), data.where(F.col("part") == "train"), model_path,
        models.DecisionTreeClassificationModel,
    )


def classification_workflow(spark: SparkSession, data: DataFrame, label: str, model_path: str, **params) -> JobResult:
    """Fit a tree on prepared rows and measure accuracy on the ``test`` part.

    ``table``: complete, train and test row counts, tree node count and accuracy.
    Metrics give the seconds spent fitting and scoring.
    """
    with persisted(data) as rows:
        started = time.perf_counter()
        model, run = train_classification(rows, label, model_path, **params)
        fitted = time.perf_counter()
        sizes = rows.agg(
            F.count(F.lit(1)).alias("complete_rows"),
            F.count_if(F.col("part") == "train").alias("train_rows"),
            F.count_if(F.col("part") == "test").alias("test_rows"),
        ).first()
        scored = models.predict_classes(model, rows.where(F.col("part") == "test"))
        acc = metrics.accuracy(scored, label, "prediction").first()
        done = time.perf_counter()
    table = spark.createDataFrame(
        [(sizes["complete_rows"], sizes["train_rows"], sizes["test_rows"], int(model.numNodes), acc["accuracy"])],
        "complete_rows bigint, train_rows bigint, test_rows bigint, num_nodes int, accuracy double",
    )
    return JobResult(
        table=table, metrics={"fit_seconds": fitted - started, "score_seconds": done - fitted}, outputs={"model": run}
    )


# --- clustering -----------------------------------------------------------------------------


def clustering_workflow(
    spark: SparkSession, df: DataFrame, key: str, x: str, y: str, ks: Sequence[int], seed: int, model_paths: dict[int, str]
) -> dict[int, tuple]:
    """Cluster complete two-dimensional points for each k.

    Returns, per k, ``(model, points, summary)``; the summary has one row per
    cluster with its number (by smallest ``key``), centre, size and total cost.
    """
    points = models.assemble_features(relational.drop_missing(df, [x, y]), [x, y])
    out = {}
    for k in ks:
        model, _ = models.fit_or_load(models.kmeans_estimator(k, seed), points, model_paths[k], models.KMeansModel)
        out[k] = (model, points, models.cluster_summary(model, points, key, x, y))
    return out


# --- rating factorisation -------------------------------------------------------------------


def train_factorisation(
    spark: SparkSession, ratings: DataFrame, user: str, item: str, rating: str, key: str, test_share: float,
    split_seed: int, model_path: str, **params,
):
    """Label ratings ``train``/``test`` by a hash of ``key`` and fit (or reload) ALS
    on the training part. Returns ``(model, labelled)``."""
    labelled = ratings.withColumn(
        "part", splits.keyed_part(key, [1 - test_share, test_share], ["train", "test"], split_seed)
    )
    model, _ = models.fit_or_load(
        models.als_estimator(user, item, rating, blocks=models.solve_blocks(ratings.count()), **params),
        labelled.where(F.col("part") == "train"),
        model_path,
        models.ALSModel,
    )
    return model, labelled


def factorisation_error(model, labelled: DataFrame, rating: str) -> DataFrame:
    """Held-out error: test, scored and dropped pair counts, MSE and RMSE over
    scored pairs and the error sum divided by all test pairs."""
    return metrics.scored_error(model.transform(labelled.where(F.col("part") == "test")), rating, "prediction")


def factorisation_workflow(
    spark: SparkSession, ratings: DataFrame, user: str, item: str, rating: str, key: str, test_share: float,
    split_seed: int, model_path: str, **params,
) -> dict:
    """Split, fit (or reload) and evaluate a factorisation in one pass over the input.

    The labelled ratings are kept while the fit, the split counts and the held-out
    scoring read them, then released. Returns the figures: kept, train and test
    rows, scored and dropped test pairs, and the errors of :func:`factorisation_error`.
    """
    labelled = ratings.withColumn(
        "part", splits.keyed_part(key, [1 - test_share, test_share], ["train", "test"], split_seed)
    )
    with persisted(labelled) as rows:
        # The counts come first: as a DataFrame action they fill the cache and
        # report any metrics observed on the input, which the RDD jobs of the
        # fit would not.
        sizes = rows.agg(
            F.count(F.lit(1)).alias("kept_rows"), F.count_if(F.col("part") == "train").alias("train_rows")
        ).first()
        model, _ = models.fit_or_load(
            models.als_estimator(user, item, rating, blocks=models.solve_blocks(sizes["train_rows"]), **params),
            rows.where(F.col("part") == "train"),
            model_path,
            models.ALSModel,
        )
        err = factorisation_error(model, rows, rating).first()
    return {**sizes.asDict(), **err.asDict()}
