"""Movie-rating text queries over ``rating_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tabletrail.operators import metrics, models, parsing, splits
from tabletrail.plans.results import JobResult
from tabletrail.plans.workflows import factorisation_workflow, train_factorisation
from tabletrail.session import input_mark, new_work_dir, persisted, stable_work_dir
from tabletrail.sources import runs
from tabletrail.sources.files import read_parquet, write_parquet
from tabletrail.sources.tables import read_table


PARSED_RATINGS_CTE_SQL = r"""
rating_parts AS (
  SELECT line_id, string_split(line, '::') AS p FROM rating_lines),
parsed_ratings AS (
  SELECT line_id, CAST(p[1] AS INTEGER) AS user_id, CAST(p[2] AS INTEGER) AS movie_id,
         CAST(p[3] AS DOUBLE) AS rating
  FROM rating_parts
  WHERE coalesce(regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL, false)
    AND coalesce(regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL, false)
    AND coalesce(regexp_full_match(p[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(p[3] AS DOUBLE)), false))
"""

RATING_LINES_PARSED_SQL = f"WITH {PARSED_RATINGS_CTE_SQL.strip()} SELECT line_id, user_id, movie_id, rating FROM parsed_ratings"


def parsed_ratings(spark: SparkSession, base: str, observation: Observation | None = None) -> DataFrame:
    """Kept rating lines as ``line_id, user_id, movie_id, rating``."""
    return parsing.parse_ratings(read_table(spark, base, "rating_lines"), observation=observation)


def parse_rating_lines_job(spark: SparkSession, base: str) -> JobResult:
    """Parse rating lines, counting lines read and rejected in the parsing pass."""
    counted = Observation("rating_lines")
    return JobResult(table=parsed_ratings(spark, base, counted), metrics={"observation": counted})


def rating_lines_parsed(spark: SparkSession, base: str) -> DataFrame:
    """Kept rating lines with user, movie and rating."""
    return parse_rating_lines_job(spark, base).table


# --- rating factorisation ----------------------------------------------------------------------

ALS_PARAMS = {"rank": 12, "reg_param": 0.1, "max_iter": 20, "seed": 42}
TEST_SHARE = 0.2
SPLIT_SEED = 42


def rating_model(spark: SparkSession, base: str):
    """The fitted rating factorisation and the part-labelled ratings.

    A hash of the line id puts about 20% of kept lines in the test part; the fit
    on the rest is saved under the shared work folder and reused by later runs.
    """
    path = stable_work_dir(spark, "movie_rating_als", base, input_mark(spark, f"{base}/rating_lines.*"), repr(sorted(ALS_PARAMS.items())), "v1")
    return train_factorisation(
        spark, parsed_ratings(spark, base), "user_id", "movie_id", "rating", "line_id", TEST_SHARE, SPLIT_SEED, path,
        **ALS_PARAMS,
    )


def movie_rating_als_job(spark: SparkSession, base: str) -> JobResult:
    """Parse ratings, fit on 80%, and report held-out error after dropping cold starts.

    Lines read and rejected are counted by the parser in the same pass that feeds
    the split, fit and scoring (see :func:`factorisation_workflow`). ``rmse`` and
    ``mse`` are over scored pairs; ``mse_all`` divides the same error sum by every
    test pair.
    """
    counted = Observation("rating_lines_read")
    path = stable_work_dir(spark, "movie_rating_als", base, input_mark(spark, f"{base}/rating_lines.*"), repr(sorted(ALS_PARAMS.items())), "v1")
    r = factorisation_workflow(
        spark, parsed_ratings(spark, base, counted), "user_id", "movie_id", "rating", "line_id", TEST_SHARE,
        SPLIT_SEED, path, **ALS_PARAMS,
    )
    lines = counted.get
    table = spark.createDataFrame(
        [(lines["lines_read"], r["kept_rows"], r["train_rows"], r["test_rows"], r["scored_rows"], r["dropped_rows"],
          r["rmse"], r["mse"], r["mse_all"])],
        "lines_read bigint, lines_kept bigint, train_rows bigint, test_rows bigint, scored_rows bigint, "
        "dropped_rows bigint, rmse double, mse double, mse_all double",
    )
    return JobResult(table=table, metrics={"lines_rejected": lines["lines_rejected"]}, outputs={"model": path})


def movie_rating_als(spark: SparkSession, base: str) -> DataFrame:
    """Held-out error of the rank-12 rating factorisation with line counts."""
    return movie_rating_als_job(spark, base).table


def movie_rating_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Predicted rating for every held-out user/movie pair (NaN when unseen)."""
    model, labelled = rating_model(spark, base)
    return model.transform(labelled.where(F.col("part") == "test")).select(
        "line_id", "user_id", "movie_id", "rating", "prediction"
    )


def rating_factors(spark: SparkSession, base: str) -> DataFrame:
    """Latent user and movie factor vectors of the fitted rating model."""
    model, _ = rating_model(spark, base)
    return models.latent_factors(model)


# --- recommendations and choice of a model -------------------------------------------------------

# Candidate regularisations, smallest first; a tie goes to the larger one.
REGULARISATIONS = (0.03, 0.1, 0.3)


def movie_recommendations_job(spark: SparkSession, input_dir: str, output_dir: str, k: int = 10) -> JobResult:
    """Fit the rating model on all ratings and write the ``k`` best unrated movies of every user.

    Lines read and rejected are counted by the parser in the pass that feeds the fit. The
    result is a new run folder under ``output_dir``, committed last, so a rerun replaces it.
    """
    counted = Observation("recommendation_lines_read")
    run = runs.new_run_folder(output_dir)
    with persisted(parsed_ratings(spark, input_dir, counted)) as ratings:
        blocks = models.solve_blocks(ratings.count())
        if ratings.isEmpty():
            raise ValueError("no readable rating to fit a model on")
        model = models.fit_als(ratings, "user_id", "movie_id", "rating", blocks=blocks, **ALS_PARAMS)
        best = models.recommend_unrated(model, ratings, "user_id", "movie_id", k)
        path = write_parquet(best, f"{run}/recommendations")
    runs.commit(spark, run)
    return JobResult(table=read_parquet(spark, path), metrics=dict(counted.get), outputs={"recommendations": path})


def movie_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """The ten movies that each user is predicted to like best among those not rated yet."""
    return movie_recommendations_job(spark, base, new_work_dir(spark, "movie_recommendations")).table


def movie_model_selection_job(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Compare regularisations of the rating model on one held-out part and save the best model.

    A hash of the line id holds out the same fifth of the ratings for every candidate. Pairs
    with a user or movie that no training row has are left out of the error. The chosen model
    is saved in a new run folder under ``output_dir``.
    """
    run = runs.new_run_folder(output_dir)
    part = splits.keyed_part("line_id", [1 - TEST_SHARE, TEST_SHARE], ["train", "test"], SPLIT_SEED)
    found = []
    with persisted(parsed_ratings(spark, input_dir).withColumn("part", part)) as rows:
        blocks = models.solve_blocks(rows.count())
        train, held_out = rows.where("part = 'train'"), rows.where("part = 'test'")
        for strength in REGULARISATIONS:
            model = models.fit_als(train, "user_id", "movie_id", "rating", blocks=blocks, **{**ALS_PARAMS, "reg_param": strength})
            error = metrics.scored_error(model.transform(held_out), "rating", "prediction").first()
            found.append((strength, error["scored_rows"], error["rmse"], model))
        best = min(found, key=lambda f: (float("inf") if f[2] is None else f[2], -f[0]))
        best[3].save(f"{run}/model")
    runs.commit(spark, run)
    table = spark.createDataFrame(
        [(*f[:3], f is best) for f in found], "regularisation double, scored_rows bigint, rmse double, chosen boolean"
    )
    return JobResult(table=table, outputs={"model": f"{run}/model"})


def movie_model_selection(spark: SparkSession, base: str) -> DataFrame:
    """Held-out error of the rating model at three regularisations, with the chosen one."""
    return movie_model_selection_job(spark, base, new_work_dir(spark, "movie_model_selection")).table
