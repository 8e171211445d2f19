"""Car specification queries: descriptive statistics, means, correlation, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabletrail.operators import metrics, models, relational, stats
from tabletrail.plans.passengers import crosstab_sql
from tabletrail.plans.results import JobResult
from tabletrail.plans.workflows import regression_workflow, train_regression
from tabletrail.session import input_mark, new_work_dir, stable_work_dir
from tabletrail.sources import runs
from tabletrail.sources.files import read_csv, read_parquet, write_csv, write_partitioned
from tabletrail.sources.tables import SCHEMAS, read_table


DESCRIBED = ["mpg", "displacement", "hp", "torque", "weight", "automatic"]
CORRELATED = [("hp", "weight"), ("RARatio", "width")]
WEIGHT_SPLIT = 4000

CAR_COLUMNS = [c.strip().split(" ")[0] for c in SCHEMAS["car_specs"].split(",")]

# --- reference SQL (DuckDB) ------------------------------------------------------------

CAR_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean,
        stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM car_specs"""
    for c in DESCRIBED
)

CAR_MEANS_BY_TRANSMISSION_SQL = """
SELECT automatic, avg(mpg) AS avg_mpg, avg(torque) AS avg_torque, avg(hp) AS avg_hp, avg(weight) AS avg_weight
FROM car_specs GROUP BY automatic
"""

CAR_MEANS_OVERALL_SQL = "SELECT avg(mpg) AS avg_mpg, avg(torque) AS avg_torque FROM car_specs"

CAR_CORR_COV_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
        CASE WHEN stddev_samp(coalesce({a}, 0)) * stddev_samp(coalesce({b}, 0)) <> 0
             THEN covar_samp(coalesce({a}, 0), coalesce({b}, 0))
                  / (stddev_samp(coalesce({a}, 0)) * stddev_samp(coalesce({b}, 0))) END AS corr,
        covar_samp(coalesce({a}, 0), coalesce({b}, 0)) AS cov FROM car_specs"""
    for a, b in CORRELATED
)

CAR_TRANSMISSION_SPEED_CROSSTAB_SQL = crosstab_sql("automatic", "NoOfSpeed", "NoOfSpeed", "car_specs")

_CAR_COMPLETE_SQL = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if t == "double" else "")
    for c, t in (x.strip().split(" ") for x in SCHEMAS["car_specs"].split(","))
)

CAR_WEIGHT_SPLIT_SQL = f"""
SELECT car_id, CASE WHEN weight <= {WEIGHT_SPLIT} THEN 'train' ELSE 'test' END AS part
FROM car_specs WHERE {_CAR_COMPLETE_SQL}
"""

REGRESSION_METRICS_SQL = """
WITH p AS (SELECT mpg, 44 - 0.0045 * weight - 0.012 * displacement AS prediction
           FROM car_specs WHERE mpg IS NOT NULL AND weight IS NOT NULL AND displacement IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS rows, avg((mpg - prediction) ^ 2) AS mse, sqrt(avg((mpg - prediction) ^ 2)) AS rmse,
       avg(abs(mpg - prediction)) AS mae, 1 - sum((mpg - prediction) ^ 2) / (var_pop(mpg) * count(*)) AS r2
FROM p
"""

# --- named queries -----------------------------------------------------------------------


def _cars(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "car_specs")


def car_describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the main car measures."""
    return stats.describe_columns(_cars(spark, base), DESCRIBED)


def car_means_by_transmission(spark: SparkSession, base: str) -> DataFrame:
    """Mean mpg, torque, horsepower and weight for automatic and manual cars."""
    return stats.mean_by(_cars(spark, base), ["automatic"], ["mpg", "torque", "hp", "weight"])


def car_means_overall(spark: SparkSession, base: str) -> DataFrame:
    """Mean mpg and mean torque over all cars."""
    return stats.mean_all(_cars(spark, base), ["mpg", "torque"])


def car_corr_cov(spark: SparkSession, base: str) -> DataFrame:
    """Correlation and covariance of hp with weight and RARatio with width, nulls as 0."""
    return stats.correlation_covariance(_cars(spark, base), CORRELATED, nulls="zero")


def car_transmission_speed_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Transmission type against number of speeds."""
    return stats.crosstab_long(_cars(spark, base), "automatic", "NoOfSpeed", "automatic", "NoOfSpeed")


def complete_cars(spark: SparkSession, base: str) -> DataFrame:
    """Car rows with no null or NaN in any column."""
    return relational.drop_missing(_cars(spark, base))


def car_weight_split(spark: SparkSession, base: str) -> DataFrame:
    """Complete cars labelled 'train' (weight <= 4000) or 'test'."""
    return complete_cars(spark, base).select(
        "car_id", F.when(F.col("weight") <= WEIGHT_SPLIT, "train").otherwise("test").alias("part")
    )


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Error measures of a fixed fuel-economy formula (checks the evaluator)."""
    cars = _cars(spark, base).where(
        F.col("mpg").isNotNull() & F.col("weight").isNotNull() & F.col("displacement").isNotNull()
    )
    scored = cars.withColumn("prediction", 44 - 0.0045 * F.col("weight") - 0.012 * F.col("displacement"))
    return metrics.regression_metrics(scored, "mpg", "prediction")


# --- fuel-economy regression ----------------------------------------------------------------

MPG_FEATURES = [
    "displacement", "hp", "torque", "CRatio", "RARatio", "CarbBarrells", "NoOfSpeed", "length", "width", "weight",
    "automatic",
]
MPG_PARAMS = {"max_iter": 100, "reg_param": 0.3, "elastic_net": 0.8}


def _mpg_path(spark: SparkSession, base: str) -> str:

    return stable_work_dir(spark, "mpg_model", base, input_mark(spark, f"{base}/car_specs.*"), repr(sorted(MPG_PARAMS.items())), "v1")


def mpg_model(spark: SparkSession, base: str):
    """The fitted fuel-economy model with its training and test rows.

    Incomplete rows are dropped, lighter cars (weight <= 4000) train the model and
    heavier ones test it. The fit is saved under the shared work folder with its
    objective history, and reused by later runs over the same input.
    """
    return train_regression(
        spark, _cars(spark, base), MPG_FEATURES, "mpg", "weight", WEIGHT_SPLIT, _mpg_path(spark, base), **MPG_PARAMS
    )


def mpg_regression_job(spark: SparkSession, base: str):
    """Fit the fuel-economy model and evaluate it on the heavier cars.

    Reports the rows dropped as incomplete, the split sizes, training and test
    error, and the solver's iteration count and objective history.
    """
    return regression_workflow(
        spark, _cars(spark, base), MPG_FEATURES, "mpg", "weight", WEIGHT_SPLIT, _mpg_path(spark, base), **MPG_PARAMS
    )


def mpg_regression(spark: SparkSession, base: str) -> DataFrame:
    """Split sizes and training and test error of the fuel-economy model."""
    return mpg_regression_job(spark, base).table


def mpg_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients and intercept of the fuel-economy model, in original units."""
    model, _, _, _ = mpg_model(spark, base)
    return models.linear_coefficients(spark, model, MPG_FEATURES)


def mpg_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Residual mpg - prediction of the model on each training car."""
    model, train_f, _, _ = mpg_model(spark, base)
    return model.transform(train_f).select(
        "car_id", "mpg", "prediction", (F.col("mpg") - F.col("prediction")).alias("residual")
    )


def mpg_test_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Model predictions for the held-out heavier cars."""
    model, _, test_f, _ = mpg_model(spark, base)
    return model.transform(test_f).select("car_id", "mpg", "prediction")


def mpg_training_summary(spark: SparkSession, base: str) -> DataFrame:
    """Objective value per solver iteration, with the total iteration count."""
    _, _, _, run = mpg_model(spark, base)
    return spark.read.parquet(f"{run}/history")


# --- file exports ------------------------------------------------------------------------------

CARS_OF_YEAR = 2012


def car_specs_export_job(spark: SparkSession, input_dir: str, output_dir: str):
    """Read the car table, write it as CSV with a header and as Parquet partitioned by
    year, and read the Parquet copy back.

    Each run writes both copies to a new run folder under ``output_dir`` and
    commits it last (see :mod:`tabletrail.sources.runs`), so a rerun replaces the
    current output with identical folders and removes nothing. The copy is read
    with the declared schema and columns in their original order, so a null year
    comes back null and the partition column keeps its type.
    """
    cars = _cars(spark, input_dir)
    rows_read = cars.count()
    run = runs.new_run_folder(output_dir)
    csv_path = write_csv(cars, f"{run}/csv")
    parquet_path = write_partitioned(cars, f"{run}/by_year", ["year"])
    runs.commit(spark, run)
    back = read_parquet(spark, parquet_path, SCHEMAS["car_specs"]).select(*CAR_COLUMNS)
    return JobResult(
        table=back, metrics={"rows_read": rows_read}, outputs={"run": run, "csv": csv_path, "parquet": parquet_path}
    )


def car_specs_export(spark: SparkSession, base: str) -> DataFrame:
    """Car rows read back from the year-partitioned Parquet copy."""
    return car_specs_export_job(spark, base, new_work_dir(spark, "car_specs_export_job")).table


def car_specs_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Car rows written as CSV with a header to a new folder and read back unchanged."""
    out = write_csv(_cars(spark, base), new_work_dir(spark, "car_specs_csv_roundtrip"))
    return read_csv(spark, out, SCHEMAS["car_specs"], multiline=True)


def cars_of_year(spark: SparkSession, base: str) -> DataFrame:
    """Cars of model year 2012, read from a year-partitioned Parquet copy.

    Only the ``year=2012`` folder is scanned: the filter on the partition column
    becomes a partition filter of the scan.
    """
    out = write_partitioned(_cars(spark, base), new_work_dir(spark, "cars_of_year"), ["year"])
    return read_parquet(spark, out, SCHEMAS["car_specs"]).where(F.col("year") == CARS_OF_YEAR).select(*CAR_COLUMNS)


CARS_OF_YEAR_SQL = f"SELECT * FROM car_specs WHERE year = {CARS_OF_YEAR}"
CAR_SPECS_ROUNDTRIP_SQL = "SELECT * FROM car_specs"


def csv_types_job(spark: SparkSession, csv_path: str) -> JobResult:
    """Narrowest type of every column of a CSV file with a header, from all of its rows."""
    types = stats.text_types(read_csv(spark, csv_path, multiline=True))
    return JobResult(table=types.drop("row_count"), metrics={"rows_read": types.first()["row_count"]})
