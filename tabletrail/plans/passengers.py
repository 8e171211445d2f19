"""Passenger queries: missing-field audits, counts, contingency tables, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabletrail.functions import math as fm
from tabletrail.functions.text import normalized_label
from tabletrail.operators import metrics, models, relational, splits, stats
from tabletrail.plans.workflows import classification_workflow, prepare_classification, train_classification
from tabletrail.session import input_mark, stable_work_dir
from tabletrail.sources.tables import read_table


# Fields a passenger row needs to take part in the survival model.
MODEL_FIELDS = ["Pclass", "Survived", "Gender", "Age", "SibSp", "Parch", "Fare"]
SPLIT_SEED = 42

# --- reference SQL (DuckDB) ------------------------------------------------------------

_COMPLETE_SQL = "Pclass IS NOT NULL AND Survived IS NOT NULL AND Gender IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare)"

PASSENGERS_COMPLETE_SQL = f"""
SELECT passenger_id, Pclass, Survived, Gender, Age, SibSp, Parch, Fare FROM passengers WHERE {_COMPLETE_SQL}
"""

PASSENGERS_MISSING_AUDIT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS original_rows, CAST(count(*) FILTER (WHERE {_COMPLETE_SQL}) AS BIGINT) AS final_rows,
       CAST(count(*) - count(*) FILTER (WHERE {_COMPLETE_SQL}) AS BIGINT) AS dropped_rows
FROM passengers
"""

FARE_LOG_FUNCTIONS_SQL = """
SELECT passenger_id, CASE WHEN Fare > 0 THEN ln(Fare) END AS ln_fare,
       CASE WHEN Fare > 0 THEN log10(Fare) END AS log10_fare, CASE WHEN Fare >= 0 THEN sqrt(Fare) END AS sqrt_fare
FROM passengers
"""

PASSENGER_COUNT_BY_GENDER_SQL = """
SELECT lower(trim(Gender)) AS Gender, CAST(count(*) AS BIGINT) AS count FROM passengers GROUP BY 1
"""

GENDER_INDEX_SQL = """
SELECT Gender, CAST(row_number() OVER (ORDER BY n DESC, Gender) - 1 AS DOUBLE) AS gender_index
FROM (SELECT Gender, count(*) AS n FROM passengers WHERE Gender IS NOT NULL GROUP BY Gender)
"""

CLASSIFICATION_ACCURACY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE Survived = CASE WHEN lower(trim(Gender)) = 'female' THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       CAST(count(*) FILTER (WHERE Survived = CASE WHEN lower(trim(Gender)) = 'female' THEN 1 ELSE 0 END) AS DOUBLE)
         / nullif(count(*), 0) AS accuracy
FROM passengers
"""


def crosstab_sql(first: str, second_expr: str, second_name: str, table: str) -> str:
    """DuckDB SQL of a long-form contingency table (cross join of occurring values)."""
    return f"""
WITH p AS (SELECT {first} AS a, {second_expr} AS b FROM {table}),
c AS (SELECT a, b, count(*) AS n FROM p GROUP BY a, b)
SELECT ra.a AS {first}, cb.b AS {second_name}, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (SELECT DISTINCT a FROM p) ra CROSS JOIN (SELECT DISTINCT b FROM p) cb
LEFT JOIN c ON c.a IS NOT DISTINCT FROM ra.a AND c.b IS NOT DISTINCT FROM cb.b
"""


SURVIVAL_BY_GENDER_CROSSTAB_SQL = crosstab_sql("Survived", "lower(trim(Gender))", "Gender", "passengers")
SURVIVAL_BY_SIBSP_CROSSTAB_SQL = crosstab_sql("Survived", "SibSp", "SibSp", "passengers")
SURVIVAL_BY_AGE_CROSSTAB_SQL = crosstab_sql("Survived", "Age", "Age", "passengers")
SURVIVAL_BY_AGE_DECADE_SQL = crosstab_sql(
    "Survived", "TRY_CAST(trunc(Age - fmod(Age, 10)) AS INTEGER)", "age_bracket", "passengers"
)

# --- named queries -----------------------------------------------------------------------


def _passengers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "passengers")


def passengers_complete(spark: SparkSession, base: str) -> DataFrame:
    """Passenger rows with no missing model field."""
    p = relational.drop_missing(_passengers(spark, base), MODEL_FIELDS)
    return p.select("passenger_id", *MODEL_FIELDS)


def passengers_missing_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row counts before and after dropping rows with a missing model field."""
    return relational.missing_audit(_passengers(spark, base), MODEL_FIELDS)


def fare_log_functions(spark: SparkSession, base: str) -> DataFrame:
    """Natural log, base-10 log and square root of each fare."""
    return _passengers(spark, base).select(
        "passenger_id",
        fm.ln("Fare").alias("ln_fare"),
        fm.log10("Fare").alias("log10_fare"),
        fm.sqrt("Fare").alias("sqrt_fare"),
    )


def passenger_count_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Number of passengers per normalized gender."""
    return stats.count_by(_passengers(spark, base), [normalized_label("Gender").alias("Gender")])


def gender_index(spark: SparkSession, base: str) -> DataFrame:
    """Numeric index of each exact gender label, most frequent first."""
    return stats.frequency_ranks(_passengers(spark, base), "Gender").select("Gender", F.col("place").cast("double").alias("gender_index"))


def classification_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the rule 'female survives' over all passengers."""
    p = _passengers(spark, base).withColumn(
        "prediction", F.when(normalized_label("Gender") == "female", 1).otherwise(0)
    )
    return metrics.accuracy(p, "Survived", "prediction")


def passenger_split(spark: SparkSession, base: str) -> DataFrame:
    """Stable 90/10 train/test split of complete passengers, keyed on passenger id."""
    p = passengers_complete(spark, base)
    return p.select("passenger_id", splits.keyed_part("passenger_id", [0.9, 0.1], ["train", "test"], SPLIT_SEED).alias("part"))


def _survival_crosstab(spark: SparkSession, base: str, second, name: str) -> DataFrame:
    return stats.crosstab_long(_passengers(spark, base), "Survived", second, "Survived", name)


def survival_by_gender_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Survival against normalized gender."""
    return _survival_crosstab(spark, base, normalized_label("Gender"), "Gender")


def survival_by_sibsp_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Survival against number of siblings or spouses aboard."""
    return _survival_crosstab(spark, base, F.col("SibSp"), "SibSp")


def survival_by_age_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Survival against exact age value."""
    return _survival_crosstab(spark, base, F.col("Age"), "Age")


def survival_by_age_decade(spark: SparkSession, base: str) -> DataFrame:
    """Survival against ten-year age bracket."""
    return _survival_crosstab(spark, base, fm.bucket("Age", 10), "age_bracket")


# --- survival tree ----------------------------------------------------------------------------

TREE_FEATURES = ["Pclass", "GenderCat", "Age", "SibSp", "Parch", "Fare"]
TREE_PARAMS = {"max_depth": 5, "max_bins": 32, "seed": SPLIT_SEED}


def survival_data(spark: SparkSession, base: str) -> DataFrame:
    """Complete passengers with the gender index, features and a stable part label.

    Gender is indexed over every row with a gender before incomplete rows are
    dropped; the 90/10 train/test label is a hash of the passenger id, so it does
    not change with partitioning.
    """
    return prepare_classification(
        _passengers(spark, base), TREE_FEATURES, {"Gender": "GenderCat"}, MODEL_FIELDS, "passenger_id", 0.1, SPLIT_SEED
    )


def _tree_path(spark: SparkSession, base: str) -> str:

    return stable_work_dir(spark, "survival_tree", base, input_mark(spark, f"{base}/passengers.*"), repr(sorted(TREE_PARAMS.items())), "v1")


def survival_model(spark: SparkSession, base: str):
    """The fitted survival tree, its data and the run folder it is saved in."""
    data = survival_data(spark, base)
    model, run = train_classification(data, "Survived", _tree_path(spark, base), **TREE_PARAMS)
    return model, data, run


def survival_tree_job(spark: SparkSession, base: str):
    """Fit the depth-5 survival tree and measure its accuracy on held-out passengers.

    Reports the split sizes, the number of tree nodes, accuracy, and the seconds
    spent fitting and scoring.
    """
    return classification_workflow(spark, survival_data(spark, base), "Survived", _tree_path(spark, base), **TREE_PARAMS)


def survival_tree(spark: SparkSession, base: str) -> DataFrame:
    """Split sizes, node count and held-out accuracy of the survival tree."""
    return survival_tree_job(spark, base).table


def survival_test_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Tree predictions and survival probabilities for the held-out passengers."""
    model, data, _ = survival_model(spark, base)
    scored = models.predict_classes(model, data.where(F.col("part") == "test"))
    return scored.select("passenger_id", "Survived", "prediction", "probability")


def survival_tree_importances(spark: SparkSession, base: str) -> DataFrame:
    """Importance of each feature in the survival tree."""
    model, _, _ = survival_model(spark, base)
    return models.feature_importances(spark, model, TREE_FEATURES)


def survival_tree_structure(spark: SparkSession, base: str) -> DataFrame:
    """Nodes and splits of the fitted survival tree, one row per node."""
    _, _, run = survival_model(spark, base)
    return models.tree_nodes(spark, f"{run}/model", TREE_FEATURES)
