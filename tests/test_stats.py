"""Statistics, contingency tables and missing-value queries against reference SQL."""

from __future__ import annotations

import pytest

from tabletrail.functions import math as fm
from tabletrail.operators import relational, stats
from tabletrail.plans import cars, passengers, points
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (passengers.passengers_complete, passengers.PASSENGERS_COMPLETE_SQL),
    (passengers.passengers_missing_audit, passengers.PASSENGERS_MISSING_AUDIT_SQL),
    (passengers.fare_log_functions, passengers.FARE_LOG_FUNCTIONS_SQL),
    (passengers.passenger_count_by_gender, passengers.PASSENGER_COUNT_BY_GENDER_SQL),
    (passengers.gender_index, passengers.GENDER_INDEX_SQL),
    (passengers.classification_accuracy, passengers.CLASSIFICATION_ACCURACY_SQL),
    (passengers.survival_by_gender_crosstab, passengers.SURVIVAL_BY_GENDER_CROSSTAB_SQL),
    (passengers.survival_by_sibsp_crosstab, passengers.SURVIVAL_BY_SIBSP_CROSSTAB_SQL),
    (passengers.survival_by_age_crosstab, passengers.SURVIVAL_BY_AGE_CROSSTAB_SQL),
    (passengers.survival_by_age_decade, passengers.SURVIVAL_BY_AGE_DECADE_SQL),
    (cars.car_describe, cars.CAR_DESCRIBE_SQL),
    (cars.car_means_by_transmission, cars.CAR_MEANS_BY_TRANSMISSION_SQL),
    (cars.car_means_overall, cars.CAR_MEANS_OVERALL_SQL),
    (cars.car_corr_cov, cars.CAR_CORR_COV_SQL),
    (cars.car_transmission_speed_crosstab, cars.CAR_TRANSMISSION_SPEED_CROSSTAB_SQL),
    (cars.car_weight_split, cars.CAR_WEIGHT_SPLIT_SQL),
    (cars.regression_metrics, cars.REGRESSION_METRICS_SQL),
    (points.point_hypotenuse, points.POINT_HYPOTENUSE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(query(spark, base)), rows_of_duck(duck(base), sql), rel=1e-7)


def test_corr_cov_nulls_as_zero(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None), (4.0, 8.0)], "a double, b double")
    z = stats.correlation_covariance(df, [("a", "b")], nulls="zero").first()
    assert z.corr == pytest.approx(0.529150, abs=1e-6) and z.cov == pytest.approx(2.333333, abs=1e-6)
    p = stats.correlation_covariance(df, [("a", "b")], nulls="pairwise").first()
    assert p.corr == pytest.approx(1.0) and p.cov == pytest.approx(4.666667, abs=1e-6)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert stats.correlation_covariance(const, [("a", "b")]).first().corr is None


def test_describe_small_case(spark):
    df = spark.createDataFrame([(2.0,), (4.0,), (None,), (8.0,)], "b double")
    r = stats.describe_columns(df, ["b"]).first()
    assert (r["count"], r["min"], r["max"]) == (3, 2.0, 8.0)
    assert r.mean == pytest.approx(4.666667, abs=1e-6) and r.stddev == pytest.approx(3.055050, abs=1e-6)


def test_bucket_truncates_toward_zero(spark):
    df = spark.createDataFrame([(0.9,), (29.9,), (30.0,), (-7.5,), (-17.0,), (None,)], "a double")
    assert [r[0] for r in df.select(fm.bucket("a", 10)).collect()] == [0, 20, 30, 0, -10, None]


def test_crosstab_fills_zeros_and_keeps_null(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (0, None), (0, "b")], "s int, g string")
    got = {(r.s, r.g): r["count"] for r in stats.crosstab_long(df, "s", "g", "s", "g").collect()}
    assert got == {(1, "a"): 2, (1, None): 0, (1, "b"): 0, (0, "a"): 0, (0, None): 1, (0, "b"): 1}


def test_missing_audit_counts_nan(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), 2), (None, 3), (4.0, None)], "x double, y int")
    r = relational.missing_audit(df).first()
    assert (r.original_rows, r.final_rows, r.dropped_rows) == (4, 1, 3)
    assert relational.drop_missing(df).count() == 1


def test_contingency_table_of_two_long_axes(spark):
    from tabletrail.operators.stats import crosstab_long

    df = spark.range(10_002).selectExpr("id AS a", "-id AS b")
    table = crosstab_long(df, "a", "b", "a", "b")
    assert "CartesianProduct" not in table._jdf.queryExecution().toString()
    assert table.where("a < 3").groupBy().sum("count").first()[0] == 3
    assert table.where("a < 3").count() == 3 * 10_002
