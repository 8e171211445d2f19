"""Model workflows checked by properties and an independent solver, not pinned outputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabletrail.operators import metrics, splits
from tabletrail.plans import cars, passengers, points, ratings


def _elastic_net_reference(x, y, reg, alpha, iters=20000):
    """Coordinate descent on the standardized elastic-net objective (test-only solver)."""
    n = len(y)
    mx, sx = x.mean(0), x.std(0, ddof=1)
    my, sy = y.mean(), y.std(ddof=1)
    z = (x - mx) / sx
    yc = y - my
    beta = np.zeros(x.shape[1])
    l1, l2 = reg * alpha, reg * (1 - alpha) / sy
    zz = (z * z).sum(0) / n
    r = yc - z @ beta
    for _ in range(iters):
        delta = 0.0
        for j in range(len(beta)):
            rho = (z[:, j] @ r) / n + zz[j] * beta[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (zz[j] + l2)
            if new != beta[j]:
                r -= z[:, j] * (new - beta[j])
                delta = max(delta, abs(new - beta[j]))
                beta[j] = new
        if delta < 1e-13:
            break
    w = beta / sx
    return w, my - w @ mx


def test_mpg_coefficients_match_exact_minimiser(spark, sf001):
    got = {r.term: r.coefficient for r in cars.mpg_coefficients(spark, sf001).collect()}
    train = cars.complete_cars(spark, sf001).where(F.col("weight") <= cars.WEIGHT_SPLIT).toPandas()
    w, b = _elastic_net_reference(train[cars.MPG_FEATURES].to_numpy(float), train["mpg"].to_numpy(float), 0.3, 0.8)
    want = dict(zip(cars.MPG_FEATURES, w)) | {"(intercept)": b}
    for term, value in want.items():
        tol = 0.001 if abs(value) < 0.1 else 0.01 * abs(value)
        assert abs(got[term] - value) <= tol, (term, got[term], value)


def test_mpg_regression_reports(spark, sf001):
    job = cars.mpg_regression_job(spark, sf001)
    r = job.table.first()
    assert r.test_mse == pytest.approx(r.test_rmse ** 2)
    assert r.test_mse == pytest.approx(job.metrics["test_mse_evaluated"])
    split = cars.car_weight_split(spark, sf001).groupBy("part").count().collect()
    assert {p["part"]: p["count"] for p in split} == {"train": r.train_rows, "test": r.test_rows}
    history = job.reports["training_summary"].collect()
    assert 0 < len(history) <= 101 and history[0].total_iterations <= 100
    residuals = cars.mpg_residuals(spark, sf001).collect()
    assert len(residuals) == r.train_rows
    assert all(math.isclose(x.residual, x.mpg - x.prediction) for x in residuals)
    sq = [x.residual ** 2 for x in residuals]
    assert math.sqrt(sum(sq) / len(sq)) == pytest.approx(r.train_rmse)


def test_regression_metrics_small_case(spark):
    df = spark.createDataFrame([(4.0, 3.0), (2.0, 4.0), (6.0, 6.0)], "y double, p double")
    r = metrics.regression_metrics(df, "y", "p").first()
    assert (r.rows, r.mse, r.mae) == (3, 5 / 3, 1.0)
    assert r.r2 == pytest.approx(1 - 5 / 8)


def test_scored_error_divides_two_ways(spark):
    df = spark.createDataFrame([(4.0, 3.0), (2.0, 4.0), (5.0, float("nan"))], "rating double, prediction double")
    r = metrics.scored_error(df, "rating", "prediction").first()
    assert (r.test_rows, r.scored_rows, r.dropped_rows) == (3, 2, 1)
    assert r.mse == pytest.approx(2.5) and r.mse_all == pytest.approx(5 / 3)


def test_survival_tree_laws(spark, sf001):
    r = passengers.survival_tree(spark, sf001).first()
    assert r.train_rows + r.test_rows == r.complete_rows
    assert r.num_nodes <= 63 and r.accuracy >= 0.75
    imp = {x.feature: x.importance for x in passengers.survival_tree_importances(spark, sf001).collect()}
    assert sum(imp.values()) == pytest.approx(1.0) and min(imp.values()) >= 0
    assert max(imp, key=imp.get) == "GenderCat"
    preds = passengers.survival_test_predictions(spark, sf001).collect()
    assert len(preds) == r.test_rows
    assert all((p.prediction == 1.0) == (p.probability > 0.5) and 0 <= p.probability <= 1 for p in preds)
    nodes = passengers.survival_tree_structure(spark, sf001).collect()
    assert len(nodes) == r.num_nodes
    assert sum(n.is_leaf for n in nodes) == (r.num_nodes + 1) // 2


def test_passenger_split_is_stable(spark, sf001):
    a = {r.passenger_id: r.part for r in passengers.passenger_split(spark, sf001).collect()}
    complete = passengers.passengers_complete(spark, sf001).repartition(7)
    b = {
        r.passenger_id: r.part
        for r in complete.select(
            "passenger_id", splits.keyed_part("passenger_id", [0.9, 0.1], ["train", "test"], passengers.SPLIT_SEED).alias("part")
        ).collect()
    }
    assert a == b and len(a) == complete.count()


def test_passenger_split_share(spark):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    parts = {r.part: r["count"] for r in passengers.passenger_split(spark, base).groupBy("part").count().collect()}
    share = parts["test"] / (parts["test"] + parts["train"])
    assert 0.09 <= share <= 0.11


def test_kmeans_laws(spark, sf001):
    report = points.point_clustering(spark, sf001).collect()
    pts = points.complete_points(spark, sf001).select("point_id", "X", "Y").toPandas()
    assigned = points.cluster_assignments(spark, sf001).toPandas()
    diag = math.hypot(pts.X.max() - pts.X.min(), pts.Y.max() - pts.Y.min())
    for k in points.CLUSTER_KS:
        rows = sorted((r for r in report if r.k == k), key=lambda r: r.cluster)
        assert [r.cluster for r in rows] == list(range(k))
        assert sum(r.size for r in rows) == len(pts)
        a = pts.merge(assigned[assigned.k == k], on="point_id")
        centres = np.array([[r.centre_x, r.centre_y] for r in rows])
        xy = a[["X", "Y"]].to_numpy()
        d = ((xy[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        own = d[np.arange(len(a)), a.cluster.to_numpy()]
        assert (np.sqrt(own) - np.sqrt(d.min(1)) <= 0.01 * diag).all()
        firsts = a.groupby("cluster").point_id.min().sort_index().to_numpy()
        assert (np.diff(firsts) > 0).all()
        assert rows[0].cost == pytest.approx(own.sum(), rel=1e-3)
    costs = {r.k: r.cost for r in points.cluster_cost(spark, sf001).collect()}
    assert costs[4] < costs[2]


def test_movie_rating_als_laws(spark, sf001):
    r = ratings.movie_rating_als(spark, sf001).first()
    assert r.lines_read == spark.read.parquet(f"{sf001}/rating_lines.parquet").count()
    assert r.lines_kept == ratings.rating_lines_parsed(spark, sf001).count()
    assert r.train_rows + r.test_rows == r.lines_kept
    assert r.scored_rows + r.dropped_rows == r.test_rows
    assert r.mse == pytest.approx(r.rmse ** 2)
    assert 0.19 <= r.test_rows / r.lines_kept <= 0.21
    preds = ratings.movie_rating_predictions(spark, sf001)
    train_mean = ratings.parsed_ratings(spark, sf001).withColumn(
        "part", splits.keyed_part("line_id", [0.8, 0.2], ["train", "test"], ratings.SPLIT_SEED)
    ).where("part = 'train'").agg(F.avg("rating")).first()[0]
    base = preds.where(~F.isnan("prediction")).agg(F.sqrt(F.avg(F.pow(F.col("rating") - train_mean, 2)))).first()[0]
    assert r.rmse < base
    assert preds.count() == r.test_rows
    assert preds.where(F.isnan("prediction")).count() == r.dropped_rows
    factors = ratings.rating_factors(spark, sf001)
    assert set(factors.select("kind").distinct().toPandas().kind) == {"user", "item"}


def test_mpg_test_predictions_follow_the_coefficients(spark, sf001):
    coef = {r.term: r.coefficient for r in cars.mpg_coefficients(spark, sf001).collect()}
    preds = cars.mpg_test_predictions(spark, sf001).toPandas().set_index("car_id")
    test = cars.complete_cars(spark, sf001).where(F.col("weight") > cars.WEIGHT_SPLIT).toPandas().set_index("car_id")
    assert set(preds.index) == set(test.index)
    expected = coef["(intercept)"] + sum(coef[f] * test[f].astype(float) for f in cars.MPG_FEATURES)
    assert np.allclose(preds.loc[test.index, "prediction"], expected, rtol=1e-9, atol=1e-9)


def test_rating_factors_have_rank_twelve(spark, sf001):
    factors = ratings.rating_factors(spark, sf001).collect()
    assert factors and all(len(r.features) == 12 for r in factors)
    users = {r.id for r in factors if r.kind == "user"}
    train_users = {
        r.user_id for r in ratings.movie_rating_predictions(spark, sf001).where(~F.isnan("prediction")).collect()
    }
    assert train_users <= users


def test_a_changed_input_is_fitted_again(spark, sf0001, tmp_path):
    from tabletrail.plans import cars

    rows = spark.read.parquet(f"{sf0001}/car_specs.parquet")
    where = str(tmp_path / "car_specs.parquet")
    rows.write.parquet(where)
    first = cars.mpg_coefficients(spark, str(tmp_path)).collect()
    assert cars.mpg_coefficients(spark, str(tmp_path)).collect() == first
    rows.withColumn("mpg", rows.mpg * 2).write.mode("overwrite").parquet(where)
    assert cars.mpg_coefficients(spark, str(tmp_path)).collect() != first


def test_a_tree_takes_any_number_of_gender_spellings(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from tabletrail.plans import passengers

    rows = spark.read.parquet(f"{sf0001}/passengers.parquet")
    rows = rows.withColumn("Gender", F.concat("Gender", (F.col("passenger_id") % 40).cast("string")))
    rows.write.parquet(str(tmp_path / "passengers.parquet"))
    assert passengers.survival_tree(spark, str(tmp_path)).count() == 1
