"""Generic operators on small DataFrames the tests build, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabletrail.functions.dates import to_date, year_month
from tabletrail.operators import graph, models, relational, splits, stats
from tabletrail.sources import files


def test_top_k_with_tie_breaker(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 5), ("d", None)], "k string, n int")
    got = [r.k for r in relational.top_k(df, [F.col("n").desc_nulls_last()], 2, [F.col("k")]).collect()]
    assert got == ["c", "a"]


def test_sorts_state_null_order(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "n int")
    assert [r.n for r in relational.sort_ascending(df, ["n"]).collect()] == [None, 1, 2]
    assert [r.n for r in relational.sort_descending(df, ["n"]).collect()] == [2, 1, None]
    assert [r.n for r in relational.first_rows(df, 2, ["n"]).collect()] == [None, 1]


def test_filters_and_casts(spark):
    df = spark.createDataFrame([("1", "WA"), ("x", "OR"), (None, "WA")], "a string, s string")
    assert [r.a for r in relational.cast_columns(df, {"a": "int"}).collect()] == [1, None, None]
    assert relational.filter_equal(df, "s", "WA").count() == 2
    assert relational.filter_missing(df, "a").count() == 1
    nums = spark.createDataFrame([(1,), (5,), (9,)], "w int")
    assert [r.w for r in relational.filter_range(nums, "w", above=1, at_most=5).collect()] == [5]
    assert relational.row_count(nums).first().row_count == 3


def test_bucket_crosstab_and_row_sums(spark):
    df = spark.createDataFrame([(1, 29.9), (0, 30.0), (1, -7.5), (0, None)], "s int, age double")
    got = {(r.s, r.age_bracket): r["count"] for r in stats.bucket_crosstab(df, "s", "age", 10).collect()}
    assert got[(1, 20)] == 1 and got[(0, 30)] == 1 and got[(1, 0)] == 1 and got[(0, None)] == 1 and got[(0, 20)] == 0
    arrays = spark.createDataFrame([([1, 2, 3],), ([4, 5],), ([-1, 2],)], "numbers array<int>")
    r = stats.row_sum_stats(arrays, "numbers").first()
    assert (r["count"], r.total, r["min"], r["max"]) == (3, 16.0, 1.0, 9.0)


def test_correlation_and_covariance_wrappers(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None), (4.0, 8.0)], "a double, b double")
    assert stats.correlation(df, [("a", "b")]).first().corr == pytest.approx(0.529150, abs=1e-6)
    assert stats.covariance(df, [("a", "b")], nulls="pairwise").first().cov == pytest.approx(4.666667, abs=1e-6)


def test_crosstab_wide(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (0, None), (0, "b")], "s int, g string")
    rows = {r["s_g"]: r.asDict() for r in stats.crosstab_wide(df, "s", "g", ["a", "b", "null"]).collect()}
    assert rows[1]["a"] == 2 and rows[1]["b"] == 0 and rows[0]["null"] == 1


def test_to_date_is_lenient(spark):
    df = spark.createDataFrame([("2001-02-03",), ("2001-02-30",), ("x",), (None,)], "d string")
    got = [r[0] for r in df.select(to_date("d")).collect()]
    assert got == [dt.date(2001, 2, 3), None, None, None]
    y, m = year_month(to_date(F.lit("1999-12-31")))
    assert spark.range(1).select(y, m).first() == (1999, 12)


def test_keyed_split_is_disjoint_and_complete(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    parts = splits.random_split(df, [0.8, 0.2], seed=7, key="k")
    a, b = {r.k for r in parts[0].collect()}, {r.k for r in parts[1].collect()}
    assert not a & b and len(a | b) == 5000 and 0.17 < len(b) / 5000 < 0.23
    again = splits.random_split(df.repartition(5), [0.8, 0.2], seed=7, key="k")
    assert {r.k for r in again[1].collect()} == b
    left, right = splits.threshold_split(spark.createDataFrame([(1,), (4000,), (4001,)], "w int"), "w", 4000)
    assert (left.count(), right.count()) == (2, 1)


def test_drop_cold_start(spark):
    preds = spark.createDataFrame([(1, 3.0), (2, float("nan")), (3, None)], "id int, prediction double")
    kept, audit = models.drop_cold_start(preds)
    assert [r.id for r in kept.collect()] == [1]
    assert tuple(audit.first()) == (3, 1, 2)


def test_linear_residuals_keep_keys(spark):
    rows = [(i, float(i), 2.0 * i + 1.0) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "id int, x double, y double")
    model = models.fit_linear(df, "y", ["x"], reg_param=0.0, elastic_net=0.0)
    res = models.linear_residuals(model, df, "y", ["x"]).collect()
    assert len(res) == 39 and all(abs(r.residual) < 1e-6 for r in res)


def test_graph_with_loops_parallel_and_dangling_edges(spark):
    vertices = graph.graph_vertices(
        spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string"), F.col("id"), name=F.col("name")
    )
    edges = spark.createDataFrame([(1, 1, 5), (1, 2, 1), (1, 2, 7), (2, 9, None)], "src long, dst long, weight int")
    trip = graph.graph_triplets(vertices, graph.graph_edges(edges)).collect()
    assert len(trip) == 4 and [r.dst_name for r in trip if r.dst == 9] == [None]
    deg = {r.id: (r.in_degree, r.out_degree) for r in graph.degrees(vertices, edges).collect()}
    assert deg == {1: (1, 3), 2: (2, 1)}


def test_records_and_values(spark):
    df = files.from_records(spark, [{"name": "a", "age": 3}, {"name": "b"}], "name string, age int")
    assert [tuple(r) for r in df.collect()] == [("a", 3), ("b", None)]
    assert files.from_values(spark, [1, 2, 4], "value int").agg(F.sum("value")).first()[0] == 7


LINE_SCHEMA = "order_id bigint, product_id bigint, unit_price string, qty string, discount string"
HEADER_SCHEMA = (
    "order_id bigint, customer_code string, employee_id bigint, order_date string, ship_city string, "
    "ship_country string, freight double, recorded_at timestamp"
)


def test_empty_inputs(spark):
    from tabletrail.operators import parsing, sales

    lines = spark.createDataFrame([], LINE_SCHEMA)
    headers = spark.createDataFrame([], HEADER_SCHEMA)
    assert sales.order_totals(lines).count() == 0
    assert sales.sales_by_country(headers, lines).count() == 0
    assert sales.top_by_count(headers, F.col("customer_code"), "customer_code", 5).count() == 0
    assert stats.crosstab_long(headers, "employee_id", "customer_code", "employee_id", "customer_code").count() == 0
    s = stats.value_stats(spark.createDataFrame([], "v double"), "v").first()
    assert (s["count"], s.total, s.mean, s.stdev, s["min"]) == (0, 0.0, None, None, None)
    assert parsing.count_rejects(spark.createDataFrame([], "line_id bigint, line string")).first()[0] == 0


def test_all_null_and_single_row_inputs(spark):
    from tabletrail.operators import sales

    nulls = spark.createDataFrame([(1, 1, None, None, None), (1, 2, None, None, None)], LINE_SCHEMA)
    assert [tuple(r) for r in sales.order_totals(nulls).collect()] == [(1, None)]
    one = spark.createDataFrame([(3.0, 4.0)], "a double, b double")
    d = stats.describe_columns(one, ["a"]).first()
    assert (d["count"], d.mean, d.stddev, d["min"], d["max"]) == (1, 3.0, None, 3.0, 3.0)
    c = stats.correlation_covariance(one, [("a", "b")]).first()
    assert c.corr is None and c.cov is None
    all_null = spark.createDataFrame([(None,), (None,)], "a double")
    assert stats.mean_all(all_null, ["a"]).first()[0] is None
    audit = relational.missing_audit(all_null).first()
    assert (audit.original_rows, audit.final_rows, audit.dropped_rows) == (2, 0, 2)


def test_projection_helpers_and_sums(spark):
    df = spark.createDataFrame([(1, 2.5), (2, None)], "a int, b double")
    out = relational.rename(relational.derive(relational.project(df, ["a", "b"]), c=F.col("a") * 2), {"b": "bee"})
    assert out.columns == ["a", "bee", "c"] and [r.c for r in out.collect()] == [2, 4]
    assert stats.sum_values(df, "b").first().total == 2.5
    assert stats.sum_values(df.where("a > 5"), "b").first().total == 0.0


def test_fit_helpers_on_small_data(spark):
    rows = [(float(i % 2), float(i), float(i % 2) * 10 + i * 0.01) for i in range(40)]
    df = spark.createDataFrame(rows, "label double, x double, y double")
    tree = models.fit_tree(df, "label", ["y"], max_depth=2)
    scored = models.predict_classes(tree, models.assemble_features(df, ["y"]))
    assert scored.where(F.col("prediction") == F.col("label")).count() == 40
    km = models.fit_kmeans(df, ["y"], 2, seed=1)
    assert len(km.clusterCenters()) == 2
    ratings = spark.createDataFrame([(u, i, float(1 + (u * i) % 5)) for u in range(6) for i in range(5)], "u int, i int, r double")
    als = models.fit_als(ratings, "u", "i", "r", rank=2, max_iter=5, blocks=2)
    assert als.transform(ratings).where(F.isnan("prediction")).count() == 0
