"""CSV loads, types of text columns, and the rating model's recommendations."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.ml.recommendation import ALSModel

from tabletrail.operators import models, stats
from tabletrail.plans import orders, ratings
from tabletrail.sources.files import read_csv_lines, write_csv_lines
from tabletrail.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

# Texts made up to be hard to carry in a CSV file.
TEXTS = [None, "", " ", " a ", 'say "hi"', '"', '""', "a,b", "two\nlines", "\r\n", "\\n", "\\", "\\\\N", "\\N", "back\\slash\\", "\\s", "é\t中", "#x", "null", 'a"\n,"b']


def test_one_line_csv_gives_every_text_back(spark, tmp_path):
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in TEXTS for b in TEXTS)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string").coalesce(1)
    path = write_csv_lines(df, str(tmp_path / "csv"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        back = read_csv_lines(spark, path, "id bigint, a string, b string")
        assert back.rdd.getNumPartitions() > 3
        assert sorted(tuple(r) for r in back.collect()) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_sales_load(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    copies = [write_csv_lines(read_table(spark, base, t), str(tmp_path / t)) for t in ("order_headers", "order_lines")]
    for _ in range(2):  # a second run replaces the first
        job = orders.sales_load_job(spark, *copies, str(tmp_path / "out"))
        assert_same_rows(rows_of_spark(job.table), rows_of_duck(duck(base), orders.SALES_TABLE_SQL))
    lines = read_table(spark, base, "order_lines").count()
    assert job.metrics == {"order_headers": read_table(spark, base, "order_headers").count(), "order_lines": lines}
    rejected = job.reports["rejected"]
    assert rejected.count() + job.table.count() == lines and rejected.where("reason is null").isEmpty()
    assert {r.reason for r in rejected.select("reason").distinct().collect()} == {"unit_price", "qty", "discount", "order_id"}


def test_types_of_texts(spark):
    columns = {
        "a": (["1", "-7", None], "int"), "b": (["1", "2147483648"], "bigint"), "c": (["1", "2.5"], "double"), "d": (["NaN", "1e5"], "double"),
        "e": (["1", "x"], "string"), "f": ([None, None], "string"), "g": (["99999999999999999999"], "double"), "h": (["", "1"], "string"), "i": (["+08"], "int"),
    }
    rows = [tuple(v[i] if i < len(v) else None for v, _ in columns.values()) for i in range(3)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    want = [(i + 1, c, kind, 3) for i, (c, (_, kind)) in enumerate(columns.items())]
    for each in (df, df.orderBy("a")):
        assert [tuple(r) for r in stats.text_types(each).collect()] == want


def test_everybody_gets_the_best_unrated_movies(spark):
    # User 1 rated all but three movies, user 2 all of them, the others a few.
    rated = [(1, m) for m in range(97)] + [(2, m) for m in range(100)] + [(u, (u * m) % 100) for u in range(3, 20) for m in range(1, 6)]
    df = spark.createDataFrame([(u, m, float((u + m) % 5 + 1)) for u, m in rated], "user_id int, movie_id int, rating double")
    model = models.fit_als(df, "user_id", "movie_id", "rating", rank=4, max_iter=3)
    got = defaultdict(list)
    for r in models.recommend_unrated(model, df, "user_id", "movie_id").orderBy("user_id", "rank").collect():
        got[r.user_id].append((r.rank, r.movie_id, r.predicted_rating))
    users, movies = ({r.id: r.features for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    for user in users:
        seen = {m for u, m in rated if u == user}
        scores = sorted((sum(a * b for a, b in zip(users[user], f)) for m, f in movies.items() if m not in seen), reverse=True)[:10]
        assert [r for r, _, _ in got[user]] == list(range(1, len(scores) + 1)) and not seen & {m for _, m, _ in got[user]}
        assert [s for _, _, s in got[user]] == pytest.approx(scores, abs=1e-4)
    assert len(got[1]) == 3 and not got[2]


def test_recommendation_and_selection_jobs(spark, sf0001, tmp_path):
    job = ratings.movie_recommendations_job(spark, sf0001, str(tmp_path / "best"))
    kept = ratings.parsed_ratings(spark, sf0001)
    assert job.metrics["lines_read"] - job.metrics["lines_rejected"] == kept.count()
    assert job.table.join(kept, ["user_id", "movie_id"]).isEmpty()
    assert job.table.select("user_id").distinct().count() == kept.select("user_id").distinct().count()
    chosen = ratings.movie_model_selection_job(spark, sf0001, str(tmp_path / "choice"))
    rows = chosen.table.collect()
    assert [r.regularisation for r in rows] == [0.03, 0.1, 0.3] and len({r.scored_rows for r in rows}) == 1
    assert [r for r in rows if r.chosen] == [min(rows, key=lambda r: (r.rmse, -r.regularisation))]
    assert ALSModel.load(chosen.outputs["model"]).rank == 12
