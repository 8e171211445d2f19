"""Forecasts, teams, retention, triangles, similar artists and sorted cell files."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabletrail.operators import graph
from tabletrail.operators.forecasts import month_number, monthly_forecasts
from tabletrail.operators.hierarchy import branch_totals
from tabletrail.plans import cells, planning
from tabletrail.sources.cell_files import read_sorted_cells, write_sorted_cells
from tests.conftest import assert_same_rows, duck


def _teams(parents: dict[int, int | None]) -> dict[int, set[int]]:
    found = defaultdict(set)
    for member in parents:
        at = member
        while at in parents and member not in found[at]:
            found[at].add(member)
            at = parents[at]
    return found


@pytest.mark.parametrize("seed", range(3))
def test_branch_totals_with_circles_and_long_chains(spark, seed):
    draw = random.Random(seed)
    parents: dict[int, int | None] = {i: draw.choice([None, 999, *range(60)]) for i in range(60)}  # 999 is nobody
    parents |= {100 + i: 101 + i for i in range(40)} | {139: 7} if seed else {i: None for i in range(3)}
    parents |= {200: 200, 201: 202, 202: 203, 203: 201, 204: 202, 205: 204}
    df = spark.createDataFrame([(i, p, 1, 2**i.bit_length()) for i, p in parents.items()], "id bigint, boss bigint, n bigint, worth bigint")
    got = {r.id: (r.n, r.worth) for r in branch_totals(df, "id", "boss", {"n": F.sum, "worth": F.sum}).collect()}
    teams = _teams(parents)
    assert got == {i: (len(teams[i]), sum(2**m.bit_length() for m in teams[i])) for i in parents}
    assert branch_totals(df.limit(0), "id", "boss", {"n": F.sum}).count() == 0


def test_triangles_of_a_hub_and_of_no_edges(spark):
    links = [(0, i) for i in range(1, 300)] + [(i + 1, i) for i in range(1, 299)] + [(5, 5), (1, 0), (2, 1)]
    edges = spark.createDataFrame(links, "src bigint, dst bigint")
    vertices = spark.createDataFrame([(0,), (900,)], "id bigint")
    got = {r.id: tuple(r)[1:] for r in graph.triangles(vertices, edges).collect()}
    assert got[0] == (299, 298, pytest.approx(298 * 2 / (299 * 298))) and got[900] == (0, 0, None)
    assert got[1] == (2, 1, 1.0) and got[2] == (3, 2, pytest.approx(2 / 3)) and len(got) == 301
    assert [tuple(r)[1:] for r in graph.triangles(vertices, edges.limit(0)).collect()] == [(0, 0, None)] * 2


def _listeners(spark, users: int, artists: int, each: int):
    draw = random.Random(7)
    rows = [(u, a - 20) for u in range(users) for a in [0, *draw.sample(range(1, artists), each)]]
    return spark.createDataFrame(rows, "user_id int, artist_id int")


def _shuffled_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _shuffled_rows(plan.plan())
    written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(_shuffled_rows(children.apply(i)) for i in range(children.size()))


START, UNTIL = month_number(1997, 1), month_number(2003, 7)


def test_forecasts_continue_lines_and_seasons(spark):
    draw = random.Random(4)
    year = [draw.randrange(0, 900) for _ in range(12)]
    series = {
        1: lambda t: 3.0 * t,
        2: lambda t: 40.0 + t // 2,
        3: lambda t: float(year[t % 12]),
        4: lambda t: 2.0 * t + year[t % 12],
        5: lambda t: 7.0,
        6: lambda t: max(0.0, 200.0 - 3 * t),
        7: lambda t: 0.0,
    }
    n = UNTIL - START
    rows = [(p, START + t, f(t)) for p, f in series.items() for t in range(n + 6) if f(t) or p == 7]
    rows += [(8, START - 3, 5.0), (9, UNTIL, 5.0)]  # ordered only before the history, and only after it
    got = defaultdict(dict)
    for r in monthly_forecasts(spark.createDataFrame(rows, "product int, month int, qty double"), "product", START, UNTIL, 6).collect():
        got[r["product"]][r["month"]] = (r.forecast_qty, r.actual_qty)
    assert set(got) == {*series, 8} and all(sorted(g) == list(range(UNTIL, UNTIL + 6)) for g in got.values())
    for p, f in series.items():
        for t in range(n, n + 6):
            forecast, actual = got[p][START + t]
            assert actual == f(t) and forecast >= 0
            if p != 6:
                assert forecast == pytest.approx(f(t), abs=0.05 * max(map(f, range(n))) + 1e-6)
    assert set(got[8].values()) == {(0.0, 0.0)}
    with pytest.raises(ValueError):
        monthly_forecasts(spark.createDataFrame([], "product int, month int, qty double"), "product", START, START + 23, 6)


def test_demand_forecast_is_close_to_the_mean_or_better(spark, sf001, tmp_path):
    job = planning.product_demand_job(spark, sf001, str(tmp_path))
    con = duck(sf001)
    monthly = f"""WITH {planning.PARSED_ORDER_DATES_SQL}, counted AS (
      SELECT product_id, year(parsed_date) * 12 + month(parsed_date) - 1 AS month, CAST(trim(qty) AS DOUBLE) AS qty
      FROM order_lines JOIN parsed_dates USING (order_id) WHERE regexp_full_match(trim(qty), '[0-9]+') AND parsed_date IS NOT NULL)
      SELECT product_id, month, sum(qty) FROM counted GROUP BY 1, 2"""
    sold = {(p, m): q for p, m, q in con.execute(monthly).fetchall()}
    products = {p for p, m in sold if m < UNTIL}
    mean = {p: sum(sold.get((p, m), 0) for m in range(START, UNTIL)) / (UNTIL - START) for p in products}
    months = range(UNTIL, UNTIL + 6)
    rows = {(r.product_id, month_number(r.order_year, r.order_month)): r for r in job.table.collect()}
    assert set(rows) == {(p, m) for p in products for m in months}
    assert all(r.actual_qty == sold.get(k, 0) for k, r in rows.items())
    plain = sum((mean[p] - sold.get((p, m), 0)) ** 2 for p in products for m in months)
    assert job.metrics["squared_error"] <= 1.2 * plain
    assert math.isclose(job.metrics["squared_error"], sum((r.forecast_qty - r.actual_qty) ** 2 for r in rows.values()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sorted_cell_files(spark, request, which):
    base = request.getfixturevalue(which)
    rows = sorted(cells.cell_sorted_files(spark, base).collect(), key=lambda r: (r.file, r.position))
    keys = [tuple(k.encode() for k in (r.row_key, r.family, r.qualifier)) for r in rows]
    assert keys == sorted(set(keys))
    want = duck(base).execute(f"WITH {cells._current_cells_sql('WHERE batch = 0')} SELECT * FROM current_cells").fetchall()
    assert_same_rows([(r.row_key, r.family, r.qualifier, r.version, bytes(r.value)) for r in rows], want)


def test_sorted_files_have_similar_sizes_despite_a_hot_row(spark, tmp_path):
    hot = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.sha1(F.col("id").cast("string")))
    many = spark.range(12_000).select(
        hot.alias("row_key"), F.lit("f").alias("family"), F.col("id").cast("string").alias("qualifier"), "id", F.encode(F.lit("é"), "UTF-8").alias("value")
    ).withColumnRenamed("id", "version")
    back = read_sorted_cells(spark, write_sorted_cells(many, str(tmp_path / "cells"))).groupBy("file").agg(F.count("*").alias("n"), F.max("position").alias("last")).collect()
    sizes = {r.file: r.n for r in back}
    assert sorted(sizes) == list(range(1, len(sizes) + 1)) and len(sizes) >= 8 and sum(sizes.values()) == 12_000
    assert max(sizes.values()) <= 2 * 12_000 / len(sizes) and all(r.n == r.last for r in back)
    none = read_sorted_cells(spark, write_sorted_cells(many.limit(0), str(tmp_path / "none")))
    assert none.count() == 0
