"""Late orders, baskets, customer scores, sales trends, cell changes and graph algorithms."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabletrail.operators import graph
from tabletrail.plans import cells, orders, staff, streams
from tabletrail.streaming import jobs
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (streams.late_orders_stream, streams.LATE_ORDERS_SQL),
    (orders.products_bought_together, orders.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (orders.customer_rfm_scores, orders.CUSTOMER_SCORES_SQL),
    (orders.sales_trend_report, orders.SALES_TREND_SQL),
    (cells.cell_change_feed, cells.CELL_CHANGE_FEED_SQL),
    (staff.first_hired_staff, staff.FIRST_HIRED_STAFF_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    got, want = rows_of_spark(query(spark, base)), rows_of_duck(duck(base), sql)
    assert_same_rows(got, want)
    if query is orders.sales_trend_report:
        assert [r[:2] for r in got] == [r[:2] for r in want]


def test_late_orders_in_any_cut_and_after_a_restart(spark, sf0001, tmp_path):
    rows = pq.read_table(os.path.join(sf0001, "order_headers.parquet")).sort_by("recorded_at")
    landing = tmp_path / "landing"
    landing.mkdir()
    where = [str(tmp_path / name) for name in ("counts", "late", "checkpoint")]
    cuts = sorted(random.Random(1).sample(range(1, len(rows)), 5))
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        pq.write_table(rows.slice(low, high - low), landing / f"order_headers-{i}.parquet")
        if i in (1, 4, 5):  # the job is started anew each time and takes one file per batch
            stream = jobs.landing_stream(spark, str(landing), "order_headers", files_per_batch=1)
            jobs.run_until_caught_up(jobs.start_late_orders_stream(stream, *where))
    want = rows_of_duck(duck(sf0001), streams.LATE_ORDERS_SQL)
    assert_same_rows(rows_of_spark(jobs.read_month_counts(spark, where[0])), want)
    late = jobs.read_late_orders(spark, where[1])
    assert late.count() == late.select("order_id").distinct().count() == sum(r[3] for r in want) > 0
    assert late.where("order_day is null or closed_on <= order_day").isEmpty()
    jobs.compact_month_counts(spark, where[0])
    assert_same_rows(rows_of_spark(jobs.read_month_counts(spark, where[0])), want)


def test_an_order_is_late_from_the_day_its_month_closes(spark):
    rows = [(1, "3/31/01", "2001-04-30 23:59:59"), (2, "3/1/01", "2001-05-01 00:00:00"), (3, "x", "2020-01-01 00:00:00"), (4, None, "2001-05-01 00:00:00")]
    df = spark.createDataFrame(rows, "order_id bigint, order_date string, at string").withColumn("recorded_at", F.to_timestamp("at"))
    assert {r.order_id: r.late for r in jobs.with_closing_day(df).collect()} == {1: False, 2: True, 3: False, 4: False}


def _exact_ranks(ids: list[int], links: list[tuple[int, int]]) -> dict[int, float]:
    at = {v: i for i, v in enumerate(ids)}
    out = defaultdict(int)
    for s, _ in links:
        out[s] += 1
    system = np.eye(len(ids))
    for s, d in links:
        system[at[d], at[s]] -= 0.85 / out[s]
    return dict(zip(ids, np.linalg.solve(system, np.full(len(ids), 0.15))))


def _groups(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    near = defaultdict(set)
    for s, d in links:
        near[s].add(d), near[d].add(s)
    found: dict[int, int] = {}
    for start in sorted(ids):
        todo = [start] if start not in found else []
        while todo:
            v = todo.pop()
            if v not in found:
                found[v] = start
                todo += near[v]
    return found


def _graph(kind: str, base: str) -> tuple[list[int], list[tuple[int, int]]]:
    if kind == "staff":
        ids = pq.read_table(os.path.join(base, "staff.parquet"))["employee_id"].to_pylist()
        links = pq.read_table(os.path.join(base, "staff_links.parquet"))
        return ids, list(zip(links["src"].to_pylist(), links["dst"].to_pylist()))
    draw = random.Random(2)
    chain = draw.sample(range(400), 120)  # ids in no order along it
    links = list(zip(chain, chain[1:])) + [(500, i) for i in range(501, 600)] + [(7000, 7001)] * 3 + [(7001, 7001), (7001, 7002)]
    return [*range(400), 9000], links


@pytest.mark.parametrize("kind", ["staff", "made"])
def test_ranks_and_groups(spark, sf001, kind):
    ids, links = _graph(kind, sf001)
    every = sorted({*ids, *(v for link in links for v in link)})
    vertices = spark.createDataFrame([(i, "x") for i in ids], "id bigint, name string")
    edges = spark.createDataFrame([(*link, 1) for link in links], "src bigint, dst bigint, weight int")
    got = {r.id: r.pagerank for r in graph.pagerank(vertices, edges, tolerance=1e-3).collect()}
    assert got == pytest.approx(_exact_ranks(every, links), rel=0.01)
    want = _groups(every, links)
    sizes = defaultdict(int)
    for c in want.values():
        sizes[c] += 1
    got = sorted(tuple(r) for r in graph.connected_components(vertices, edges).collect())
    assert got == sorted((v, c, sizes[c]) for v, c in want.items())


def test_graph_without_edges(spark):
    vertices = spark.createDataFrame([(1,), (2,)], "id bigint")
    edges = spark.createDataFrame([], "src bigint, dst bigint, weight int")
    assert sorted(tuple(r) for r in graph.connected_components(vertices, edges).collect()) == [(1, 1, 1), (2, 2, 1)]
    assert [r.pagerank for r in graph.pagerank(vertices, edges).collect()] == pytest.approx([0.15, 0.15])
    assert graph.pagerank(vertices.limit(0), edges).count() == graph.connected_components(vertices.limit(0), edges).count() == 0
