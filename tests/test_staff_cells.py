"""Staff graph and wide-column cell queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabletrail.operators import cells
from tabletrail.plans import cells as cell_plans
from tabletrail.plans import staff
from tabletrail.sources.cell_store import CellTable
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (staff.staff_in_state, staff.STAFF_IN_STATE_SQL),
    (staff.staff_directory, staff.STAFF_DIRECTORY_JOB_SQL),
    (staff.staff_graph_vertices, staff.STAFF_GRAPH_VERTICES_SQL),
    (staff.staff_graph_edges, staff.STAFF_GRAPH_EDGES_SQL),
    (staff.staff_graph_triplets, staff.STAFF_GRAPH_TRIPLETS_SQL),
    (staff.staff_graph_degrees, staff.STAFF_GRAPH_DEGREES_SQL),
    (staff.staff_name_cells, staff.STAFF_NAME_CELLS_SQL),
    (staff.staff_reporting_depth, staff.STAFF_REPORTING_DEPTH_SQL),
    (cell_plans.cell_latest_rows, cell_plans.CELL_LATEST_ROWS_SQL),
    (cell_plans.cell_row_key_count, cell_plans.CELL_ROW_KEY_COUNT_SQL),
    (cell_plans.cell_upsert, cell_plans.CELL_UPSERT_SQL),
    (cell_plans.cell_text_export, cell_plans.CELL_TEXT_EXPORT_SQL),
    (cell_plans.staff_cells_load, cell_plans.STAFF_CELLS_LOAD_SQL),
    (cell_plans.cell_version_history, cell_plans.CELL_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(query(spark, base)), rows_of_duck(duck(base), sql))


CELL_SCHEMA = "row_key string, family string, qualifier string, version bigint, value binary, batch int"


def test_upsert_small_case(spark):
    stored = spark.createDataFrame([("r1", "cf", "d", 1, b"a", 0)], CELL_SCHEMA)
    puts = spark.createDataFrame([("r1", "cf", "d", 2, b"b"), ("r2", "cf", "d", 2, b"c")],
                                 "row_key string, family string, qualifier string, version bigint, value binary")
    rows = {r.row_key: bytes(r.cells["cf:d"]) for r in cells.scan_rows(cells.upsert_cells(stored, puts)).collect()}
    assert rows == {"r1": b"b", "r2": b"c"}


def test_tie_rules_and_late_rows(spark):
    rows = spark.createDataFrame(
        [("r", "cf", "a", 5, b"old", 0), ("r", "cf", "a", 3, b"late", 2),  # late row loses
         ("r", "cf", "b", 4, b"x", 0), ("r", "cf", "b", 4, b"y", 1),       # tie: later batch wins
         ("r", "cf", "c", 4, b"\x01", 1), ("r", "cf", "c", 4, b"\xff", 1)],  # tie in a batch: greater bytes
        CELL_SCHEMA,
    )
    got = {r.qualifier: bytes(r.value) for r in cells.current_cells(rows).collect()}
    assert got == {"a": b"old", "b": b"y", "c": b"\xff"}


def test_upsert_twice_changes_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path / "cells")
    first = rows_of_spark(cell_plans.cell_upsert_job(spark, sf0001, root).table)
    second = rows_of_spark(cell_plans.cell_upsert_job(spark, sf0001, root).table)
    assert sorted(first, key=repr) == sorted(second, key=repr)
    stored = rows_of_spark(cells.current_cells(cell_plans.stored_cells(spark, sf0001)))
    loaded_keys = {tuple(r[:3]) for r in rows_of_spark(cell_plans.load_batches(spark, sf0001).select(*cells.CELL_KEY))}
    untouched = [r for r in stored if tuple(r[:3]) not in loaded_keys]
    merged = {tuple(r[:3]): r for r in first}
    assert all(merged[tuple(r[:3])] == r for r in untouched)


def test_staff_load_rerun_unchanged(spark, sf0001, tmp_path):
    root = str(tmp_path / "staff_cells")
    a = cell_plans.staff_cells_load_job(spark, sf0001, root).table.first()
    snapshot = rows_of_spark(CellTable(spark, root).read())
    b = cell_plans.staff_cells_load_job(spark, sf0001, root).table.first()
    assert a == b
    assert sorted(rows_of_spark(CellTable(spark, root).read()), key=repr) == sorted(snapshot, key=repr)


def test_unfinished_snapshot_is_ignored(spark, tmp_path):
    root = str(tmp_path / "t")
    table = CellTable(spark, root)
    table.create_if_absent(spark.createDataFrame([("r1", "cf", "d", 1, b"a", 0)], CELL_SCHEMA))
    os.makedirs(os.path.join(table.root, "write=00000001", "bucket=0"))  # a folder a stopped write left behind
    assert [r.row_key for r in table.read().collect()] == ["r1"]
    table.merge(spark.createDataFrame([("r2", "cf", "d", 1, b"b", 1)], CELL_SCHEMA))
    assert sorted(r.row_key for r in table.read().collect()) == ["r1", "r2"]


def test_a_small_load_rewrites_only_its_bucket(spark, tmp_path):
    root = str(tmp_path / "t")
    table = CellTable(spark, root, buckets=8)
    table.create_if_absent(spark.createDataFrame([(f"r{i}", "cf", "d", 1, b"old", 0) for i in range(100)], CELL_SCHEMA))
    before = set(table.read().inputFiles())
    load = spark.createDataFrame([("r7", "cf", "d", 2, b"new", 1)], CELL_SCHEMA)
    CellTable(spark, root).merge(load)  # a table keeps its number of buckets
    after = set(table.read().inputFiles())
    assert len(os.listdir(root)) == 1 and len(before - after) == len(after - before) == 1
    values = {r.row_key: bytes(r.value) for r in table.read().collect()}
    assert values == {f"r{i}": b"new" if i == 7 else b"old" for i in range(100)}
    assert table.merge(load.limit(0)).count() == table.merge(load).count() == 100


def test_text_export_is_snappy(spark, sf0001, tmp_path):
    out = str(tmp_path / "export")
    job = cell_plans.cell_text_export_job(spark, sf0001, out)
    assert job.table.count() > 0
    assert any(name.endswith(".snappy") for name in os.listdir(out))
    assert job.table.where(~F.col("line").contains("\t")).count() == 0


def test_hierarchy_depth_chains_dangling_and_cycles(spark):
    from tabletrail.operators import graph

    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5),  # a chain and a dangling parent
            (7, 7), (8, 9), (9, 8), (10, 8)]                     # a self-loop, a 2-cycle and a node into it
    df = spark.createDataFrame(rows, "id bigint, parent bigint")
    got = {r.id: (r.depth, r.top) for r in graph.hierarchy_depth(df, "id", "parent").collect()}
    assert got == {1: (0, 1), 2: (1, 1), 3: (2, 1), 4: (3, 1), 5: (0, 5), 6: (1, 5),
                   7: (None, None), 8: (None, None), 9: (None, None), 10: (None, None)}


def test_hierarchy_depth_long_chain(spark):
    from tabletrail.operators import graph

    n = 1000
    df = spark.createDataFrame([(i, i - 1 if i > 0 else None) for i in range(n)], "id bigint, parent bigint")
    got = {r.id: r.depth for r in graph.hierarchy_depth(df, "id", "parent").collect()}
    assert all(got[i] == i for i in range(n))


from hypothesis import given, settings
from hypothesis import strategies as st

cell_row = st.tuples(
    st.sampled_from(["r1", "r2", "r3"]), st.sampled_from(["cf", "meta"]), st.sampled_from(["a", "b"]),
    st.integers(1, 4), st.sampled_from([b"", b"x", b"y", b"\xff"]), st.integers(0, 3),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(cell_row, max_size=12), st.lists(cell_row, max_size=12))
def test_merge_into_current_equals_upsert(spark, stored_rows, load_rows):
    stored = cells.current_cells(spark.createDataFrame(stored_rows, CELL_SCHEMA))
    loads = spark.createDataFrame(load_rows, CELL_SCHEMA)
    want = sorted(tuple(r) for r in cells.upsert_cells(stored, loads).select(*cells.CELL_COLUMNS).collect())
    got = sorted(tuple(r) for r in cells.merge_into_current(stored, loads).select(*cells.CELL_COLUMNS).collect())
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(cell_row, min_size=1, max_size=14), st.randoms())
def test_current_cells_ignore_order_repeats_and_grouping(spark, rows, rnd):
    once = sorted(tuple(r) for r in cells.current_cells(spark.createDataFrame(rows, CELL_SCHEMA)).collect())
    shuffled = list(rows) + list(rows)
    rnd.shuffle(shuffled)
    twice = sorted(tuple(r) for r in cells.current_cells(spark.createDataFrame(shuffled, CELL_SCHEMA)).collect())
    half = len(rows) // 2
    first = cells.current_cells(spark.createDataFrame(rows[:half], CELL_SCHEMA)) if half else None
    staged = cells.merge_into_current(first, spark.createDataFrame(rows[half:], CELL_SCHEMA)) if first is not None else \
        cells.current_cells(spark.createDataFrame(rows, CELL_SCHEMA))
    staged_rows = sorted(tuple(r) for r in staged.select(*cells.CELL_COLUMNS).collect())
    assert once == twice == staged_rows
