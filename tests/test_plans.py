"""Physical plans: no pairwise joins, no Python in the hot path, pruned and filtered scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabletrail.plans import cars, cells, numbers, orders, passengers, staff
from tabletrail.sources.tables import read_table

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

QUERIES = [
    orders.discount_by_country, orders.orders_with_totals, orders.sales_by_month, orders.orphan_order_lines,
    orders.orders_per_employee, numbers.numeric_file_profile, numbers.int_rows,
     cells.cell_latest_rows, staff.staff_graph_triplets,
    staff.staff_graph_degrees, passengers.survival_by_age_crosstab, cars.car_describe, cars.car_corr_cov,
    orders.net_revenue_by_country, orders.order_header_profile, orders.late_recorded_orders, orders.sales_by_product,
    staff.staff_reporting_depth, cells.cell_version_history,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_pairwise_join_or_python(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert not [w for w in FORBIDDEN if w in plan]


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(orders.order_totals(spark, sf0001))
    assert "ReadSchema: struct<order_id:bigint,unit_price:string,qty:string,discount:string>" in plan
    plan = _plan(orders.top_customers_by_orders(spark, sf0001))
    assert "ReadSchema: struct<customer_code:string>" in plan


def test_filters_reach_the_scan(spark, sf0001):
    df = read_table(spark, sf0001, "cell_versions").where(F.col("batch") == 0).select("row_key")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(batch), EqualTo(batch,0)]" in plan
    plan = _plan(cells.cell_row_key_count(spark, sf0001))
    assert "EqualTo(batch,0)" in plan


def test_top_k_is_not_a_full_sort(spark, sf0001):
    plan = _plan(orders.top_customers_by_orders(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
