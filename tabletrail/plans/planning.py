"""Planning jobs over orders and staff: demand forecasts, team results and customer retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.operators import sales
from tabletrail.operators.forecasts import month_number, monthly_forecasts
from tabletrail.plans.orders import PARSED_ORDER_DATES_SQL, TYPED_ORDER_LINES_SQL
from tabletrail.plans.results import JobResult
from tabletrail.session import new_work_dir
from tabletrail.sources import runs
from tabletrail.sources.files import read_parquet, write_parquet
from tabletrail.sources.tables import read_table

# Months of history that forecasts are made from, and months forecast after them.
HISTORY_START, FORECAST_START, MONTHS_AHEAD = month_number(1997, 1), month_number(2003, 7), 6

RETENTION_COHORTS_SQL = f"""
WITH {PARSED_ORDER_DATES_SQL.strip()},
active AS (
  SELECT DISTINCT h.customer_code, date_trunc('month', d.parsed_date) AS month
  FROM order_headers h JOIN parsed_dates d ON d.order_id = h.order_id WHERE h.customer_code IS NOT NULL AND d.parsed_date IS NOT NULL),
firsts AS (SELECT customer_code, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM firsts GROUP BY 1)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_later, cohort_size,
       CAST(count(*) AS BIGINT) AS active_customers, count(*) / CAST(cohort_size AS DOUBLE) AS retention
FROM active JOIN firsts USING (customer_code) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

TEAM_SALES_SQL = f"""
WITH RECURSIVE {TYPED_ORDER_LINES_SQL.strip()},
team(employee_id, member) AS (
  SELECT employee_id, employee_id FROM staff
  UNION
  SELECT t.employee_id, s.employee_id FROM team t JOIN staff s ON s.reports_to = t.member),
handled AS (
  SELECT h.employee_id AS member, count(*) AS n, sum(o.total) AS total
  FROM order_headers h LEFT JOIN order_totals_exact o ON o.order_id = h.order_id GROUP BY 1)
SELECT employee_id, CAST(count(*) AS BIGINT) AS team_size, CAST(coalesce(sum(n), 0) AS BIGINT) AS team_orders,
       CAST(coalesce(sum(total), 0) AS DOUBLE) AS team_sales
FROM team LEFT JOIN handled USING (member) GROUP BY 1
"""


def product_demand_job(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Forecast every product's monthly quantity for half a year and write it beside what was ordered.

    The metrics sum the absolute and the squared errors over all forecasts.
    """
    run = runs.new_run_folder(output_dir)
    monthly = sales.product_months(read_table(spark, input_dir, "order_headers"), read_table(spark, input_dir, "order_lines"))
    ahead = monthly_forecasts(monthly, "product_id", HISTORY_START, FORECAST_START, MONTHS_AHEAD)
    dated = ahead.select(
        "product_id", F.floor(F.col("month") / 12).cast("int").alias("order_year"), (F.col("month") % 12 + 1).alias("order_month"),
        "forecast_qty", "actual_qty",
    )
    written = write_parquet(dated, f"{run}/forecasts")
    runs.commit(spark, run)
    table = read_parquet(spark, written)
    error = F.col("forecast_qty") - F.col("actual_qty")
    errors = table.agg(F.sum(F.abs(error)).alias("absolute_error"), F.sum(error * error).alias("squared_error")).first()
    return JobResult(table=table, metrics=errors.asDict(), outputs={"forecasts": written})


def team_sales_job(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Orders and net sales of every employee's whole team, written as a table.

    A rerun writes a new run folder and commits it last, which replaces the report. The metric
    counts orders whose employee is missing or unknown; they belong to no team.
    """
    staff, headers = (read_table(spark, input_dir, t) for t in ("staff", "order_headers"))
    run = runs.new_run_folder(output_dir)
    written = write_parquet(sales.team_sales(staff, headers, read_table(spark, input_dir, "order_lines")), f"{run}/teams")
    runs.commit(spark, run)
    without = headers.select("employee_id").join(staff.select("employee_id"), "employee_id", "left_anti").count()
    return JobResult(table=read_parquet(spark, written), metrics={"orders_without_team": without}, outputs={"teams": written})


# --- named queries -----------------------------------------------------------------------


def product_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Monthly demand per product, forecast half a year ahead, beside the quantity ordered, to plan stock."""
    return product_demand_job(spark, base, new_work_dir(spark, "product_demand_forecast")).table


def team_sales_report(spark: SparkSession, base: str) -> DataFrame:
    """Size, orders and net sales of every employee's whole team, to compare managers."""
    return team_sales_job(spark, base, new_work_dir(spark, "team_sales_report")).table


def customer_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Share of the customers first seen in a month that order again in each later month."""
    return sales.retention_cohorts(read_table(spark, base, "order_headers"))
