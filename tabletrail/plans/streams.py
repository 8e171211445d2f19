"""Streaming queries: the input folder is read as a stream of landing files.

State lives under a folder keyed on the input location, so running a query again
resumes from its checkpoint and finds the rows already applied. An input may therefore only
grow by new files; for a table that was written anew, set a new ``spark.tabletrail.stateTag``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletrail.plans.music import parsed_aliases
from tabletrail.plans.orders import PARSED_ORDER_DATES_SQL
from tabletrail.session import stable_work_dir
from tabletrail.streaming import jobs

STATE_VERSION = "v2"

LATE_ORDERS_SQL = f"""
WITH {PARSED_ORDER_DATES_SQL.strip()},
judged AS (
  SELECT d.parsed_date, coalesce(epoch(h.recorded_at)
         >= epoch(CAST(date_trunc('month', d.parsed_date) + INTERVAL 1 MONTH + INTERVAL {jobs.GRACE_DAYS} DAY AS TIMESTAMP)), false) AS late
  FROM order_headers h JOIN parsed_dates d ON h.order_id = d.order_id)
SELECT CAST(year(parsed_date) AS INT) AS order_year, CAST(month(parsed_date) AS INT) AS order_month,
       CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS on_time_orders, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_orders
FROM judged GROUP BY 1, 2
"""


def cell_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Cell rows applied as they arrive; the current version and value of every cell."""
    root = stable_work_dir(spark, "cell_upsert_stream", base, STATE_VERSION)
    stream = jobs.landing_stream(spark, base, "cell_versions")
    jobs.run_until_caught_up(jobs.start_cell_upsert_stream(stream, f"{root}/table", f"{root}/checkpoint"))
    return jobs.read_cell_table(spark, f"{root}/table")


def artist_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running play totals and play rows per canonical artist."""
    root = stable_work_dir(spark, "artist_totals_stream", base, STATE_VERSION)
    stream = jobs.landing_stream(spark, base, "play_lines")
    query = jobs.start_artist_totals_stream(stream, parsed_aliases(spark, base), f"{root}/table", f"{root}/checkpoint")
    jobs.run_until_caught_up(query)
    return jobs.read_artist_totals(spark, f"{root}/table")


def late_orders_stream(spark: SparkSession, base: str) -> DataFrame:
    """Orders per order month as they are recorded, with those that came after the month closed."""
    root = stable_work_dir(spark, "late_orders_stream", base, STATE_VERSION)
    stream = jobs.landing_stream(spark, base, "order_headers")
    query = jobs.start_late_orders_stream(stream, f"{root}/counts", f"{root}/late", f"{root}/checkpoint")
    jobs.run_until_caught_up(query)
    return jobs.read_month_counts(spark, f"{root}/counts")
