"""Staff directory and staff graph queries over ``staff`` and ``staff_links``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletrail.operators import graph
from tabletrail.operators.cells import pairs_to_cells
from tabletrail.operators.relational import first_rows
from tabletrail.plans.results import JobResult
from tabletrail.sources.tables import read_table

HOME_STATE = "WA"
NAME_CELL_FAMILY = "cf"
NAME_CELL_QUALIFIER = "d"
NAME_CELL_VERSION = 1700000000000

# --- reference SQL (DuckDB) ------------------------------------------------------------

STAFF_IN_STATE_SQL = f"""
SELECT employee_id, first_name, last_name, upper(trim(state)) AS state FROM staff WHERE upper(trim(state)) = '{HOME_STATE}'
"""

STAFF_DIRECTORY_JOB_SQL = f"""
SELECT employee_id, first_name, last_name, upper(trim(state)) AS state,
       (SELECT CAST(count(*) AS BIGINT) FROM staff) AS total_staff
FROM staff WHERE upper(trim(state)) = '{HOME_STATE}'
"""

STAFF_GRAPH_VERTICES_SQL = "SELECT employee_id AS id, first_name || ' ' || last_name AS name, age FROM staff"

STAFF_GRAPH_EDGES_SQL = "SELECT src, dst, weight FROM staff_links"

STAFF_GRAPH_TRIPLETS_SQL = """
SELECT l.src, l.dst, l.weight, s.first_name || ' ' || s.last_name AS src_name, s.age AS src_age,
       d.first_name || ' ' || d.last_name AS dst_name, d.age AS dst_age
FROM staff_links l LEFT JOIN staff s ON l.src = s.employee_id LEFT JOIN staff d ON l.dst = d.employee_id
"""

STAFF_GRAPH_DEGREES_SQL = """
SELECT s.employee_id AS id,
       CAST(coalesce((SELECT count(*) FROM staff_links l WHERE l.dst = s.employee_id), 0) AS BIGINT) AS in_degree,
       CAST(coalesce((SELECT count(*) FROM staff_links l WHERE l.src = s.employee_id), 0) AS BIGINT) AS out_degree
FROM staff s
"""

STAFF_NAME_CELLS_SQL = f"""
SELECT 'emp' || CAST(employee_id AS VARCHAR) AS row_key, '{NAME_CELL_FAMILY}' AS family, '{NAME_CELL_QUALIFIER}' AS qualifier,
       CAST({NAME_CELL_VERSION} AS BIGINT) AS version, encode(last_name) AS value
FROM staff
"""

STAFF_REPORTING_DEPTH_SQL = """
WITH RECURSIVE walk(employee_id, cur, hops) AS (
  SELECT employee_id, employee_id, 0 FROM staff
  UNION ALL
  SELECT w.employee_id, s.reports_to, w.hops + 1
  FROM walk w JOIN staff s ON s.employee_id = w.cur
  WHERE s.reports_to IN (SELECT employee_id FROM staff) AND w.hops < (SELECT count(*) FROM staff)),
ends AS (
  SELECT employee_id, max(hops) AS hops, arg_max(cur, hops) AS top FROM walk GROUP BY employee_id)
SELECT employee_id,
       CASE WHEN hops < (SELECT count(*) FROM staff) THEN CAST(hops AS INTEGER) END AS depth,
       CASE WHEN hops < (SELECT count(*) FROM staff) THEN top END AS top_manager_id
FROM ends
"""

FIRST_HIRED_STAFF_SQL = """
WITH hired AS (
  SELECT employee_id, first_name, last_name,
         CASE WHEN regexp_full_match(trim(hire_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(hire_date) AS DATE) END AS hire_date
  FROM staff)
SELECT CAST(row_number() OVER (ORDER BY hire_date, employee_id) AS INT) AS rank, employee_id, first_name, last_name, hire_date
FROM hired WHERE hire_date IS NOT NULL ORDER BY rank LIMIT 5
"""

STAFF_TRIANGLES_SQL = """
WITH near AS (
  SELECT DISTINCT src AS a, dst AS b FROM staff_links WHERE src <> dst UNION SELECT DISTINCT dst, src FROM staff_links WHERE src <> dst),
ids AS (SELECT employee_id AS id FROM staff UNION SELECT src FROM staff_links UNION SELECT dst FROM staff_links),
counts AS (SELECT a AS id, CAST(count(*) AS BIGINT) AS k FROM near GROUP BY 1),
closed AS (
  SELECT x.a AS id, CAST(count(*) AS BIGINT) AS n
  FROM near x JOIN near y ON x.a = y.a AND x.b < y.b JOIN near z ON z.a = x.b AND z.b = y.b GROUP BY 1)
SELECT id, coalesce(k, 0) AS neighbours, coalesce(n, 0) AS triangles,
       CASE WHEN k > 1 THEN coalesce(n, 0) * 2 / CAST(k * (k - 1) AS DOUBLE) END AS clustering
FROM ids LEFT JOIN counts USING (id) LEFT JOIN closed USING (id)
"""

# Spark SQL run over the staff table registered as a view; :total_staff is bound
# to the row count taken when the table was read.
STAFF_IN_STATE_SPARK_SQL = """
SELECT employee_id, first_name, last_name, upper(trim(state)) AS state, CAST(:total_staff AS BIGINT) AS total_staff
FROM staff WHERE upper(trim(state)) = :state
"""


def home_state(state: Column) -> Column:
    """Trimmed, upper-cased state code."""
    return F.upper(F.trim(state))


def staff_directory_job(spark: SparkSession, input_dir: str) -> JobResult:
    """Read the staff table with its declared schema, count it, register it as the
    ``staff`` view and select the Washington employees in SQL."""
    staff = read_table(spark, input_dir, "staff")
    total = staff.count()
    staff.createOrReplaceTempView("staff")
    table = spark.sql(STAFF_IN_STATE_SPARK_SQL, args={"total_staff": total, "state": HOME_STATE})
    return JobResult(table=table, metrics={"total_staff": total})


# --- named queries -----------------------------------------------------------------------


def staff_in_state(spark: SparkSession, base: str) -> DataFrame:
    """Employees whose normalized state is WA."""
    staff = read_table(spark, base, "staff")
    return staff.where(home_state(F.col("state")) == HOME_STATE).select(
        "employee_id", "first_name", "last_name", home_state(F.col("state")).alias("state")
    )


def staff_directory(spark: SparkSession, base: str) -> DataFrame:
    """Washington employees with the total staff count, selected in SQL."""
    return staff_directory_job(spark, base).table


def staff_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Vertex table of the staff graph: id, full name and age as stored."""
    staff = read_table(spark, base, "staff")
    return graph.graph_vertices(
        staff, F.col("employee_id"), name=F.concat_ws(" ", "first_name", "last_name"), age=F.col("age")
    )


def staff_graph_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Vertex table of the staff graph."""
    return staff_vertices(spark, base)


def staff_graph_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edge table of the staff graph, every link kept."""
    return graph.graph_edges(read_table(spark, base, "staff_links"))


def staff_graph_triplets(spark: SparkSession, base: str) -> DataFrame:
    """Every link with the names and ages of its two end employees."""
    return graph.graph_triplets(staff_vertices(spark, base), staff_graph_edges(spark, base))


def staff_graph_degrees(spark: SparkSession, base: str) -> DataFrame:
    """In- and out-degree of every employee."""
    return graph.degrees(staff_vertices(spark, base), staff_graph_edges(spark, base))


def staff_name_puts(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's last name as a put on cf:d of row ``emp<id>``."""
    staff = read_table(spark, base, "staff")
    return pairs_to_cells(
        staff,
        F.concat(F.lit("emp"), F.col("employee_id").cast("string")),
        F.col("last_name"),
        NAME_CELL_FAMILY,
        NAME_CELL_QUALIFIER,
        NAME_CELL_VERSION,
    )


def staff_name_cells(spark: SparkSession, base: str) -> DataFrame:
    """Puts of every employee's last name on column cf:d."""
    return staff_name_puts(spark, base)


def staff_reporting_depth(spark: SparkSession, base: str) -> DataFrame:
    """Depth of every employee in the reports_to hierarchy and the employee at the top
    of their chain; null for both on a reporting cycle."""
    staff = read_table(spark, base, "staff")
    return graph.hierarchy_depth(staff, "employee_id", "reports_to").withColumnRenamed("top", "top_manager_id")


def staff_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of every employee in the staff graph: whom do others point to?"""
    return graph.pagerank(staff_vertices(spark, base), staff_graph_edges(spark, base))


def staff_components(spark: SparkSession, base: str) -> DataFrame:
    """The group of employees that each one is linked with, directly or through others."""
    return graph.connected_components(staff_vertices(spark, base), staff_graph_edges(spark, base))


def staff_triangles(spark: SparkSession, base: str) -> DataFrame:
    """How many of each employee's contacts are linked to each other, to find close-knit groups."""
    return graph.triangles(staff_vertices(spark, base), staff_graph_edges(spark, base))


def first_hired_staff(spark: SparkSession, base: str) -> DataFrame:
    """The five employees hired first, ties to the smaller id; unreadable hire dates are left out."""
    staff = read_table(spark, base, "staff")
    day = F.trim("hire_date")
    day = F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(day, "yyyy-MM-dd"))
    hired = staff.select("employee_id", "first_name", "last_name", day.alias("hire_date")).where("hire_date is not null")
    order = ["hire_date", "employee_id"]
    return first_rows(hired, 5, order).select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *hired.columns)
