"""Wide-column cell jobs over ``cell_versions``.

Batch 0 rows are the stored table; batches 1 and up are later loads in arrival
order. Jobs that change a table merge into a :class:`CellTable`, bucket by bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.operators import cells
from tabletrail.plans.results import JobResult
from tabletrail.plans.staff import staff_name_puts
from tabletrail.session import new_work_dir
from tabletrail.sources import runs
from tabletrail.sources.cell_files import read_sorted_cells, write_sorted_cells
from tabletrail.sources.cell_store import CellTable
from tabletrail.sources.files import write_text
from tabletrail.sources.tables import read_table

# --- reference SQL (DuckDB) ------------------------------------------------------------


def _current_cells_sql(where: str) -> str:
    return f"""
current_cells AS (
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY version DESC, batch DESC, value DESC) AS rn
    FROM cell_versions {where}) WHERE rn = 1)
"""


CELL_LATEST_ROWS_SQL = f"""
WITH {_current_cells_sql("WHERE batch = 0").strip()}
SELECT row_key, map_from_entries(list(struct_pack(k := family || ':' || qualifier, v := value))) AS cells
FROM current_cells GROUP BY row_key
"""

CELL_ROW_KEY_COUNT_SQL = "SELECT CAST(count(DISTINCT row_key) AS BIGINT) AS row_count FROM cell_versions WHERE batch = 0"

CELL_UPSERT_SQL = f"WITH {_current_cells_sql('').strip()} SELECT row_key, family, qualifier, version, value FROM current_cells"

CELL_TEXT_EXPORT_SQL = f"""
WITH {_current_cells_sql("WHERE batch = 0").strip()}
SELECT row_key || chr(9) || string_agg(family || ':' || qualifier || '=' || decode(value), ',' ORDER BY family, qualifier) AS line
FROM current_cells GROUP BY row_key
"""

STAFF_CELLS_LOAD_SQL = """
WITH all_cells AS (
  SELECT DISTINCT row_key, family, qualifier FROM cell_versions WHERE batch = 0
  UNION
  SELECT 'emp' || CAST(employee_id AS VARCHAR), 'cf', 'd' FROM staff)
SELECT CAST(count(DISTINCT row_key) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS cell_count FROM all_cells
"""

# --- jobs ----------------------------------------------------------------------------------


def stored_cells(spark: SparkSession, base: str) -> DataFrame:
    """The rows of the stored table (batch 0)."""
    return read_table(spark, base, "cell_versions").where(F.col("batch") == 0)


def load_batches(spark: SparkSession, base: str) -> DataFrame:
    """The rows of the later load batches (1 and up)."""
    return read_table(spark, base, "cell_versions").where(F.col("batch") > 0)


def cell_upsert_job(spark: SparkSession, base: str, table_root: str) -> JobResult:
    """Merge every later load batch into the stored cell table at ``table_root``.

    The table is created from the stored rows if absent; the merge rewrites
    the buckets that the loads touch. Running it again after a stop, or twice, gives the same table.
    """
    table = CellTable(spark, table_root)
    table.create_if_absent(cells.current_cells(stored_cells(spark, base)))
    merged = table.merge(load_batches(spark, base))
    return JobResult(table=merged, outputs={"cell_table": table_root})


def staff_cells_load_job(spark: SparkSession, base: str, table_root: str) -> JobResult:
    """Write each employee's last name as a put on cf:d into the stored cell table.

    Creates the table from the stored rows if absent. A put wins a version tie,
    and a rerun leaves the table unchanged.
    """
    table = CellTable(spark, table_root)
    table.create_if_absent(cells.current_cells(stored_cells(spark, base)))
    loaded = table.merge(staff_name_puts(spark, base))
    counts = loaded.agg(
        F.count_distinct("row_key").alias("row_count"),
        F.count(F.lit(1)).alias("cell_count"),
    )
    return JobResult(table=counts, outputs={"cell_table": table_root})


def cell_text_export_job(spark: SparkSession, base: str, output_dir: str) -> JobResult:
    """Save one snappy-compressed text line per row key to a new folder and read it back."""
    write_text(cells.cell_text_lines(stored_cells(spark, base)), output_dir, col="line", compression="snappy")
    return JobResult(
        table=spark.read.text(output_dir).select(F.col("value").alias("line")), outputs={"text": output_dir}
    )


# --- named queries -----------------------------------------------------------------------


def cell_latest_rows(spark: SparkSession, base: str) -> DataFrame:
    """One record per row key of the stored table with the current value of each cell."""
    return cells.scan_rows(stored_cells(spark, base))


def cell_row_key_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct row keys in the stored table."""
    return cells.count_row_keys(stored_cells(spark, base))


def cell_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current version and value of every cell after applying all load batches."""
    job = cell_upsert_job(spark, base, new_work_dir(spark, "cell_upsert"))
    return job.table.select("row_key", "family", "qualifier", "version", "value")


def staff_cells_load(spark: SparkSession, base: str) -> DataFrame:
    """Distinct row keys and cells of the stored table after loading staff names."""
    return staff_cells_load_job(spark, base, new_work_dir(spark, "staff_cells_load")).table


def cell_text_export(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the compressed text export of the stored cells, read back."""
    return cell_text_export_job(spark, base, new_work_dir(spark, "cell_text_export")).table


CELL_VERSION_HISTORY_SQL = """
SELECT row_key, family, qualifier, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT version) AS BIGINT) AS versions,
       min(version) AS first_version, max(version) AS last_version, CAST(count(DISTINCT batch) AS BIGINT) AS batches
FROM cell_versions GROUP BY row_key, family, qualifier
"""


def cell_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Per cell over the stored table and every load: rows (repeats included),
    distinct versions, first and last version, and the number of batches that
    touched it."""
    rows = read_table(spark, base, "cell_versions")
    return rows.groupBy(*cells.CELL_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("version").alias("versions"),
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.count_distinct("batch").alias("batches"),
    )


CELL_CHANGE_FEED_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, batch DESC, value DESC) AS place,
         row_number() OVER (PARTITION BY row_key, family, qualifier, batch = 0 ORDER BY version DESC, value DESC) AS stored_place
  FROM cell_versions),
new AS (SELECT * FROM ranked WHERE place = 1),
old AS (SELECT * FROM ranked WHERE batch = 0 AND stored_place = 1)
SELECT n.row_key, n.family, n.qualifier, CASE WHEN o.row_key IS NULL THEN 'added' ELSE 'replaced' END AS change,
       o.version AS old_version, o.value AS old_value, n.version AS new_version, n.value AS new_value
FROM new n LEFT JOIN old o ON n.row_key = o.row_key AND n.family = o.family AND n.qualifier = o.qualifier
WHERE o.row_key IS NULL OR o.version <> n.version OR o.value <> n.value
"""


def cell_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every stored cell that the loads added or replaced, to update downstream copies."""
    return cells.cell_changes(read_table(spark, base, "cell_versions"))


def cell_sorted_files_job(spark: SparkSession, base: str, output_dir: str) -> JobResult:
    """Write the current stored cells as files of similar size in key order and read them back.

    Each run writes a new folder and commits it last, so a run after a stop starts from nothing.
    """
    run = runs.new_run_folder(output_dir)
    written = write_sorted_cells(cells.current_cells(stored_cells(spark, base)), f"{run}/cells")
    runs.commit(spark, run)
    return JobResult(table=read_sorted_cells(spark, written), outputs={"cells": written})


def cell_sorted_files(spark: SparkSession, base: str) -> DataFrame:
    """Every stored cell with its place in files sorted by key, ready for a bulk load."""
    return cell_sorted_files_job(spark, base, new_work_dir(spark, "cell_sorted_files")).table
